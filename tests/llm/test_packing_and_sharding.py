"""Packing against best fit one piece at a time and the tokenizer itself; sharding by its promises."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from standings.llm import packing, sharding

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def bins_one_by_one(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fit = min((r for r in rooms if r >= length), default=None)
        if fit is None:
            rooms.append(capacity - length)
        else:
            rooms[rooms.index(fit)] -= length
    return len(rooms)


def test_plan_equals_best_fit_one_by_one():
    rng = np.random.default_rng(4)
    for _ in range(200):
        capacity = int(rng.integers(1, 60))
        lengths = rng.integers(1, capacity + 1, int(rng.integers(1, 200))).tolist()
        rooms, placed = defaultdict(list), Counter()
        for length, _, pieces, each, sequence, offset in packing.packing_plan(Counter(lengths), capacity):
            placed[length] += pieces
            for k in range(pieces):
                rooms[sequence + k // each].append((offset + k % each * length, length))
        assert placed == Counter(lengths)
        for held in rooms.values():
            end = 0
            for offset, length in sorted(held):
                assert offset == end
                end += length
            assert end <= capacity
        assert len(rooms) == bins_one_by_one(lengths, capacity)


def test_packed_tokens_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = ["Hello, World's  end", None, "", "Ünïcode É x <|endoftext|> y", "la " * 700, "a-b.c 12345\n\tz", "la " * 33] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("x"))
    pieces = packing.token_pieces(docs, TOKENIZER, 1, 64).cache()
    rows = packing.packed(pieces, 64).collect()
    model = Tokenizer.from_file(TOKENIZER)
    held = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids = model.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 64))
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for own in held.values():
        assert [o for o, _ in sorted(own)] == np.cumsum([0] + [n for _, n in sorted(own)])[:-1].tolist()
        assert sum(n for _, n in own) <= 64
    assert packing.packed(pieces.limit(0), 64).count() == 0


def test_shards_hold_the_mixture(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', if(id % 97 = 0, null, concat('s', id % 7))) as source", "id as slot")
    rows = rows.unionByName(rows.where("doc_id < 5"))
    out = sharding.interleaved_shards(rows, 8).toPandas()
    assert len(out) == 5005 and sorted(out.doc_id.unique()) == list(range(5000))
    assert out.groupby("shard").size().agg(["min", "max"]).tolist() == [625, 626]
    for _, own in out.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    mixture = out.fillna({"source": "none"}).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2
    assert sharding.interleaved_shards(rows.limit(0), 8).count() == 0


def test_document_shards(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    out = {(r.doc_id, r.text_crc32, r["size"]) for r in sharding.document_shards(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    data = [(d.doc_id, (d.text or "").encode()) for d in docs]
    assert out == {(i, zlib.crc32(t), len(t) + 16) for i, t in data}
