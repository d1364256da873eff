"""Document lengths in flat token files, which hold nothing but ids and an end-of-document id.

Files are cut into blocks of equal length without regard to documents. Tasks search their
blocks for the end id; a running maximum over the blocks then tells each one where the
document began that it starts in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standings.llm.storage import stored

BLOCK_TOKENS = 8 << 20


def _ends(end_id: int, kind: str):
    """Positions of the end id in each block; the end of the file closes a last document without one."""
    from pyarrow import fs

    width = np.dtype(kind).itemsize

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, total, start, size in zip(*(batch.column(c).to_pylist() for c in ("path", "total", "start", "size"))):
                store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///") if path.startswith("file:/") and not path.startswith("file://") else path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(size * width, start * width), dtype=kind)
                ends = np.flatnonzero(ids == end_id) + start
                if start + size == total and ids[-1] != end_id:
                    ends = np.append(ends, total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([start]), pa.array([len(ends)]), pa.array([int(ends[-1]) if len(ends) else None], pa.int64()), pa.array([ends.astype("<i8").tobytes()], pa.binary())],
                    names=["path", "start", "documents", "last", "ends"],
                )

    return of


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            ends = np.frombuffer(batch.column("ends")[k].as_buffer(), dtype="<i8")
            if len(ends):
                starts = np.concatenate(([batch.column("open")[k].as_py()], ends[:-1] + 1))
                number = batch.column("before")[k].as_py() + np.arange(len(ends))
                path = pa.repeat(batch.column("path")[k], len(ends))
                yield pa.RecordBatch.from_arrays([path, pa.array(number), pa.array(starts), pa.array(ends - starts)], names=["path", "document", "start", "n_tokens"])


def document_lengths(spark: SparkSession, folder: str, end_id: int, kind: str = "<u2", pattern: str = "*", block: int = BLOCK_TOKENS) -> DataFrame:
    """(path, document, start, n_tokens) of every document in the flat token files of ``folder``.

    ``kind`` is the ids' NumPy type. document counts from 0 in each file; start and n_tokens
    count ids, the end id excluded. Documents may be empty or span many blocks. ``folder`` is
    any location that pyarrow's file systems reach from the executors.
    """
    width = np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", F.expr(f"length div {width}").alias("total"))
    blocks = (
        files.where("total > 0")
        .withColumn("start", F.explode(F.expr(f"sequence(0L, total - 1, {block}L)")))
        .withColumn("size", F.least(F.lit(block), F.col("total") - F.col("start")))
        .repartition(F.col("path"), F.col("start"))
    )
    found = stored(blocks.mapInArrow(_ends(end_id, kind), "path string, start long, documents long, last long, ends binary"), "document-ends")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "path",
        "start",
        F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open"),
    )
    return found.select("path", "start", "ends").join(carried, ["path", "start"]).mapInArrow(_documents, "path string, document long, start long, n_tokens long")
