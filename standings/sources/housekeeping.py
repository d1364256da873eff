"""Removing what the stored layers no longer need, and merging their small files.

Rows are never at risk: a merged copy is published before anything is removed, and only folders
that no reader follows are removed. So a stop leaves leftovers at worst, which the next call takes.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from standings.sources.layers import LayerStore

FILE_BYTES = 128 << 20  # size that merged files aim at


def _file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in its terms."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Sizes of the Parquet files anywhere under ``folder``, those of unfinished writes included."""
    files, path = _file_system(spark, folder)
    found: dict[str, int] = {}
    listed = files.listFiles(path, True) if files.exists(path) else None
    while listed is not None and listed.hasNext():
        file = listed.next()
        if file.getPath().getName().endswith(".parquet"):
            found[file.getPath().toUri().getPath()] = file.getLen()
    return found


def remove_folder(spark: SparkSession, path: str) -> None:
    files, path = _file_system(spark, path)
    files.delete(path, True)


def tidy(store: LayerStore, layers: Iterable[str], file_bytes: int = FILE_BYTES) -> list[tuple]:
    """Merge small files of each published layer and remove its folders that are no longer needed.

    Removes only folders that ``store`` has written itself since it was opened; the superseded
    versions of earlier runs are counted but stay. Call it while nobody still reads an older
    version. One tuple a layer: name, rows before and after, data files before and after, and
    data files left that no reader needs.
    """
    spark, found = store.spark, []
    for layer in layers:
        record = store.latest(layer)
        if record is None:
            continue
        folder = f"{store.root}/{layer}"
        before, rows = data_files(spark, folder), store.read_record(record).count()
        current = data_files(spark, record["path"])
        wanted = max(1, math.ceil(sum(current.values()) / file_bytes))
        if wanted < len(current):
            path, merged = store.stage(layer, store.read_record(record).coalesce(wanted))
            if merged.count() != rows:
                raise RuntimeError(f"the merged copy of {layer} lost rows and is not published")
            schema = StructType.fromJson(json.loads(record["schema"]))
            record = store.commit(layer, path, schema, record["inputs"], json.loads(record["metrics"]), record["version"])
        for path in sorted(p for p in store.made if p.startswith(f"{folder}/v") and p != record["path"]):
            remove_folder(spark, path)
            store.made.discard(path)
        after, needed = data_files(spark, folder), data_files(spark, record["path"])
        found.append((layer, rows, store.read(layer).count(), len(before), len(after), len(after.keys() - needed.keys())))
    return found
