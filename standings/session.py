"""Session helpers: where jobs keep their stored layers and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def _shared_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
        base = tempfile.mkdtemp(prefix="standings-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def layer_root(spark: SparkSession, source_dir: str) -> str:
    """The stable folder holding the stored layers built from ``source_dir``.

    Every job over the same raw folder shares it, so reports read the gold that a build
    stored instead of building their own; the layers' commit records say which raw files
    they came from, so stale layers are rebuilt.
    """
    key = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{_shared_base(spark)}/standings/layers/{key}"


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the cluster's shared checkpoint folder.

    The base is ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a local temporary base, which is then also set as
    its checkpoint folder; a cluster session without one is refused, since a
    machine-local folder would not survive the loss of an executor.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{_shared_base(spark)}/standings/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"
