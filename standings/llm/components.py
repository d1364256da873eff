"""Connected components of a link table, by alternating star contractions on Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standings.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component): every linked node with the smallest node that links reach from it.

    ``links`` has two long columns a and b. Each round hangs a node's larger neighbours, then
    its smaller ones, under its smallest; a few rounds leave one star per component. Nothing
    but the number and a checksum of the links reaches Spark's driver.
    """
    edges = stored(links.where("a <> b").selectExpr("greatest(a, b) as u", "least(a, b) as v").distinct(), "links")
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.selectExpr("u as node", "v as component").unionByName(edges.selectExpr("v as node", "v as component").distinct())
        state = new
        both = edges.unionByName(edges.selectExpr("v as u", "u as v"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) as m")
        large = both.where("v > u").join(lowest, "u").selectExpr("v as u", "m as v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").selectExpr("v as u", "m as v").unionByName(lowest.selectExpr("u", "m as v"))
        edges = stored(small.distinct(), "links")


def star_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what a symmetric matrix of links connects, one for each node but the first of a component."""
    label = np.arange(len(linked))
    while True:
        lowest = np.where(linked, label[None, :], len(label)).min(axis=1)
        new = np.minimum(label, lowest)
        new = np.minimum(new, new[new])
        if (new == label).all():
            break
        label = new
    node = np.flatnonzero(label != np.arange(len(label)))
    return node, label[node]
