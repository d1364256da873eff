"""Ratings of teams on one scale, from how often each beat the others."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _balances(pairs: DataFrame) -> DataFrame:
    """Meetings and wins of each team against all others, a draw counting one half."""
    half = F.col("draws") / 2
    sides = F.array(
        F.struct(F.col("team_a").alias("constructor_id"), "meetings", (F.col("wins_a") + half).alias("wins")),
        F.struct(F.col("team_b").alias("constructor_id"), "meetings", (F.col("wins_b") + half).alias("wins")),
    )
    sums = [F.sum("meetings").alias("meetings"), F.sum("wins").alias("wins")]
    return pairs.select(F.inline(sides)).groupBy("constructor_id").agg(*sums)


def team_strengths(pairs: DataFrame) -> DataFrame:
    """(constructor_id, meetings, wins, strength) of every team in ``pairs``.

    ``pairs`` has one row per two teams that met: team_a, team_b, meetings, wins_a, wins_b and
    draws. A team of strength s is expected to win s / (s + t) of its meetings with one of
    strength t. The strengths are those at which expected and actual wins agree for every team,
    if each also has one draw against a team of strength 1, which ties separate groups of teams
    to one scale. Their logarithms are the coefficients of a logistic regression without an
    intercept, which Spark fits over the pairs; its driver holds one number per team. That fit ends
    when the likelihood no longer rises, a few millionths off; a least-squares fit of what is left
    (one Newton step) removes the rest.
    """
    spark = pairs.sparkSession
    teams = _balances(pairs).withColumn("place", F.row_number().over(Window.orderBy("constructor_id")) - 1)  # one row a team
    size = teams.count()
    if not size:
        return teams.select("constructor_id", "meetings", "wins", F.lit(1.0).alias("strength"))

    @F.udf(VectorUDT())
    def sides(a, b):
        return SparseVector(size, {a: 1.0} if b is None else {a: 1.0, b: -1.0})

    places = teams.select("constructor_id", "place")
    met = pairs.join(places.toDF("team_a", "a"), "team_a").join(places.toDF("team_b", "b"), "team_b")
    half = F.col("draws") / 2
    met = met.select("a", "b", (F.col("wins_a") + half).alias("won"), (F.col("wins_b") + half).alias("lost"))
    anchors = places.select(F.col("place").alias("a"), F.lit(None).cast("int").alias("b"), F.lit(0.5).alias("won"), F.lit(0.5).alias("lost"))
    outcomes = F.array(F.struct(F.lit(1.0).alias("label"), F.col("won").alias("weight")), F.struct(F.lit(0.0).alias("label"), F.col("lost").alias("weight")))
    met = met.unionByName(anchors).select("*", sides("a", "b").alias("features"))
    fit = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False, maxIter=1000, tol=0.0)
    logs = fit.fit(met.select("features", F.inline(outcomes)).where("weight > 0")).coefficients.toArray()

    rough = spark.createDataFrame(list(enumerate(logs.tolist())), "place int, log double")
    met = met.join(rough.toDF("a", "log_a"), "a").join(rough.toDF("b", "log_b"), "b", "left")
    chance = 1 / (1 + F.exp(F.coalesce("log_b", F.lit(0.0)) - F.col("log_a")))
    met = met.withColumns({"n": F.col("won") + F.col("lost"), "p": chance}).withColumn("weight", F.col("n") * F.col("p") * (1 - F.col("p")))
    left = met.select("features", "weight", ((F.col("won") - F.col("n") * F.col("p")) / F.col("weight")).alias("label"))
    logs = logs + LinearRegression(weightCol="weight", fitIntercept=False, standardization=False, maxIter=1000, tol=0.0).fit(left).coefficients.toArray()
    strengths = spark.createDataFrame([(k, math.exp(v)) for k, v in enumerate(logs.tolist())], "place int, strength double")
    return teams.join(strengths, "place").select("constructor_id", "meetings", "wins", "strength")
