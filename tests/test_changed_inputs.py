"""Raw tables that change between runs, come in several files or hold malformed dates; made up for the test."""

import pytest
from fixtures import CONSTRUCTORS_CSV, RACES_CSV

from standings.functions.columns import to_local_timestamp


def write_tables(spark, folder, results, files=1):
    for name, text in (("races", RACES_CSV), ("constructors", CONSTRUCTORS_CSV), ("constructor_results", results)):
        lines = spark.sparkContext.parallelize(text.strip().split("\n"), 1)
        rows = spark.read.csv(lines, header=True, quote='"')
        if name == "races":
            rows = rows.selectExpr("cast(raceId as bigint) raceId", "cast(1 as bigint) circuitId", "venue as name", "date")
        elif name == "constructors":
            rows = rows.selectExpr("cast(constructorId as bigint) constructorId", "constructorRef", "name")
        else:
            rows = rows.selectExpr("monotonically_increasing_id() constructorResultsId", "cast(raceId as bigint) raceId", "cast(constructorId as bigint) constructorId", "points")
        rows.repartition(files).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("text", ["202103", "2021", "2021-3-7", "2021-03"])
def test_malformed_dates_fail_and_are_named(spark, text):
    with pytest.raises(Exception, match=text):
        spark.createDataFrame([(text,)], "v string").select(to_local_timestamp("v")).collect()
