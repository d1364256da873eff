"""Raw tables as they land, and the loaders that turn them into typed columns.

Raw tables arrive either as Parquet (typed ids, text measures) or as headed CSV (all
text). Loaders select columns by name, never by position, and declare every output type;
nothing is inferred from the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from standings.functions.columns import (
    null_if_token,
    to_id,
    to_local_timestamp,
    to_number,
)
from standings.sources.layers import files_behind

RACES = "races"
CONSTRUCTORS = "constructors"
CONSTRUCTOR_RESULTS = "constructor_results"
CIRCUITS = "circuits"


def read_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Headed CSV files, every column as text and found by the name that its own file gives it.

    ``path`` is a file or a folder of files, which may order their columns differently; columns
    that only some of them have are left out. Doubled quotes inside quoted values are unescaped,
    and quoted values may hold commas or line breaks. A file is then read by one task: without
    ``line_breaks`` in values, large files are split.
    """

    def read(files: list[str] | str) -> DataFrame:
        options = {"header": True, "escape": '"', "multiLine": line_breaks, "inferSchema": False}
        return spark.read.options(**options).csv(files)

    files = files_behind(spark.read.text(path))
    if len(files) < 2:
        return read(path)
    with ThreadPool(16) as pool:  # Spark reads one line of each file
        headers = pool.map(lambda file: tuple(read(file).columns), files)
    by_header: dict[tuple, list[str]] = {}
    for file, header in zip(files, headers):
        by_header.setdefault(header, []).append(file)
    shared = [c for c in headers[0] if all(c in header for header in by_header)]
    return reduce(DataFrame.unionByName, (read(group).select([f"`{c}`" for c in shared]) for group in by_header.values()))


def read_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read one raw table; see :func:`read_csv` for CSV."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    return read_csv(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)


def _require(df: DataFrame, columns: list[str], table: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns {missing}; it has {df.columns}")


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def _text(df: DataFrame, name: str) -> Column:
    """A text column with missing-value tokens mapped to NULL."""
    c = F.col(name)
    return null_if_token(c) if _is_text(df, name) else c.cast("string")


def load_races(raw: DataFrame) -> DataFrame:
    """race_id BIGINT, race_date TIMESTAMP_NTZ (local wall clock, any UTC offset dropped).

    A date text that does not parse fails the job and names the value.
    """
    _require(raw, ["raceId", "date"], RACES)
    if _is_text(raw, "date"):
        race_date = to_local_timestamp("date", what="race date")
    else:
        race_date = F.col("date").cast("timestamp_ntz")
    return raw.select(
        to_id("raceId", is_text=_is_text(raw, "raceId")).alias("race_id"),
        race_date.alias("race_date"),
    )


def load_constructors(raw: DataFrame) -> DataFrame:
    """constructor_id BIGINT, constructor_name STRING (tokens become NULL, text kept byte for byte)."""
    _require(raw, ["constructorId", "name"], CONSTRUCTORS)
    return raw.select(
        to_id("constructorId", is_text=_is_text(raw, "constructorId")).alias("constructor_id"),
        _text(raw, "name").alias("constructor_name"),
    )


def load_constructor_results(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """race_id BIGINT, constructor_id BIGINT, points DOUBLE parsed leniently (junk is NULL).

    ``keep`` names raw columns to carry along unchanged, such as ``ingested_at``.
    """
    _require(raw, ["raceId", "constructorId", "points", *keep], CONSTRUCTOR_RESULTS)
    return raw.select(
        to_id("raceId", is_text=_is_text(raw, "raceId")).alias("race_id"),
        to_id("constructorId", is_text=_is_text(raw, "constructorId")).alias("constructor_id"),
        to_number("points", is_text=_is_text(raw, "points")).alias("points"),
        *keep,
    )


def load_circuits(raw: DataFrame) -> DataFrame:
    """The venue table with declared types; text is kept byte for byte, tokens become NULL."""
    cols = ["circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"]
    _require(raw, cols, CIRCUITS)
    return raw.select(
        to_id("circuitId", is_text=_is_text(raw, "circuitId")).alias("circuit_id"),
        _text(raw, "circuitRef").alias("circuit_ref"),
        _text(raw, "name").alias("name"),
        _text(raw, "location").alias("location"),
        _text(raw, "country").alias("country"),
        to_number("lat", is_text=_is_text(raw, "lat")).alias("lat"),
        to_number("lng", is_text=_is_text(raw, "lng")).alias("lng"),
        (null_if_token("alt") if _is_text(raw, "alt") else F.col("alt")).cast("int").alias("alt"),
        _text(raw, "url").alias("url"),
    )


@dataclass(frozen=True)
class RawTables:
    """The three raw inputs of the standings build, untyped as they landed."""

    results: DataFrame
    races: DataFrame
    constructors: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "RawTables":
        """Read ``<root>/<table>.<fmt>`` for the three inputs."""
        root = root.rstrip("/")
        return cls(
            results=read_table(spark, f"{root}/{CONSTRUCTOR_RESULTS}.{fmt}", fmt),
            races=read_table(spark, f"{root}/{RACES}.{fmt}", fmt),
            constructors=read_table(spark, f"{root}/{CONSTRUCTORS}.{fmt}", fmt),
        )


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"
