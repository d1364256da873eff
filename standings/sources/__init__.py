"""Sources and sinks: raw CSV/Parquet inputs and the stored Parquet layers."""

from standings.sources.raw import (
    RawTables,
    load_circuits,
    load_constructor_results,
    load_constructors,
    load_races,
    read_table,
    table_path,
)

__all__ = [
    "RawTables",
    "load_circuits",
    "load_constructor_results",
    "load_constructors",
    "load_races",
    "read_table",
    "table_path",
]
