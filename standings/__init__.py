"""Monthly standings from raw event results, built on Spark.

Raw results are enriched with their event date and entity name (bronze), given a month,
deduplicated and cleaned (silver), totalled per entity and month with growth against the
entity's previous active month (gold), and ranked into per-month leaderboards.
"""

__version__ = "0.1.0"
