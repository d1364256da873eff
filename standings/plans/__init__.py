"""Pipelines and jobs: the layered build, reports, analyses and incremental refreshes."""
