"""Operators for preparing text corpora for language-model training.

Nothing else in the library imports this subpackage. Each module holds one operator with
its own general interface and the job ``job(spark, folder)`` that applies it to a whole table.
"""
