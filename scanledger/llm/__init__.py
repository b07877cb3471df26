"""Preparing text for language-model training: filtering, deduplicating, mixing, encoding, search.

Each module holds one operator over DataFrames and a job ``(spark, folder)`` that applies it to a
whole table of ``<folder>/<table>.parquet``.
"""
