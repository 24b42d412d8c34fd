"""panelspark: entity-by-time market analytics as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame that handles all
securities and all dates in one distributed plan. Sub-packages:

- ``functions``: column expressions (symbol codes, dates, windows, safe maths).
- ``sources``: declared-schema reads, cleaning of landed vendor tables, and a
  small table store (upsert, insert-new, compaction, retention, CSV export).
- ``operators``: as-of joins, price adjustment, indicators, recurrences,
  fundamentals, cross-sectional statistics, signals, seats, holdings,
  trade ledgers, swing structure and learned models.
- ``streaming``: Structured Streaming jobs over the live quote feed.
- ``plans``: ready-made jobs of the form ``job(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
