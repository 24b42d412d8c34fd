"""Ready-made jobs: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder of landed Parquet tables (``daily_bars.parquet``,
``securities.parquet`` and so on). Each job reads what it needs under a
declared schema and returns a lazy DataFrame; nothing is collected.
"""
