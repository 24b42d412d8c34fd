"""Table maintenance jobs: upsert, insert-new, compaction, retention,
schema evolution and CSV export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans.inputs import master, raw
from panelspark.session import work_dir
from panelspark.sources import ingest
from panelspark.sources.csv_files import read_csv, write_csv
from panelspark.sources.partitions import insert_new, read_partitions, rewrite_without, upsert, write_partitions
from panelspark.streaming.quotes import drop_redeliveries, parse_quotes

BAR_KEYS = ["sec_code", "trade_date"]


def _by_year(landed: DataFrame) -> DataFrame:
    return ingest.bars(landed).withColumn("year", F.year("trade_date"))


def land_bars(spark: SparkSession, landed: DataFrame, path: str) -> None:
    """Clean landed bar rows and store them partitioned by year."""
    write_partitions(_by_year(landed), path, "year", BAR_KEYS)


def upsert_bars(spark: SparkSession, path: str, landed_batch: DataFrame) -> DataFrame:
    """Merge a batch of landed bars into the stored table: incoming rows
    replace stored rows with the same key and only the touched years are
    rewritten. Running the same batch again gives the same table."""
    return upsert(spark, path, _by_year(landed_batch), "year", BAR_KEYS).drop("year")


def insert_new_bars(spark: SparkSession, path: str, landed_batch: DataFrame) -> DataFrame:
    """Append only batch bars whose key is not stored yet; stored rows are
    never changed, so a rerun adds nothing."""
    return insert_new(spark, path, _by_year(landed_batch), "year", BAR_KEYS).drop("year")


def compact_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite landed bars as one deduplicated file set per year, sorted by
    code then date; the job's commit makes all years visible at once."""
    clean = _by_year(raw(spark, data_dir, "daily_bars"))
    path = os.path.join(work_dir(spark, "compact"), "bars")
    write_partitions(clean.drop("landed_at"), path, "year", BAR_KEYS)
    return read_partitions(spark, path, clean.drop("landed_at").schema).select(
        "year", "sec_code", "trade_date",
        "open", "high", "low", "close", "volume", "amount", "turnover_rate",
    )


def retention_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete quotes older than the last trading day present; rows whose
    time is unknown (unparsable messages) stay. A redelivered quote is one row."""
    parsed = parse_quotes(raw(spark, data_dir, "quote_feed"))
    quotes = drop_redeliveries(parsed.where("reason is null")).unionByName(parsed.where("reason is not null")).select(
        "msg_offset", "quote_time", F.to_date("quote_time").alias("day")
    )
    root = work_dir(spark, "retention")
    write_partitions(quotes, os.path.join(root, "quotes"), "day", ["msg_offset"])
    stored = read_partitions(spark, os.path.join(root, "quotes"), quotes.schema)
    last = stored.agg(F.max("day")).first()[0]
    # whole days, so the days that go are not even read
    return rewrite_without(stored, F.col("day") < F.lit(last), os.path.join(root, "kept"), "day", ["msg_offset"]).select("msg_offset", "quote_time")


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old balance-sheet files and newer income files read under one schema;
    columns a file lacks are null."""
    old = raw(spark, data_dir, "balance_sheets").withColumn("source", F.lit("balance_sheets"))
    new = raw(spark, data_dir, "income_statements").withColumn("source", F.lit("income_statements"))
    both = old.unionByName(new, allowMissingColumns=True)
    return both.select(
        "MARKET_CODE", "ANN_DATE", "REPORTING_PERIOD", "STATEMENT_TYPE", "TOT_ASSETS", "OPER_REV", "source"
    )


CSV_COLUMNS = ["sec_code", "sec_name", "exchange", "board", "list_date", "industry", "total_shares"]


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the security master as UTF-8 CSV with a header and return the
    rows read back under the same schema."""
    df = master(spark, data_dir).select(*CSV_COLUMNS)
    path = os.path.join(work_dir(spark, "csv_export"), "securities_csv")
    write_csv(df, path)
    return read_csv(spark, path, df.schema)
