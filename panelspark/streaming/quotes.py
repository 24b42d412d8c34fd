"""Live quote feed: parsing, routing, de-duplication and minute aggregates.

The same column logic serves batch and streaming DataFrames. Streaming jobs
read the feed with a file source, write each micro-batch through
``foreachBatch`` into folders named by batch id (a retried batch replaces
its own output, so a restart from the checkpoint neither loses nor repeats
rows) and keep results current by replacing the days that a batch touches.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.symbols import normalize_code
from panelspark.operators.asof import asof_join
from panelspark.sources.partitions import read_partitions, write_partitions
from panelspark.sources.tables import raw_schema

PAYLOAD_SCHEMA = (
    "entity_type string, code string, p string, v string, b1 string, a1 string, t string, _corrupt string"
)
LOCAL_OFFSET_MS = 8 * 3600 * 1000
QUOTE_COLUMNS = [
    "msg_offset", "kind", "sec_code", "quote_time", "price", "volume", "bid1", "ask1", "published_at",
]
QUOTE_SCHEMA = (
    "msg_offset bigint, kind string, sec_code string, quote_time timestamp_ntz, price double, "
    "volume double, bid1 double, ask1 double, published_at timestamp_ntz"
)
FEED_SCHEMA = QUOTE_SCHEMA + ", payload string, reason string, payload_hash bigint, table string, batch_id int"
_QUOTE = "struct<quote_time: timestamp_ntz, msg_offset: bigint, price: double>"
SPAN_SCHEMA = f"sec_code string, start timestamp_ntz, first {_QUOTE}, last {_QUOTE}, high double, low double, quotes bigint, last_volume double"


def _local_time(t: Column) -> Column:
    """'YYYYMMDD HH:MM:SS' as naive local time, or all-digit epoch
    milliseconds (UTC) shifted to UTC+8; anything else is null."""
    m = r"^(\d{4})(\d{2})(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
    parts = [F.substring(t, at, length).try_cast("int") for at, length in ((1, 4), (5, 2), (7, 2), (10, 2), (13, 2), (16, 2))]
    text = F.when(
        t.rlike(m),
        F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)")),
    )
    epoch = F.when(
        t.rlike(r"^\d+$"),
        F.timestamp_add(
            "MILLISECOND", t.try_cast("bigint") + LOCAL_OFFSET_MS,
            F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
        ),
    )
    return F.coalesce(text, epoch)


def _number(c: Column) -> Column:
    x = c.try_cast("double")
    return F.when(~F.isnan(x), x)


def _once(value: Column) -> Column:
    """``value`` as a generated column, so that filters on what is derived from it do not compute it again."""
    return F.explode(F.array(value))


def parse_quotes(feed: DataFrame) -> DataFrame:
    """Parse every message, once; adds ``reason`` (null for a valid quote).

    A message is bad if its payload does not parse as a JSON object, lacks
    ``code`` or ``t``, or its price is not a positive number (numeric
    strings count). ``kind`` is 'index' for index quotes, else 'stock'.
    """
    j = F.from_json(
        "payload", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    )
    df = feed.select("msg_offset", "payload", "published_at", _once(j).alias("j"))
    df = df.select("*", _once(F.struct(_number(F.col("j.p")).alias("price"), _local_time(F.trim(F.col("j.t"))).alias("time"))).alias("read"))
    price, qt = F.col("read.price"), F.col("read.time")
    parsed_ok = F.col("j").isNotNull() & F.col("j._corrupt").isNull()
    reason = (
        F.when(~parsed_ok, F.lit("unparsable"))
        .when(F.col("j.code").isNull() | (F.trim(F.col("j.code")) == ""), F.lit("missing_code"))
        .when(F.col("j.t").isNull(), F.lit("missing_time"))
        .when(qt.isNull(), F.lit("bad_time"))
        .when(price.isNull() | (price <= 0), F.lit("bad_price"))
    )
    return df.select(
        "msg_offset",
        F.when(F.lower(F.trim(F.col("j.entity_type"))) == "index", F.lit("index")).otherwise(F.lit("stock")).alias("kind"),
        normalize_code(F.col("j.code")).alias("sec_code"),
        F.when(reason.isNull(), qt).alias("quote_time"),
        F.when(reason.isNull(), price).alias("price"),
        _number(F.col("j.v")).alias("volume"),
        _number(F.col("j.b1")).alias("bid1"),
        _number(F.col("j.a1")).alias("ask1"),
        "published_at", "payload", reason.alias("reason"),
    )


def drop_redeliveries(quotes: DataFrame) -> DataFrame:
    """Messages with equal payload are one quote; the earliest offset stays.

    A ``min(struct(offset, ...))`` per payload pre-aggregates on the map side,
    so a message redelivered many times never gathers in one task.
    """
    rest = [c for c in quotes.columns if c not in ("msg_offset", "payload")]
    return quotes.groupBy("payload").agg(F.min(F.struct("msg_offset", *rest)).alias("w")).select(
        "w.msg_offset", *[F.col(f"w.{c}").alias(c) for c in rest], "payload"
    )


def valid_quotes(feed: DataFrame) -> DataFrame:
    """Valid, de-duplicated quotes of a whole feed (batch form)."""
    parsed = parse_quotes(feed)
    return drop_redeliveries(parsed.where(F.col("reason").isNull())).select(*QUOTE_COLUMNS)


# ------------------------------------------------------------- aggregates

def _time_order(*extra: str) -> Column:
    return F.struct("quote_time", "msg_offset", *extra)


def minute_bars(quotes: DataFrame) -> DataFrame:
    """One-minute bars of stock quotes: first, max, min and last price by
    (quote_time, msg_offset), quote count and the largest cumulative volume."""
    stocks = quotes.where(F.col("kind") == "stock")
    return stocks.groupBy("sec_code", F.date_trunc("minute", "quote_time").alias("minute")).agg(
        F.min_by("price", _time_order()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", _time_order()).alias("close"),
        F.count(F.lit(1)).alias("quotes"),
        F.max("volume").alias("last_volume"),
    ).select(
        "sec_code", F.col("minute").cast("timestamp_ntz").alias("minute"),
        "open", "high", "low", "close", "quotes", "last_volume",
    )


def volume_vs_prior(minutes: DataFrame, close_time: str = "15:00") -> DataFrame:
    """Market volume traded so far in the day at each minute against the
    same point of the previous trading day.

    ``minutes`` are one-minute stock bars (``minute_bars``) whose
    ``last_volume`` is a security's cumulative day volume. Per security and
    day, each minute adds the growth of that figure; per day and minute
    (minutes after ``close_time`` count at ``close_time``) the additions are
    summed and run up through the day. The previous trading day's figure is
    its latest minute at or before the same clock time; with no earlier day
    the change is 0. Every window is partitioned by security and day, or by
    day over its few hundred minutes."""
    m = minutes.where(F.col("last_volume").isNotNull()).withColumn("trade_date", F.to_date("minute"))
    per_sec = Window.partitionBy("sec_code", "trade_date").orderBy("minute")
    grown = F.greatest(F.col("last_volume") - F.coalesce(F.lag("last_volume").over(per_sec), F.lit(0.0)), F.lit(0.0))
    hm = F.date_format("minute", "HH:mm")
    capped = F.when(hm > close_time, F.to_timestamp_ntz(F.concat(F.col("trade_date").cast("string"), F.lit(f" {close_time}:00")))).otherwise(F.col("minute"))
    adds = m.select("trade_date", capped.alias("minute"), grown.alias("added"))
    per_minute = adds.groupBy("trade_date", "minute").agg(F.sum("added").alias("added"))
    run = Window.partitionBy("trade_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_minute.select("trade_date", "minute", F.sum("added").over(run).alias("volume"))
    days = cum.select("trade_date").distinct().withColumn("day_no", F.row_number().over(Window.orderBy("trade_date")))
    cum = cum.join(F.broadcast(days), "trade_date").withColumn("clock", F.hour("minute") * 60 + F.minute("minute"))
    prior = cum.select((F.col("day_no") + 1).alias("day_no"), "clock", F.col("volume").alias("prev_volume"))
    joined = asof_join(
        cum, prior, on=["day_no"], left_time="clock", right_time="clock", payload=["prev_volume"], name="p",
    )
    prev = F.col("p.prev_volume")
    change = F.when(prev.isNull(), F.lit(0.0)).otherwise(F.when(prev != 0, F.col("volume") / prev - 1))
    return joined.select("trade_date", "minute", "volume", prev.alias("prev_volume"), change.alias("change"))


def window_moves(quotes: DataFrame, minutes: int = 5) -> DataFrame:
    """Per stock and tumbling window: first and last price and their move."""
    stocks = quotes.where(F.col("kind") == "stock").withColumn("event_ts", F.col("quote_time").cast("timestamp"))
    agg = stocks.groupBy("sec_code", F.window("event_ts", f"{minutes} minutes").alias("w")).agg(
        F.min_by("price", _time_order()).alias("first"),
        F.max_by("price", _time_order()).alias("last"),
        F.count(F.lit(1)).alias("quotes"),
    )
    return agg.select(
        "sec_code", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        "first", "last", "quotes", (F.col("last") / F.col("first") - 1).alias("move"),
    )


def surges(moves: DataFrame, threshold: float = 0.03) -> DataFrame:
    """Windows with two or more quotes whose move reaches +-threshold."""
    return moves.where((F.col("quotes") >= 2) & (F.abs(F.col("move")) >= threshold)).select(
        "sec_code", "window_start", "move",
        F.when(F.col("move") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def movers(minute: DataFrame, prev_close: DataFrame, top: int = 5) -> DataFrame:
    """Per trading day, securities among the top gainers or losers at any
    minute, judged by the latest close up to that minute against the
    previous trading day's close.

    Each security is carried across the day's minute grid from its first
    bar (``explode(sequence)``) so that its latest close is known at every
    minute; ranks are then taken per minute. The grid grows with securities
    times minutes in a session, not with the message volume.
    """
    m = minute.select(
        "sec_code", F.to_date("minute").alias("trade_date"), "minute", "close",
        (F.hour("minute") * 60 + F.minute("minute")).alias("mi"),
    )
    day_end = m.groupBy("trade_date").agg(F.max("mi").alias("last_mi"))
    first = m.groupBy("sec_code", "trade_date").agg(F.min("mi").alias("first_mi")).join(day_end, "trade_date")
    grid = first.select(
        "sec_code", "trade_date", F.explode(F.sequence("first_mi", "last_mi")).alias("mi")
    )
    filled = grid.join(m.select("sec_code", "trade_date", "mi", "close"), ["sec_code", "trade_date", "mi"], "left")
    run = Window.partitionBy("sec_code", "trade_date").orderBy("mi").rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.withColumn("latest", F.last("close", ignorenulls=True).over(run))
    changes = filled.join(prev_close, ["sec_code", "trade_date"]).select(
        "sec_code", "trade_date", "mi", (F.col("latest") / F.col("prev_close") - 1).alias("change")
    ).where(F.col("change").isNotNull())
    per_minute = Window.partitionBy("trade_date", "mi")
    up = F.row_number().over(per_minute.orderBy(F.desc("change"), "sec_code"))
    down = F.row_number().over(per_minute.orderBy(F.asc("change"), "sec_code"))
    ranked = changes.select("sec_code", "trade_date", up.alias("up"), down.alias("down"))
    gainers = ranked.where(F.col("up") <= top).select("trade_date", F.lit("gainers").alias("pool"), "sec_code")
    losers = ranked.where(F.col("down") <= top).select("trade_date", F.lit("losers").alias("pool"), "sec_code")
    return gainers.unionByName(losers).distinct()


# --------------------------------------------------------------- streaming

def quote_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream: new Parquet files matching ``file_glob``
    in ``source_dir``, read under the declared schema."""
    reader = spark.readStream.schema(raw_schema("quote_feed")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """One row per valid payload, that of its earliest offset, and every bad message.

    Payloads are compared by hash and quote time, so a valid quote's payload
    need not travel; ``payload_hash`` is null for bad messages. All quotes of a
    security's minute come out together and in order of time, which spares
    whatever sums them up most of its sorting and shuffling. In return, all
    deliveries of one payload meet in one task, which sorts them on disk if need be.
    """
    valid = F.col("reason").isNull()
    rest = [c for c in parsed.columns if c not in ("msg_offset", "payload", "quote_time", "sec_code")]
    keyed = parsed.select(
        "sec_code", F.date_trunc("minute", "quote_time").alias("_minute"), "quote_time",
        F.when(valid, F.xxhash64("payload")).alias("payload_hash"), F.when(~valid, F.col("msg_offset")).alias("_bad"),
        F.struct("msg_offset", *rest, F.when(~valid, F.col("payload")).alias("payload")).alias("m"),
    )
    placed = keyed.repartition("sec_code", "_minute", "_bad")
    first = placed.groupBy("sec_code", "_minute", "quote_time", "payload_hash", "_bad").agg(F.min("m").alias("m"))
    return first.select("m.*", "sec_code", "quote_time", "payload_hash")


def _not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` without the quotes whose payload is already ``stored``; per day
    of ``rows``, only the stored quotes between its first and last are read."""
    spans = rows.where(F.col("quote_time").isNotNull()).groupBy(F.to_date("quote_time")).agg(F.min("quote_time").alias("first"), F.max("quote_time").alias("last")).collect()
    near = F.lit(False)
    for s in spans:
        near = near | F.col("quote_time").between(F.lit(s["first"]).cast("timestamp_ntz"), F.lit(s["last"]).cast("timestamp_ntz"))
    return rows.join(stored.where(near).select("payload_hash", "quote_time"), ["payload_hash", "quote_time"], "left_anti")


def run_quote_ingest(
    spark: SparkSession, source_dir: str, out_root: str, checkpoint: str, file_glob: str = "*.parquet", max_files_per_trigger=None
) -> None:
    """Parse the feed stream, quarantine bad messages and append valid quotes,
    each once, to one table per kind, until the source is drained.

    The tables are folders of ``<out_root>/feed``: ``stock``, ``index`` and
    ``quarantine``. A batch writes all three in one pass, into folders named by
    its id that a retry replaces. What earlier batches stored tells which
    payloads came before.
    """
    tables = os.path.join(out_root, "feed")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = first_deliveries(batch)
        if batch_id:
            rows = rows.persist()
        fresh = _not_stored(rows, _feed_tables(spark, out_root).where(F.col("batch_id") < batch_id)) if batch_id else rows
        table = F.when(F.col("reason").isNull(), F.col("kind")).otherwise(F.lit("quarantine"))
        fresh.withColumns({"table": table, "batch_id": F.lit(batch_id)}).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("table", "batch_id").parquet(tables)
        rows.unpersist()

    _drain(parse_quotes(quote_stream(spark, source_dir, file_glob, max_files_per_trigger)), sink, checkpoint)


def _drain(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a stream through ``sink`` until its source has no more data."""
    stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _feed_tables(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(os.path.join(out_root, "feed"))


def read_quote_table(spark: SparkSession, out_root: str, kind: str) -> DataFrame:
    """All committed batches of one kind's quote table."""
    return _feed_tables(spark, out_root).where(F.col("table") == kind).select(*QUOTE_COLUMNS)


# Spans: the quotes of a security within a few minutes, summed up so that two
# summaries of the same span can be joined into one.

def summarise_spans(quotes: DataFrame, minutes: int) -> DataFrame:
    """First, last, highest and lowest price and quote count per stock and tumbling span."""
    start = F.window(F.col("quote_time").cast("timestamp"), f"{minutes} minutes")["start"].cast("timestamp_ntz")
    quote = F.struct("quote_time", "msg_offset", "price")
    return quotes.where(F.col("kind") == "stock").groupBy("sec_code", start.alias("start")).agg(
        F.min(quote).alias("first"), F.max(quote).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.count("*").alias("quotes"), F.max("volume").alias("last_volume"),
    ).withColumn("day", F.to_date("start"))


def join_summaries(spans: DataFrame) -> DataFrame:
    """One row per stock and span from summaries of parts of its quotes."""
    return spans.groupBy("sec_code", "start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("quotes").alias("quotes"), F.max("last_volume").alias("last_volume"), F.max("batch_id").alias("revised"), F.first("day").alias("day"),
    )


class SpanTable:
    """Spans of a quote stream, kept current in a table partitioned by day.

    Every batch stores the summary of its own quotes, then replaces the days
    that it touches by what all summaries of these days add up to. So a quote
    counts however late it arrives, no state grows with the feed, and a batch
    that is tried again gives the same table.
    """

    def __init__(self, spark: SparkSession, root: str, minutes: int):
        self.spark, self.root, self.minutes = spark, root, minutes

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(os.path.join(self.root, name))

    def read(self) -> DataFrame:
        return self._read("spans", SPAN_SCHEMA + ", revised int, day date")

    def merge(self, quotes: DataFrame, batch_id: int) -> list[datetime.date]:
        """Take in one batch of quotes; returns the days that it touches."""
        summary = os.path.join(self.root, "summaries", f"batch_id={batch_id}")
        summarise_spans(quotes, self.minutes).write.mode("overwrite").partitionBy("day").parquet(summary)
        parts = self._read("summaries", SPAN_SCHEMA + ", batch_id int, day date").where(F.col("batch_id") <= batch_id)
        days = [r["day"] for r in parts.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if days:
            touched = parts.where(F.col("day").isin(days))
            known = [r["day"] for r in touched.where(F.col("batch_id") < batch_id).select("day").distinct().collect()]
            spans = touched.where(~F.col("day").isin(known)).withColumnRenamed("batch_id", "revised")  # the only summary of a new day is whole
            if known:
                spans = spans.unionByName(join_summaries(touched.where(F.col("day").isin(known))))
            write_partitions(spans, os.path.join(self.root, "spans"), "day", ["sec_code", "start"])
        return days

    def follow(self, quotes_root: str, checkpoint: str, refreshed: Callable[[list[datetime.date], int], None] | None = None) -> None:
        """Merge all new stock quotes; ``refreshed`` is called after each batch with the days it touched."""
        def sink(batch: DataFrame, batch_id: int) -> None:
            days = self.merge(batch, batch_id)
            if refreshed and days:
                refreshed(days, batch_id)

        stored = self.spark.readStream.schema(FEED_SCHEMA).parquet(os.path.join(quotes_root, "feed"))
        _drain(stored.where(F.col("table") == "stock").select(*QUOTE_COLUMNS), sink, checkpoint)


def as_minute_bars(spans: DataFrame) -> DataFrame:
    return spans.select("sec_code", F.col("start").alias("minute"), F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "quotes", "last_volume")


def run_minute_bars(spark: SparkSession, quotes_root: str, table_root: str, checkpoint: str) -> DataFrame:
    """Stream stock quotes into a table of one-minute bars, in which a bar is
    replaced whenever more quotes of its minute arrive; returns the table."""
    table = SpanTable(spark, table_root, 1)
    table.follow(quotes_root, checkpoint)
    return as_minute_bars(table.read())


def as_moves(spans: DataFrame) -> DataFrame:
    first, last = F.col("first.price"), F.col("last.price")
    return spans.select("sec_code", F.col("start").alias("window_start"), first.alias("first"), last.alias("last"), "quotes", (last / first - 1).alias("move"))


def run_window_moves(spark: SparkSession, quotes_root: str, table_root: str, checkpoint: str, minutes: int = 5) -> DataFrame:
    """Append each tumbling window's move once the feed has passed its end.

    A finished window that a late quote changes is appended again, and readers
    take the last version. Returns these, with the windows that are still open
    when the source is drained.
    """
    table, finished = SpanTable(spark, table_root, minutes), os.path.join(table_root, "finished")
    length = F.expr(f"interval {minutes} minutes")

    def clock(upto: int):
        """The latest quote time that the batches up to ``upto`` brought."""
        parts = table._read("summaries", SPAN_SCHEMA + ", batch_id int, day date").where(F.col("batch_id") <= upto)
        last_day = parts.agg(F.max("day")).first()[0]  # reads folder names only
        return F.lit(parts.where(F.col("day") == F.lit(last_day)).agg(F.max("last.quote_time")).first()[0]).cast("timestamp_ntz")

    def append(days: list[datetime.date], batch_id: int) -> None:
        before, now = clock(batch_id - 1), clock(batch_id)
        end = F.col("start") + length
        newly = F.coalesce(end > before, F.lit(True)) & (end <= now)
        changed = (F.col("revised") == batch_id) & (end <= now)
        table.read().where(newly | changed).drop("day", "revised").write.mode("overwrite").parquet(os.path.join(finished, f"batch_id={batch_id}"))

    table.follow(quotes_root, checkpoint, append)
    versions = spark.read.schema(SPAN_SCHEMA + ", batch_id int").parquet(finished)
    values = [c for c in versions.columns if c not in ("sec_code", "start")]
    latest = versions.groupBy("sec_code", "start").agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select("sec_code", "start", "v.*")
    still_open = table.read().where(F.col("start") + length > clock(2**31 - 1))
    return as_moves(latest).unionByName(as_moves(still_open))


def run_movers(spark: SparkSession, quotes_root: str, table_root: str, checkpoint: str, previous_closes: Callable[[DataFrame], DataFrame], top: int = 5) -> DataFrame:
    """Keep each day's pools of top gainers and losers current with the quotes.

    After each batch, the pools of the days it touched are replaced by those
    of all quotes so far; a stopped run resumes with the same pools.
    ``previous_closes`` gives ``sec_code, trade_date, prev_close`` for a table
    of trading days. Returns ``trade_date, pool, sec_code``.
    """
    table, pools = SpanTable(spark, table_root, 1), os.path.join(table_root, "pools")

    def merge(days: list[datetime.date], batch_id: int) -> None:
        bars = as_minute_bars(table.read().where(F.col("day").isin(days)))
        closes = previous_closes(spark.createDataFrame([(d,) for d in days], "trade_date date"))
        write_partitions(movers(bars, closes, top), pools, "trade_date", ["pool", "sec_code"])

    table.follow(quotes_root, checkpoint, merge)
    return read_partitions(spark, pools, "trade_date date, pool string, sec_code string")
