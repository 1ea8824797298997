"""Checkpointed streaming jobs over feeds that land as files.

Jobs that keep state run the batch operators on every micro-batch and store what
the next one continues from (see ``running``, ``windows`` and ``versioned``). All
output is written under the batch id, so every row appears exactly once across
stops and restarts.

``available_now=True`` processes what has landed and stops (a bounded
replay); otherwise the query runs on a one-second processing-time trigger,
which also sets the checkpoint cadence.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamfold.functions.json import post_fields
from streamfold.functions.parsing import parse_key_value
from streamfold.functions.text import has_prefix
from streamfold.operators.lateness import is_late, prior_high, window_start_micros
from streamfold.operators.running import (DEFAULT_ROWS_PER_BUCKET, Running, merge_totals,
                                          running_count, running_max, running_min, running_sum)
from streamfold.operators.trends import hour_of, hour_start
from streamfold.plans.messages import record_tokens
from streamfold.plans.posts import english_word_uses
from streamfold.plans.sales import every_nth_sale, running_measure
from streamfold.plans.trades import check_trades, valid_trades
from streamfold.sources.streams import stream_parquet
from streamfold.streaming.hours import HourlyWordsJob, RisingWordsJob
from streamfold.streaming.latest import LatestValuesJob
from streamfold.streaming.merged import read_merged
from streamfold.streaming.running import (GroupSumsJob, OutlierJob, RunningJob, TotalsJob,
                                          latest_groups)
from streamfold.streaming.ticks import TickWindowJob
from streamfold.streaming.versioned import (latest_version, read_all_versions, read_version,
                                            write_state, write_text_version, write_version)
from streamfold.streaming.windows import SalesWindowJob

SALES_SCHEMA = ("seq BIGINT, arrival_ts TIMESTAMP, sale_date STRING, month STRING, "
                "category STRING, product STRING, profit INT")
READINGS_SCHEMA = "seq BIGINT, arrival_ts TIMESTAMP, line STRING"
MESSAGES_SCHEMA = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
                   "key STRING, value STRING")
TRADES_SCHEMA = ("trade_id BIGINT, symbol STRING, trade_date STRING, trade_time STRING, "
                 "price DOUBLE, volume INT")

def _start(df: DataFrame, checkpoint: str, sink: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 second"))
    return writer.start()


def _run(df: DataFrame, job, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 second"))
    return writer.start()


def _totals(checkpoint: str) -> str:
    """The folder beside Spark's own progress files for totals and consumed ids."""
    return os.path.join(checkpoint, "keyed")


def read_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The output of a running or group job so far, each row once."""
    return read_all_versions(spark, sink, "rows")


# --- per-month running profit ---------------------------------------------

def _counted(sales: DataFrame) -> DataFrame:
    return (sales.filter(F.col("month").isNotNull() & F.col("profit").isNotNull())
            .select("seq", "month", "category", "product", "profit"))


def start_sales_running(spark: SparkSession, source: str, checkpoint: str, sink: str,
                        measure: str = "sum", available_now: bool = False,
                        max_files_per_trigger: int | None = None, n: int = 5,
                        text: bool = False) -> StreamingQuery:
    """One per-sale running measure per month, written exactly once, as text lines if asked.

    Measures are those of ``plans.sales.running_measure``, and count_trigger: the
    cumulative summary at every n-th sale. A sale counts when it arrives, also
    when sales with a higher ``seq`` came before it.
    """
    every_nth = measure == "count_trigger"
    plan = running_measure("reduce" if every_nth else measure, ("batch", "seq"))

    def output(rows: DataFrame) -> DataFrame:
        rows = rows.select(*plan.columns)
        return every_nth_sale(rows, n) if every_nth else rows

    sales = stream_parquet(spark, source, SALES_SCHEMA, max_files_per_trigger)
    job = RunningJob(_totals(checkpoint), sink, ["seq"], lambda rows: rows, ["month"], plan.aggs,
                     ["seq"], output, write=write_text_version if text else write_version)
    return _run(_counted(sales), job, checkpoint, available_now)


def month_totals() -> dict[str, Running]:
    return {"sale_count": running_count(), "profit_sum": running_sum(F.col("profit").cast("long")),
            "profit_min": running_min("profit"), "profit_max": running_max("profit"),
            "last_seq": running_max("seq")}


def start_month_state_upsert(spark: SparkSession, source: str, checkpoint: str, table: str,
                             available_now: bool = False,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a table of each month's running state. Sales count in any order of arrival."""
    sales = stream_parquet(spark, source, SALES_SCHEMA, max_files_per_trigger)
    job = TotalsJob(table, table, ["seq"], lambda rows: rows, ["month"], month_totals())
    return _run(_counted(sales), job, checkpoint, available_now)


def read_month_state(spark: SparkSession, table: str) -> DataFrame:
    """The current content of the month state table."""
    return read_merged(spark, table, "totals", lambda parts: merge_totals(parts, ["month"], month_totals()))


# --- windows and sessions ---------------------------------------------------

def start_sales_windows(spark: SparkSession, source: str, checkpoint: str, job: SalesWindowJob,
                        available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run a window or session job over the sales feed; the job reads its results."""
    return _run(stream_parquet(spark, source, SALES_SCHEMA, max_files_per_trigger), job, checkpoint,
                available_now)


TICKS_SCHEMA = "seq BIGINT, ts_ms BIGINT, value INT"


def start_tick_windows(spark: SparkSession, source: str, checkpoint: str, job: TickWindowJob,
                       available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run a window job over the tick feed; the job reads its results."""
    return _run(stream_parquet(spark, source, TICKS_SCHEMA, max_files_per_trigger), job, checkpoint,
                available_now)


# --- groups of five readings ---------------------------------------------

def start_reading_group_sums(spark: SparkSession, source: str, checkpoint: str, sink: str,
                             n: int = 5, available_now: bool = False,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per key, the sum of every complete group of ``n`` valid readings."""
    lines = stream_parquet(spark, source, READINGS_SCHEMA, max_files_per_trigger)
    job = GroupSumsJob(_totals(checkpoint), sink, ["seq"], _readings, n)
    return _run(lines.select("seq", "line"), job, checkpoint, available_now)


def _readings(rows: DataFrame) -> DataFrame:
    return parse_key_value(rows, "line").filter(F.col("reason").isNull()).select("seq", "key", "value")


def start_reading_spikes(spark: SparkSession, source: str, checkpoint: str, sink: str, n: int = 20,
                         limit: int = 4, available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Report readings more than ``limit`` standard deviations from the mean of their key's last
    ``n``. Readings count in the order in which they arrive."""
    lines = stream_parquet(spark, source, READINGS_SCHEMA, max_files_per_trigger)
    job = OutlierJob(_totals(checkpoint), sink, ["seq"], _readings, n, limit)
    return _run(lines.select("seq", "line"), job, checkpoint, available_now)


def start_reading_rejects(spark: SparkSession, source: str, checkpoint: str, sink: str,
                          available_now: bool = False) -> StreamingQuery:
    """Quarantine the lines that fail to parse, with the reason."""
    lines = stream_parquet(spark, source, READINGS_SCHEMA)
    rejects = (parse_key_value(lines.select("seq", "line"), "line")
               .filter(F.col("reason").isNotNull()).select("seq", "line", "reason"))
    return _start(rejects, checkpoint, sink, available_now)


def read_open_groups(spark: SparkSession, checkpoint: str, n: int = 5) -> DataFrame:
    """The unfinished group per key, read from the totals beside the query's checkpoint."""
    return read_merged(spark, _totals(checkpoint), "totals", latest_groups).filter(F.col("size") < n).select(
        "key", F.col("size").cast("int").alias("pending_count"),
        F.col("value_sum").alias("pending_sum"), "first_seq")


# --- JSON posts: English texts and quarantine --------------------------------

POSTS_SCHEMA = "post_id BIGINT, received_ts TIMESTAMP, payload STRING"


def start_english_posts(spark: SparkSession, source: str, checkpoint: str, sink: str,
                        lang: str = "en", available_now: bool = False) -> StreamingQuery:
    """Write (post_id, text, 1) for English posts and quarantine invalid payloads.

    Each micro-batch is parsed once; both tables are written under its batch
    id (``sink/texts`` and ``sink/rejects``), so a replayed batch rewrites the
    same files and every row lands exactly once.
    """
    posts = stream_parquet(spark, source, POSTS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("post_id", "received_ts", "payload",
                              post_fields("payload").alias("f")).persist()
        try:
            texts = (parsed.filter(F.col("f.valid") & (F.col("f.lang") == F.lit(lang))
                                   & F.col("f.has_text"))
                     .select("post_id", F.col("f.text").alias("text"), F.lit(1).alias("n")))
            rejects = parsed.filter(~F.col("f.valid")).select("post_id", "received_ts", "payload")
            write_version(texts, sink, "texts", batch_id)
            write_version(rejects, sink, "rejects", batch_id)
        finally:
            parsed.unpersist()

    return _run(posts, write, checkpoint, available_now)


def rising_post_words(spark: SparkSession, checkpoint: str, sink: str, top: int = 10) -> RisingWordsJob:
    """The job that lists each hour's rising words of English posts; ``trend_rows`` names its columns."""
    def uses(batch: DataFrame) -> DataFrame:
        return english_word_uses(batch.select("post_id", "received_ts", post_fields("payload").alias("f")))

    return RisingWordsJob(spark, _totals(checkpoint), sink, uses, top=top)


def start_post_words(spark: SparkSession, source: str, checkpoint: str, job: HourlyWordsJob,
                     available_now: bool = False,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run an hourly job over the post feed; the job reads its results."""
    return _run(stream_parquet(spark, source, POSTS_SCHEMA, max_files_per_trigger), job, checkpoint,
                available_now)


# --- parity side outputs ----------------------------------------------------

NUMBERS_SCHEMA = "seq BIGINT, n INT"


def start_parity_routes(spark: SparkSession, source: str, checkpoint: str, sink: str,
                        available_now: bool = False) -> StreamingQuery:
    """Every non-null number as a text line under ``route=even`` or ``route=odd``.

    One query writes both routes in one pass (a file sink partitioned by
    route), exactly once; the main output is not written.
    """
    numbers = stream_parquet(spark, source, NUMBERS_SCHEMA).filter(F.col("n").isNotNull())
    routed = numbers.select(F.when(F.col("n") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
                            .alias("route"), F.col("n").cast("string").alias("value"))
    writer = (routed.writeStream.format("text").outputMode("append").partitionBy("route")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 second"))
    return writer.start()


# --- running line counts of the names feed ---------------------------------

NAMES_SCHEMA = "line_no BIGINT, line STRING"


def start_name_running_counts(spark: SparkSession, source: str, checkpoint: str, sink: str,
                              prefix: str = "N", available_now: bool = False) -> StreamingQuery:
    """For each line with the prefix, how often that exact line has occurred so far."""
    lines = stream_parquet(spark, source, NAMES_SCHEMA).filter(has_prefix("line", prefix))
    job = RunningJob(_totals(checkpoint), sink, ["line_no"], lambda rows: rows, ["line"],
                     {"running_count": running_count()}, ["line_no"],
                     lambda rows: rows.select("line_no", "line", "running_count"))
    return _run(lines, job, checkpoint, available_now)


# --- running word counts --------------------------------------------------

def start_word_running_counts(spark: SparkSession, source: str, checkpoint: str, sink: str,
                              topic: str = "words-a", available_now: bool = False,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Each token of one topic with its word's running count; redelivered records are ignored."""
    records = stream_parquet(spark, source, MESSAGES_SCHEMA, max_files_per_trigger).filter(
        (F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
    job = RunningJob(_totals(checkpoint), sink, ["partition", "offset"], record_tokens, ["word"],
                     {"running_count": running_count()}, ["timestamp", "partition", "offset", "pos"],
                     lambda rows: rows.select("partition", "offset", "pos", "word", "running_count"))
    return _run(records, job, checkpoint, available_now)


def hourly_message_words(spark: SparkSession, checkpoint: str, sink: str,
                         topic: str = "words-a") -> HourlyWordsJob:
    """The job that counts the words of one topic in every hour of record time.

    ``hourly_word_rows`` names its columns. Redelivered records count once."""
    def uses(batch: DataFrame) -> DataFrame:
        records = batch.filter((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
        return record_tokens(records).select(
            F.col("timestamp").alias("ts"), hour_of("timestamp").alias("hour"), "word",
            F.concat_ws(":", "partition", "offset", "pos").alias("id"))

    return HourlyWordsJob(spark, _totals(checkpoint), sink, uses)


def start_message_words(spark: SparkSession, source: str, checkpoint: str, job: HourlyWordsJob,
                        available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run an hourly job over the message log; the job reads its results."""
    return _run(stream_parquet(spark, source, MESSAGES_SCHEMA, max_files_per_trigger), job, checkpoint,
                available_now)


def start_latest_values(spark: SparkSession, source: str, checkpoint: str, job: LatestValuesJob,
                        available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the table of current values of all topics; the job reads it."""
    return _run(stream_parquet(spark, source, MESSAGES_SCHEMA, max_files_per_trigger), job, checkpoint,
                available_now)


def hourly_word_rows(counts: DataFrame) -> DataFrame:
    """Hourly counts with the bounds of their hour."""
    return counts.select(hour_start("hour").alias("window_start"),
                         (hour_start("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "word",
                         F.col("count").alias("word_count"))


# --- trade window reports and alerts --------------------------------------

HIGH_STATE_SCHEMA = "high_us BIGINT"


class TradeWindowJob:
    """Per-symbol event-time windows of trades as a resumable ``foreachBatch`` job.

    State per batch version: the high mark of event time over all valid
    trades so far, the windows still open (as mergeable aggregates), and each
    symbol's last closed window. A trade is dropped as late when an earlier
    trade already reached the end of its window. A window closes once the
    high mark reaches its end, since every later trade for it would be late;
    its output is written then, under the batch id, so a replayed batch
    rewrites the same files.
    """

    name = "windows"
    open_schema = ""
    prev_schema = ""

    def __init__(self, spark: SparkSession, state_dir: str, sink: str, size_us: int,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET):
        self.spark, self.state_dir, self.sink = spark, state_dir, sink
        self.size_us, self.rows_per_bucket = size_us, rows_per_bucket

    # Subclasses define the window aggregates and what a closed window emits.
    def window_aggs(self) -> list:
        raise NotImplementedError

    def merge_aggs(self) -> list:
        raise NotImplementedError

    def emit(self, closed: DataFrame, prev: DataFrame) -> DataFrame:
        raise NotImplementedError

    def last_closed(self, closed: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _state(self, version: int):
        read = lambda name, schema: read_version(self.spark, self.state_dir, name, version, schema)
        high_row = read("high", HIGH_STATE_SCHEMA).first()
        high = None if high_row is None else high_row["high_us"]
        return high, read("open", self.open_schema), read("prev", self.prev_schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        high, open_windows, prev = self._state(batch_id - 1)
        trades = valid_trades(batch)
        marked = prior_high(trades, "trade_id", "event_ts", "high_ts",
                            rows_per_bucket=self.rows_per_bucket)
        mark_us = F.unix_micros("high_ts")
        if high is not None:
            mark_us = F.greatest(mark_us, F.lit(high))
        start = window_start_micros(F.unix_micros("event_ts"), self.size_us)
        rows = marked.select(
            "*", mark_us.alias("mark_us"), F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + F.lit(self.size_us)).alias("window_end"),
            (start + F.lit(self.size_us)).alias("end_us"))
        kept = rows.filter(~is_late(F.col("mark_us"), F.col("end_us")))
        fresh = kept.groupBy("symbol", "window_start", "window_end").agg(*self.window_aggs())
        merged = (open_windows.unionByName(fresh)
                  .groupBy("symbol", "window_start", "window_end").agg(*self.merge_aggs()))
        batch_high = trades.agg(F.max(F.unix_micros("event_ts"))).first()[0]
        marks = [x for x in (high, batch_high) if x is not None]
        self._close(merged, prev, max(marks) if marks else None, batch_id)

    def _close(self, merged: DataFrame, prev: DataFrame, high_us: int | None, version: int) -> None:
        closes = F.lit(False) if high_us is None else F.unix_micros("window_end") <= F.lit(high_us)
        merged = merged.persist()
        closed = merged.filter(closes)
        write_version(self.emit(closed, prev), self.sink, self.name, version)
        new_prev = (prev.unionByName(self.last_closed(closed)).groupBy("symbol")
                    .agg(F.max("p").alias("p")))
        write_state(merged.filter(~closes), self.state_dir, "open", version)
        write_state(new_prev, self.state_dir, "prev", version)
        write_state(self.spark.createDataFrame([(high_us,)], HIGH_STATE_SCHEMA),
                      self.state_dir, "high", version)
        merged.unpersist()

    def read(self, ended: bool = False) -> DataFrame:
        """Every row written so far, each once; with ``ended``, also those of windows still open,
        as at the end of the input. Reading changes nothing: the job can go on afterwards."""
        written = read_all_versions(self.spark, self.sink, self.name)
        if not ended:
            return written
        _, open_windows, prev = self._state(latest_version(self.spark, self.state_dir, "high"))
        return written.unionByName(self.emit(open_windows, prev))


def _previous(column: str) -> Column:
    """The value of the symbol's previous closed window, from this batch or from state."""
    by_symbol = Window.partitionBy("symbol").orderBy("window_start")
    return (F.when(F.row_number().over(by_symbol) == 1, F.col(f"p.{column}"))
            .otherwise(F.lag(column).over(by_symbol)))


class TradeAlertJob(TradeWindowJob):
    """Five-minute windows whose maximum price moved more than ``threshold`` percent."""

    name = "alerts"
    open_schema = ("symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
                   "m STRUCT<price: DOUBLE, neg_id: BIGINT, event_ts: TIMESTAMP>")
    prev_schema = "symbol STRING, p STRUCT<window_start: TIMESTAMP, max_price: DOUBLE>"

    def __init__(self, spark: SparkSession, state_dir: str, sink: str,
                 size_us: int = 5 * 60 * 1_000_000, threshold: float = 5.0,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET):
        super().__init__(spark, state_dir, sink, size_us, rows_per_bucket)
        self.threshold = threshold

    def window_aggs(self):
        return [F.max(F.struct("price", (-F.col("trade_id")).alias("neg_id"), "event_ts"))
                .alias("m")]

    def merge_aggs(self):
        return [F.max("m").alias("m")]

    def emit(self, closed, prev):
        rows = closed.join(prev, "symbol", "left").select(
            "symbol", "window_start", "window_end", "p",
            F.col("m.price").alias("max_price"), F.col("m.event_ts").alias("max_ts"))
        return (rows.select("*", _previous("max_price").alias("prev_max_price"))
                .filter(F.col("prev_max_price").isNotNull() & (F.col("prev_max_price") != 0))
                .withColumn("change_pct", F.lit(100.0) * (F.col("max_price")
                                                          - F.col("prev_max_price"))
                            / F.col("prev_max_price"))
                .filter(F.abs("change_pct") > F.lit(self.threshold))
                .select("symbol", "window_start", "window_end", "change_pct",
                        "prev_max_price", "max_price", "max_ts"))

    def last_closed(self, closed):
        return closed.groupBy("symbol").agg(
            F.max(F.struct("window_start", F.col("m.price").alias("max_price"))).alias("p"))


class TradeReportJob(TradeWindowJob):
    """One-minute windows: extremes, first and last times, change from the previous window."""

    name = "report"
    open_schema = ("symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
                   "first STRUCT<trade_id: BIGINT, event_ts: TIMESTAMP>, "
                   "last STRUCT<trade_id: BIGINT, event_ts: TIMESTAMP>, max_price DOUBLE, "
                   "min_price DOUBLE, max_volume INT, min_volume INT")
    prev_schema = ("symbol STRING, "
                   "p STRUCT<window_start: TIMESTAMP, max_price: DOUBLE, max_volume: INT>")

    def __init__(self, spark: SparkSession, state_dir: str, sink: str,
                 size_us: int = 60 * 1_000_000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET):
        super().__init__(spark, state_dir, sink, size_us, rows_per_bucket)

    def window_aggs(self):
        return [F.min(F.struct("trade_id", "event_ts")).alias("first"),
                F.max(F.struct("trade_id", "event_ts")).alias("last"),
                F.max("price").alias("max_price"), F.min("price").alias("min_price"),
                F.max("volume").alias("max_volume"), F.min("volume").alias("min_volume")]

    def merge_aggs(self):
        return [F.min("first").alias("first"), F.max("last").alias("last"),
                F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price"),
                F.max("max_volume").alias("max_volume"), F.min("min_volume").alias("min_volume")]

    def emit(self, closed, prev):
        rows = closed.join(prev, "symbol", "left")
        pct = lambda cur, before: (F.when(before.isNull() | (before == 0), F.lit(0.0))
                                   .otherwise(F.lit(100.0) * (cur - before) / before))
        return (rows.select("*", _previous("max_price").alias("prev_price"),
                            _previous("max_volume").alias("prev_volume"))
                .select("symbol", "window_start", "window_end",
                        F.col("first.event_ts").alias("first_ts"),
                        F.col("last.event_ts").alias("last_ts"),
                        "max_price", "min_price", "max_volume", "min_volume",
                        pct(F.col("max_price"), F.col("prev_price")).alias("price_change_pct"),
                        pct(F.col("max_volume").cast("double"),
                            F.col("prev_volume").cast("double")).alias("volume_change_pct")))

    def last_closed(self, closed):
        return closed.groupBy("symbol").agg(
            F.max(F.struct("window_start", "max_price", "max_volume")).alias("p"))


def start_trade_windows(spark: SparkSession, source: str, checkpoint: str, job: TradeWindowJob,
                       available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    trades = stream_parquet(spark, source, TRADES_SCHEMA, max_files_per_trigger)
    return _run(trades, job, checkpoint, available_now)


def start_trade_rejects(spark: SparkSession, source: str, checkpoint: str, sink: str,
                        available_now: bool = False) -> StreamingQuery:
    """Quarantine the trade prints that lack a field or a valid time, unchanged, with the reason."""
    prints = stream_parquet(spark, source, TRADES_SCHEMA)
    rejects = check_trades(prints.select("*", F.struct(*prints.columns).alias("print")), "print").filter(
        F.col("reason").isNotNull())
    return _start(rejects.select("print.*", "reason"), checkpoint, sink, available_now)


def read_english_posts(spark: SparkSession, sink: str) -> tuple[DataFrame, DataFrame]:
    """The English texts and the quarantined posts written so far."""
    return read_all_versions(spark, sink, "texts"), read_all_versions(spark, sink, "rejects")
