"""Streaming jobs over the leg records and the landing of both feeds.

* ``ingest_line_feed`` lands the line feed unchanged.
* ``ingest_legs`` lands legs once per ``leg_id``: each micro-batch is compared
  with the landed legs of its time span, so a repeated delivery is dropped in
  any later micro-batch and across restarts.
* ``route_detection_stream`` (with its side output ``late_legs``) detects
  routes in event time.  Per micro-batch it computes each new leg's exact
  watermark (largest ``ts`` recorded before it, carried across batches,
  minus the delay), sets late legs aside, appends the others to a table and
  finalizes the starts that no future accepted leg can change: a start is
  final once its 24-hour bound lies behind the watermark.  Final starts are
  matched over the accepted legs of their time range and their matches
  appended.  Where the input ends, the other starts are matched as far as it goes.
* ``route_matches_merge`` keeps a table equal to the matches over all legs so
  far: each batch recomputes the starts of the product-days its legs can
  touch and replaces their rows.

All writers are idempotent per batch id (``batch=<id>`` folders or keyed
snapshots), so a batch run again after a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.legs import delivered_legs
from wayline.operators.ordered import prior_max, time_bucket
from wayline.operators.routes import RoutePattern, follow_chains, rules_frame
from wayline.session import glob_exists, run_dir
from wayline.sources.tables import LEGS_SCHEMA, LINE_FEED_SCHEMA, stream_legs, stream_line_feed, table_path
from wayline.streaming.batches import batch_folder, carried_before, carry, read_batches, write_batch
from wayline.streaming.runner import END_OF_INPUT, StreamRun, run_stream
from wayline.streaming.upsert import KeyedTable

ROUTE_COLUMNS = "prod_id BIGINT, start_leg_id BIGINT, end_leg_id BIGINT, n_middle INT, start_ts TIMESTAMP, end_ts TIMESTAMP, middle_leg_ids ARRAY<BIGINT>"
LATE_LEGS_SCHEMA = "leg_id BIGINT, prod_id BIGINT, src STRING, dst STRING, ts TIMESTAMP, recorded_at TIMESTAMP, watermark TIMESTAMP"
DAY_US = 86_400_000_000


def ingest_line_feed(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land the line feed, read as a file stream with its declared schema,
    into a Parquet table: every line once, unchanged."""
    run = run or StreamRun.new(spark, "ingest_line_feed")
    run_stream(stream_line_feed(spark, table_path(tables_dir, "line_feed"), max_files_per_trigger=max_files_per_trigger), run)
    return spark.read.schema(LINE_FEED_SCHEMA).parquet(run.table)


def new_legs(batch: DataFrame, batch_id: int, *landed: str) -> DataFrame:
    """The legs of a micro-batch that no earlier one has written to the tables
    ``landed``, one row for each ``leg_id``.

    A repeated delivery is a copy and so has the same ``ts``; only landed legs of
    the batch's time span are read."""
    spark, once = batch.sparkSession, batch.dropDuplicates(["leg_id"])
    tables = [x for x in landed if glob_exists(spark, f"{x}/batch=*/_SUCCESS")]
    if not tables:
        return once
    span = batch.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    in_span = F.col("ts").between(*[F.timestamp_micros(F.lit(x).cast("bigint")) for x in span])
    for table in tables:
        known = read_batches(spark, table, "leg_id BIGINT, ts TIMESTAMP", before=batch_id)
        once = once.join(known.filter(in_span).select("leg_id"), "leg_id", "left_anti")
    return once


def _land_legs(spark: SparkSession, tables_dir: str, run: StreamRun, max_files_per_trigger: int | None) -> None:
    """Write the leg stream to ``run.table``, each leg once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_legs(batch, batch_id, run.table), run.table, batch_id)

    legs = stream_legs(spark, table_path(tables_dir, "legs"), max_files_per_trigger=max_files_per_trigger)
    run_stream(legs, run, foreach_batch=write)


def ingest_legs(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, run: StreamRun | None = None
) -> DataFrame:
    """Land legs once per ``leg_id``, unchanged, into a Parquet table."""
    run = run or StreamRun.new(spark, "ingest_legs")
    _land_legs(spark, tables_dir, run, max_files_per_trigger)
    return read_batches(spark, run.table, LEGS_SCHEMA)


POSITION_SCHEMA = "prod_id BIGINT, n_legs BIGINT, last_leg_id BIGINT, last_src STRING, last_dst STRING, last_ts TIMESTAMP"


def product_position_upsert(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, run: StreamRun | None = None
) -> DataFrame:
    """One row per product with its latest leg by ``(ts, leg_id)`` and its
    number of distinct legs, upserted by ``prod_id`` after every micro-batch.

    Two chained streams: ``ingest_legs`` de-duplicates into a table, and an
    aggregation over that table's stream (update mode) hands the changed
    products to a keyed-table merge."""
    run = run or StreamRun.new(spark, "product_position_upsert")
    landed = StreamRun(f"{run.root}/legs")
    _land_legs(spark, tables_dir, landed, max_files_per_trigger)
    table = KeyedTable(spark, run.table, POSITION_SCHEMA, ["prod_id"])
    latest = F.max_by(F.struct("leg_id", "src", "dst", "ts"), F.struct("ts", "leg_id"))
    positions = (
        stream_legs(spark, landed.table, max_files_per_trigger=max_files_per_trigger)
        .groupBy("prod_id")
        .agg(F.count(F.lit(1)).alias("n_legs"), latest.alias("last"))
        .select(
            "prod_id", "n_legs", F.col("last.leg_id").alias("last_leg_id"), F.col("last.src").alias("last_src"),
            F.col("last.dst").alias("last_dst"), F.col("last.ts").alias("last_ts"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, batch)

    run_stream(positions, run, "update", write)
    return table.snapshot()


def _detect_in_range(
    spark: SparkSession, accepted: DataFrame, time_col: str, lo: dt.datetime | None, hi: dt.datetime, work_dir: str,
    pattern: RoutePattern,
) -> DataFrame:
    """Matches of the starts with ``lo < t <= hi`` over ``accepted`` legs."""
    bound = dt.timedelta(milliseconds=pattern.within_ms)
    legs = accepted
    if lo is not None:
        legs = legs.filter(F.col(time_col) > F.lit(lo))
    if hi.year < END_OF_INPUT.year:
        legs = legs.filter(F.col(time_col) < F.lit(hi + bound))

    in_range = F.col("t") <= F.lit(hi)
    if lo is not None:
        in_range = in_range & (F.col("t") > F.lit(lo))
    chains = follow_chains(
        spark, delivered_legs(legs, time_col), rules_frame(spark, [pattern]), work_dir, starts_where=in_range, matched_only=True
    )
    return chains.matches().drop("path", "end_src", "end_dst")


class EventTimeRoutes:
    """State and folders of one streaming route detection."""

    def __init__(self, spark: SparkSession, run: StreamRun, time_col: str, delay: dt.timedelta, pattern: RoutePattern):
        self.spark, self.run, self.time_col, self.delay, self.pattern = spark, run, time_col, delay, pattern
        self.accepted = f"{run.root}/accepted"
        self.late = f"{run.root}/late"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark, tc = self.spark, self.time_col
        batch = new_legs(batch, batch_id, self.accepted, self.late).persist()
        carried = carried_before(spark, self.run.root, batch_id)
        marked = prior_max(
            batch, tc, ["recorded_at", "leg_id"], time_bucket("recorded_at", 3600), "max_before"
        )
        if carried is not None:
            marked = marked.withColumn("max_before", F.greatest("max_before", F.lit(carried).cast("timestamp")))
        marked = marked.withColumn("watermark", F.col("max_before") - F.lit(self.delay))
        data = marked.filter(F.col("recorded_at") < F.lit(END_OF_INPUT)).persist()
        is_late = F.coalesce(F.col(tc) < F.col("watermark"), F.lit(False))
        write_batch(
            data.filter(~is_late).drop("max_before", "watermark").withColumn("day", F.to_date(tc)),
            self.accepted, batch_id, partition_by="day",
        )
        write_batch(
            data.filter(is_late).select("leg_id", "prod_id", "src", "dst", "ts", "recorded_at", "watermark"),
            self.late, batch_id,
        )
        batch_max = batch.agg(F.max(tc).alias("m")).first()["m"]
        newest = max([v for v in (carried, batch_max) if v is not None], default=None)
        carry(spark, self.run.root, batch_id, newest)
        data.unpersist()
        batch.unpersist()
        if newest is None:
            return
        bound = dt.timedelta(milliseconds=self.pattern.within_ms)
        hi = newest - self.delay - bound if newest < END_OF_INPUT else END_OF_INPUT
        lo = carried - self.delay - bound if carried is not None else None
        if lo is not None and hi <= lo:
            return
        # Only the days the final starts can reach are read (one day of slack
        # on each side: driver-side datetimes are in the local time zone).
        accepted = read_batches(spark, self.accepted, LEGS_SCHEMA + ", day DATE")
        slack = dt.timedelta(days=1)
        if lo is not None:
            accepted = accepted.filter(F.col("day") >= F.lit((lo - slack).date()))
        if hi < END_OF_INPUT - bound - slack:
            accepted = accepted.filter(F.col("day") <= F.lit((hi + bound + slack).date()))
        accepted = accepted.drop("day")
        m = _detect_in_range(spark, accepted, tc, lo, hi, f"{self.run.root}/steps/b={batch_id}", self.pattern)
        write_batch(m, self.run.table, batch_id)

    def matches(self) -> DataFrame | None:
        """Matches of all final starts."""
        if not glob_exists(self.spark, f"{self.run.table}/batch=*/_SUCCESS"):
            return None
        return self.spark.read.option("basePath", self.run.table).parquet(f"{self.run.table}/batch=*").drop("batch")

    def open_matches(self) -> DataFrame | None:
        """Matches so far of the starts that later legs may still change; they are returned, not written."""
        newest = carried_before(self.spark, self.run.root, 1 << 62)
        if newest is None or newest >= END_OF_INPUT:
            return None
        lo = newest - self.delay - dt.timedelta(milliseconds=self.pattern.within_ms)
        accepted = read_batches(self.spark, self.accepted, LEGS_SCHEMA + ", day DATE")
        accepted = accepted.filter(F.col("day") >= F.lit((lo - dt.timedelta(days=1)).date())).drop("day")
        return _detect_in_range(self.spark, accepted, self.time_col, lo, END_OF_INPUT, run_dir(self.spark, "open_routes"), self.pattern)


def _event_time_routes(
    spark: SparkSession, tables_dir: str, name: str, time_col: str, delay: dt.timedelta, pattern: RoutePattern,
    max_files_per_trigger: int | None = None, run: StreamRun | None = None,
) -> EventTimeRoutes:
    job = EventTimeRoutes(spark, run or StreamRun.new(spark, name), time_col, delay, pattern)
    legs = stream_legs(spark, table_path(tables_dir, "legs"), max_files_per_trigger=max_files_per_trigger)
    run_stream(legs, job.run, "append", job.write)
    return job


def _route_rows(job: EventTimeRoutes) -> DataFrame:
    found = [m for m in (job.matches(), job.open_matches()) if m is not None]
    if not found:
        return job.spark.createDataFrame([], ROUTE_COLUMNS)
    return reduce(DataFrame.unionByName, found).select(
        "prod_id", F.col("start_key").alias("start_leg_id"), F.col("end_key").alias("end_leg_id"), "n_middle",
        F.col("start_t").alias("start_ts"), F.col("end_t").alias("end_ts"),
        F.col("middle_keys").alias("middle_leg_ids"),
    )


def route_detection_stream(
    spark: SparkSession, tables_dir: str, delay_hours: float = 1.0, max_files_per_trigger: int | None = None,
    run: StreamRun | None = None,
) -> DataFrame:
    """Routes over the leg stream in event time, ignoring legs behind a
    watermark ``delay_hours`` under the largest ``ts`` recorded before them."""
    job = _event_time_routes(
        spark, tables_dir, "route_detection_stream", "ts", dt.timedelta(hours=delay_hours), RoutePattern(),
        max_files_per_trigger, run,
    )
    return _route_rows(job)


def late_legs(
    spark: SparkSession, tables_dir: str, delay_hours: float = 1.0, max_files_per_trigger: int | None = None,
    run: StreamRun | None = None,
) -> DataFrame:
    """The legs the streaming route detection ignores as late, from the
    separate table it writes them to."""
    job = _event_time_routes(
        spark, tables_dir, "late_legs", "ts", dt.timedelta(hours=delay_hours), RoutePattern(), max_files_per_trigger, run
    )
    return read_batches(spark, job.late, LATE_LEGS_SCHEMA)


MERGED_SCHEMA = ROUTE_COLUMNS + ", start_day BIGINT"


def _merged_matches(
    spark: SparkSession, tables_dir: str, name: str, time_col: str, pattern: RoutePattern, max_files_per_trigger: int | None,
    run: StreamRun | None = None,
) -> DataFrame:
    """A table of the matches over all legs received so far, in the order of
    ``time_col`` and kept current per micro-batch.  No leg comes too late.

    A leg at time ``t`` can only change the chains of starts in
    ``(t - bound, t]``, so each batch recomputes the starts of the
    (product, day) pairs its legs reach, over the legs of those products in
    the two days that such starts can use, and replaces those pairs' rows.
    """
    run = run or StreamRun.new(spark, name)
    table = KeyedTable(spark, run.table, MERGED_SCHEMA, ["prod_id", "start_leg_id", "n_middle"])
    landed = f"{run.root}/legs"
    bound_days = -(-pattern.within_ms * 1000 // DAY_US)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = new_legs(batch, batch_id, landed).withColumn("day", time_bucket(time_col, 86400))
        write_batch(batch, landed, batch_id, partition_by="day")
        # Read back what was written, so that repeats are dropped once.
        new = spark.read.schema(LEGS_SCHEMA + ", day BIGINT").parquet(batch_folder(landed, batch_id))
        scope = new.select("prod_id", F.col("day").alias("d")).distinct()
        scope = scope.select(
            "prod_id", F.explode(F.sequence(F.col("d") - bound_days, F.col("d"))).alias("start_day")
        ).distinct().persist()
        span = scope.agg(F.min("start_day").alias("lo"), F.max("start_day").alias("hi")).first()
        if span["lo"] is None:
            scope.unpersist()
            return
        # Only the days the affected starts can reach are read.
        all_legs = read_batches(spark, landed, LEGS_SCHEMA + ", day BIGINT").filter(
            F.col("day").between(span["lo"], span["hi"] + bound_days)
        ).drop("day")
        # A leg of day L can serve starts of days L - bound_days .. L; keep
        # the legs serving an affected (product, start day) by equi-join.
        # Those of an affected day itself may start a chain.
        day_of = time_bucket(time_col, 86400)
        legs = (
            all_legs.withColumn("start_day", F.explode(F.sequence(day_of - bound_days, day_of)))
            .join(scope, ["prod_id", "start_day"], "left_semi")
            .groupBy("prod_id", F.col("leg_id").alias("key"), F.col(time_col).alias("t"), "src", "dst")
            .agg(F.bool_or(F.col("start_day") == day_of).alias("affected"))
        )
        chains = follow_chains(
            spark, legs, rules_frame(spark, [pattern]), f"{run.root}/steps/b={batch_id}", starts_where=F.col("affected"),
            matched_only=True,
        )
        rows = chains.matches().select(
            "prod_id", F.col("start_key").alias("start_leg_id"), F.col("end_key").alias("end_leg_id"), "n_middle",
            F.col("start_t").alias("start_ts"), F.col("end_t").alias("end_ts"),
            F.col("middle_keys").alias("middle_leg_ids"), time_bucket("start_t", 86400).alias("start_day"),
        )
        table.replace_where(batch_id, scope, ["prod_id", "start_day"], rows)
        scope.unpersist()

    legs = stream_legs(spark, table_path(tables_dir, "legs"), max_files_per_trigger=max_files_per_trigger)
    run_stream(legs, run, "append", write)
    return table.snapshot().drop("start_day")


def route_matches_merge(
    spark: SparkSession, tables_dir: str, pattern: RoutePattern = RoutePattern(), max_files_per_trigger: int | None = None,
    run: StreamRun | None = None,
) -> DataFrame:
    """A table of the matches over all legs received so far, kept current per
    micro-batch."""
    return _merged_matches(spark, tables_dir, "route_matches_merge", "ts", pattern, max_files_per_trigger, run)


def route_detection_arrival(
    spark: SparkSession, tables_dir: str, pattern: RoutePattern = RoutePattern(), max_files_per_trigger: int | None = None,
    run: StreamRun | None = None,
) -> DataFrame:
    """Routes with legs taken in recording order and the time bound on
    ``recorded_at``, read as a stream.  Files may come in any order: a leg that
    was recorded long before others still changes the matches it belongs to."""
    found = _merged_matches(spark, tables_dir, "route_detection_arrival", "recorded_at", pattern, max_files_per_trigger, run)
    return found.withColumnsRenamed({"start_ts": "start_recorded_at", "end_ts": "end_recorded_at"})
