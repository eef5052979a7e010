"""Order-dependent values computed without sending a whole group to one task.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in
one task, so one busy key can hold a large share of the data.  These helpers
cut each key's order into time buckets, solve each bucket in its own window
partition, and carry what crosses bucket borders through a per-bucket summary
(one row per key and bucket) that is small enough to scan in order.  This is
a distributed prefix scan: linear work, bounded task size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Bucket number of a timestamp for buckets of ``seconds`` since the epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(int(seconds) * 1_000_000)).cast("bigint")


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding
    ``ts``; null for a null ``ts`` (``F.window`` would drop the row)."""
    micros = int(seconds) * 1_000_000
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(micros)) * F.lit(micros))


def prior_max(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    bucket: Column,
    out: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows strictly earlier in
    ``order`` (within ``keys``), null when there are none or all are null.

    ``order`` must be a total order consistent with ``bucket`` (a row in a
    later bucket is later in ``order``).
    """
    b = df.withColumn("_bucket", bucket)
    local_w = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = b.withColumn("_local", F.max(value).over(local_w))
    summary = b.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bmax"))
    sum_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_bucket", F.max("_bmax").over(sum_w).alias("_before"))
    return (
        local.join(summary, [*keys, "_bucket"], "left")
        .withColumn(out, F.greatest("_local", "_before"))
        .drop("_bucket", "_local", "_before")
    )


def rank_and_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: str,
    rank_out: str = "pos",
    prev_out: str = "prev",
    has_prev_out: str = "has_prev",
) -> DataFrame:
    """Add the 1-based rank of each row within ``keys`` in ``order``, and the
    ``carry`` value of the row just before (``has_prev_out`` tells a first
    row from a previous row whose value is null).  ``order`` must be total."""
    b = df.withColumn("_bucket", bucket)
    order_cols = [F.col(c) for c in order]
    local_w = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    local = b.withColumn("_rn", F.row_number().over(local_w)).withColumn(
        "_lag", F.lag(carry).over(local_w)
    )
    summary = b.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col(carry), F.struct(*order_cols)).alias("_last"),
    )
    sum_w = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(
        *keys,
        "_bucket",
        F.coalesce(
            F.sum("_n").over(sum_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(sum_w).alias("_prev_last"),
        (F.row_number().over(sum_w) > 1).alias("_later_bucket"),
    )
    out = local.join(summary, [*keys, "_bucket"], "inner")
    first_in_bucket = F.col("_rn") == 1
    return (
        out.withColumn(rank_out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .withColumn(prev_out, F.when(first_in_bucket, F.col("_prev_last")).otherwise(F.col("_lag")))
        .withColumn(has_prev_out, ~first_in_bucket | F.col("_later_bucket"))
        .drop("_bucket", "_rn", "_lag", "_offset", "_prev_last", "_later_bucket")
    )
