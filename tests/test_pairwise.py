"""Pairwise merging, also by functions that can't be undone, against lists of all rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wayline.operators.pairwise import combine, combine_sliding

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "channel STRING, at TIMESTAMP, n BIGINT, text STRING"


def _merge(one, other):
    """The greatest number, and of the texts the two letters that come first."""
    return max(one[0], other[0]), "".join(sorted(set(one[1] + other[1]))[:2])


def test_windows_of_an_hour_every_minute(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), T0 + dt.timedelta(seconds=rng.choice([rng.randrange(9000), 40000])), rng.randrange(999), rng.choice("pqrstuv")) for _ in range(800)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("at", F.date_trunc("minute", "at"))
    panes = combine(frame, ["channel", "at"], _merge)
    found = {(x.channel, int(x.window_start.timestamp())): (x.n, x.text) for x in combine_sliding(panes, ["channel"], "at", 3600, 60, _merge).collect()}
    expected = {}
    for channel, at, n, text in rows:
        minute = int(at.timestamp()) // 60 * 60
        for start in range(minute - 3540, minute + 60, 60):
            seen = expected.setdefault((channel, start), (n, text))
            expected[channel, start] = _merge(seen, (n, text))
    assert found == expected
