"""Day arithmetic and rank buckets against plain Python on random and edge inputs."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbtide.functions.ranking import rank_bucket
from ebbtide.functions.time import days_between, parse_cutoff

EDGE_PAIRS = [
    (dt.datetime(2025, 12, 30, 23, 0), dt.datetime(2025, 12, 31)),          # 1 hour: 0 days
    (dt.datetime(2025, 12, 31), dt.datetime(2025, 12, 30, 23, 0)),          # −1 hour: −1 day
    (dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 31)),                  # 30 days
    (dt.datetime(2025, 12, 31, 0, 0, 0, 1), dt.datetime(2026, 1, 1)),        # 1 µs short of a day
    (dt.datetime(1970, 1, 1), dt.datetime(2037, 12, 22)),
]

stamps = st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2040, 1, 1))


def _expected(a, b):
    return math.floor((b - a) / dt.timedelta(days=1))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=50, max_size=50))
def test_days_between_is_the_floor_of_24_hour_units(spark, pairs):
    rows = EDGE_PAIRS + pairs
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r["d"] for r in df.select(days_between(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [_expected(a, b) for a, b in rows]


def test_rank_buckets_match_the_definition(spark):
    cases = [(p, n) for n in (1, 2, 3, 7, 10, 91, 1000) for p in range(1, n + 1)]
    df = spark.createDataFrame(cases, "p long, n long")
    for q in (5, 10):
        got = [r["b"] for r in df.select(rank_bucket(F.col("p"), F.col("n"), q).alias("b")).collect()]
        want = [1 if n == 1 else max(1, math.ceil((p - 1) * q / (n - 1))) for p, n in cases]
        assert got == want


def test_cutoff_parsing():
    assert parse_cutoff("2025-12-31") == dt.datetime(2025, 12, 31)
    assert parse_cutoff(dt.date(2025, 12, 31)) == dt.datetime(2025, 12, 31)
    assert parse_cutoff(None) == dt.datetime(2025, 12, 31)
    assert parse_cutoff("2025-12-31 06:30:00") == dt.datetime(2025, 12, 31, 6, 30)
