"""Tests comparing sliced windows and the temporal joins built on them to Python references."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when, zeroifnull

from carestrata.operators import ordered
from carestrata.operators.temporal import as_of_join, interval_join
from tests.helpers import at, make_dataframe, sort_nulls_first, rows

SKEWED_KEYS = ["hot"] * 5 + ["warm", None]


@pytest.fixture(params=["plain", "sliced"])
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


def random_key(rng: Random) -> str | None:
    return rng.choice([*SKEWED_KEYS, f"rare{rng.randrange(20)}"])


def test_window_measures_match_reference(spark, either_way):
    rng = Random(0)
    data = [
        (random_key(rng), seq, rng.choice([None, None, 1, 5, -2])) for seq in range(200)
    ]
    result = ordered.scan(
        make_dataframe(
            spark, "key string, place int, value int", *rng.sample(data, len(data))
        ),
        ["key"],
        ["place"],
        position=ordered.position(),
        size=ordered.key_row_count(),
        total=ordered.running_sum(zeroifnull("value")),
        greatest=ordered.running_max("value"),
        before=ordered.previous_non_null("value"),
        after=ordered.next_non_null("value"),
    )

    def build_expected_row(key, seq, value) -> tuple:
        group = [row for row in data if row[0] == key]
        preceding = [v for _, s, v in group if s < seq and v is not None]
        following = [v for _, s, v in group if s > seq and v is not None]
        window = preceding + ([] if value is None else [value])
        counts = group.index((key, seq, value)) + 1, len(group)
        neighbours = [None, *preceding][-1], [*following, None][0]
        return (
            key,
            seq,
            value,
            *counts,
            sum(window),
            max(window, default=None),
            *neighbours,
        )

    assert rows(result) == sort_nulls_first(build_expected_row(*row) for row in data)


def test_second_scan_skips_slices_emptied_by_filter(spark, tiny_slices):
    df = spark.range(60).withColumn("key", lit("hot"))
    result = (
        ordered.order_within_keys(df, ["key"], ["id"])
        .scan(first=ordered.position())
        .where(col("first").isin(1, 2, 30, 60))
        .scan(second=ordered.position(), next=ordered.next_non_null("id"))
        .rows()
    )
    assert rows(result, "second", "next") == [(1, 1), (2, 29), (3, 59), (4, None)]


def test_scan_is_exact_when_slice_boundaries_are_capped(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_CUTS", 4)
    df = spark.range(100).withColumn("key", col("id") < 90)
    result = ordered.scan(df, ["key"], ["id"], position=ordered.position())
    assert rows(result, "id", "position") == [(n, n % 90 + 1) for n in range(100)]


def test_skewed_key_is_split_into_small_slices(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(600_000).withColumn("key", key)
    scanned = ordered.order_within_keys(df, ["key"], ["id"]).scan(
        position=ordered.position()
    )
    slices = rows(scanned.oversized.groupBy("key", "_slice").count(), "key", "count")
    assert {key for key, _ in slices} == {-1}
    assert sum(size for _, size in slices) == 200_000
    assert max(size for _, size in slices) < 3 * ordered.MIN_SLICE_ROWS
    assert scanned.oversized.where("position != id / 3 + 1").isEmpty()


def random_timestamps(rng: Random) -> list:
    """Return timestamps offset from the epoch by microseconds to a millennium, plus a null."""
    offsets = (
        rng.choice([-1, 1]) * rng.randrange(2 ** rng.randrange(1, 56))
        for _ in range(30)
    )
    return [at("1970-01-01") + timedelta(microseconds=offset) for offset in offsets] + [
        None
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_reference(spark, either_way, forward):
    rng = Random(1)
    times = random_timestamps(rng)
    left_rows, events = (
        [(random_key(rng), rng.choice(times), n) for n in range(90)] for _ in "ab"
    )
    result = as_of_join(
        make_dataframe(spark, "key string, at timestamp, row int", *left_rows),
        make_dataframe(spark, "key string, time timestamp, event int", *events),
        ["key"],
        "at",
        ["time", "event"],
        forward,
    )

    def find_match(key, ts):
        candidates = sorted(
            (t, n) for k, t, n in events if key and ts and t and k == key
        )
        later = [n for t, n in candidates if t > ts]
        earlier = [n for t, n in candidates if t <= ts]
        return [*later, None][0] if forward else [None, *earlier][-1]

    assert rows(result, "row", "match.event") == [
        (n, find_match(key, t)) for key, t, n in left_rows
    ]


def test_interval_join_matches_reference(spark, either_way):
    rng = Random(2)
    times = random_timestamps(rng)
    left_rows = [(random_key(rng), rng.choice(times), n) for n in range(250)]
    periods = [
        (random_key(rng), rng.choice(times), rng.choice(times), n) for n in range(60)
    ]
    periods += [("hot", ts, ts, -1) for ts in times[::3]]
    result = interval_join(
        make_dataframe(spark, "key string, at timestamp, row int", *left_rows),
        make_dataframe(
            spark, "key string, start timestamp, end timestamp, period int", *periods
        ),
        "key",
        "at",
        "start",
        "end",
    )

    def find_match(key, ts):
        candidates = (
            period[1:] for period in periods if None not in period and period[0] == key
        )
        containing = [
            (start, n) for start, end, n in candidates if ts and start <= ts <= end
        ]
        return max(containing)[1] if containing else None

    assert rows(result, "row", "match.period") == [
        (n, find_match(key, t)) for key, t, n in left_rows
    ]


def test_interval_join_handles_deeply_nested_intervals(spark):
    df = spark.range(300).withColumn("key", lit("hot"))
    periods = df.selectExpr(
        "*", "timestamp_seconds(-id) start", "timestamp_seconds(id) end"
    )
    points = df.selectExpr("*", "timestamp_seconds(id) at")
    result = interval_join(points, periods, "key", "at", "start", "end")
    assert rows(result, "id", col("match.id").alias("period")) == [
        (n, n) for n in range(300)
    ]
