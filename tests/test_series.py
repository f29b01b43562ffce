"""Test the block-partitioned series operators against plain Python reference implementations."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from gustline.operators import intervals, series, spreading
from gustline.operators.stretches import StretchRule, length
from gustline.operators.stretches import at as span_at
from gustline.schema import BIGINT, TIMESTAMP, STRING, build_schema
from tests.support import DAY, at, make_dataframe, reading, rows

SEEDS = range(3)


def random_seconds(rng, count=400):
    steps = [1, 20, 299, 300, 301, 40_000, 65_536, DAY, 30 * DAY]
    return list(
        itertools.accumulate(rng.choices(steps, [9, 9, 9, 1, 1, 2, 1, 1, 1], k=count))
    )


@pytest.mark.parametrize("seed", SEEDS)
def test_running_aggregates_support_full_64_bit_ingest_seq_range(spark, seed):
    rng = random.Random(seed)
    ingest_seqs = {
        rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(1, 64)) for _ in range(600)
    }
    records = [
        reading(
            0,
            seq,
            rng.choice("ab"),
            uv=rng.choice([None, None, None, rng.randrange(100)]),
        )
        for seq in sorted(ingest_seqs | {-(2**63), 2**63 - 1})
    ]
    aggregates = {
        agg.__name__: agg("uv") for agg in (series.latest, series.total, series.lowest)
    }
    result_df = series.with_running_aggregates(
        make_dataframe(spark, records).repartition(5),
        series.order_by_arrival(),
        aggregates,
    )

    expected = []
    values_by_station = {"a": [], "b": []}
    for record in records:
        preceding = values_by_station[record["station_id"]]
        agg_values = (
            (preceding[-1], sum(preceding), min(preceding))
            if preceding
            else (None, None, None)
        )
        expected.append((record["ingest_seq"], *agg_values))
        preceding += [record["uv"]] if record["uv"] is not None else []
    assert rows(result_df, "ingest_seq", *aggregates) == expected


@pytest.mark.parametrize("back_s, ahead_s", [(300, 0), (0, 300), (DAY, 40_000)])
def test_bounded_window_covers_full_range_and_returns_each_row_once(
    spark, back_s, ahead_s
):
    seconds = random_seconds(random.Random(back_s))

    def add_window_count(df, window):
        return df.withColumn(
            "near", F.count("*").over(window.rangeBetween(-back_s, ahead_s))
        )

    result_df = series.with_bounded_window_columns(
        make_dataframe(spark, map(reading, seconds)), add_window_count, back_s, ahead_s
    )
    assert rows(result_df, "dateutc", "near") == [
        (at(second), sum(-back_s <= other - second <= ahead_s for other in seconds))
        for second in seconds
    ]


@pytest.mark.parametrize(
    "gap, block", [(300, DAY), (300, 100), (None, 1000), (2 * DAY, DAY)]
)
def test_sessionization_is_independent_of_block_size(spark, gap, block):
    rng = random.Random(block)
    states = itertools.accumulate(
        range(400), lambda prev, _: rng.choice([prev] * 8 + [1, 2, None])
    )
    points = list(zip(random_seconds(rng), states))

    sessions = []
    for second, state in points:
        if (
            sessions
            and sessions[-1][2] == state
            and (gap is None or second - sessions[-1][1] < gap)
        ):
            sessions[-1][1] = second
            sessions[-1][3] += 1
        else:
            sessions.append([second, second, state, 1])
    prior_ends = [None] + [s[1] for s in sessions]
    next_starts = [s[0] for s in sessions[1:]] + [None]
    expected = [
        (*s, *adjacent)
        for s, *adjacent in zip(sessions, prior_ends, next_starts)
        if s[1] > s[0]
    ]

    records = [
        {"station_id": "a", "second": second, "state": state}
        for second, state in points
    ]
    points_df = make_dataframe(
        spark, records, build_schema(station_id=STRING, second=BIGINT, state=BIGINT)
    )
    rule = StretchRule(
        gap, same=["state"], totals={"n": F.sum}, keep=length() > 0, block=block
    )
    result_df = rule.stretches(
        points_df.withColumns({**span_at(F.col("second")), "n": F.lit(1)})
    )
    assert (
        rows(result_df, "start", "end", "state", "n", "prior_end", "next_start")
        == expected
    )


def test_overlap_join_returns_each_overlapping_pair_once(spark):
    def make_intervals(seed):
        endpoints = random_seconds(random.Random(seed), 120)
        return [(at(0), at(0))] + [
            (at(a), at(b)) for a, b in zip(endpoints[::2], endpoints[1::2])
        ]

    def to_dataframe(time_ranges):
        schema = build_schema(
            station_id=STRING, started_utc=TIMESTAMP, ended_utc=TIMESTAMP
        )
        return make_dataframe(
            spark,
            [dict(zip(schema.names, ("a", *bounds))) for bounds in time_ranges],
            schema,
        )

    left, right = make_intervals(1), make_intervals(2)
    result_df = intervals.overlap_join(to_dataframe(left), to_dataframe(right)).drop(
        "station_id"
    )
    assert rows(result_df) == [
        (*a, *b) for a in left for b in right if a[0] <= b[1] and b[0] <= a[1]
    ]


def test_membership_filter_has_no_false_negatives_and_few_false_positives(spark):
    source_df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10)
    matched_ids = {
        row_id for (row_id,) in rows(spreading.likely_in(source_df, keys_df, "id"))
    }
    assert matched_ids >= set(range(0, 200_000, 10))
    assert len(matched_ids) < 20_200


def test_explode_range_distributes_large_range_across_partitions(spark):
    exploded_df = spreading.explode_range(
        make_dataframe(spark, [reading(0)]), "n", F.lit(-5), F.lit(50_000)
    )
    assert rows(exploded_df, "n") == [(number,) for number in range(-5, 50_001)]
    assert exploded_df.select(F.spark_partition_id()).distinct().count() > 1
