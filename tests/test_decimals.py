"""Tests for decimal arithmetic on doubles, using Python's Decimal as the reference."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from gustline.functions.decimals import exceeds_by, rounded_mean, rounded_range
from tests.support import make_dataframe, reading, rows


def aggregate_per_group(spark, groups, agg_expr):
    records = [
        reading(0, seq, tempf=value)
        for seq, group in enumerate(groups)
        for value in group
    ]
    result_df = (
        make_dataframe(spark, records)
        .groupBy("ingest_seq")
        .agg(agg_expr.alias("result"))
    )
    return [value for _, value in rows(result_df)]


def round_half_up(number: Decimal, places: int) -> float:
    return float(number.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


@pytest.mark.parametrize("places", [1, 3])
def test_rounded_mean_and_range_match_python_decimal(spark, places):
    rng = random.Random(places)
    groups = [
        [round(rng.uniform(-3, 3), digits) for _ in range(rng.choice([1, 2, 4, 7]))]
        for digits in [places, places + 1, 7, 12, 17] * 300
    ]
    groups += [
        [1.0005],
        [0.0004999, 0.0005001],
        [0.0004999999999999999],
        [0.1 + 0.2, -0.2],
    ]
    decimal_groups = [[Decimal(repr(value)) for value in group] for group in groups]
    assert aggregate_per_group(spark, groups, rounded_mean("tempf", places)) == [
        round_half_up(sum(group) / len(group), places) for group in decimal_groups
    ]
    assert aggregate_per_group(spark, groups, rounded_range("tempf", places)) == [
        round_half_up(max(group) - min(group), places) for group in decimal_groups
    ]


def test_aggregates_ignore_nulls_and_handle_extreme_values(spark):
    groups = [[None], [None, 2.0], [1e200, 3e200], [1e-300]]
    huge = pytest.approx(2e200)
    assert aggregate_per_group(spark, groups, rounded_mean("tempf", 3)) == [
        None,
        2.0,
        huge,
        0,
    ]
    assert aggregate_per_group(spark, groups, rounded_range("tempf", 3)) == [
        None,
        0,
        huge,
        0,
    ]


def test_rounded_mean_avoids_overflow_and_precision_loss(spark):
    means = {
        (1e303,): 1e303,
        (1.7e308, 1.7e308): 1.7e308,
        (1e17, 3.0, -1e17): 1.0,
        (1e300, 0.0015, -1e300): 0.001,
        (123456789012.3455, 0.0005, -123456789012.0): 0.115,
        (0.0009999999999999998, 2e-19): 0.001,
        (0.001, -1e-27): 0.0,
        (-0.001, 1e-18): 0.0,
        (0.001, -1e-18): 0.0,
        (-0.001, -1e-18): -0.001,
    }
    assert aggregate_per_group(spark, means, rounded_mean("tempf", 3)) == list(
        means.values()
    )


def test_exceeds_by_is_false_when_difference_equals_margin(spark):
    assert 32.2 - 12.2 > 20
    exceeds = exceeds_by(F.max("tempf"), F.min("tempf"), 20.0)
    assert aggregate_per_group(spark, [[12.2, 32.2], [12.2, 32.200001]], exceeds) == [
        False,
        True,
    ]
