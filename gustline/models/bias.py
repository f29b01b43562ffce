"""Estimate each thermometer's bias from the graph of neighbouring stations.

Linked stations differ by a mean ``offset_f``. The biases minimise the sum over links of
``(offset_f - (bias(a) - bias(b)))**2`` plus the sum of the squared biases. That is a sparse linear
system with one equation per station::

    (n_links + 1) * bias - sum of the linked biases = sum of the offsets

It is solved by iterative message passing with momentum (Polyak's heavy-ball method). The system is
diagonally dominant by a margin of one, so the largest residual bounds the error of every bias.
That bound is the stopping criterion.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START, NEIGHBOUR_COUNT
from gustline.functions.columns import explode_labelled_rows
from gustline.operators.cross_checks import join_neighbour_hours
from gustline.operators.filters import filter_plausible_temperatures
from gustline.operators.rollups import aggregate_by_hour
from gustline.operators.spreading import salt, salted_join
from gustline.sources.scratch import IterationState, settle

TOLERANCE_F = 0.005

_STEPS_PER_CHECKPOINT = 6
_MAX_CHECKPOINTS = 100
_TERMS_PER_PART = 1000


def build_thermometer_links(
    readings: DataFrame, neighbours: DataFrame, since: date = ANALYSIS_START
) -> DataFrame:
    """Return one row per neighbour pair, with ``offset_f``, the mean of station minus neighbour."""
    hourly = settle(
        aggregate_by_hour(
            filter_plausible_temperatures(readings, since), temp_f=F.avg("tempf")
        )
    )
    station = F.col("station_id")
    neighbour = F.col("neighbour_id")
    temp_diff = F.col("temp_f") - F.col("neighbour_temp_f")
    # Mutual neighbours contribute each hour twice, which does not affect the mean.
    return (
        join_neighbour_hours(hourly, neighbours)
        .groupBy(F.least(station, neighbour), F.greatest(station, neighbour))
        .agg(F.avg(F.when(station < neighbour, temp_diff).otherwise(-temp_diff)))
        .toDF("station_id", "neighbour_id", "offset_f")
    )


def _build_equation_terms(links: DataFrame) -> DataFrame:
    """Build each station's terms: one per link, plus a diagonal term with itself as ``source``.

    To limit skew, high-degree sources are salted with one ``part`` per thousand terms.
    """
    station = F.col("station_id")
    neighbour = F.col("neighbour_id")
    offset = F.col("offset_f")
    directions = {
        "forward": {"station_id": station, "source": neighbour, "offset_f": offset},
        "backward": {"station_id": neighbour, "source": station, "offset_f": -offset},
    }
    directed_links = links.select(explode_labelled_rows("direction", directions)).drop(
        "direction"
    )
    degrees = directed_links.groupBy("source").agg(
        F.count("*").cast("int").alias("n_links")
    )
    diagonal_terms = degrees.withColumns(
        {"station_id": F.col("source"), "offset_f": F.lit(0.0)}
    )
    terms = salted_join(
        directed_links, degrees, salt("station_id"), keys=["source"]
    ).unionByName(diagonal_terms)
    return terms.withColumn(
        "part", F.pmod(F.xxhash64("station_id"), _last_part_index() + 1)
    )


def _last_part_index() -> Column:
    return F.floor(F.col("n_links") / _TERMS_PER_PART)


def _update_estimates(
    estimates: DataFrame, terms: DataFrame, step_size: float, momentum: float
) -> DataFrame:
    """Compute the ``residual`` of each station's ``bias_f`` and its next estimate, ``next_f``."""
    messages = estimates.select(
        F.col("station_id").alias("source"),
        F.col("next_f").alias("current"),
        F.col("bias_f").alias("previous"),
        F.explode(F.sequence(F.lit(0), _last_part_index())).alias("part"),
    )
    is_diagonal = F.col("source") == F.col("station_id")
    aggregated = (
        terms.join(messages, ["source", "part"])
        .groupBy("station_id")
        .agg(
            F.count_if(~is_diagonal).cast("int").alias("n_links"),
            F.sum(F.when(~is_diagonal, F.col("current") + F.col("offset_f"))).alias(
                "pull"
            ),
            F.max(F.when(is_diagonal, F.col("current"))).alias("bias_f"),
            F.max(F.when(is_diagonal, F.col("previous"))).alias("previous"),
        )
    )
    bias = F.col("bias_f")
    weight = F.col("n_links") + 1
    residual = F.col("pull") - weight * bias
    next_bias = (
        bias + step_size * residual / weight + momentum * (bias - F.col("previous"))
    )
    return aggregated.select(
        "station_id",
        "n_links",
        "bias_f",
        residual.alias("residual"),
        next_bias.alias("next_f"),
    )


def estimate_thermometer_bias(
    links: DataFrame, k: int = NEIGHBOUR_COUNT, tolerance_f: float = TOLERANCE_F
) -> DataFrame:
    """Return ``n_links`` and ``bias_f`` per station from :func:`build_thermometer_links` output.

    Biases are accurate to ``tolerance_f``. ``k`` is the number of neighbours selected per station.
    The iteration count, about twenty, depends only on ``k``, not on fleet size or graph topology.
    """
    # With at most k links chosen per station, these bound the eigenvalues of the scaled system.
    low = math.sqrt(1 / (2 * k + 1.5))
    high = math.sqrt(2)
    step_size = 4 / (high + low) ** 2
    momentum = ((high - low) / (high + low)) ** 2

    spark = links.sparkSession
    # Materialise the terms as a table so Spark has size statistics to pick each join strategy.
    terms = IterationState(spark, "bias-terms").advance(
        _build_equation_terms(settle(links))
    )
    state = IterationState(spark, "bias")
    estimates = terms.filter(F.col("source") == F.col("station_id")).select(
        "station_id", "n_links", F.lit(0.0).alias("bias_f"), F.lit(0.0).alias("next_f")
    )
    for _ in range(_MAX_CHECKPOINTS):
        for _ in range(_STEPS_PER_CHECKPOINT):
            estimates = _update_estimates(estimates, terms, step_size, momentum)
        estimates = state.advance(estimates)
        if estimates.filter(F.abs("residual") > tolerance_f).isEmpty():
            return estimates.select("station_id", "n_links", "bias_f")
    raise ArithmeticError(f"the biases did not settle to within {tolerance_f} degrees")
