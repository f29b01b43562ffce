"""Repair invalid timestamps caused by a station clock that has reset or run ahead.

A reading with such a timestamp is a *suspect*; all others are *valid*. Readings arrive roughly in
event-time order, so consecutive suspects are interpolated between the valid readings around them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import DAY_S, seconds_between
from gustline.functions.columns import indicator
from gustline.operators.series import (
    order_by_arrival,
    latest,
    with_running_aggregates,
    total,
)
from gustline.operators.spreading import likely_in, salt, salted_join
from gustline.schema import READING_KEY
from gustline.sources.scratch import stored

_ARRIVAL_COLUMNS = ["station_id", "ingest_seq", "dateutc"]
_BLOCK_BITS = 10


def _select_anchor_readings(
    valid_readings: DataFrame, suspects: DataFrame
) -> DataFrame:
    """Select a small superset of the valid readings that arrived next to a suspect.

    In an ``ingest_seq`` block with no suspects, only the first and last readings can be anchors.
    A partial aggregation finds those, which avoids shuffling the full history.
    """
    arrival_key = F.struct("ingest_seq", "dateutc")
    block = F.shiftright("ingest_seq", _BLOCK_BITS)

    def select_first_and_last(df: DataFrame, group_key: Column) -> DataFrame:
        bounds = F.array(F.min(arrival_key), F.max(arrival_key)).alias("ends")
        return (
            df.groupBy("station_id", group_key)
            .agg(bounds)
            .select("station_id", F.inline("ends"))
        )

    block_bounds = select_first_and_last(
        likely_in(valid_readings, suspects, "station_id"), block
    )
    near_suspects = select_first_and_last(
        likely_in(valid_readings, suspects, "station_id", block), F.col("ingest_seq")
    )
    return block_bounds.union(near_suspects).distinct()


def propose_timestamps(
    suspects: DataFrame, valid_readings: DataFrame, max_span_s: int = DAY_S
) -> DataFrame:
    """Return ``station_id``, ``reported_utc`` and an interpolated ``dateutc`` per anchored suspect.

    Anchors are the valid readings before and after a suspect in arrival order, provided the second
    is 1 to ``max_span_s`` seconds later than the first. Suspects between them are spaced evenly,
    rounded down to whole seconds. Ties in ``ingest_seq`` are broken by the reported time.
    """
    is_suspect = F.col("is_suspect")
    arrivals = (
        _select_anchor_readings(valid_readings, suspects)
        .withColumn("is_suspect", F.lit(False))
        .union(suspects.select(*_ARRIVAL_COLUMNS, F.lit(True)))
    )
    aggregates = {
        "opened": latest(F.when(~is_suspect, F.col("dateutc"))),
        "n_earlier": total(indicator(is_suspect)),
        "follows_suspect": latest(is_suspect),
    }
    ordered = with_running_aggregates(
        stored(arrivals, "arrivals"), order_by_arrival(ties_by="dateutc"), aggregates
    )
    gap_rows = ordered.filter(
        F.col("opened").isNotNull() & (is_suspect | F.col("follows_suspect"))
    )
    gap_rows = stored(gap_rows, "gaps")

    gap_end = F.max(F.when(~is_suspect, F.col("dateutc")))
    gaps = gap_rows.groupBy("station_id", "opened").agg(
        seconds_between("opened", gap_end).alias("span_s"),
        F.count_if(is_suspect).alias("n_suspects"),
        F.min("n_earlier").alias("n_before_gap"),
    )
    anchored_gaps = gaps.filter(F.col("span_s").between(1, max_span_s))
    offset = F.expr("(n_earlier - n_before_gap + 1) * span_s DIV (n_suspects + 1)")
    return salted_join(
        gap_rows.filter(is_suspect),
        anchored_gaps,
        salt("dateutc"),
        keys=["station_id", "opened"],
    ).select(
        "station_id",
        F.col("dateutc").alias("reported_utc"),
        F.timestamp_seconds(F.unix_seconds("opened") + offset).alias("dateutc"),
    )


def resolve_suspect_timestamps(
    suspects: DataFrame, proposals: DataFrame, valid_readings: DataFrame
) -> DataFrame:
    """Return the suspects with their ``reported_utc``, a ``status`` and the corrected ``dateutc``.

    The status is ``unanchored`` if there is no proposal, or ``collision`` if a valid reading or
    another proposal has the same timestamp. Both have a null ``dateutc``; the rest are
    ``repaired``. ``valid_readings`` only needs to cover the dates of the proposals.
    """
    join_keys = ["station_id", "reported_utc"]
    accepted_proposals = (
        proposals.groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("n_claims"), F.min("reported_utc").alias("reported_utc")
        )
        .filter(F.col("n_claims") == 1)
        .join(
            likely_in(valid_readings, proposals, *READING_KEY),
            list(READING_KEY),
            "anti",
        )
    )
    status = F.when(F.col("dateutc").isNull(), "collision").otherwise("repaired")
    outcomes = (
        proposals[join_keys]
        .join(accepted_proposals, join_keys, "left")
        .withColumn("status", status)
    )
    return (
        suspects.drop("reported_utc")
        .withColumnRenamed("dateutc", "reported_utc")
        .join(outcomes.drop("n_claims"), join_keys, "left")
        .fillna({"status": "unanchored"})
    )
