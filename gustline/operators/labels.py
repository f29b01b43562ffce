"""Per-reading run ids for drilling down from a spell to its rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.defaults import OUTAGE_GAP_S
from gustline.functions.clock import to_epoch_day, seconds_between
from gustline.functions.columns import any_of, explode_labelled_rows
from gustline.operators.runs import RAIN, RUN_KINDS, WIND, RunKind
from gustline.operators.segments import reporting_spans, build_segment_rule
from gustline.operators.spreading import deal, join_for_window
from gustline.schema import READING_KEY

_LABELLED_KINDS = (RAIN, WIND)


def _state_flags(kind: RunKind) -> dict[str, Column]:
    value = F.col(kind.measure)
    return {
        f"{kind.name}_active": value > 0,
        f"{kind.name}_idle": value <= 0,
        f"{kind.name}_unknown": value.isNull(),
    }


def day_openings(readings: DataFrame, gap_s: int = OUTAGE_GAP_S) -> DataFrame:
    """Compute the starting row offsets for each station and UTC day (``block``).

    ``earlier_readings`` counts the readings on all previous days. Each state column counts the
    readings in that state that the day's first segment carries over from before midnight.
    ``n_readings`` is the day's own row count.
    """
    states = {
        name: flag
        for kind in _LABELLED_KINDS
        for name, flag in _state_flags(kind).items()
    }
    partial_segments = build_segment_rule(gap_s, states).pieces(
        reporting_spans(readings, gap_s, states)
    )
    daily_stats = partial_segments.groupBy("station_id", "block").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_readings").alias("n_readings"),
        (F.count("*") > 1).alias("has_outage"),
        *(F.max_by(name, "start").alias(name) for name in states),
    )

    station_window = Window.partitionBy("station_id").orderBy("block")
    continues_segment = F.coalesce(
        F.col("start") - F.lag("end").over(station_window) < gap_s, F.lit(False)
    )
    closing_segment_id = F.count_if(F.col("has_outage") | ~F.col("continues")).over(
        station_window
    )
    segment_window = Window.partitionBy("station_id", "closing_segment").orderBy(
        "block"
    )
    end_of_day_counts = (
        daily_stats.withColumn("continues", continues_segment)
        .withColumn("closing_segment", closing_segment_id)
        .withColumns({name: F.sum(name).over(segment_window) for name in states})
    )
    return end_of_day_counts.select(
        "station_id",
        "block",
        "n_readings",
        (F.sum("n_readings").over(station_window) - F.col("n_readings")).alias(
            "earlier_readings"
        ),
        *(
            F.when(F.col("continues"), F.lag(name).over(station_window))
            .otherwise(0)
            .alias(name)
            for name in states
        ),
    )


def run_labels(
    readings: DataFrame, gap_s: int = OUTAGE_GAP_S, openings: DataFrame | None = None
) -> DataFrame:
    """Compute each reading's ``ordinal`` within its station, and its rain and wind run ids.

    Uses gaps-and-islands over three states: positive, non-positive and null. A run id is the
    ordinal minus the row number within the same segment and state, which is constant within a run.
    Readings in different states may share an id, so filter on the measure before grouping.

    Days are numbered in parallel from their starting offsets. Pass precomputed
    :func:`day_openings` as ``openings`` to save a scan.
    """
    openings = day_openings(readings, gap_s) if openings is None else openings
    day_window = Window.partitionBy("station_id", "block").orderBy("dateutc")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_day = readings.withColumn("block", to_epoch_day("dateutc"))
    partitioned = deal(with_day, "station_id", "block", n_rows=readings.count())
    numbered = (
        join_for_window(partitioned, openings, ["station_id", "block"])
        .withColumns(
            {
                "ordinal": F.col("earlier_readings") + F.row_number().over(day_window),
                "_resumes": seconds_between(
                    F.lag("dateutc").over(day_window), "dateutc"
                )
                >= gap_s,
            }
        )
        .withColumn("_outages", F.count_if("_resumes").over(running_window))
    )

    def compute_run_id(kind: RunKind) -> Column:
        state_window = Window.partitionBy(
            "station_id", "block", "_outages", F.col(kind.measure) > 0
        )
        prior_count = F.coalesce(
            *(F.when(flag, F.col(name)) for name, flag in _state_flags(kind).items())
        )
        offset = F.when(F.col("_outages") == 0, prior_count).otherwise(0)
        state_row_number = offset + F.row_number().over(state_window.orderBy("dateutc"))
        return (F.col("ordinal") - state_row_number).alias(f"{kind.name}_run_id")

    return numbered.select(
        *READING_KEY, "ordinal", *map(compute_run_id, _LABELLED_KINDS)
    )


def attach_run_labels(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Join readings with their stored :func:`run_labels`."""
    n_rows = max(readings.count(), labels.count())
    left, right = (deal(df, *READING_KEY, n_rows=n_rows) for df in (readings, labels))
    return left.join(right.hint("shuffle_hash"), list(READING_KEY))


def get_active_readings(labelled: DataFrame) -> DataFrame:
    """Return one row per labelled reading and run kind whose measure is positive."""
    columns_by_kind = {
        kind.name: {
            "run_id": F.col(f"{kind.name}_run_id"),
            "value": F.col(kind.measure),
        }
        for kind in RUN_KINDS
    }
    return (
        labelled.filter(any_of(F.col(kind.measure) > 0 for kind in RUN_KINDS))
        .select(*READING_KEY, explode_labelled_rows("kind", columns_by_kind))
        .filter(F.col("value") > 0)
    )
