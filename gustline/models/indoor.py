"""Per-station linear regression of indoor temperature on outdoor temperature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.defaults import VALID_RANGES
from gustline.operators.filters import is_plausible


def indoor_response(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit ``tempinf = intercept + slope * tempf`` for each station by least squares.

    The fit needs only a few moments, so a single partial aggregation covers all stations.
    ``r2`` is null where the indoor temperature is constant.
    """
    is_indoor_plausible = F.col("tempinf").between(*VALID_RANGES["tempf"])
    moments = (
        readings.filter(is_plausible("tempf") & is_indoor_plausible)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("tempf").alias("mean_out"),
            F.avg("tempinf").alias("mean_in"),
            F.when(F.min("tempf") < F.max("tempf"), F.var_pop("tempf")).alias(
                "var_out"
            ),
            F.when(F.min("tempinf") < F.max("tempinf"), F.var_pop("tempinf")).alias(
                "var_in"
            ),
            F.covar_pop("tempf", "tempinf").alias("covariance"),
        )
    )
    slope = F.try_divide("covariance", "var_out")
    return moments.filter(
        (F.col("n_readings") >= min_readings) & slope.isNotNull()
    ).select(
        "station_id",
        "n_readings",
        slope.alias("slope"),
        (F.col("mean_in") - slope * F.col("mean_out")).alias("intercept"),
        F.try_divide(slope * F.col("covariance"), "var_in").alias("r2"),
    )
