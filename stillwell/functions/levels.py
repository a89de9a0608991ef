"""Water level threshold checks. NaN needs special handling because Spark orders it above every number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stillwell.schemas import WARNING_LEVELS


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def warning_stage() -> Column:
    """Return the highest stage (1-3) whose warning level the measurement reaches, else 0. Assumes it is finite."""
    stage = F.lit(0)
    for stage_number, threshold_col in enumerate(WARNING_LEVELS, start=1):
        stage = F.when(
            F.col("measurement") >= F.col(threshold_col), stage_number
        ).otherwise(stage)
    return stage
