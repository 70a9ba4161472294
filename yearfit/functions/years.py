"""Column expressions for actual and predicted years."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, pmod, when

# Inclusive bounds for predicted release years.
EARLIEST_YEAR = 1930
LATEST_YEAR = 2010


def clamp(
    prediction: Column, lo: float = EARLIEST_YEAR, hi: float = LATEST_YEAR
) -> Column:
    """Clamp a prediction to ``[lo, hi]``. Null and NaN pass through instead of being replaced with a bound."""
    if lo > hi:
        raise ValueError(f"the lower limit {lo} lies above the upper limit {hi}")
    return (
        when(prediction < lo, float(lo))
        .when((prediction > hi) & ~isnan(prediction), float(hi))
        .otherwise(prediction)
    )


def round_prediction(prediction: Column) -> Column:
    """Round to the nearest integer, with ties away from zero. Returns null if the result overflows a bigint."""
    return F.round(prediction).try_cast("bigint")


def decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - pmod(year, 10)


def tick_labels(bin_value: Column, every: int = 10) -> Column:
    """Return a histogram bin's axis label: its value if it is a multiple of ``every``, otherwise ``''``."""
    return when(pmod(bin_value, every) == 0, bin_value.cast("string")).otherwise("")
