"""Time arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
DAY_MICROS = 24 * 60 * MINUTE_MICROS


def epoch_micros(timestamp_ntz: str) -> Column:
    """Convert a TIMESTAMP_NTZ column holding UTC times to microseconds since the Unix epoch."""
    elapsed = F.col(timestamp_ntz) - F.expr("TIMESTAMP_NTZ'1970-01-01'")
    return (elapsed.cast("interval second").cast("decimal(20, 6)") * 1_000_000).cast(
        "long"
    )
