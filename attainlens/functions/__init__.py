"""Column expressions: ids, times and URL signals, all JVM-side built-ins."""

from attainlens.functions.ids import canonical_id, digits_only
from attainlens.functions.times import (
    export_hour, export_hour_instant, local_date_of_utc, local_to_utc,
    ntz_utc_to_instant, seconds_early, spent_seconds,
)

__all__ = [
    "canonical_id", "digits_only", "export_hour", "export_hour_instant",
    "local_date_of_utc", "local_to_utc", "ntz_utc_to_instant",
    "seconds_early", "spent_seconds",
]
