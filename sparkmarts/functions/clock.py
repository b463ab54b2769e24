"""Hour:minute clock texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly an hour 0-23 (one or two digits), a colon and a minute 0-59 (one or two digits).
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9])\z"


def clock_minutes(text: Column) -> Column:
    """Minutes since midnight of a valid clock text, else null (no trimming)."""
    hour = F.regexp_extract(text, CLOCK_PATTERN, 1)
    minute = F.regexp_extract(text, CLOCK_PATTERN, 2)
    return F.when(text.rlike(CLOCK_PATTERN), hour.cast("int") * 60 + minute.cast("int"))
