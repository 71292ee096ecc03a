"""Clock values as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC of a timestamp."""
    return F.unix_millis(ts)
