"""Job dates held as text.

A job date is a calendar date written ``y-m-d`` with a four-digit year and a
one- or two-digit month and day, alone or followed by a space or ``T`` and a
clock time, with white space around it allowed.  Anything else (``01/05/2012``,
``unknown``, an empty string, an impossible day such as ``2019-02-30``) is no
date.  The text is matched first, so Spark's lenient date cast never sees forms
such as a bare year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted job date text: the date part is captured, an optional time follows.
JOB_DATE_PATTERN = r"^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_job_date(text: Column | str) -> Column:
    """The calendar date a job date text names, or null."""
    return F.regexp_extract(_col(text), JOB_DATE_PATTERN, 1).try_cast("date")


def is_bad_date(text: Column | str) -> Column:
    """True when the text is present but names no date."""
    c = _col(text)
    return c.isNotNull() & parse_job_date(c).isNull()
