"""Column expressions shared by the operators."""

from orgweave.functions.dates import JOB_DATE_PATTERN, is_bad_date, parse_job_date
from orgweave.functions.order import ARRIVAL_COLUMNS, arrival_order, latest_by

__all__ = [
    "JOB_DATE_PATTERN",
    "parse_job_date",
    "is_bad_date",
    "ARRIVAL_COLUMNS",
    "arrival_order",
    "latest_by",
]
