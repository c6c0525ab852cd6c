"""Default periods for jobs and reports."""

from datetime import date

DEFAULT_YEAR = 2022
DEFAULT_MONTH = "2022-03"
DEFAULT_DAY = date(2022, 4, 22)
