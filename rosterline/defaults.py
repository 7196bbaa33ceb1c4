"""Default reporting period for the predefined queries."""

from datetime import date, datetime

REPORT_DAY = date(2026, 9, 1)
REPORT_FEED = "MAIN_M"
EXTRACT_TIME = datetime(2026, 10, 15, 6)
EXTRACT_DAY = EXTRACT_TIME.date()
FIRST_PUBLISHED_MONTH = date(2016, 1, 1)
