"""Default job parameters. No job reads the system clock, so past runs are reproducible."""

from datetime import date

AS_OF = date(2025, 12, 22)
YEAR = 1404
# The dollar checks and the net alert also cover the previous year.
PREVIOUS_YEAR = YEAR - 1
# The range of months with complete accounting data.
FIRST_MONTH = 140201
LAST_MONTH = 140409

# Thresholds a difference must exceed to be flagged: in millions of rials, native currency units and dollars.
NET_THRESHOLD = 10
MONTHLY_THRESHOLD = 100
DOLLAR_THRESHOLD = 10

# End dates of the two latest complete months (Jalali 14040830 and 14040930).
MONTH_ENDS = date(2025, 11, 21), date(2025, 12, 21)
