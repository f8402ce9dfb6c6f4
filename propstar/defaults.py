"""Default arguments and sentinel values shared across jobs."""

from datetime import date, datetime

# Reference date for computing ages and filling missing posting dates. Passing it in keeps runs reproducible.
AS_OF = date(2025, 7, 1)

# Timestamp of the historical export, and the city that the history table covers.
EXPORT_TIMESTAMP = datetime(2021, 6, 12)
HISTORY_CITY = "hyderabad"

# Models are trained on listings posted before this date and score all other listings.
TRAINING_CUTOFF = date(2025, 1, 1)

# Sentinel values for a missing name, a missing count and an unmatched dimension lookup.
UNKNOWN = "Unknown"
UNKNOWN_COUNT = -1
MISSING_KEY = 999
