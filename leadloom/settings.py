"""Default timestamps and time ranges for jobs. Jobs never read the system clock."""

from datetime import date, datetime, timedelta

# Run timestamp used when the caller provides none. The CLI passes the current time instead.
DEFAULT_RUN_TIME = datetime(2023, 6, 30, 18)

# CRM changes more recent than this are deferred to the next run, since the service may still be writing them.
LATE_ARRIVAL_DELAY = timedelta(hours=3)

# Start of the initial load when neither existing data nor the registry provides one.
CRM_BACKFILL_START = datetime(2023, 1, 1)
AD_BACKFILL_START = date(2022, 1, 1)

# Export directory for projects whose registry row does not specify one.
DEFAULT_EXPORT_DIRECTORY = "export"
