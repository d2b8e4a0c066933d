"""Default parameters for the built-in `run_*` jobs.

The as-of timestamps are fixed rather than read from the system clock, so that rerunning a job
on the same tables produces the same output.
"""

from datetime import datetime, timezone

from feedlens.settings import SiteSettings, SyncSettings

SITE = SiteSettings(app_url="https://reader.example.com")
SYNC = SyncSettings(
    prefix="site", extra_types={".txt": "text/plain", ".jpg": "image/jpeg"}
)

READING_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
HISTORY_AS_OF = datetime(2025, 1, 4, tzinfo=timezone.utc)
HEALTH_AS_OF = datetime(2025, 1, 8, tzinfo=timezone.utc)

ARCHIVE_CUTOFFS = (
    datetime(2024, 7, 15, tzinfo=timezone.utc),
    datetime(2024, 10, 15, tzinfo=timezone.utc),
)
