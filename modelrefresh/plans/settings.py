"""Settings of the scheduled retraining job, used as the jobs' defaults.

Every job takes these as keyword arguments, so a deployment overrides them
per call; the defaults describe the example job that retrains the models fed
by the daily fleet-wear table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from modelrefresh.functions.assets import version_of

# Watched assets of the example job: input slot and asset reference prefix.
DEFAULT_BINDINGS: tuple[tuple[str, str], ...] = (
    ("training_data", "azureml:fleet-lake-wear-daily-mltable"),
    ("validation_data", "azureml:fleet-lake-wear-daily-uri"),
)
# Wait settings of the example job, in seconds: give up after 45 minutes, poll every 10 s.
DEFAULT_TIMEOUT_S = 2700
DEFAULT_DELAY_S = 10
# Statuses that end the wait for a run that has not completed.
DEFAULT_FAILED_STATUSES = ("Failed",)

# The scheduled run: register and retrain at this time.
SCHEDULED_AT = datetime(2026, 7, 6, 8, 0, 0, tzinfo=timezone.utc)
SCHEDULED_VERSION = version_of(SCHEDULED_AT)

# Time of the example status poll and of the example point-in-time reads.
POLL_AT = datetime(2026, 4, 1, 12, 0, 0, tzinfo=timezone.utc)
SNAPSHOT_AT = datetime(2026, 4, 1, 0, 0, 0, tzinfo=timezone.utc)
# Status events received this long after they took effect are too late for live monitoring.
LATE_AFTER_S = 3600
# Allowed lateness of the status-event stream.
STREAM_LATENESS_S = 6 * 24 * 3600



def bindings_of(rows) -> tuple[tuple[str, str], ...]:
    """Bindings from ``data_assets`` entries (``name`` is the slot, ``value`` the prefix)."""
    return tuple((r["name"], r["value"]) for r in (rows or []))
