"""Default job parameters. Fixed values make runs reproducible."""

from datetime import datetime, timedelta, timezone

NOW = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)
DASHBOARD_RANGE = timedelta(hours=3)

QUERY_ID = "ledger-rollup"
REPORT_QUERY_ID = "o'clock-report"
PANEL_TAGS = {"server.address": "db-01.trace.example"}

SERVICES = ("edge-router", "kiosk-api", "storefront", "basket", "till", "loadgenerator")
MATCH_SERVICE = "edge-router"
MATCH_NAME = "GET /shelf"
MATCH_TAGS = {"http.status_code": "200", "deployment.zone": "zone-a"}

SAMPLE_PROBABILITY = 0.25

TRAIN_BEFORE = datetime(2025, 3, 4, tzinfo=timezone.utc)
FORECAST_FROM = datetime(2025, 3, 3, tzinfo=timezone.utc)


def resolve_time_range(
    now: datetime, start: datetime | None, end: datetime | None
) -> tuple[datetime, datetime]:
    """Return a time range, defaulting ``end`` to ``now`` and ``start`` to ``end`` minus 3 hours."""
    end = end or now
    return start or end - DASHBOARD_RANGE, end
