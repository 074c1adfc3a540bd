"""DuckDB SQL equivalents of :mod:`spanloom.plans.users`."""

from spanloom.plans import shared_sql as shared

LOAD_SESSIONS = """
    SELECT strftime(created, '%Y%m')::INTEGER AS created_month, app, count(*) AS session_count,
           count(DISTINCT user_id) AS user_count, sum(clicks)::BIGINT AS total_clicks,
           min(created) AS first_created_at, max(created) AS last_created_at,
           0::BIGINT AS split_users
    FROM (SELECT *, make_timestamp(epoch_us(created_at)) AS created FROM user_sessions)
    GROUP BY created_month, app
"""

CLICKS_PER_USER = """
    SELECT user_id, sum(clicks)::BIGINT AS total_clicks FROM user_sessions GROUP BY user_id
"""

USERS_BY_LAST_SESSION = (
    f"SELECT user_id, total_clicks FROM {shared.LATEST_SESSIONS} WHERE is_match"
)

# The exact counts that approx_active_users estimates.
EXACT_ACTIVE_USERS = """
    WITH dated AS (
        SELECT app, user_id, make_timestamp(epoch_us(created_at))::DATE AS seen FROM user_sessions
    ),
    active AS (
        SELECT app, seen AS activity_date, count(*) AS session_count FROM dated GROUP BY ALL
    )
    SELECT app, activity_date, session_count,
           count(DISTINCT user_id) FILTER (seen = activity_date) AS users_1d,
           count(DISTINCT user_id) FILTER (seen > activity_date - 7) AS users_7d,
           count(DISTINCT user_id) AS users_30d
    FROM active JOIN dated USING (app)
    WHERE seen BETWEEN activity_date - 29 AND activity_date
    GROUP BY ALL
"""
