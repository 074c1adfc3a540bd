"""Tests for session generation and the latest-session query."""

import uuid
from datetime import datetime, timedelta

from spanloom.operators import sessions
from spanloom.plans import users
from spanloom.sources.readers import Inputs
from tests.support.compare import assert_same_rows, normalize_rows
from tests.support.rows import make_df, user_session


def test_build_sessions_generates_expected_rows_with_unique_uuids(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    sessions_df = users.build_sessions(spark, data_dir)
    expected = [
        (
            ["Orange", "Melon", "Red", "Blue"][n % 4],
            f"UID: {n:08d}",
            datetime(2021, 10, 1, 10, 11, 12) + timedelta(seconds=n // 300),
            ["Bat", "Mice", "Rat"][(n + 14) % 3],
            n % 17,
        )
        for n in range(Inputs(spark, data_dir).user_sessions.count())
    ]
    assert_same_rows(sessions_df.drop("session_id"), expected)
    ids = {
        session_id for (session_id,) in normalize_rows(sessions_df.select("session_id"))
    }
    assert len(ids) == len(expected)
    assert all(
        str(uuid.UUID(session_id, version=4)) == session_id for session_id in ids
    )


def test_sample_query_matches_every_51st_generated_user(spark):
    matched_users = sessions.users_by_last_session(
        sessions.build_sessions(spark, 100_000)
    )
    assert_same_rows(
        matched_users, [(f"UID: {n:08d}", 16) for n in range(33, 100_000, 51)]
    )


def test_filters_on_latest_session_and_sums_all_sessions(spark):
    rows = [
        user_session("latest matches", 1, 3, "Bat"),
        user_session("latest matches", 2, 16, "Rat"),
        user_session("earlier matches", 1, 16, "Rat"),
        user_session("earlier matches", 2, 3, "Bat"),
        user_session("tie won", 1, 16, "Rat", number=2),
        user_session("tie won", 1, 99, "Rat", number=1),
        user_session("values from two rows", 1, 16, "Bat"),
        user_session("values from two rows", 1, 3, "Rat"),
    ]
    matched_users = sessions.users_by_last_session(
        make_df(spark, "user_sessions", rows)
    )
    assert_same_rows(matched_users, [("latest matches", 19), ("tie won", 115)])
