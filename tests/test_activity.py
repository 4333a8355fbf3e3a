"""Activity windows, sessions and dormancy alerts against reference SQL."""

import pytest

from borrowscope.plans import activity as P
from tests.compare import assert_frames_match

CASES = [
    (P.activity_sessions, P.ACTIVITY_SESSIONS_SQL, ["borrower_id", "session_start"]),
    (P.dormancy_alerts, P.DORMANCY_ALERTS_SQL, ["borrower_id", "silent_since"]),
    (P.daily_windows, P.DAILY_ACTIVITY_WINDOWS_SQL, ["borrower_id", "window_start"]),
    (P.weekly_windows, P.SLIDING_WEEK_VELOCITY_SQL, ["borrower_id", "window_start"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    assert_frames_match(job(spark, sf_dir), duck.sql(sql).df(), key)
