"""Activity jobs over the transaction log: windows, sessions and dormancy alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from borrowscope.operators import activity as A
from borrowscope.operators import transactions as T
from borrowscope.plans.features import PREPARED_SQL
from borrowscope.sources.tables import read_table


def _prepared(spark, base_dir) -> DataFrame:
    return T.prepare_transactions(read_table(spark, base_dir, "mobile_tx"))


def activity_sessions(spark, base_dir) -> DataFrame:
    """Sessions of activity separated by silences of 30 days or more."""
    return A.activity_sessions(_prepared(spark, base_dir))


def dormancy_alerts(spark, base_dir) -> DataFrame:
    """One alert per silence of 30 days, including silences still running."""
    return A.dormancy_alerts(_prepared(spark, base_dir))


def daily_windows(spark, base_dir) -> DataFrame:
    """Per borrower and UTC day: count, inflow, outflow and net."""
    return A.daily_windows(_prepared(spark, base_dir))


def weekly_windows(spark, base_dir) -> DataFrame:
    """Per borrower: 7-day windows sliding by one day."""
    return A.weekly_windows(_prepared(spark, base_dir))


# Reference SQL (DuckDB).
_ORDERED = PREPARED_SQL + """,
o AS (SELECT *, lag(timestamp) OVER (PARTITION BY borrower_id ORDER BY timestamp, transaction_id) AS prev FROM prepared),
f AS (SELECT *, prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) >= 30 * 86400000000 AS new_session FROM o)"""

ACTIVITY_SESSIONS_SQL = _ORDERED + """,
s AS (SELECT *, sum(CAST(new_session AS INT)) OVER (PARTITION BY borrower_id ORDER BY timestamp, transaction_id) AS sid FROM f),
g AS (SELECT borrower_id, sid, min(timestamp) AS session_start, max(timestamp) AS session_end, CAST(count(*) AS BIGINT) AS transaction_count,
      sum(signed) AS net, first(prev ORDER BY timestamp, transaction_id) AS prev_end FROM s GROUP BY ALL)
SELECT borrower_id, session_start, session_end, transaction_count, net,
  CAST(floor((epoch_us(session_start) - epoch_us(prev_end)) / 86400000000.0) AS BIGINT) AS gap_before_days FROM g
"""

DORMANCY_ALERTS_SQL = _ORDERED + """,
now AS (SELECT max(timestamp) AS t FROM prepared),
r AS (SELECT borrower_id, prev AS silent_since, timestamp AS resumed_at FROM f WHERE prev IS NOT NULL AND new_session),
l AS (SELECT borrower_id, max(timestamp) AS silent_since, CAST(NULL AS TIMESTAMP) AS resumed_at FROM prepared GROUP BY ALL
      HAVING epoch_us((SELECT t FROM now)) - epoch_us(max(timestamp)) >= 30 * 86400000000)
SELECT borrower_id, silent_since, silent_since + INTERVAL 30 DAYS AS alert_at, resumed_at FROM (SELECT * FROM r UNION ALL SELECT * FROM l)
"""

DAILY_ACTIVITY_WINDOWS_SQL = PREPARED_SQL + """
SELECT borrower_id, date_trunc('day', timestamp) AS window_start, CAST(count(*) AS BIGINT) AS transaction_count,
  sum(greatest(signed, 0)) AS inflow, sum(greatest(-signed, 0)) AS outflow,
  sum(greatest(signed, 0)) - sum(greatest(-signed, 0)) AS net FROM prepared GROUP BY ALL
"""

SLIDING_WEEK_VELOCITY_SQL = PREPARED_SQL + """,
x AS (SELECT borrower_id, date_trunc('day', timestamp) - to_days(CAST(d AS INT)) AS window_start, amount
      FROM prepared, unnest(range(0, 7)) t(d))
SELECT borrower_id, window_start, window_start + INTERVAL 7 DAYS AS window_end, CAST(count(*) AS BIGINT) AS transaction_count,
  sum(abs(amount)) AS total_amount, count(*) / 7.0 AS velocity FROM x GROUP BY ALL
"""

STREAM_MONTHLY_AGGREGATES_SQL = PREPARED_SQL + """
SELECT borrower_id, month_start AS month, sum(greatest(signed, 0)) AS monthly_inflow, sum(greatest(-signed, 0)) AS monthly_outflow,
  sum(greatest(signed, 0)) - sum(greatest(-signed, 0)) AS net_cashflow, coalesce(avg(balance_after), 0) AS average_balance,
  coalesce(stddev_samp(balance_after), 0) AS balance_volatility, avg(amount) AS average_transaction,
  CAST(count(*) AS BIGINT) AS transaction_count FROM prepared GROUP BY ALL
"""
