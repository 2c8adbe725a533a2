"""DuckDB SQL reference implementations of the audits, used to verify results in tests."""

from clicktally.defaults import (
    SPOT_CHECK_WINDOW,
    HISTORY_WINDOW,
    REFRESH_WINDOW,
    PREVIOUS_RUN_DATE,
)
from clicktally.jobs.sql import DATED_EVENTS_SQL
from clicktally.periods import Days
from clicktally.plans.sql import (
    AFFILIATE,
    DAILY_HISTORY_SQL,
    DAILY_MEASURES_SQL,
    SALES_FORMULAS,
    WEEKLY_HISTORY_SQL,
    attributed_sql,
    daily_table_sql,
    loaded_before,
    sales_aggregate,
    date_range_sql,
)
from clicktally.sources.schemas import SCHEMAS

_UNION = "\n    UNION ALL "


def daily_totals_sql(daily: str) -> str:
    """Build SQL that aggregates a daily table to a row count and headline measures per day."""
    return f"""
        SELECT cal_date, count(*) AS row_count, sum(impr_all) AS impr_all,
               sum(click_all) AS click_all, sum(gmb_desktop + gmb_mobile + gmb_other) AS gmb,
               sum(spend_all) AS spend_all
        FROM ({daily}) GROUP BY ALL"""


COLUMN_PROFILE_SQL = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS position,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
               count(*) FILTER ({field.name} ISNULL) AS null_count
        FROM {table}"""
    for table, schema in SCHEMAS.items()
    for position, field in enumerate(schema, start=1)
)

RECENT_EARNINGS_SQL = "SELECT * FROM earnings WHERE earning_date > '2018-05-26'"

LATE_ARRIVAL_PROFILE_SQL = f"""
    SELECT feed, event_date, count(*) AS row_count, count(*) FILTER (delay <= 1) AS on_time_rows,
           count(*) FILTER (delay BETWEEN 2 AND 9) AS restated_rows,
           count(*) FILTER (delay >= 10) AS missed_rows, max(delay)::INTEGER AS max_delay_days
    FROM (SELECT *, loaded_at::DATE - event_date AS delay FROM ({DATED_EVENTS_SQL}))
    WHERE event_date NOTNULL GROUP BY ALL"""

BACKFILL_PLAN_SQL = f"""
    WITH late AS (
        SELECT event_date AS day, count(*) AS missed FROM ({DATED_EVENTS_SQL})
        WHERE loaded_at >= '2018-05-01' AND loaded_at < '2018-05-29'
            AND loaded_at::DATE - event_date >= 10 GROUP BY ALL),
    starts AS (
        SELECT day AS first_day FROM late
        WHERE dayofmonth(day) = 1 OR day - 1 NOT IN (SELECT day FROM late))
    SELECT first_day, max(day) AS last_day, sum(missed) AS missed_rows
    FROM late ASOF JOIN starts ON day >= first_day GROUP BY ALL"""

_EARLIER_WINDOW = daily_totals_sql(daily_table_sql(Days.settled(PREVIOUS_RUN_DATE)))
LATE_DATA_IMPACT_SQL = f"""
    WITH was AS ({loaded_before(PREVIOUS_RUN_DATE, _EARLIER_WINDOW)}), now AS ({_EARLIER_WINDOW})
    SELECT cal_date, measure, coalesce(old, 0) AS published, new AS current,
           new - coalesce(old, 0) AS difference
    FROM (
        SELECT cal_date, unnest(['impr_all', 'click_all', 'gmb', 'spend_all']) AS measure,
               unnest([was.impr_all::BIGINT, was.click_all::BIGINT, was.gmb, was.spend_all]) AS old,
               unnest([now.impr_all::BIGINT, now.click_all::BIGINT, now.gmb, now.spend_all]) AS new
        FROM now LEFT JOIN was USING (cal_date))"""

TRAFFIC_SOURCE_CODES_SQL = """
    SELECT traffic_source, count(*) FILTER (kind = 'impression') AS impression_rows,
           count(*) FILTER (kind = 'click') AS click_rows,
           count(*) FILTER (kind = 'earning') AS earning_rows,
           coalesce(sum(earning_usd), 0) AS spend,
           coalesce(traffic_source BETWEEN 1 AND 3, false) AS mobile_for_traffic,
           coalesce(traffic_source <> 0, false) AS mobile_for_spend
    FROM (
        SELECT 'earning' AS kind, traffic_source, earning_usd FROM earnings
        UNION ALL SELECT 'impression', traffic_source, NULL FROM ad_impressions
        UNION ALL SELECT 'click', traffic_source, NULL FROM ad_clicks)
    GROUP BY traffic_source"""

KEY_STATISTICS_SQL = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_name, coalesce(sum(n), 0) AS row_count,
               count(*) AS distinct_keys,
               coalesce(sum(n) FILTER ({key.replace(",", " ISNULL OR ")} ISNULL), 0)
                   AS null_key_rows,
               coalesce(max(n), 0) AS largest_group
        FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY ALL)"""
    for table, key in (
        ("ad_impressions", "impression_date,program_id,publisher_id,tool_id"),
        ("ad_clicks", "click_date,program_id,publisher_id,tool_id"),
        ("ad_clicks", "click_id"),
        ("txn_lines", "txn_date,program_id,publisher_id"),
        ("earnings", "program_id,publisher_id,tool_id"),
        ("business_models", "publisher_id"),
    )
)

KEY_SKEW_REPORT_SQL = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{key_name}' AS key_name, sum(n) AS row_count,
               count(*) AS group_count, avg(n) AS mean_rows, max(n) AS max_rows,
               100 - 100 * (avg(n) / max(n)) AS skew_factor
        FROM (SELECT count(*) AS n FROM {table} GROUP BY {key}) HAVING count(*) > 0"""
    for table, date_column in (
        ("ad_impressions", "impression_date"),
        ("ad_clicks", "click_date"),
        ("earnings", "earning_date"),
    )
    for key_name, key in (
        ("publisher", "publisher_id"),
        ("day_tool", f"{date_column}, tool_id"),
        ("full", f"{date_column}, program_id, publisher_id, tool_id"),
    )
)

NULL_KEY_AUDIT_SQL = f"""
    SELECT cal_date, program_id, publisher_id, tool_id,
           CASE WHEN tool_id NOTNULL THEN 'publisher' WHEN publisher_id NOTNULL THEN 'tool'
                ELSE 'both' END AS missing,
           impr_all, click_all, gmb_desktop + gmb_mobile + gmb_other AS gmb, spend_all
    FROM ({DAILY_MEASURES_SQL}) WHERE tool_id ISNULL OR publisher_id ISNULL"""

UNKNOWN_ID_AUDIT_SQL = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS id_value,
               count(*) AS row_count
        FROM {table} ANTI JOIN {lookup} USING ({column}) WHERE {column} NOTNULL
        GROUP BY {column}"""
    for column, lookup, tables in (
        (
            "program_id",
            "programs",
            ("ad_impressions", "ad_clicks", "txn_lines", "earnings"),
        ),
        (
            "publisher_id",
            "publishers",
            ("ad_impressions", "ad_clicks", "txn_lines", "earnings"),
        ),
        ("tool_id", "tools", ("ad_impressions", "ad_clicks", "earnings")),
        ("category_code", "tool_categories", ("tools",)),
    )
    for table in tables
)

TOOL_ID_VARIANTS_SQL = f"""
    SELECT table_name, id_value AS tool_id, min(tools.tool_id) AS listed_tool_id, row_count
    FROM ({UNKNOWN_ID_AUDIT_SQL})
    JOIN tools ON ltrim(trim(id_value, ' '), '0') = ltrim(trim(tools.tool_id, ' '), '0')
    WHERE column_name = 'tool_id' GROUP BY table_name, id_value, row_count"""

LINE_KEY_COLLISIONS_SQL = f"""
    SELECT txn_id::VARCHAR || item_id::VARCHAR AS joined_key, count(DISTINCT txn_id) AS pair_count,
           count(*) AS row_count, min(txn_date) AS first_day, max(txn_date) AS last_day
    FROM txn_lines WHERE {AFFILIATE} AND joined_key NOTNULL
    GROUP BY joined_key HAVING pair_count > 1"""

REPEATED_MODEL_AUDIT_SQL = f"""
    WITH once AS (
        WITH business_models AS (FROM main.business_models LIMIT 0) {DAILY_HISTORY_SQL}),
    added AS (
        SELECT *, 1 AS sign FROM ({DAILY_HISTORY_SQL}) UNION ALL SELECT *, -1 FROM once)
    SELECT publisher_id, entry_count, coalesce(sum(sign * impr_all), 0) AS excess_impr_all,
           coalesce(sum(sign * click_all), 0) AS excess_click_all,
           coalesce(sum(sign * (gmb_desktop + gmb_mobile + gmb_other)), 0) AS excess_gmb,
           coalesce(sum(sign * spend_all), 0) AS excess_spend_all
    FROM (SELECT publisher_id, count(*) AS entry_count FROM business_models GROUP BY ALL)
    LEFT JOIN added USING (publisher_id)
    WHERE publisher_id NOTNULL AND entry_count > 1 GROUP BY ALL"""

REPEATED_LINE_AUDIT_SQL = f"""
    SELECT txn_id, item_id, count(*) AS row_count, count(*) FILTER (dup_flag = 0) AS original_rows,
           count(DISTINCT publisher_id) AS publisher_count, count(DISTINCT txn_date) AS day_count,
           coalesce(sum(counted), 0) AS counted_gmb,
           coalesce(sum(counted) - max(counted), 0) AS excess_gmb
    FROM (SELECT *, CASE WHEN dup_flag = 0 THEN coalesce(gmb, 0) END AS counted FROM txn_lines)
    WHERE {AFFILIATE} AND txn_id NOTNULL AND item_id NOTNULL
    GROUP BY ALL HAVING count(*) >= 2"""

REPEATED_CLICK_AUDIT_SQL = f"""
    SELECT click_id, click_rows, tool_count, count(channel_id) AS line_count,
           coalesce(sum(gmb) FILTER (dup_flag = 0), 0) AS gmb,
           coalesce(sum(gmb) FILTER (dup_flag = 0), 0) * (click_rows - 1) AS excess_gmb
    FROM (
        SELECT click_id, count(*) AS click_rows, count(DISTINCT [tool_id]) AS tool_count
        FROM ad_clicks WHERE click_id NOTNULL AND click_date NOTNULL
        GROUP BY ALL HAVING count(*) >= 2)
    LEFT JOIN (FROM txn_lines WHERE {AFFILIATE}) USING (click_id)
    GROUP BY click_id, click_rows, tool_count"""

_SPOT_CHECK_MEASURES = ", ".join(
    sales_aggregate(f"{measure}_{device}")
    for measure in SALES_FORMULAS
    for device in ("desktop", "mobile", "all")
)
SPOT_CHECK_TOOL_SQL = f"""
    SELECT txn_date AS cal_date, program_id, tool_id, {_SPOT_CHECK_MEASURES}
    FROM ({attributed_sql(SPOT_CHECK_WINDOW)}) WHERE tool_id = '11006' GROUP BY ALL"""

CONTROL_TOTALS_SQL = f"""
    WITH daily AS ({DAILY_HISTORY_SQL}),
    amounts (day, measure, source, report) AS (
        SELECT impression_date, 'impr_all', 1, 0 FROM ad_impressions
        WHERE reason_code = 0 AND impression_id NOTNULL
        UNION ALL SELECT click_date, 'click_all', 1, 0 FROM ad_clicks WHERE reason_code = 0
        UNION ALL SELECT txn_date, 'gmb', gmb, 0 FROM txn_lines WHERE {AFFILIATE} AND dup_flag = 0
        UNION ALL SELECT txn_date, 'igmb', igmb, 0 FROM txn_lines WHERE {AFFILIATE}
        UNION ALL SELECT earning_date, 'spend_all', earning_usd, 0 FROM earnings
        UNION ALL SELECT cal_date, 'impr_all', 0, impr_all FROM daily
        UNION ALL SELECT cal_date, 'click_all', 0, click_all FROM daily
        UNION ALL SELECT cal_date, 'gmb', 0, gmb_desktop + gmb_mobile + gmb_other FROM daily
        UNION ALL SELECT cal_date, 'igmb', 0, igmb_desktop + igmb_mobile + igmb_other FROM daily
        UNION ALL SELECT cal_date, 'spend_all', 0, spend_all FROM daily
        UNION ALL
        SELECT day::DATE, unnest(['impr_all', 'click_all', 'gmb', 'igmb', 'spend_all']), 0, 0
        FROM generate_series(DATE '{HISTORY_WINDOW.first}', DATE '{HISTORY_WINDOW.last}', INTERVAL 1 DAY) t (day))
    SELECT date_trunc('month', day)::DATE AS month_start, measure, sum(source) AS source_total,
           sum(report) AS report_total, sum(report) - sum(source) AS difference
    FROM amounts WHERE {date_range_sql("day", HISTORY_WINDOW)} GROUP BY ALL"""

LOADED_PERIODS_SQL = f"""
    SELECT report, period_date, count(*) AS row_count,
           min(period_date) OVER (PARTITION BY report) AS earliest_date
    FROM (
        SELECT 'daily' AS report, cal_date AS period_date FROM ({DAILY_HISTORY_SQL})
        UNION ALL SELECT 'weekly', week_end_date FROM ({WEEKLY_HISTORY_SQL}))
    GROUP BY report, period_date"""

REFRESH_AUDIT_SQL = f"""
    SELECT day::DATE AS cal_date, coalesce(t.row_count, 0) AS row_count,
           coalesce(t.impr_all, 0) AS impr_all, coalesce(t.click_all, 0) AS click_all,
           coalesce(t.gmb, 0) AS gmb, coalesce(t.spend_all, 0) AS spend_all,
           CASE WHEN t.row_count ISNULL THEN 'empty'
                WHEN t.impr_all = 0 OR t.click_all = 0 OR t.gmb = 0 OR t.spend_all = 0
                THEN 'partial' ELSE 'ok' END AS status
    FROM generate_series(DATE '{HISTORY_WINDOW.first}', DATE '{HISTORY_WINDOW.last}', INTERVAL 1 DAY) s (day)
    LEFT JOIN ({daily_totals_sql(DAILY_HISTORY_SQL)}) t ON t.cal_date = s.day"""


def differences_sql(key: str, measures: list[str], own: str, other: str) -> str:
    """Build SQL that compares two datasets in long format, one row per day, key and measure.

    Expects a ``sides`` relation whose boolean ``own`` column identifies each row's dataset.
    """
    totals_sql = " UNION ALL ".join(f"""SELECT cal_date, {key}, '{name}' AS measure,
                   coalesce(sum({name}) FILTER (own), 0)::DECIMAL(38, 2) AS {own},
                   coalesce(sum({name}) FILTER (NOT own), 0)::DECIMAL(38, 2) AS {other}
            FROM sides GROUP BY cal_date, {key}""" for name in measures)
    return f"SELECT *, {own} - {other} AS difference, {own} = {other} AS agrees FROM ({totals_sql})"


def _publisher_union_sql(days: Days) -> str:
    return f"""
        FROM (
            SELECT cal_date, publisher_id, click_all AS click_count,
                   gmb_desktop + gmb_mobile + gmb_other AS gmb, spend_all AS spend, true AS own
            FROM ({daily_table_sql(days)})
            UNION ALL SELECT *, false FROM publisher_daily_report)
        WHERE publisher_id <> -999 AND {date_range_sql("cal_date", days)}"""


RECONCILE_PUBLISHER_REPORT_SQL = (
    f"WITH sides AS ({_publisher_union_sql(REFRESH_WINDOW)}) "
    + (
        differences_sql(
            "publisher_id",
            ["click_count", "gmb", "spend"],
            "daily_value",
            "report_value",
        )
    )
)

PUBLISHER_REPORT_DISCREPANCIES_SQL = f"""
    WITH sums AS (
        SELECT cal_date, publisher_id, own, sum(click_count) AS clicks, sum(gmb) AS gmb,
               sum(spend) AS spend
        FROM ({_publisher_union_sql(HISTORY_WINDOW)}) GROUP BY ALL)
    SELECT cal_date, publisher_id,
           if(r.own ISNULL, 'stored_only', if(s.own ISNULL, 'report_only', 'differs')) AS status,
           coalesce(s.clicks, 0) AS stored_clicks, coalesce(r.clicks, 0) AS report_clicks,
           stored_clicks - report_clicks AS click_difference,
           coalesce(s.gmb, 0) AS stored_gmb, coalesce(r.gmb, 0) AS report_gmb,
           stored_gmb - report_gmb AS gmb_difference,
           coalesce(s.spend, 0) AS stored_spend, coalesce(r.spend, 0) AS report_spend,
           stored_spend - report_spend AS spend_difference
    FROM (FROM sums WHERE own) s
    FULL JOIN (FROM sums WHERE NOT own) r USING (cal_date, publisher_id)
    WHERE click_difference <> 0 OR gmb_difference <> 0 OR spend_difference <> 0"""
