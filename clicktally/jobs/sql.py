"""DuckDB reference queries that give the expected output of each job in tests."""

from datetime import date

from clicktally.defaults import (
    HISTORY_WINDOW,
    LEGACY_WINDOW,
    LONG_SALES_WINDOW,
    REFRESH_WINDOW,
)
from clicktally.periods import Days
from clicktally.plans.sql import (
    DAILY_HISTORY_SQL,
    TWO_DEVICES,
    WEEKLY_HISTORY_SQL,
    WEEKLY_SHARES_SQL,
    attributed_sql,
    daily_table_sql,
    impression_keyed_table_sql,
    weekly_summary_sql,
)

DATED_EVENTS_SQL = """
    SELECT 'ad_impressions' AS feed, impression_date AS event_date, loaded_at FROM ad_impressions
    UNION ALL SELECT 'ad_clicks', click_date, loaded_at FROM ad_clicks
    UNION ALL SELECT 'txn_lines', txn_date, loaded_at FROM txn_lines
    UNION ALL SELECT 'earnings', earning_date, loaded_at FROM earnings"""

CREATE_MONTH_TABLES_SQL = weekly_summary_sql(
    daily_table_sql(Days(date(2018, 4, 27), date(2018, 5, 27)))
)
REBUILD_HISTORY_SQL = DAILY_HISTORY_SQL
REBUILD_YEAR_ATTRIBUTED_SQL = daily_table_sql(
    Days(date(2018, 1, 1), date(2018, 5, 27)), match_test="tool_id NOTNULL"
)
REBUILD_SPLIT_WINDOWS_SQL = daily_table_sql(
    LONG_SALES_WINDOW, traffic_days=REFRESH_WINDOW
)
CREATE_LEGACY_ONE_SIDED_SQL = impression_keyed_table_sql(LEGACY_WINDOW)
WEEKLY_SUMMARY_SQL = WEEKLY_HISTORY_SQL
WEEKLY_SUMMARY_TWO_DEVICES_SQL = weekly_summary_sql(DAILY_HISTORY_SQL, TWO_DEVICES)
TOOL_HISTORY_SLICE_SQL = f"SELECT * FROM ({DAILY_HISTORY_SQL}) WHERE tool_id = '11006'"
EXPORT_DASHBOARD_EXTRACT_SQL = DAILY_HISTORY_SQL

TOOL_SCORECARD_SQL = f"""
    WITH figures AS (
        SELECT week_end_date, program_id, tool_id, count(DISTINCT cal_date) AS day_count,
               sum(impr_all) AS impr_all, sum(click_all) AS click_all,
               sum(gmb_desktop + gmb_mobile + gmb_other) AS gmb, sum(spend_all) AS spend_all
        FROM ({TOOL_HISTORY_SLICE_SQL}) JOIN retail_calendar USING (cal_date)
        WHERE cal_date BETWEEN '2018-04-27' AND '2018-05-27' GROUP BY ALL)
    SELECT week_end_date, program_id, program_name, day_count, impr_all, click_all, gmb, spend_all,
           click_all_share, gmb_all_share, igmb_all_share, txn_all_share, norb_all_share
    FROM figures JOIN ({WEEKLY_SHARES_SQL}) USING (week_end_date, program_id, tool_id)"""

LAND_EVENT_FEEDS_SQL = f"""
    SELECT feed, event_date, if(event_date ISNULL, 'quarantined', 'stored') AS status,
           count(*) AS row_count
    FROM ({DATED_EVENTS_SQL}) GROUP BY ALL"""

CLUSTERED_ATTRIBUTION_SQL = f"""
    SELECT tool_id, count(*) AS line_count, coalesce(sum(gmb) FILTER (dup_flag = 0), 0) AS gmb,
           coalesce(sum(igmb), 0) AS igmb
    FROM ({attributed_sql(HISTORY_WINDOW)}) GROUP BY ALL"""
