"""DuckDB SQL reference implementations of the analyses, used by the tests to verify results.

The ``EXACT_`` queries return exact values for checking the accuracy of approximate results.
"""

from clicktally.defaults import HISTORY_WINDOW
from clicktally.plans.sql import (
    AFFILIATE,
    CURRENT_BUSINESS_MODELS_SQL,
    DAILY_MEASURES_SQL,
    WEEKLY_HISTORY_SQL,
    attributed_sql,
    date_range_sql,
)

_SALES = f"(FROM txn_lines WHERE {AFFILIATE} AND dup_flag = 0 AND txn_date NOTNULL)"
_TOOL_USE = "(FROM ad_clicks WHERE reason_code = 0 AND publisher_id <> -999 AND tool_id NOTNULL)"
_KNOWN_IDS = "program_id <> -999 AND publisher_id <> -999"

_LAGGED_SALES = f"""(
    SELECT l.program_id, c.tool_id, (txn_date - click_date)::INTEGER AS lag, gmb
    FROM {_SALES} l
    JOIN (
        FROM ad_clicks WHERE click_date NOTNULL
        QUALIFY row_number() OVER (
            PARTITION BY click_id ORDER BY click_date, tool_id NULLS LAST) = 1
    ) c USING (click_id))"""

_ALL_DEVICE_MEASURES = f"""(
    SELECT cal_date, program_id, publisher_id, tool_id, impr_all, click_all, spend_all,
           gmb_desktop + gmb_mobile + gmb_other AS gmb,
           igmb_desktop + igmb_mobile + igmb_other AS igmb,
           txn_desktop + txn_mobile + txn_other AS txn,
           norb_desktop + norb_mobile + norb_other AS norb
    FROM ({DAILY_MEASURES_SQL}))"""


def _month_start_sql(column: str) -> str:
    return f"date_trunc('month', {column})::DATE"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def _normalize_label_sql(label: str) -> str:
    return f"coalesce(nullif(lower(trim({label}, ' ')), ''), 'unclassified')"


ATTRIBUTION_COVERAGE_SQL = f"""
    WITH classified AS (
        SELECT {_month_start_sql("txn_date")} AS month_start, program_id, gmb, CASE
            WHEN click_id ISNULL THEN 'no_click_id'
            WHEN NOT EXISTS (FROM ad_clicks c WHERE c.click_id = l.click_id AND click_date NOTNULL)
                THEN 'unknown_click'
            WHEN NOT EXISTS (
                FROM ad_clicks c WHERE c.click_id = l.click_id AND click_date >= txn_date - 365)
                THEN 'expired_click'
            WHEN NOT EXISTS (
                FROM ad_clicks c
                WHERE c.click_id = l.click_id AND click_date >= txn_date - 365 AND tool_id NOTNULL)
                THEN 'no_tool'
            ELSE 'attributed' END AS outcome
        FROM {_SALES} l)
    SELECT month_start, program_id, outcome, count(*) AS line_count, coalesce(sum(gmb), 0) AS gmb,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start, program_id) AS line_share
    FROM classified GROUP BY month_start, program_id, outcome"""

LOOKBACK_SENSITIVITY_SQL = f"""
    SELECT tool_id, lookback_days, count(*) FILTER (lag <= lookback_days) AS line_count,
           coalesce(sum(gmb) FILTER (lag <= lookback_days), 0) AS gmb,
           count(*) FILTER (lag <= lookback_days) / count(*) AS kept_share
    FROM (
        SELECT *, unnest([1, 7, 30, 90, 365]) AS lookback_days
        FROM {_LAGGED_SALES} WHERE lag BETWEEN 0 AND 365)
    GROUP BY tool_id, lookback_days"""

LOOKBACK_DRIFT_SQL = f"""
    SELECT {_month_start_sql("txn_date")} AS month_start, tool_id, sum(refreshed) AS refreshed_gmb,
           sum(rebuilt) AS rebuilt_gmb, sum(rebuilt) - sum(refreshed) AS difference
    FROM (
        SELECT txn_date, tool_id, 0 AS refreshed, coalesce(gmb, 0) AS rebuilt
        FROM ({attributed_sql(HISTORY_WINDOW, "dup_flag = 0")})
        UNION ALL
        SELECT txn_date, tool_id, coalesce(gmb, 0), 0
        FROM {_SALES} l LEFT JOIN ad_clicks c ON c.click_id = l.click_id
            AND click_date BETWEEN txn_date - 365 AND least(txn_date + 8, DATE '{HISTORY_WINDOW.last}')
        WHERE {date_range_sql("txn_date", HISTORY_WINDOW)})
    GROUP BY ALL HAVING sum(rebuilt) <> sum(refreshed)"""

CLICK_TO_SALE_LAG_SQL = f"""
    SELECT program_id, tool_id, count(*) AS line_count,
           count(*) FILTER (lag < 0) AS before_click_count, avg(lag) AS mean_lag,
           list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
           list(lag ORDER BY lag)[(9 * count(*) + 9) // 10] AS p90_lag, max(lag) AS max_lag
    FROM {_LAGGED_SALES} GROUP BY ALL"""

ALLOCATE_UNATTRIBUTED_SALES_SQL = f"""
    WITH weekly AS (
        SELECT week_end_date, program_id, publisher_id, tool_id, sum(gmb) AS gmb,
               sum(click_all) AS clicks
        FROM {_ALL_DEVICE_MEASURES} JOIN retail_calendar USING (cal_date) GROUP BY ALL),
    pooled AS (
        SELECT *, sum(if(tool_id ISNULL, gmb, 0)) OVER publisher AS pool,
               sum(if(tool_id ISNULL, 0, clicks)) OVER publisher AS tool_clicks
        FROM weekly WINDOW publisher AS (PARTITION BY week_end_date, program_id, publisher_id))
    SELECT week_end_date, program_id, tool_id, sum(gmb) AS direct_gmb,
           sum(CASE WHEN tool_clicks = 0 THEN gmb WHEN tool_id ISNULL THEN 0
                    ELSE gmb + pool::DOUBLE * clicks / tool_clicks END) AS allocated_gmb
    FROM pooled GROUP BY ALL"""

TOOL_FUNNEL_WEEKLY_SQL = f"""
    SELECT *, {_safe_divide_sql("click_all", "impr_all")} AS click_rate,
           {_safe_divide_sql("txn", "click_all")} AS conversion_rate,
           {_safe_divide_sql("spend_all", "click_all")} AS cost_per_click,
           {_safe_divide_sql("igmb", "spend_all")} AS return_on_spend
    FROM (
        SELECT week_end_date, tool_id, tool_name, category_name, sum(impr_all) AS impr_all,
               sum(click_all) AS click_all, sum(txn) AS txn, sum(gmb) AS gmb, sum(igmb) AS igmb,
               sum(spend_all) AS spend_all
        FROM {_ALL_DEVICE_MEASURES}
        JOIN retail_calendar USING (cal_date)
        LEFT JOIN tools USING (tool_id)
        LEFT JOIN tool_categories USING (category_code)
        GROUP BY ALL)"""

_ROLLUP_LEVELS = " UNION ALL ".join(
    f"""SELECT month_start, '{level}' AS level, {program} AS program_id,
               {category} AS category_name, {tool} AS tool_id, sum(impr_all) AS impr_all,
               sum(click_all) AS click_all, sum(gmb) AS gmb, sum(igmb) AS igmb, sum(txn) AS txn,
               sum(norb) AS norb, sum(spend_all) AS spend_all
        FROM categorised GROUP BY ALL"""
    for level, program, category, tool in (
        ("tool", "program_id", "category_name", "tool_id"),
        ("category", "program_id", "category_name", "NULL"),
        ("program", "program_id", "NULL", "NULL"),
        ("total", "NULL", "NULL", "NULL"),
    )
)
CATEGORY_ROLLUP_SQL = f"""
    WITH categorised AS (
        SELECT *, {_month_start_sql("cal_date")} AS month_start
        FROM {_ALL_DEVICE_MEASURES}
        LEFT JOIN tools USING (tool_id)
        LEFT JOIN tool_categories USING (category_code))
    {_ROLLUP_LEVELS}"""

TOOL_PERIOD_COMPARISON_SQL = f"""
    WITH summary AS (
        SELECT week_end_date, program_id, tool_id, click_all,
               gmb_desktop + gmb_mobile + gmb_other AS gmb
        FROM ({WEEKLY_HISTORY_SQL}))
    SELECT s.*, w.click_all AS click_all_last_week, w.gmb AS gmb_last_week,
           y.click_all AS click_all_last_year, y.gmb AS gmb_last_year,
           {_safe_divide_sql("s.gmb - w.gmb", "abs(w.gmb)")} AS gmb_week_change,
           {_safe_divide_sql("s.gmb - y.gmb", "abs(y.gmb)")} AS gmb_year_change
    FROM summary s
    LEFT JOIN summary w ON w.week_end_date = s.week_end_date - 7
        AND w.program_id = s.program_id AND w.tool_id IS NOT DISTINCT FROM s.tool_id
    LEFT JOIN summary y ON y.week_end_date = s.week_end_date - 364
        AND y.program_id = s.program_id AND y.tool_id IS NOT DISTINCT FROM s.tool_id"""

TOOL_OVERLAP_SQL = f"""
    WITH uses AS (
        SELECT publisher_id, tool_id, count(*) OVER (PARTITION BY tool_id) AS reach
        FROM {_TOOL_USE} GROUP BY publisher_id, tool_id)
    SELECT a.tool_id AS tool_a, b.tool_id AS tool_b, a.reach AS publishers_a,
           b.reach AS publishers_b, count(*) AS shared_publishers,
           count(*) / (a.reach + b.reach - count(*)) AS overlap
    FROM uses a JOIN uses b ON a.publisher_id = b.publisher_id AND a.tool_id < b.tool_id
    GROUP BY a.tool_id, b.tool_id, a.reach, b.reach"""

_LIFT_STEPS = ", ".join(
    f"""factors_{step} AS MATERIALIZED (
            SELECT publisher_id, (1 + sum(y)) / (1 + (FROM rate) * sum(n * lift)) AS factor
            FROM pairs JOIN lifts_{step - 1} USING (tool_id) GROUP BY publisher_id),
        lifts_{step} AS MATERIALIZED (
            SELECT tool_id, sum(n) AS click_count, sum(y) AS converted_count,
                   (1 + sum(y)) / (1 + (FROM rate) * sum(n * factor)) AS lift
            FROM pairs JOIN factors_{step} USING (publisher_id) GROUP BY tool_id)"""
    for step in range(1, 11)
)
TOOL_CONVERSION_LIFT_SQL = f"""
    WITH pairs AS MATERIALIZED (
        SELECT publisher_id, tool_id, count(DISTINCT click_id) AS n,
               count(DISTINCT click_id)
                   FILTER (click_id IN (SELECT click_id FROM txn_lines WHERE channel_id = 6)) AS y
        FROM {_TOOL_USE} WHERE click_id NOTNULL GROUP BY publisher_id, tool_id),
    rate AS MATERIALIZED (SELECT sum(y) / sum(n) FROM pairs),
    lifts_0 AS (SELECT DISTINCT tool_id, 1::DOUBLE AS lift FROM pairs),
    {_LIFT_STEPS}
    SELECT * FROM lifts_10"""

TOP_PUBLISHERS_SQL = f"""
    SELECT week_end_date, program_id,
           (row_number() OVER (program_week ORDER BY gmb DESC, publisher_id))::INTEGER AS position,
           publisher_id, publisher_name, gmb,
           {_safe_divide_sql("gmb", "sum(gmb) OVER program_week")} AS gmb_share
    FROM (
        SELECT week_end_date, program_id, publisher_id, coalesce(sum(gmb), 0) AS gmb
        FROM {_SALES} JOIN retail_calendar ON cal_date = txn_date
        WHERE program_id NOTNULL GROUP BY ALL)
    LEFT JOIN publishers USING (publisher_id)
    WINDOW program_week AS (PARTITION BY week_end_date, program_id)
    QUALIFY position <= 10"""

PUBLISHER_ACTIVITY_SQL = f"""
    SELECT publisher_id, cal_date, sum(clicks) AS click_count, coalesce(sum(gmb), 0) AS gmb,
           coalesce(sum(spend), 0) AS spend
    FROM (
        SELECT publisher_id, click_date, 1, 0, 0 FROM ad_clicks WHERE reason_code = 0
        UNION ALL SELECT publisher_id, txn_date, 0, gmb, 0 FROM {_SALES}
        UNION ALL SELECT publisher_id, earning_date, 0, 0, earning_usd FROM earnings
    ) t (publisher_id, cal_date, clicks, gmb, spend)
    WHERE publisher_id <> -999 AND cal_date NOTNULL GROUP BY ALL"""

PUBLISHER_DAILY_TREND_SQL = f"""
    SELECT *, sum(click_count) OVER recent AS click_count_28d, sum(gmb) OVER recent AS gmb_28d,
           sum(spend) OVER recent AS spend_28d, sum(click_count) OVER this_year AS click_count_ytd,
           sum(gmb) OVER this_year AS gmb_ytd, sum(spend) OVER this_year AS spend_ytd
    FROM ({PUBLISHER_ACTIVITY_SQL})
    WINDOW recent AS (PARTITION BY publisher_id ORDER BY cal_date RANGE INTERVAL 27 DAY PRECEDING),
           this_year AS (PARTITION BY publisher_id, year(cal_date) ORDER BY cal_date)"""

PUBLISHER_CONCENTRATION_SQL = f"""
    SELECT publisher_id, row_number() OVER best_first AS position, gmb,
           {_safe_divide_sql("gmb", "sum(gmb) OVER ()")} AS gmb_share,
           {_safe_divide_sql("sum(gmb) OVER best_first", "sum(gmb) OVER ()")} AS cumulative_share
    FROM (SELECT publisher_id, sum(gmb) AS gmb FROM {_SALES} GROUP BY ALL) WHERE gmb > 0
    WINDOW best_first AS (ORDER BY gmb DESC, publisher_id)"""

PUBLISHER_COHORTS_SQL = f"""
    WITH active AS (
        SELECT publisher_id, {_month_start_sql("click_date")} AS month_start FROM ad_clicks
        WHERE reason_code = 0 AND publisher_id <> -999 AND click_date NOTNULL),
    starts AS (SELECT publisher_id, min(month_start) AS cohort_month FROM active GROUP BY ALL),
    sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM starts GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
           cohort_size, count(DISTINCT publisher_id) AS active_publishers, count(*) AS click_count,
           count(DISTINCT publisher_id) / cohort_size AS retention
    FROM active JOIN starts USING (publisher_id) JOIN sizes USING (cohort_month)
    GROUP BY cohort_month, month_start, cohort_size"""

LINKED_PUBLISHER_GROUPS_SQL = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT l.publisher_id AS a, c.publisher_id AS b
        FROM txn_lines l JOIN ad_clicks c USING (click_id)
        WHERE channel_id = 6 AND -999 NOT IN (l.publisher_id, c.publisher_id)
            AND l.publisher_id <> c.publisher_id),
    both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
    reaches (publisher_id, other) AS (
        SELECT a, a FROM both_ways
        UNION SELECT b, other FROM reaches JOIN both_ways ON a = publisher_id WHERE other < b)
    SELECT publisher_id, min(other) AS group_id,
           count(*) OVER (PARTITION BY min(other)) AS group_size
    FROM reaches GROUP BY publisher_id"""

SALES_BY_MODEL_IN_FORCE_SQL = f"""
    SELECT {_month_start_sql("txn_date")} AS month_start, {_normalize_label_sql("in_force")} AS business_model,
           count(DISTINCT publisher_id) AS publisher_count, count(*) AS line_count,
           coalesce(sum(gmb), 0) AS gmb
    FROM (
        SELECT *, (
            SELECT business_model FROM business_models m
            WHERE m.publisher_id = l.publisher_id
                AND (updated_at ISNULL OR updated_at::DATE <= txn_date)
            ORDER BY updated_at DESC NULLS LAST, business_model DESC NULLS LAST LIMIT 1) AS in_force
        FROM {_SALES} l)
    GROUP BY ALL"""

BUSINESS_MODEL_RETURNS_SQL = f"""
    SELECT *, {_safe_divide_sql("igmb", "spend")} AS return_on_spend,
           {_safe_divide_sql("spend", "norb")} AS cost_per_norb
    FROM (
        SELECT {_month_start_sql("day")} AS month_start, {_normalize_label_sql("business_model")} AS business_model,
               {_normalize_label_sql("sub_business_model")} AS sub_business_model, coalesce(sum(gmb), 0) AS gmb,
               coalesce(sum(igmb), 0) AS igmb, count(*) FILTER (buyer_type IN (1, 2)) AS norb,
               coalesce(sum(spend), 0) AS spend
        FROM (
            SELECT publisher_id, txn_date, if(dup_flag = 0, gmb, 0), igmb, buyer_type, 0
            FROM txn_lines WHERE channel_id = 6
            UNION ALL SELECT publisher_id, earning_date, 0, 0, NULL, earning_usd FROM earnings
        ) t (publisher_id, day, gmb, igmb, buyer_type, spend)
        LEFT JOIN ({CURRENT_BUSINESS_MODELS_SQL}) USING (publisher_id)
        WHERE publisher_id <> -999 AND day NOTNULL GROUP BY ALL)"""

SPEND_WITHOUT_ACTIVITY_SQL = f"""
    SELECT week_end_date, program_id, publisher_id, count(*) AS earning_rows,
           sum(earning_usd) AS spend
    FROM earnings JOIN retail_calendar ON cal_date = earning_date
    ANTI JOIN (FROM ad_clicks JOIN retail_calendar ON cal_date = click_date WHERE reason_code = 0)
        USING (week_end_date, program_id, publisher_id)
    ANTI JOIN (FROM txn_lines JOIN retail_calendar ON cal_date = txn_date WHERE channel_id = 6)
        USING (week_end_date, program_id, publisher_id)
    WHERE {_KNOWN_IDS} GROUP BY ALL HAVING sum(earning_usd) > 0"""

SPEND_RESPONSE_FIT_SQL = f"""
    WITH observations AS (
        SELECT program_id, coalesce(sum(x), 0)::DOUBLE AS x, coalesce(sum(y), 0)::DOUBLE AS y
        FROM (
            SELECT earning_date, program_id, publisher_id, earning_usd, 0 FROM earnings
            UNION ALL
            SELECT txn_date, program_id, publisher_id, 0, igmb FROM txn_lines WHERE channel_id = 6
        ) t (cal_date, program_id, publisher_id, x, y)
        JOIN retail_calendar USING (cal_date)
        WHERE {_KNOWN_IDS} GROUP BY week_end_date, program_id, publisher_id)
    SELECT program_id, count(*) AS observation_count,
           if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS slope,
           avg(y) - slope * avg(x) AS intercept,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y) ** 2, NULL) AS r_squared
    FROM observations GROUP BY program_id"""

INVALID_TRAFFIC_RATES_SQL = f"""
    WITH traffic AS (
        SELECT {_month_start_sql("day")} AS month_start, coalesce(publisher_id, -999) AS publisher_id,
               clicked, reason_code, (reason_code IS DISTINCT FROM 0)::INTEGER AS rejected
        FROM (
            SELECT impression_date, publisher_id, false, reason_code FROM ad_impressions
            UNION ALL SELECT click_date, publisher_id, true, reason_code FROM ad_clicks
        ) t (day, publisher_id, clicked, reason_code)
        WHERE day NOTNULL),
    reasons AS (
        SELECT month_start, publisher_id, reason_code AS top_click_reason
        FROM traffic WHERE clicked AND reason_code <> 0
        GROUP BY month_start, publisher_id, reason_code
        QUALIFY row_number() OVER (
            PARTITION BY month_start, publisher_id ORDER BY count(*) DESC, reason_code) = 1)
    SELECT month_start, publisher_id, count(*) FILTER (NOT clicked) AS impression_rows,
           count(*) FILTER (clicked) AS click_rows,
           avg(rejected) FILTER (NOT clicked) AS impression_reject_rate,
           avg(rejected) FILTER (clicked) AS click_reject_rate, top_click_reason
    FROM traffic LEFT JOIN reasons USING (month_start, publisher_id) GROUP BY ALL"""

DAILY_CLICK_ANOMALIES_SQL = """
    WITH counts AS (
        SELECT coalesce(program_id, -999) AS program_id, click_date AS cal_date, count(*) AS n
        FROM ad_clicks WHERE reason_code = 0 AND click_date NOTNULL GROUP BY ALL),
    days AS (
        SELECT program_id,
               unnest(generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY))::DATE
                   AS cal_date
        FROM counts GROUP BY program_id),
    series AS (
        SELECT program_id, cal_date, coalesce(n, 0) AS n
        FROM days LEFT JOIN counts USING (program_id, cal_date))
    SELECT d.program_id, d.cal_date, d.n AS click_count, avg(b.n) AS baseline_mean,
           stddev_samp(b.n) AS baseline_stddev, (d.n - avg(b.n)) / stddev_samp(b.n) AS z_score
    FROM series d JOIN series b
        ON b.program_id = d.program_id AND b.cal_date BETWEEN d.cal_date - 28 AND d.cal_date - 1
    GROUP BY d.program_id, d.cal_date, d.n
    HAVING count(*) = 28 AND min(b.n) < max(b.n) AND abs(round(z_score, 6)) > 3"""

HEAVY_PUBLISHER_TOOLS_SQL = """
    SELECT coalesce(publisher_id, -999) AS publisher_id, tool_id, count(*) AS estimated_rows,
           sum(count(*)) OVER () AS total_rows
    FROM ad_impressions WHERE reason_code = 0 GROUP BY 1, 2
    QUALIFY 200 * estimated_rows >= total_rows"""

EXACT_WEEKLY_LINES_SQL = f"""
    SELECT week_end_date, program_id, count(*) AS row_count,
           count(DISTINCT (txn_id, item_id)) AS distinct_lines,
           count(DISTINCT item_id) AS distinct_items
    FROM txn_lines JOIN retail_calendar ON cal_date = txn_date
    WHERE {AFFILIATE} AND txn_id NOTNULL AND item_id NOTNULL GROUP BY ALL"""

EXACT_PUBLISHER_REACH_SQL = f"""
    SELECT week_end_date, tool_id, count(*) AS click_count,
           count(DISTINCT publisher_id) AS active_publishers
    FROM {_TOOL_USE} JOIN (SELECT DISTINCT week_end_date FROM retail_calendar)
        ON click_date BETWEEN week_end_date - 27 AND week_end_date
    GROUP BY ALL"""

EXACT_SALE_VALUES_SQL = f"""
    SELECT program_id,
           CASE WHEN device_type = 1 THEN 'desktop' WHEN device_type IN (2, 3) THEN 'mobile'
                WHEN device_type ISNULL THEN 'unknown' ELSE 'other' END AS device,
           list(gmb::DOUBLE ORDER BY gmb) AS sorted_values
    FROM txn_lines WHERE {AFFILIATE} AND dup_flag = 0 AND gmb NOTNULL GROUP BY ALL"""
