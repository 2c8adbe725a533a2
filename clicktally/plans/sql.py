"""DuckDB SQL reference implementation of the daily table and its components, used by the tests.

The queries are deliberately naive: they join every duplicate of a click, count distinct values
directly, and merge with full outer joins.
"""

from datetime import date

from clicktally.defaults import HISTORY_WINDOW, REFRESH_WINDOW
from clicktally.periods import ALL_DATES, Days
from clicktally.sources.schemas import FEED_DATE_COLUMNS

KEY = ("cal_date", "program_id", "publisher_id", "tool_id")
AFFILIATE = "channel_id = 6 AND publisher_id <> -999"
DEVICE_TESTS = {
    "desktop": "device_type = 1",
    "mobile": "device_type IN (2, 3)",
    "other": "device_type NOT IN (1, 2, 3)",
    "no_device": "device_type IS NULL",
    "all": "true",
}
THREE_DEVICES = ("desktop", "mobile", "other")
TWO_DEVICES = ("desktop", "mobile")
SALES_FORMULAS = {
    "gmb": "coalesce(sum(gmb) FILTER (dup_flag = 0 AND {}), 0)",
    "igmb": "coalesce(sum(igmb) FILTER ({}), 0)",
    "txn": "count(DISTINCT (txn_id, item_id)) FILTER (txn_id NOTNULL AND item_id NOTNULL AND {})",
    "norb": "count(*) FILTER (buyer_type IN (1, 2) AND {})",
}


def date_range_sql(column: str, days: Days) -> str:
    """Build a predicate that checks whether a date column is within ``days``."""
    return f"{column} BETWEEN '{days.first or '-infinity'}' AND '{days.last or 'infinity'}'"


def loaded_before(day: date, query: str) -> str:
    """Wrap ``query`` so that it reads only events loaded before the start of ``day``."""
    feed_ctes = (
        f"{feed} AS (FROM main.{feed} WHERE loaded_at < '{day}')"
        for feed in FEED_DATE_COLUMNS
    )
    return f"WITH {', '.join(feed_ctes)} SELECT * FROM ({query})"


def sales_column_names(devices: tuple[str, ...]) -> list[str]:
    """Return the sales column names for the given devices."""
    return [f"{kind}_{device}" for device in devices for kind in SALES_FORMULAS]


def sales_aggregate(name: str) -> str:
    """Build the aggregate expression for a sales column such as ``gmb_mobile``."""
    kind, device = name.split("_", 1)
    return f"{SALES_FORMULAS[kind].format(DEVICE_TESTS[device])} AS {name}"


def attributed_sql(days: Days, line_test: str = "true") -> str:
    """Build a query that left joins the affiliate lines in ``days`` to every eligible click row."""
    return f"""
        SELECT l.*, c.tool_id, c.click_date
        FROM (FROM txn_lines WHERE {AFFILIATE} AND {date_range_sql("txn_date", days)} AND {line_test}) l
        LEFT JOIN (FROM ad_clicks WHERE {date_range_sql("click_date", days.widened(before=365))}) c
            ON c.click_id = l.click_id"""


def sales_sql(days: Days, line_test: str = "true", match_test: str = "true") -> str:
    """Build a query that aggregates sales by device for each key."""
    return f"""
        SELECT txn_date AS cal_date, program_id, publisher_id, tool_id,
               {", ".join(map(sales_aggregate, sales_column_names(THREE_DEVICES)))}
        FROM ({attributed_sql(days, line_test)}) WHERE {match_test} GROUP BY ALL"""


def spend_sql(days: Days) -> str:
    """Build a query that aggregates spend by device for each key."""
    return f"""
        SELECT earning_date AS cal_date, program_id, publisher_id, tool_id,
               coalesce(sum(earning_usd) FILTER (traffic_source <> 0), 0) AS spend_mobile,
               coalesce(sum(earning_usd) FILTER (traffic_source = 0), 0) AS spend_desktop,
               coalesce(sum(earning_usd), 0) AS spend_all
        FROM earnings WHERE {date_range_sql("earning_date", days)} GROUP BY ALL"""


def _counts_sql(
    table: str, date_column: str, prefix: str, count_expr: str, days: Days
) -> str:
    return f"""
        SELECT {date_column} AS cal_date, coalesce(program_id, -999) AS program_id,
               coalesce(publisher_id, -999) AS publisher_id, tool_id,
               count(*) FILTER (traffic_source BETWEEN 1 AND 3) AS {prefix}_mobile,
               count({count_expr}) AS {prefix}_all
        FROM {table} WHERE reason_code = 0 AND {date_range_sql(date_column, days)}
        GROUP BY ALL HAVING count({count_expr}) > 0"""


def _groups_sql(days: Days, traffic_days: Days, match_test: str = "true") -> str:
    impressions_query = _counts_sql(
        "ad_impressions", "impression_date", "impr", "impression_id", traffic_days
    )
    return f"""
        shown AS ({impressions_query}),
        clicked AS ({_counts_sql("ad_clicks", "click_date", "click", "*", traffic_days)}),
        sold AS ({sales_sql(days, match_test=match_test)}),
        paid AS ({spend_sql(days)})"""


def _coalesce_keys_sql(*groups: str) -> list[str]:
    return [
        f"coalesce({', '.join(f'{group}.{name}' for group in groups)})" for name in KEY
    ]


def _join_condition_sql(group: str, *other_groups: str) -> str:
    key_pairs = zip(_coalesce_keys_sql(group), _coalesce_keys_sql(*other_groups))
    return " AND ".join(
        f"{left} IS NOT DISTINCT FROM {right}" for left, right in key_pairs
    )


def _merged_columns_sql(key_groups: tuple[str, ...], measures: list[str]) -> str:
    key_exprs = (
        f"{expr} AS {name}" for expr, name in zip(_coalesce_keys_sql(*key_groups), KEY)
    )
    return ", ".join(
        [*key_exprs, *(f"coalesce({name}, 0) AS {name}" for name in measures)]
    )


_ALL_GROUPS = ("shown", "clicked", "sold", "paid")
_TRAFFIC = ["impr_mobile", "impr_all", "click_mobile", "click_all"]
_SPEND = ["spend_mobile", "spend_desktop", "spend_all"]
_MEASURES = _TRAFFIC + sales_column_names(THREE_DEVICES) + _SPEND


def _labelled_sql(measures_query: str, devices: tuple[str, ...]) -> str:
    sales_exprs = (
        name if name.endswith("_other") else f"{name}, 0::BIGINT AS {name}_reserved"
        for name in sales_column_names(devices)
    )
    return f"""
        SELECT cal_date, program_id, program_name, publisher_id, publisher_name, business_model,
               sub_business_model, tool_id, tool_name, category_name,
               {", ".join([*_TRAFFIC, *sales_exprs, *_SPEND])}
        FROM ({measures_query})
        LEFT JOIN programs USING (program_id)
        LEFT JOIN publishers USING (publisher_id)
        LEFT JOIN business_models USING (publisher_id)
        LEFT JOIN tools USING (tool_id)
        LEFT JOIN tool_categories USING (category_code)"""


def _one_row_per_key_sql(days: Days) -> str:
    return f"""
        WITH {_groups_sql(days, days)}
        SELECT {_merged_columns_sql(_ALL_GROUPS, _MEASURES)}
        FROM shown
        FULL JOIN clicked ON {_join_condition_sql("clicked", "shown")}
        FULL JOIN sold ON {_join_condition_sql("sold", "shown", "clicked")}
        FULL JOIN paid ON {_join_condition_sql("paid", "shown", "clicked", "sold")}"""


def daily_table_sql(
    days: Days,
    traffic_days: Days | None = None,
    match_test: str = "true",
    devices: tuple[str, ...] = THREE_DEVICES,
) -> str:
    """Build the daily table query. Spend is joined only to rows with both traffic and sales."""
    measures_query = f"""
        WITH {_groups_sql(days, traffic_days or days, match_test)}
        SELECT {_merged_columns_sql(_ALL_GROUPS, _MEASURES)}
        FROM shown
        FULL JOIN clicked ON {_join_condition_sql("clicked", "shown")}
        FULL JOIN sold ON {_join_condition_sql("sold", "shown", "clicked")}
        FULL JOIN paid ON {_join_condition_sql("paid", "shown", "clicked")} AND {_join_condition_sql("paid", "sold")}"""
    return _labelled_sql(measures_query, devices)


def impression_keyed_table_sql(
    days: Days, devices: tuple[str, ...] = THREE_DEVICES
) -> str:
    """Build the query for the oldest daily table variant, whose keys come from impressions only."""
    measures_query = f"""
        WITH {_groups_sql(days, days)}
        SELECT DISTINCT {_merged_columns_sql(("shown",), _TRAFFIC + sales_column_names(devices) + _SPEND)}
        FROM shown
        FULL JOIN clicked ON {_join_condition_sql("clicked", "shown")}
        FULL JOIN sold ON {_join_condition_sql("sold", "shown")}
        FULL JOIN paid ON {_join_condition_sql("paid", "shown")} AND {_join_condition_sql("paid", "sold")}"""
    return _labelled_sql(measures_query, devices)


def weekly_measure_names(devices: tuple[str, ...] = THREE_DEVICES) -> list[str]:
    """Return the measure column names of the weekly summary, in order."""
    traffic_columns = ["click_mobile", "click_all", "impr_mobile", "impr_all"]
    return [
        *traffic_columns,
        *sales_column_names(devices),
        "spend_mobile",
        "spend_desktop",
    ]


def weekly_summary_sql(daily: str, devices: tuple[str, ...] = THREE_DEVICES) -> str:
    """Build the weekly summary query over ``daily`` by joining tool totals to program totals."""
    measures = weekly_measure_names(devices)
    return f"""
        WITH weeks AS (FROM ({daily}) JOIN retail_calendar USING (cal_date))
        FROM (
            SELECT week_end_date, program_id, program_name, tool_id, tool_name, category_name,
                   {", ".join(f"sum({name}) AS {name}" for name in measures)}
            FROM weeks GROUP BY ALL)
        JOIN (
            SELECT week_end_date, program_id,
                   {", ".join(f"sum({name}) AS tot_{name}" for name in measures)}
            FROM weeks GROUP BY ALL) USING (week_end_date, program_id)"""


def _share(name: str, *columns: str) -> str:
    denominator = " + ".join(f"tot_{column}" for column in columns)
    return f"({' + '.join(columns)})::DOUBLE / nullif({denominator}, 0)::DOUBLE AS {name}_share"


def _device_shares_sql(kind: str) -> str:
    desktop = f"{kind}_desktop"
    mobile = f"{kind}_mobile"
    combined_share = _share(f"{kind}_all", desktop, mobile)
    return f"{_share(desktop, desktop)}, {_share(mobile, mobile)}, {combined_share}"


DAILY_FACT_SQL = daily_table_sql(REFRESH_WINDOW)
DAILY_HISTORY_SQL = daily_table_sql(HISTORY_WINDOW)
WEEKLY_HISTORY_SQL = weekly_summary_sql(DAILY_HISTORY_SQL)

DAILY_MEASURES_SQL = _one_row_per_key_sql(ALL_DATES)

FIRST_DELIVERIES_SQL = """
    SELECT * FROM ad_clicks WHERE click_id NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY click_id
        ORDER BY loaded_at, tool_id NULLS LAST, click_ts NULLS LAST, click_date NULLS LAST,
                 program_id NULLS LAST, publisher_id NULLS LAST, traffic_source NULLS LAST,
                 reason_code NULLS LAST) = 1"""

CURRENT_BUSINESS_MODELS_SQL = """
    SELECT * FROM business_models WHERE publisher_id NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY publisher_id
        ORDER BY updated_at DESC NULLS LAST, business_model DESC NULLS LAST,
                 sub_business_model DESC NULLS LAST) = 1"""


def deduplicated_table_sql(days: Days) -> str:
    """Build the daily table query with one row per key, using each event's first delivery."""
    return f"""
        WITH firsts AS ({FIRST_DELIVERIES_SQL}), entries AS ({CURRENT_BUSINESS_MODELS_SQL})
        SELECT * FROM (
            WITH ad_clicks AS (FROM firsts UNION ALL FROM main.ad_clicks WHERE click_id ISNULL),
            ad_impressions AS ({_deduplicate_feed_sql("ad_impressions", "impression_id ISNULL")}),
            txn_lines AS ({_deduplicate_feed_sql("txn_lines", "txn_id ISNULL OR item_id ISNULL")}),
            business_models AS (FROM entries)
            {_labelled_sql(_one_row_per_key_sql(days), THREE_DEVICES)})"""


def _deduplicate_feed_sql(feed: str, null_id_predicate: str) -> str:
    select_body = f"* EXCLUDE (loaded_at) FROM main.{feed} WHERE"
    return f"SELECT DISTINCT {select_body} NOT ({null_id_predicate}) UNION ALL SELECT {select_body} {null_id_predicate}"


DAILY_FACT_DEDUPLICATED_SQL = deduplicated_table_sql(REFRESH_WINDOW)

DAILY_TRAFFIC_SQL = f"""
    WITH {_groups_sql(ALL_DATES, ALL_DATES)}
    SELECT {_merged_columns_sql(("shown", "clicked"), _TRAFFIC)}
    FROM shown FULL JOIN clicked ON {_join_condition_sql("clicked", "shown")}"""

ATTRIBUTE_SALES_SQL = f"""
    SELECT txn_id, item_id, txn_date, program_id, publisher_id, click_id, device_type, dup_flag,
           buyer_type, gmb, igmb, tool_id, click_date
    FROM ({attributed_sql(HISTORY_WINDOW)})"""

DAILY_SALES_BY_DEVICE_SQL = sales_sql(HISTORY_WINDOW)
SAME_CLIENT_SALES_SQL = sales_sql(
    HISTORY_WINDOW, line_test="client_id = global_client_id"
)

ALL_DEVICE_TOTALS_SQL = f"""
    SELECT txn_date AS cal_date, program_id, tool_id,
           {", ".join(map(sales_aggregate, sales_column_names(("all", "no_device"))))}
    FROM ({attributed_sql(HISTORY_WINDOW)}) GROUP BY ALL"""

INCREMENTAL_BUYERS_SQL = f"""
    SELECT txn_date AS cal_date, program_id, publisher_id, tool_id,
           count(*) FILTER (buyer_type IN (1, 2)) AS norb,
           coalesce(sum(incr_factor) FILTER (buyer_type IN (1, 2)), 0) AS inorb
    FROM ({attributed_sql(HISTORY_WINDOW)}) GROUP BY ALL"""

DAILY_SPEND_SQL = spend_sql(ALL_DATES)

SPEND_BY_DEVICE_LABEL_SQL = """
    SELECT earning_date AS cal_date, program_id, publisher_id, tool_id,
           if(traffic_source <> 0, 'Mobile', 'Desktop') AS device,
           coalesce(sum(earning_usd), 0) AS spend
    FROM earnings WHERE earning_date NOTNULL GROUP BY ALL"""

WEEKLY_SHARES_SQL = f"""
    SELECT week_end_date, program_id, program_name, tool_id, tool_name, category_name,
           {_share("click_mobile", "click_mobile")}, {_share("click_all", "click_all")},
           {", ".join(map(_device_shares_sql, SALES_FORMULAS))}
    FROM ({WEEKLY_HISTORY_SQL})"""

WEEKLY_BY_PROGRAM_SQL = f"""
    SELECT DISTINCT week_end_date, program_id, program_name,
           {", ".join(f"tot_{name} AS {name}" for name in weekly_measure_names())}
    FROM ({WEEKLY_HISTORY_SQL})"""
