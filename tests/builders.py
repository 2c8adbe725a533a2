"""Builders for small synthetic input tables. Unspecified columns default to null."""

import random
from collections import Counter
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clicktally.sources.schemas import DECLARED_SCHEMAS

# Synthetic names that exercise edge cases in storage, comparison and export.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "007",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "\n",
    "\r",
    "tab\t",
    "#comment",
    "null",
    "\\N",
    "nul\x00byte",
    "\ufeffmark",
    "Größe 商店 🛒",
    "long " * 2_000,
]

# Dates on and adjacent to the boundaries of the default windows, lookbacks and retail weeks.
BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in (
        "2014-12-31 2015-01-01 2015-12-31 2016-01-01 2017-04-25 2017-04-26 2017-05-18 2017-05-19 "
        "2017-05-20 2017-12-31 2018-01-01 2018-03-11 2018-03-15 2018-03-16 2018-04-10 2018-04-11 "
        "2018-04-20 2018-04-21 2018-04-26 2018-04-27 2018-05-05 2018-05-12 2018-05-18 2018-05-19 "
        "2018-05-20 2018-05-26 2018-05-27 2018-05-28 2018-05-29 2018-05-31"
    ).split()
]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table using the input table's declared schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(DECLARED_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame using the input table's declared schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), DECLARED_SCHEMAS[table_name]
    )


def make_records(columns: str, *rows: tuple, **common_fields: object) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``columns``, plus ``common_fields``."""
    return [
        dict(zip(columns.split(), row, strict=True), **common_fields) for row in rows
    ]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    for name in DECLARED_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset of tuples for order-insensitive comparison."""
    return Counter(map(tuple, df.collect()))


def retail_calendar(
    start_date: date = date(2015, 1, 4), weeks: int = 208
) -> list[dict]:
    """Build retail calendar rows for full weeks beginning on ``start_date``."""
    return [
        {
            "cal_date": start_date + timedelta(n),
            "week_end_date": start_date + timedelta(n // 7 * 7 + 6),
        }
        for n in range(7 * weeks)
    ]


def make_random_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random low-cardinality tables with key collisions, duplicate rows and many nulls."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def random_amount():
        return choice_or_null(
            Decimal(0), Decimal(5), Decimal(-5), Decimal(rng.randrange(10**5)) / 100
        )

    def make_events(count, date_column, make_fields):
        rows = []
        for _ in range(count):
            day = rng.choice(BOUNDARY_DATES + BOUNDARY_DATES[23:27] * 5)
            load_delay = timedelta(rng.choice([-1, 0, 0, 1, 2, 9, 10, 40]))
            row = {
                date_column: choice_or_null(day),
                "program_id": choice_or_null(1, 1, 1, 2, 77, -999),
                "publisher_id": choice_or_null(10, 10, 10, 11, 12, 13, -999),
                "tool_id": choice_or_null(
                    "11006", "11006", "11006", "11006 ", "011006", "", "a", "A"
                ),
                "traffic_source": choice_or_null(0, 0, 1, 2, 3, 4, -1),
                "reason_code": choice_or_null(0, 0, 0, 0, 1, 7),
                "loaded_at": datetime.combine(
                    day + load_delay, rng.choice([time(0), time(23, 59)])
                ),
                **make_fields(day),
            }
            rows += [row] * rng.choice([1, 1, 1, 1, 1, 2, 3])
        return rows

    def make_impression_fields(day):
        return {"impression_id": choice_or_null(None, 1, 2)}

    def make_click_fields(day):
        click_ts = datetime.combine(day, time(2, rng.choice([0, 4, 5, 10])))
        return {
            "click_id": choice_or_null(0, *rng.sample(range(400), 15)),
            "click_ts": choice_or_null(click_ts),
        }

    def make_txn_line_fields(day):
        return {
            "txn_id": choice_or_null(1, 12, rng.randrange(200)),
            "item_id": choice_or_null(23, 3),
            "click_id": choice_or_null(0, *rng.sample(range(450), 15)),
            "channel_id": choice_or_null(6, 6, 6, 6, 6, 5),
            "device_type": choice_or_null(1, 1, 2, 3, 0, 9),
            "dup_flag": choice_or_null(0, 0, 0, 1),
            "buyer_type": choice_or_null(0, 1, 2, 3),
            "gmb": random_amount(),
            "igmb": random_amount(),
            "incr_factor": choice_or_null(Decimal("0.3333"), Decimal(1)),
            "client_id": choice_or_null(1, 1, 2),
            "global_client_id": choice_or_null(1, 1, 2),
        }

    def make_earning_fields(day):
        return {"earning_usd": random_amount()}

    def make_report_fields(day):
        return {
            "click_count": choice_or_null(0, 1, -1, 5),
            "gmb": random_amount(),
            "spend": random_amount(),
        }

    update_times = [
        datetime(2017, 5, 19),
        datetime(2018, 1, 1),
        datetime(2018, 5, 20, 23, 59),
    ]
    return {
        "ad_impressions": make_events(700, "impression_date", make_impression_fields),
        "ad_clicks": make_events(700, "click_date", make_click_fields),
        "txn_lines": make_events(600, "txn_date", make_txn_line_fields),
        "earnings": make_events(500, "earning_date", make_earning_fields),
        "programs": make_records("program_id program_name", (1, "One"), (2, None)),
        "publishers": make_records(
            "publisher_id publisher_name", (10, ' Ten, "Ltd"\r\n'), (11, ""), (12, None)
        ),
        "business_models": [
            {
                "publisher_id": choice_or_null(10, 11, 12, 99, -999),
                "business_model": choice_or_null("Content", " content ", "Coupons", ""),
                "sub_business_model": choice_or_null("Blog", "Étude", " "),
                "updated_at": choice_or_null(None, *update_times),
            }
            for _ in range(14)
        ],
        "tools": make_records(
            "tool_id tool_name category_code",
            ("11006", "Feed", 1),
            ("a", None, 2),
            ("", "Bare", 9),
        ),
        "tool_categories": make_records(
            "category_code category_name", (1, "Feeds"), (2, None)
        ),
        "retail_calendar": retail_calendar(),
        "publisher_daily_report": make_events(200, "cal_date", make_report_fields),
    }
