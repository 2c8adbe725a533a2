"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_CODE = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_AMOUNT = DecimalType(18, 2)


def _make_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "ad_impressions": _make_schema(
        impression_id=_ID,
        impression_date=_DATE,
        program_id=_ID,
        publisher_id=_ID,
        tool_id=_TEXT,
        traffic_source=_CODE,
        reason_code=_CODE,
        loaded_at=_TIMESTAMP,
    ),
    "ad_clicks": _make_schema(
        click_id=_ID,
        click_ts=_TIMESTAMP,
        click_date=_DATE,
        program_id=_ID,
        publisher_id=_ID,
        tool_id=_TEXT,
        traffic_source=_CODE,
        reason_code=_CODE,
        loaded_at=_TIMESTAMP,
    ),
    "txn_lines": _make_schema(
        txn_id=_ID,
        item_id=_ID,
        txn_date=_DATE,
        program_id=_ID,
        publisher_id=_ID,
        click_id=_ID,
        channel_id=_CODE,
        device_type=_CODE,
        dup_flag=_CODE,
        buyer_type=_CODE,
        gmb=_AMOUNT,
        igmb=_AMOUNT,
        incr_factor=DecimalType(9, 4),
        client_id=_ID,
        global_client_id=_ID,
        loaded_at=_TIMESTAMP,
    ),
    "earnings": _make_schema(
        earning_date=_DATE,
        program_id=_ID,
        publisher_id=_ID,
        tool_id=_TEXT,
        traffic_source=_CODE,
        earning_usd=_AMOUNT,
        loaded_at=_TIMESTAMP,
    ),
    "programs": _make_schema(program_id=_ID, program_name=_TEXT),
    "publishers": _make_schema(publisher_id=_ID, publisher_name=_TEXT),
    "business_models": _make_schema(
        publisher_id=_ID,
        business_model=_TEXT,
        sub_business_model=_TEXT,
        updated_at=_TIMESTAMP,
    ),
    "tools": _make_schema(tool_id=_TEXT, tool_name=_TEXT, category_code=_ID),
    "tool_categories": _make_schema(category_code=_ID, category_name=_TEXT),
    "retail_calendar": _make_schema(cal_date=_DATE, week_end_date=_DATE),
}

PUBLISHER_REPORT = "publisher_daily_report"
MANIFESTS = "delivery_manifests"

# The ten report inputs, plus job-specific inputs.
DECLARED_SCHEMAS = SCHEMAS | {
    PUBLISHER_REPORT: _make_schema(
        cal_date=_DATE,
        publisher_id=_ID,
        click_count=LongType(),
        gmb=_AMOUNT,
        spend=_AMOUNT,
    ),
    MANIFESTS: _make_schema(run_date=_DATE, event_rows=LongType()),
}

# The event date column of each of the four event feeds.
FEED_DATE_COLUMNS = {
    "ad_impressions": "impression_date",
    "ad_clicks": "click_date",
    "txn_lines": "txn_date",
    "earnings": "earning_date",
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table's declared schema."""


def enforce_schema(
    df: DataFrame, expected_schema: StructType, table: str, allow_extra: bool = False
) -> DataFrame:
    """Validate ``df`` by column name and select the expected columns in order, without casting."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if not allow_extra:
        errors += [
            f"{name} is not declared"
            for name in actual_types
            if name not in expected_schema.names
        ]
    if errors:
        raise SchemaMismatchError(f"{table}: " + "; ".join(errors))
    return (
        df
        if df.columns == expected_schema.names
        else df.to(expected_schema.toNullable())
    )
