"""Update the daily table's denormalized business model labels without recomputing measures."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.amounts import sum_across_devices, total
from clicktally.jobs.store import ReportTables
from clicktally.layout import MONEY_TYPE, Layout
from clicktally.operators.combine import salted_join, union_by_name
from clicktally.operators.labels import current_entries
from clicktally.sources.tables import Table

LABEL_COLUMNS = ("business_model", "sub_business_model")
CHANGE_LOG_KEY = (
    "publisher_id",
    *(f"{prefix}_{label}" for prefix in ("old", "new") for label in LABEL_COLUMNS),
)
# Table property that identifies the run whose label changes the table contains.
RUN_ID_PROPERTY = "clicktally.run"


def relabel_history(tables: ReportTables, business_models_df: DataFrame) -> None:
    """Update every stored row to its publisher's current labels and log the changes.

    Labels are compared with exact, null-safe equality. Dates with no stale rows are not rewritten.
    Changes are staged before they are applied because they cannot be derived from relabelled rows.
    If a run is interrupted, the next run applies its staged changes first.
    """
    staging_table = Table(tables.daily.spark, f"{tables.label_changes.name}__findings")
    for table in (tables.daily, tables.label_changes, staging_table):
        table.recover()
    if staging_table.exists():
        _apply_label_changes(tables, staging_table)
    staging_table.replace(
        _find_daily_label_changes(tables.daily.read(), business_models_df),
        {RUN_ID_PROPERTY: uuid4().hex},
    )
    _apply_label_changes(tables, staging_table)


def _find_daily_label_changes(
    daily_df: DataFrame, business_models_df: DataFrame
) -> DataFrame:
    """Return one change log entry per date, publisher and stale label combination."""
    current_labels_df = current_entries(business_models_df).select(
        "publisher_id", *(F.col(label).alias(f"new_{label}") for label in LABEL_COLUMNS)
    )
    daily_totals_df = daily_df.groupBy("cal_date", "publisher_id", *LABEL_COLUMNS).agg(
        F.count("*").alias("row_count"),
        total(sum_across_devices("gmb", Layout.of(daily_df.columns).devices)).alias(
            "gmb"
        ),
        total("spend_all").alias("spend_all"),
    )
    return (
        salted_join(daily_totals_df, current_labels_df, "publisher_id", "left")
        .filter(" OR ".join(f"NOT {label} <=> new_{label}" for label in LABEL_COLUMNS))
        .withColumn("last_day", F.col("cal_date"))
        .withColumnsRenamed(
            {"cal_date": "first_day"}
            | {label: f"old_{label}" for label in LABEL_COLUMNS}
        )
    )


def _apply_label_changes(tables: ReportTables, staging_table: Table) -> None:
    """Write the new labels, then the change log, which stores the run id for idempotency."""
    change_log = tables.label_changes
    run_id = staging_table.properties()[RUN_ID_PROPERTY]
    changes_df = staging_table.read()
    if change_log.exists() and (
        change_log.properties()[RUN_ID_PROPERTY] == run_id or changes_df.isEmpty()
    ):
        return
    dates = [day for (day,) in changes_df.select("first_day").distinct().collect()]
    new_labels = F.struct(
        *(F.col(f"new_{label}").alias(label) for label in LABEL_COLUMNS)
    ).alias("new")
    daily_df = tables.daily.read_dates(dates)
    joined_df = salted_join(
        daily_df,
        changes_df.select("publisher_id", new_labels).distinct(),
        "publisher_id",
        "left",
    )
    resolved_labels = F.coalesce("new", F.struct(*LABEL_COLUMNS))
    relabelled_df = joined_df.withColumns(
        {label: resolved_labels[label] for label in LABEL_COLUMNS}
    ).drop("new")
    tables.daily.replace_dates(relabelled_df, dates)

    grouped_changes = union_by_name(
        [change_log.read(), changes_df] if change_log.exists() else [changes_df]
    ).groupBy(*CHANGE_LOG_KEY)
    updated_log_df = grouped_changes.agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        *(
            F.sum(amount).cast(MONEY_TYPE).alias(amount)
            for amount in ("gmb", "spend_all")
        ),
    )
    change_log.replace(updated_log_df, {RUN_ID_PROPERTY: run_id})
