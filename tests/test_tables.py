"""Tests for table write operations, including recovery from interrupted writes."""

import shutil
from datetime import date
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktally.periods import Days
from clicktally.sources.dated import DatePartitionedTable, PartitionGranularity
from clicktally.sources.schemas import SchemaMismatchError
from clicktally.sources.tables import Table, TableExistsError

JAN_30, JAN_31, FEB_1, FEB_2 = Days.parse("2018-01-30..2018-02-02").dates()
MAR_1 = date(2018, 3, 1)
STORED_AMOUNTS = {JAN_30: 1, JAN_31: 2, FEB_1: 3, FEB_2: 4, MAR_1: 5, None: 6}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture(scope="module")
def rows(spark):
    def build_df(amounts):
        days = pa.array(amounts.keys(), pa.date32())
        return spark.createDataFrame(
            pa.table({"day": days, "amount": pa.array(amounts.values(), pa.int64())})
        )

    return build_df


@pytest.fixture(params=PartitionGranularity, ids=lambda granularity: granularity.value)
def table(request, spark, database, rows):
    partitioned_table = DatePartitionedTable(
        spark, f"{database}.amounts", "day", request.param, ("day", "amount")
    )
    partitioned_table.create(rows(STORED_AMOUNTS))
    return partitioned_table


def read_amounts_by_day(table, *read_args):
    records = table.read(*read_args).collect()
    assert len(records) == len(dict(records))
    return dict(records)


def stored_amounts_excluding(*days):
    return {day: amount for day, amount in STORED_AMOUNTS.items() if day not in days}


def add_up(amounts):
    return amounts.groupBy("day").agg(F.sum("amount").alias("amount"))


def inject_crash_before_step(monkeypatch, step):
    """Raise SimulatedCrash before the given zero-based step that modifies table files or metadata."""
    step_counter = count()

    def patch_method(cls, method_name):
        original = getattr(cls, method_name)

        def wrapper(*args, **kwargs):
            if next(step_counter) == step:
                raise SimulatedCrash
            return original(*args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_method(Table, "_write")
    patch_method(Table, "_mark_complete")
    patch_method(DatePartitionedTable, "_drop_partitions")


def test_read_filters_by_date(table):
    assert read_amounts_by_day(table) == STORED_AMOUNTS
    assert read_amounts_by_day(table, Days(JAN_31, FEB_1)) == {JAN_31: 2, FEB_1: 3}
    assert dict(table.read_undated().collect()) == {None: 6}


def test_replace_days_clears_days_without_rows_and_preserves_other_partitions(
    table, rows
):
    march_files = {file for file in table.read().inputFiles() if "=2018-03-01" in file}
    table.replace_days(rows({FEB_1: 30}), Days(JAN_31, FEB_1))
    assert read_amounts_by_day(table) == stored_amounts_excluding(JAN_31) | {FEB_1: 30}
    assert march_files and march_files <= set(table.read().inputFiles())


def test_empty_batch_clears_date_range_but_is_noop_for_replace_tail(table, rows):
    table.replace_tail(rows({}))
    assert read_amounts_by_day(table) == STORED_AMOUNTS
    table.replace_days(rows({}), Days(FEB_2, MAR_1))
    assert read_amounts_by_day(table) == stored_amounts_excluding(FEB_2, MAR_1)


def test_replace_tail_removes_later_days(table, rows):
    table.replace_tail(rows({JAN_31: 20}))
    assert read_amounts_by_day(table) == {JAN_30: 1, JAN_31: 20, None: 6}


@pytest.mark.parametrize("stray", [FEB_2, None])
def test_replace_days_rejects_out_of_range_rows(table, rows, stray):
    with pytest.raises(Exception, match="refusing a row"):
        table.replace_days(rows({FEB_1: 0, stray: 0}), Days(FEB_1, FEB_1))
    table.recover()
    assert read_amounts_by_day(table) == STORED_AMOUNTS


def test_delete_days_is_idempotent(table):
    for _ in range(2):
        table.delete_days(Days(JAN_31, date(2018, 2, 28)))
        assert read_amounts_by_day(table) == stored_amounts_excluding(
            JAN_31, FEB_1, FEB_2
        )


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(table, rows):
    batch_df = rows({date(2018, 3, 2): 7})
    for invalid_df in (
        batch_df.drop("amount"),
        batch_df.withColumn("extra", F.lit(1)),
        batch_df.withColumn("amount", F.lit(7)),
    ):
        with pytest.raises(SchemaMismatchError):
            table.append(invalid_df)
    table.append(batch_df.select("amount", "day"))
    assert read_amounts_by_day(table) == STORED_AMOUNTS | {date(2018, 3, 2): 7}


def test_append_does_not_commit_temporary_files_from_killed_append(table, rows):
    table_dir = Path(urlparse(table.location()).path)
    (march_dir,) = table_dir.glob("*=2018-03-01")
    shutil.copytree(
        march_dir,
        table_dir / "_temporary/0/task_201801010000_0001_m_000000" / march_dir.name,
    )
    for file in (table_dir / "_temporary").rglob("part-*.parquet"):
        shutil.copy(file, file.with_name("part-left-behind.parquet"))
    table.append(rows({date(2018, 3, 2): 7}))
    assert read_amounts_by_day(table) == STORED_AMOUNTS | {date(2018, 3, 2): 7}


def test_create_raises_and_preserves_data_if_table_exists(table, rows):
    with pytest.raises(TableExistsError):
        table.create(rows({}))
    assert read_amounts_by_day(table) == STORED_AMOUNTS


def test_failed_replace_preserves_existing_table(table, rows):
    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().withColumn("amount", F.raise_error("lost").cast("long"))
        )
    assert read_amounts_by_day(table) == STORED_AMOUNTS
    table.replace(rows({FEB_1: 30}))
    assert read_amounts_by_day(table) == {FEB_1: 30}


def test_replace_interrupted_between_drop_and_rename_is_completed_by_next_write(
    spark, table, rows
):
    def crash_on_rename(statement, original_sql=spark.sql):
        if "RENAME" in statement:
            raise SimulatedCrash
        return original_sql(statement)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(spark, "sql", crash_on_rename)
        table.replace(rows({JAN_30: 10, FEB_1: 20}))
    assert not table.exists()
    table.replace_days(rows({FEB_1: 30}), Days(FEB_1, FEB_1))
    assert read_amounts_by_day(table) == {JAN_30: 10, FEB_1: 30}


def test_replace_days_requires_rebuild_of_externally_created_table(
    spark, database, rows
):
    table_name = f"{database}.foreign"
    rows(STORED_AMOUNTS).withColumn("note", F.lit("x")).write.partitionBy(
        "day"
    ).saveAsTable(table_name)
    table = DatePartitionedTable(spark, table_name, "day", column_order=("day",))
    with pytest.raises(ValueError, match="rebuild it first"):
        table.replace_days(rows({FEB_1: 30}), Days(FEB_1, FEB_1))
    table.replace(rows({FEB_1: 30}))
    assert read_amounts_by_day(table) == {FEB_1: 30}


def test_merge_applies_batch_exactly_once_after_crash_at_any_step(table, rows):
    batch_df = rows({FEB_1: 10, None: 100})
    for step in range(5):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash_before_step(patch, step)
            table.merge(batch_df, add_up, batch_id=step)
        table.merge(batch_df, add_up, batch_id=step)
    assert read_amounts_by_day(table) == STORED_AMOUNTS | {FEB_1: 53, None: 506}
    with pytest.raises(RuntimeError, match="checkpoint is older"):
        table.merge(batch_df, add_up, batch_id=0)


def test_recover_restores_partitions_lost_in_interrupted_overwrite(table, rows):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_before_step(patch, 3)
        table.replace_days(rows({FEB_1: 30}), Days(FEB_1, FEB_1))
    # An overwrite deletes a partition just before moving its replacement into place.
    table._drop_partitions({FEB_1})
    table.recover()
    assert read_amounts_by_day(table) == STORED_AMOUNTS | {FEB_1: 30}


@pytest.mark.parametrize("step", range(4))
def test_interrupted_overwrite_that_clears_a_day_is_recovered_atomically(
    table, rows, step
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_before_step(patch, step)
        table.replace_days(rows({FEB_2: 40}), Days(FEB_2, MAR_1))
    table.recover()
    assert read_amounts_by_day(table) == (
        STORED_AMOUNTS if step < 2 else stored_amounts_excluding(MAR_1) | {FEB_2: 40}
    )


def test_replace_dates_preserves_days_between_non_contiguous_dates(table, rows):
    table.replace_dates(rows({JAN_30: 10, JAN_31: 20}), [JAN_30, FEB_2])
    assert read_amounts_by_day(table) == stored_amounts_excluding(FEB_2) | {JAN_30: 10}
    assert dict(table.read_dates([JAN_31, MAR_1]).collect()) == {JAN_31: 2, MAR_1: 5}
