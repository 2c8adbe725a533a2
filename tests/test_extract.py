"""Test writing and reading CSV extracts."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from clicktally.sources.extract import (
    COMPLETION_MARKER,
    CsvExtract,
    IncompleteExtractError,
    read_extract,
)
from tests.builders import EDGE_CASE_TEXTS, to_multiset


def test_edge_case_strings_round_trip_and_second_export_overwrites_first(
    spark, database
):
    df = spark.createDataFrame(
        [
            (date(2018, 5, 1), a, Decimal("-0.50"), b)
            for a in EDGE_CASE_TEXTS
            for b in EDGE_CASE_TEXTS
        ]
        + [(None, None, None, None)],
        "day date, name string, amount decimal(28,2), note string",
    )
    extract = CsvExtract(spark, f"{database}.extract")
    extract.replace(df.limit(3))
    extract.replace(df)
    assert to_multiset(extract.read()) == to_multiset(df)

    records = []
    for path in Path(urlparse(extract.location()).path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    assert {record["name"] for record in records} == set(EDGE_CASE_TEXTS) - {None}
    assert {(record["day"], record["amount"]) for record in records} == {
        ("2018-05-01", "-0.50"),
        ("", ""),
    }


def test_read_fails_without_completion_marker(spark, tmp_path):
    (tmp_path / "part.csv").write_text("day,clicks\n2018-05-01,1\n")
    with pytest.raises(IncompleteExtractError):
        read_extract(spark, str(tmp_path), StructType.fromDDL("day date, clicks long"))


# These rows are deliberately corrupted for the test.
@pytest.mark.parametrize("row", ["2018-05-01,many", "2018-05-01", "2018-05-01,1,2"])
def test_read_fails_on_malformed_row(spark, tmp_path, row):
    (tmp_path / "part.csv").write_text(f"day,clicks\n{row}\n")
    (tmp_path / COMPLETION_MARKER).touch()
    with pytest.raises(Exception, match="MALFORMED"):
        read_extract(
            spark, str(tmp_path), StructType.fromDDL("day date, clicks long")
        ).collect()
