"""Data-skipping predicates that prune stored rows irrelevant to a batch."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_CELLS = 2**13
MAX_RANGES = 64


def build_id_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate that covers the IDs in ``batch_df`` as tightly as ``MAX_RANGES`` allows.

    Parquet evaluates it against file- and page-level min/max statistics. A late-arriving row
    therefore adds only the pages around its ID to the scan, rather than all pages up to the latest.
    """
    ids_df = batch_df.select(column).dropna()
    min_id, max_id = ids_df.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.expr(f"{column} DIV {(max_id - min_id) // GRID_CELLS + 1}")
    bucket_ranges = sorted(
        row[1:]
        for row in ids_df.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    )
    gaps = [(left[1], right[0]) for left, right in pairwise(bucket_ranges)]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [min_id, *(bound for gap in widest_gaps for bound in gap), max_id]
    predicates = (
        f"{column} >= {low} AND {column} <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(predicates))
