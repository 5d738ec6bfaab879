"""Deduplication by id, in input order.

Two shapes of the same rule ("a record is a duplicate when an earlier record
has the same key"):

* ``first_records`` keeps one row per key, the earliest.  It is a plain
  aggregation, so Spark combines map-side before the shuffle and a key that
  holds a third of the data costs no more than any other key.
* ``mark_duplicates`` flags every row in two steps.  Rows are first ranked
  within their key and one of a fixed number of salts; those that are not
  first there are duplicates.  Then the first rows of the salts are ranked by
  key alone.  However many rows a key has, few of them meet in one task, and
  the plan is the same for every table.

The order is given by ``order`` columns (``seq`` for the payment log).  When
two rows tie on it (a record delivered twice) a ``position`` column breaks the
tie, so exactly one copy is the original.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts that the rows of one key are spread over.
SALTS = 64


def rank_column(order: Sequence[str], position: str | None = None) -> Column:
    """Sortable rank of a row: the order columns, then the tie-breaker."""
    cols = list(order) + ([position] if position else [])
    if len(cols) == 1:
        return F.col(cols[0])
    return F.struct(*[F.col(c) for c in cols])


def first_records(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the key columns plus ``values`` of its earliest row.

    ``min_by`` keeps fixed-width buffers when the rank is a single long
    column, so the aggregate runs as a hash aggregate with a partial
    (map-side) step.  Ties on the rank are exact copies, so any copy will do.
    """
    rank = rank_column(order)
    aggs = [F.min_by(F.col(v), rank).alias(v) for v in values if v not in order]
    aggs += [F.min(F.col(o)).alias(o) for o in order] if len(order) == 1 else [
        F.min(rank).alias("_rank")
    ]
    out = df.groupBy(*keys).agg(*aggs)
    if len(order) > 1:
        out = out.select(*keys, *[v for v in values if v not in order], *[F.col(f"_rank.{o}").alias(o) for o in order])
    return out


def first_full_records(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key holding every listed column of its earliest row."""
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(o) for o in order], *[F.col(c) for c in rest]).alias("_first")
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + rest]
    )


def mark_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    position: str | None = None,
    flag: str = "duplicate",
    salts: int = SALTS,
) -> DataFrame:
    """Every row of ``df`` plus a boolean ``flag``: true when an earlier row
    (by ``order``, then ``position``) has the same ``keys``.

    Key columns must be non-null.  ``position`` must be deterministic across
    repeated evaluation of ``df`` (see ``sources.tables.read_payments``).
    """
    ranked = df.withColumn("_rank", rank_column(order, position))
    ranked = ranked.withColumn("_salt", F.pmod(F.xxhash64("_rank"), F.lit(salts)))
    in_salt = F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy("_rank"))
    # The first rows meet under one salt; known duplicates stay where they are.
    ranked = ranked.withColumn("_known", in_salt > 1).withColumn("_salt", F.when(F.col("_known"), F.col("_salt")).otherwise(-1))
    among_first = F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy("_rank"))
    return ranked.withColumn(flag, F.col("_known") | (among_first > 1)).drop("_rank", "_salt", "_known")
