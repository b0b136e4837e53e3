"""Relational building blocks shared by the reports: filters, ranking, top-k, pivots and row numbering.

Everything here returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID, _MID, _CNT, _MIN, _OFF, _SALT = "__pid", "__mid", "__cnt", "__min_mid", "__offset", "__salt"


def equals(**values) -> Column:
    """True where every named column has exactly the given value (case-sensitive)."""
    return reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in values.items()], F.lit(True))


def in_ignore_case(column: str, values: Sequence[str]) -> Column:
    """True where the lower-cased ``column`` is one of ``values`` (given in lower case)."""
    return F.lower(F.col(column)).isin(*values)


def not_marked(column: str, markers: Sequence[str] = ("C",)) -> Column:
    """True where ``column`` is none of the markers; NULL for a NULL, so a filter drops it, as with SQL ``<>``."""
    return ~F.col(column).isin(*markers)


def sort_report(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort on the keys with NULLs last (binary, code-point order for text)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def _rank_window(by: Sequence[str], order: Sequence[Column]) -> Window:
    return Window.partitionBy(*by).orderBy(*order)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k.

    Written as ``row_number() <= k`` so the planner inserts a per-partition
    group limit before the shuffle: each map task sends at most k rows per group.
    """
    return (
        df.withColumn(rank_col, F.row_number().over(_rank_window(by, order)))
        .filter(F.col(rank_col) <= k)
    )


def bottom_k_per_group(df: DataFrame, by: Sequence[str], value: str, k: int, ties: Sequence[Column] = (), rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` smallest rows of each group by ``value``."""
    return top_k_per_group(df, by, [F.col(value).asc_nulls_last(), *ties], k, rank_col)


def largest_k_per_group(df: DataFrame, by: Sequence[str], value: str, k: int, ties: Sequence[Column] = (), rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` largest rows of each group by ``value``."""
    return top_k_per_group(df, by, [F.col(value).desc_nulls_last(), *ties], k, rank_col)


def union_tagged(parts: Mapping[str, DataFrame], column: str = "rank_type") -> DataFrame:
    """Stack DataFrames by column name, keeping duplicates, tagging each row with its part's name."""
    return stack([df.withColumn(column, F.lit(tag)) for tag, df in parts.items()])


def stack(parts: Sequence[DataFrame]) -> DataFrame:
    """All rows of the parts, by column name, repeats kept."""
    return reduce(DataFrame.unionByName, parts)


def pivot_ranks(ranked: DataFrame, by: Sequence[str], label: str, slots: Mapping[str, Column]) -> DataFrame:
    """One row per ``by`` group; each slot column is ``max(label)`` over the rows its condition selects.

    The slots are listed up front, so no job is needed to discover pivot values.
    Empty slots are NULL.
    """
    return ranked.groupBy(*by).agg(*[F.max(F.when(cond, F.col(label))).alias(name) for name, cond in slots.items()])


def join_uneven(rows: DataFrame, lookup: DataFrame, key: str, deal_by: Sequence[str], how: str = "inner", salts: int = 16) -> DataFrame:
    """Join a per-key table to rows of which one key may hold a large share.

    A hash of the ``deal_by`` columns deals the rows of each key over ``salts``
    tasks, and the lookup is repeated once for each. Both sides are then shuffled
    for this join alone, which also lets adaptive execution split a task that is
    still too large.
    """
    salt = F.pmod(F.xxhash64(*deal_by), F.lit(salts))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint")))
    return rows.withColumn(_SALT, salt).join(lookup.withColumn(_SALT, every), [key, _SALT], how).drop(_SALT)


def row_index(
    df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), index_col: str = "row_index", size_col: str | None = None,
    broadcast_rows: int = 500_000,
) -> DataFrame:
    """Number rows 0..n-1 (per ``group`` when given) in ``order``, without a single-task window.

    The rows are range-partitioned and sorted by ``group + order`` and
    checkpointed to the shared checkpoint folder. Each partition tags its rows
    with its id and a running id, and a small table of per-(partition, group)
    counts gives every partition its starting offset; the index is offset plus
    position. That table has at most as many rows as there are partitions and
    groups. Up to ``broadcast_rows`` of them are broadcast, so the rows are
    shuffled once; beyond, they are joined by a second shuffle. The numbering is
    exact for any data size; ties in ``order`` are numbered in an arbitrary but
    fixed order. ``size_col`` adds the number of rows in the row's group.
    """
    from tidemill.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    group_cols = [F.col(g) for g in group]
    # Tagged once and checkpointed: both uses below must see the very same
    # partition ids, which a recomputed range partitioning does not promise.
    tagged = (
        df.orderBy(*[c.asc_nulls_last() for c in group_cols], *order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PID, *group).agg(F.count(F.lit(1)).alias(_CNT), F.min(_MID).alias(_MIN))
    whole = Window.partitionBy(*group)
    before = whole.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(_PID).alias("__o" + _PID), *[F.col(g).alias(f"__o_{g}") for g in group], _MIN,
        F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF),
        *([F.sum(_CNT).over(whole).alias(size_col)] if size_col else []),
    ).checkpoint(eager=True)
    if offsets.count() <= broadcast_rows:
        offsets = F.broadcast(offsets)
    cond = [tagged[_PID] == offsets["__o" + _PID]] + [tagged[g].eqNullSafe(offsets[f"__o_{g}"]) for g in group]
    return (
        tagged.join(offsets, on=cond, how="inner")
        .withColumn(index_col, (F.col(_OFF) + F.col(_MID) - F.col(_MIN)).cast("bigint"))
        .drop(_PID, _MID, _MIN, _OFF, "__o" + _PID, *[f"__o_{g}" for g in group])
    )
