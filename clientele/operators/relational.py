"""Generic relational operators over DataFrames.

"First" always means first under an explicit ordering, never storage order,
so every result is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

Cols = Sequence[str | Column]


def _cols(cols: Cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dedup_keep_first(df: DataFrame, key: Sequence[str], order_by: Cols) -> DataFrame:
    """Keep the first row of each key under ``order_by`` (whole row, NULLs kept)."""
    w = Window.partitionBy(*key).orderBy(*_cols(order_by))
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every row after the first of its key, with its number in ``copy`` (from 2).
    Rows of a key are numbered by all columns, ascending and NULL last."""
    rest = [c for c in df.columns if c not in key]
    numbered = running_counts(df, key, rest)
    copies = F.sequence(F.greatest(F.col("before") + 1, F.lit(2)), F.col("before") + F.col("copies"))
    return (numbered.filter(F.col("before") + F.col("copies") > 1)
            .select(*df.columns, F.explode(copies).alias("copy")))


def duplicate_examples(df: DataFrame, key: Sequence[str], n: int = 5, seed: int = 0) -> DataFrame:
    """All rows of ``n`` keys that occur more than once, chosen by a seeded
    hash of the key (the same keys on every rerun)."""
    repeated = (df.groupBy(*key).count().filter("count > 1")
                .withColumn("__h", F.xxhash64(F.lit(seed), *key))
                .orderBy("__h", *key).limit(n).select(*key))
    return df.join(repeated, on=list(key), how="left_semi")


def hash_fraction(seed: int | Column, *cols: str | Column) -> Column:
    """A value in [0, 1) that depends only on the seed and the columns."""
    h = F.xxhash64(F.lit(seed), *_cols(cols))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def sample_split(df: DataFrame, id_col: str, seed: int | Column = 0, test_size: float = 0.5) -> DataFrame:
    """Adds ``half`` (0 or 1): 1 for about ``test_size`` of the rows, chosen by
    a seeded hash of the id, so raw and scaled tables split the same way on
    any partitioning."""
    return df.withColumn("half", (hash_fraction(seed, id_col) < F.lit(test_size)).cast("int"))


def key_difference(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Distinct non-NULL keys of ``left`` absent from ``right`` (exact match)."""
    lk = left.select(F.col(left_key).alias("key")).filter(F.col("key").isNotNull())
    rk = right.select(F.col(right_key).alias("key"))
    return lk.join(rk, on="key", how="left_anti").distinct()


def keys_equal(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Multiset comparison of two key columns (repeats count): sizes, rows
    left over on each side after removing matched copies, and equality."""
    lk = left.groupBy(F.col(left_key).alias("lkey")).agg(F.count(F.lit(1)).alias("nl"))
    rk = right.groupBy(F.col(right_key).alias("rkey")).agg(F.count(F.lit(1)).alias("nr"))
    j = lk.join(rk, F.col("lkey").eqNullSafe(F.col("rkey")), "full")
    nl, nr = F.coalesce("nl", F.lit(0)), F.coalesce("nr", F.lit(0))
    out = j.agg(F.sum(nl).alias("n_left"), F.sum(nr).alias("n_right"),
                F.sum(F.greatest(nl - nr, F.lit(0))).alias("only_left"),
                F.sum(F.greatest(nr - nl, F.lit(0))).alias("only_right"))
    return out.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_left", "n_right", "only_left", "only_right")])


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency per non-missing value, most frequent first."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).count()
            .orderBy(F.desc("count"), F.asc(col)))


def count_of_counts(df: DataFrame, key: str) -> DataFrame:
    """How many keys occur exactly 1, 2, ... times (NULL keys skipped)."""
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("n").agg(F.count(F.lit(1)).alias("n_keys"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of one or several columns stacked into (column_name,
    value), missing included."""
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value")
    return stacked.distinct()


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Sort either way with missing values last."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last()
                        for c, a in zip(by, asc)])


def head_rows(df: DataFrame, by: Sequence[str], n: int = 5) -> DataFrame:
    return sort_rows(df, by).limit(n)


def global_rank(df: DataFrame, order_by: Cols, name: str = "rank") -> DataFrame:
    """0-based position of every row under a total ``order_by``, computed
    without moving all rows into one task: rows are range partitioned and
    sorted, each partition counts its rows, and the per-partition offsets
    (one number per partition) are added back."""
    order = _cols(order_by)
    # written out, so that a lost partition cannot come back with other ranks
    ranged = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("__mid", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("__mid"), 33)
    local = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = dict(ranged.groupBy(pid.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for p in range(int(max(counts, default=-1)) + 1):
        offsets.append(total)
        total += counts.get(p, 0)
    if not offsets:
        return ranged.withColumn(name, F.lit(0).cast("bigint")).drop("__mid")
    off = F.element_at(F.array(*[F.lit(o) for o in offsets]), (pid + 1).cast("int"))
    return ranged.withColumn(name, (off + local).cast("bigint")).drop("__mid")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL matches NULL; the key columns come from ``left``."""
    other = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__right_{k}")) for k in keys])
    return left.join(other, same, how).drop(*[f"__right_{k}" for k in keys])


def running_counts(df: DataFrame, groups: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Distinct (groups..., values...) rows with how often each occurs (``copies``),
    how many rows of its group sort before it (``before``; ascending, NULL last)
    and how many the group has (``n``).

    Repeats become one row before anything is sorted, and a group is spread over
    range partitions, so neither a frequent value nor a large group fills a task.
    """
    order = [F.col(c).asc_nulls_last() for c in [*groups, *values]]
    counts = df.groupBy(*groups, *values).agg(F.count(F.lit(1)).alias("copies"))
    # written out, as both sides of the join below must see the same range bounds
    parts = cut_lineage(counts.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy(*groups, "__part").agg(F.sum("copies").alias("__rows"))
              .select(*groups, "__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"),
                      F.sum("__rows").over(group).alias("n")))
    within = (Window.partitionBy(*groups, "__part").orderBy(*order[len(groups):])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = parts.withColumn("__upto", F.sum("copies").over(within))
    return join_null_safe(placed, starts, [*groups, "__part"]).select(
        *groups, *values, "copies", (F.col("__start") + F.col("__upto") - F.col("copies")).alias("before"), "n")


def broadcast_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a side whose size was checked against ``max_rows``;
    larger sides are returned unchanged for a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
