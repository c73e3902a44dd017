"""Key helpers shared by the operators: null-safe joins, survivors per key, row replication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL (a NULL category is one group).

    The right side's keys are renamed first, so the condition never refers to two
    columns of one lineage (the self-join trap) and the result keeps one copy of
    each key. Spark still plans it as an equi-join (sort-merge or broadcast).
    """
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def survivors(df: DataFrame, key: str, columns: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per ``key`` value (NULL keys form one group).

    Exact repeats collapse, and among differing rows with one key the smallest by
    the other columns in order (NULL first) survives. This is an aggregation, so
    Spark combines map-side before the shuffle: a key holding a third of all rows
    reaches the reducer as one partial row per map task, never as a whole group.
    ``count_as`` names an optional column with the number of rows of the key.
    """
    others = [c for c in columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*others)).alias("__survivor"), *([F.count(F.lit(1)).alias(count_as)] if count_as else []))
        .select(key, *[F.col(f"__survivor.{c}").alias(c) for c in others], *([count_as] if count_as else []))
    )


def replicate(df: DataFrame, count_col: str, block: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count below 1 vanish); the
    count column itself is dropped.

    Counts are split into blocks of at most ``block`` copies and the blocks are
    hashed across partitions before they expand, so one row repeated a billion
    times expands on many tasks, and no task holds more than one block's array.
    """
    n = F.col(count_col)
    blocks = (
        df.where(n > 0)
        .withColumn("__block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / block).cast("long"))))
    )
    spread = blocks.repartition(*[F.col(c) for c in df.columns], F.col("__block"))
    size = F.least(F.lit(block).cast("long"), n - F.col("__block") * block)
    return spread.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "__block", "__copy", count_col
    )
