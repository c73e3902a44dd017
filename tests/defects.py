"""Deterministic defect injection for testing a cleaning job at scale.

Each operator corrupts an existing table the way raw exports go wrong: NULLs,
re-sent rows, invalid values, spelling noise, keys that point nowhere. Rows are
chosen by a hash of a key column and a salt, never by ``rand()``, so the same
rows are chosen however the table is partitioned and on every rerun.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

_SCALE = 1_000_000


def selector(key: str, rate: float, salt: str) -> Column:
    """True for about ``rate`` of the rows, chosen by a hash of ``key`` and ``salt``."""
    h = F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(_SCALE))
    return h < F.lit(int(round(rate * _SCALE)))


def _pick(key: str, salt: str, options: Sequence) -> Column:
    i = F.pmod(F.xxhash64(F.col(key), F.lit(salt + "#pick")), F.lit(len(options))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in options]), i.cast("int"))


def inject_nulls(df: DataFrame, column: str, rate: float = 0.04, key: str | None = None,
                 salt: str = "nulls") -> DataFrame:
    """Set about ``rate`` of ``column`` to NULL."""
    sel = selector(key or df.columns[0], rate, f"{salt}:{column}")
    return df.withColumn(column, F.when(~sel, F.col(column)))


def inject_duplicates(df: DataFrame, rate: float = 0.025, key: str | None = None,
                      salt: str = "duplicates") -> DataFrame:
    """Append an exact copy of about ``rate`` of the rows."""
    return df.unionByName(df.where(selector(key or df.columns[0], rate, salt)))


def inject_invalid_values(df: DataFrame, column: str, values: Sequence, rate: float = 0.01,
                          key: str | None = None, salt: str = "invalid") -> DataFrame:
    """Overwrite about ``rate`` of ``column`` with one of ``values`` (bad dates, prices, ...)."""
    k = key or df.columns[0]
    sel = selector(k, rate, f"{salt}:{column}")
    return df.withColumn(column, F.when(sel, _pick(k, f"{salt}:{column}", values).cast(df.schema[column].dataType))
                         .otherwise(F.col(column)))


def inject_format_noise(df: DataFrame, column: str, rate: float = 0.2, key: str | None = None,
                        aliases: Mapping[str, str] | None = None, salt: str = "format") -> DataFrame:
    """Rewrite about ``rate`` of ``column`` as an alias (such as a state code), in
    upper case or in lower case, a third each; values without an alias only
    change case."""
    k = key or df.columns[0]
    c = F.col(column)
    sel = selector(k, rate, f"{salt}:{column}")
    way = F.pmod(F.xxhash64(F.col(k), F.lit(f"{salt}:{column}#way")), F.lit(3))
    alias = c
    if aliases:
        lookup = F.create_map(*[F.lit(x) for kv in sorted(aliases.items()) for x in kv])
        alias = F.coalesce(F.try_element_at(lookup, c), F.upper(c))
    noisy = F.when(way == 0, alias).when(way == 1, F.upper(c)).otherwise(F.lower(c))
    return df.withColumn(column, F.when(sel, noisy).otherwise(c))


def inject_orphan_keys(df: DataFrame, column: str, prefix: str, rate: float = 0.02,
                       key: str | None = None, salt: str = "orphans") -> DataFrame:
    """Point about ``rate`` of the foreign keys in ``column`` at ids that do not
    exist, by prefixing them (``CUST00042`` -> ``CUSTX00042``)."""
    sel = selector(key or df.columns[0], rate, f"{salt}:{column}")
    c = F.col(column)
    return df.withColumn(column, F.when(sel & c.isNotNull(), F.concat(F.lit(prefix), c)).otherwise(c))
