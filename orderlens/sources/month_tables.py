"""Tables kept by month in versions. A version writes only the months that it changes.

``months/version-N/month=yyyy-MM`` holds the rows that version N wrote for a month, and
``versions`` lists for each version which of these folders make it up. The list is
written last and as a whole, so a stopped writer leaves the table as it was, and readers
of an older version are never disturbed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources import sinks, tables

MONTH = "month"


def _list_root(root: str) -> str:
    return f"{root.rstrip('/')}/versions"


def _written(root: str, version: int) -> str:
    return tables.version_path(f"{root.rstrip('/')}/months", version)


def latest_version(spark: SparkSession, root: str) -> int:
    """The newest complete version, 0 when there is none."""
    return tables.latest_version(spark, _list_root(root))


def written_in(spark: SparkSession, root: str, version: int) -> dict[str, int]:
    """For each month of a version, the version that wrote its rows."""
    return dict(spark.read.parquet(tables.version_path(_list_root(root), version)).collect()) if version else {}


def changed_months(spark: SparkSession, root: str, since: int, version: int) -> set[str]:
    """Months whose rows differ between two versions; ``since`` may be 0, before the first."""
    before, after = written_in(spark, root, since), written_in(spark, root, version)
    return {month for month in before.keys() | after.keys() if before.get(month) != after.get(month)}


def read_version(spark: SparkSession, root: str, version: int | None = None, months: Collection[str] | None = None) -> DataFrame:
    """The rows of a version, the newest if none is named, or only those of some months."""
    version = version or latest_version(spark, root)
    if not version:
        raise FileNotFoundError(f"no complete version of table {root}")
    return _read(spark, root, [(month, n) for month, n in written_in(spark, root, version).items() if months is None or month in months])


def _read(spark: SparkSession, root: str, parts: list[tuple[str, int]]) -> DataFrame:
    schema = spark.read.parquet(_written(root, 1)).drop(MONTH).schema
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{_written(root, n)}/{MONTH}={month}" for month, n in sorted(parts)])


def write_version(spark: SparkSession, root: str, rows: DataFrame, month: Column, changed: Collection[str] | None = None) -> int:
    """Write ``rows`` as all rows of the ``changed`` months (of the whole table if None); the new version's number.

    ``month`` gives the yyyy-MM of a row. Other months stay as the version before has them.
    """
    last = latest_version(spark, root)
    version, keyed = last + 1, rows.withColumn(MONTH, month)
    sinks.write_partitioned(keyed, _written(root, version), [MONTH])
    found = {r[MONTH] for r in spark.read.schema(keyed.schema).parquet(_written(root, version)).select(MONTH).distinct().collect()}
    kept = {} if changed is None else {m: n for m, n in written_in(spark, root, last).items() if m not in changed}
    listed = spark.createDataFrame(sorted((kept | dict.fromkeys(found, version)).items()), f"{MONTH} string, written_in int")
    sinks.write_parquet(listed.coalesce(1), tables.version_path(_list_root(root), version))
    return version


def history(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every row with the unbroken runs of versions that hold it: ``from_version`` and ``to_version``.

    ``to_version`` is null for rows of the newest version. Months that were written once
    pass as they are; only the rows of months written again are compared. With ``key`` the
    result is sorted by it, which shuffles all rows once more.
    """
    newest = latest_version(spark, root)
    lists = [written_in(spark, root, v) for v in range(1, newest + 1)]
    lives: dict[tuple[str, int], list[int]] = {}
    for version, listed in enumerate(lists, 1):
        for part in listed.items():
            lives.setdefault(part, []).append(version)
    written = [month for month, _ in lives]
    once = {part: versions for part, versions in lives.items() if written.count(part[0]) == 1}

    def dated(parts: dict[tuple[str, int], list[int]]) -> DataFrame:
        by_span: dict[tuple[int, int], list[tuple[str, int]]] = {}
        for part, versions in parts.items():
            by_span.setdefault((versions[0], versions[-1]), []).append(part)
        out = _read(spark, root, []).withColumns({"from_version": F.lit(0), "to_version": F.lit(0)})
        for (first, last), own in by_span.items():
            out = out.union(_read(spark, root, own).withColumns({"from_version": F.lit(first), "to_version": F.lit(last)}))
        return out

    again = dated({part: versions for part, versions in lives.items() if part not in once})
    values = [c for c in again.columns if c not in ("from_version", "to_version")]
    # Few versions hold the same row apart from each other, so its spans are a short list.
    spans = F.array_sort(F.collect_list(F.struct("from_version", "to_version")))
    start = F.array(F.struct(F.lit(-1).alias("from_version"), F.lit(-1).alias("to_version")))

    def join(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.array_append(F.slice(done, 1, F.size(done) - 1), F.struct(last["from_version"].alias("from_version"), x["to_version"].alias("to_version")))
        return F.when(last["to_version"] + 1 == x["from_version"], longer).otherwise(F.array_append(done, x))

    # Hardly any row comes twice within a task: rows are shuffled as they are, not as lists of one span each.
    runs = again.repartition(*values).groupBy(*values).agg(spans.alias("spans")).select(*values, F.inline(F.slice(F.aggregate("spans", start, join), 2, newest)))
    every = dated(once).union(runs)
    dated_rows = every.withColumn("to_version", F.when(F.col("to_version") < newest, F.col("to_version")))
    return dated_rows.orderBy(key, "from_version") if key else dated_rows
