"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is summed and written to a folder of its own, which counts once it is
complete. Applying a batch again changes nothing, so a stopped job can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import bounded_slices, texts_of
from orderlens.llm.byte_pieces import encoder, read_ranks, token_ids
from orderlens.sources.sinks import is_complete, write_parquet

KEYS = ("source", "lang", "version")


def count_tokens(docs: DataFrame, ranks_file: str, version: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, source, lang, version, n_tokens) for each row of ``docs``; null text has 0 tokens."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks.value)
        for batch in bounded_slices(batches, "text"):
            counts = pa.array([len(token_ids(encoding, t)) for t in texts_of(batch, "text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "source", "lang")), counts], ["id", "source", "lang", "n_tokens"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), F.col(text_column).alias("text"))
    counted = rows.mapInArrow(run, f"id {id_type}, source string, lang string, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "source", "lang", F.lit(version).alias("version"), "n_tokens")


def changes_between(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Signed changes (source, lang, version, documents, tokens) that turn one set of counts into another.

    Each row of ``after`` is an insert and each row of ``before`` a removal, so a revised
    count or a document that moved is one of each, and unchanged ones cancel out.
    """
    signed = lambda df, sign: df.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.col("n_tokens") * sign).alias("tokens"))
    return signed(after, 1) if before is None else signed(after, 1).union(signed(before, -1))


def apply_batch(changes: DataFrame, root: str, batch: int) -> bool:
    """Add batch number ``batch`` (from 1, in sequence) to the totals at ``root``; False if it was there already.

    Changes are summed before the shuffle, so one busy source costs a row for each task.
    """
    path = f"{root.rstrip('/')}/batch-{batch:08d}"
    if is_complete(changes.sparkSession, path):
        return False
    if batch > 1 and not is_complete(changes.sparkSession, f"{root.rstrip('/')}/batch-{batch - 1:08d}"):
        raise ValueError(f"batch {batch - 1} must be applied before batch {batch}")
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    write_parquet(sums.where("documents <> 0 or tokens <> 0"), path)
    return True


def totals(spark: SparkSession, root: str) -> DataFrame:
    """(source, lang, version, documents, tokens) over all complete batches; groups without documents are left out."""
    paths, batch = [], 1
    while is_complete(spark, path := f"{root.rstrip('/')}/batch-{batch:08d}"):
        paths.append(path)
        batch += 1
    if not paths:
        return spark.createDataFrame([], "source string, lang string, version string, documents long, tokens long")
    rows = spark.read.parquet(*paths).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return rows.where("documents <> 0 or tokens <> 0")
