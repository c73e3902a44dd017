"""Exact deduplication by a tree of merges over runs of digests.

Every input partition reduces its texts to a run: one row for each digest, with the
smallest id seen and the number of rows. Runs then merge in rounds, several at a time,
until one is left. A merge keeps, for each digest, the smallest identifier, and checks
that texts of one digest also agree in length. So a group of copies, however large,
shrinks to one row for each run before rows of different partitions meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs merged into one in a round.
FAN_IN = 16


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty.

    Single spaces, most of all white space, are left alone and cost no replacement.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fan_in: int = FAN_IN) -> DataFrame:
    """One row (id, keep_id, group_size, kept, text_sha256) for each row of ``docs``.

    Texts are equal when they agree after runs of ASCII white space become one space;
    null equals the empty text. The row with the smallest id of a group stays (``kept``);
    a null id stays only where its group has no other. Rows that repeat an id count each,
    and stay or go together. Other columns of ``docs`` are not read.
    """
    text = normalised(F.col(text_column))
    # Written once: every later step reads these short rows, not the texts.
    digests = docs.select(F.spark_partition_id().alias("run"), F.col(id_column).alias("id"), F.sha2(text, 256).alias("digest"), F.length(text).alias("n_chars")).checkpoint()
    runs = digests.groupBy("run", "digest", "n_chars").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        merged = runs.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "digest", "n_chars")
        runs = merged.agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        left = -(-left // fan_in)
    groups = runs.where("group_size > 1").select("digest", "n_chars", "keep_id", "group_size").checkpoint()
    found = digests.join(groups, ["digest", "n_chars"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_column), keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))
