"""Near-duplicate documents: MinHash bands propose pairs, full shingle sets confirm them.

Documents with the same shingle set count once. In a bucket of documents that agree in
a band, each is paired with one centre, a star instead of all pairs. Links join documents
into components, so a large group of copies costs one pair for each copy. Where the
documents around a centre still form several components, those outside the largest are
compared with the others inside tasks, in blocks of bounded size. Only links that join
components leave a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import bounded_slices, texts_of
from orderlens.llm.shingles import Sketcher, shingle_sets
from orderlens.plans.workspace import new_run_dir

#: Two sets of similarity 0.8 agree in none of the bands about once in 7,000 cases.
BANDS, ROWS = 48, 8
#: Shingles in a block of documents that are compared with each other in one task.
BLOCK_SHINGLES = 2_000_000


def sketches(docs: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, set_key, bands) of every row; texts without words have no key and no bands."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(BANDS, ROWS)
        for batch in bounded_slices(batches, "text"):
            sets = shingle_sets(texts_of(batch, "text"), words)
            keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            bands = [sketcher.band_keys(s).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, bands)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([*map(len, sets)], pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands)))],
                ["id", "n_shingles", "set_key", "bands"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, n_shingles long, set_key binary, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``percent`` alike."""

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, text_a: pa.Array, text_b: pa.Array) -> pa.Array:
        out: list[bool] = []
        centres, held = a.to_pylist(), None
        for k in range(0, len(centres), 256):
            others = shingle_sets(text_b[k:k + 256].to_pylist(), words)
            for i, other in enumerate(others, k):
                if held is None or held[0] != centres[i]:
                    held = centres[i], shingle_sets([text_a[i].as_py()], words)[0]
                both = len(np.intersect1d(held[1], other, assume_unique=True))
                out.append(100 * both >= percent * (len(held[1]) + len(other) - both))
        return pa.array(out, pa.bool_())

    members = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    full = members.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return full.where(alike("a", "text_a", "text_b")).select("a", "b")


def joining_links(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between components of a group, enough to join all that are linked.

    ``groups`` holds (centre, node, size, component, outside), and documents marked as
    outside are compared with all others. A large group is cut into blocks, and each pair
    of blocks is a task's work.
    """
    id_type = texts.schema["id"].dataType

    def compare(rows: pa.Table) -> pa.Table:
        sets = [s for batch in bounded_slices(rows.to_batches(), "text") for s in shingle_sets(texts_of(batch, "text"), words)]
        sizes = np.array([*map(len, sets)])
        order = np.argsort(sizes, kind="stable")
        sizes, starts = sizes[order], np.r_[0, np.cumsum(sizes[order])]
        distinct, place = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
        part = np.unique(rows["component"].to_numpy(), return_inverse=True)[1][order]
        held, links = np.zeros(len(distinct), bool), []
        for x in np.flatnonzero(rows["outside"].to_numpy()[order]):
            # Sets whose sizes differ by more than the similarity allows can't be linked.
            low, high = np.searchsorted(sizes * 100, sizes[x] * percent), np.searchsorted(sizes * percent, sizes[x] * 100, "right")
            own = place[starts[x]:starts[x + 1]]
            held[own] = True
            both = np.add.reduceat(held[place[starts[low]:starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
            held[own] = False
            linked = low + np.flatnonzero((100 * both >= percent * (sizes[x] + sizes[low:high] - both)) & (part[low:high] != part[x]))
            joined, first = np.unique(part[linked], return_index=True)
            links += [(order[x], order[y]) for y in linked[first]]
            part[np.isin(part, joined)] = part[x]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": rows["node"].take(pa.array(a)), "b": rows["node"].take(pa.array(b))})

    blocks = groups.groupBy("centre").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = groups.join(blocks, "centre").withColumn("own", own).withColumn("other", other)
    cells = cells.select("centre", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "component", "outside")
    return cells.join(texts.withColumnRenamed("id", "node"), "node").groupBy("centre", "i", "j").applyInArrow(compare, f"a {id_type.simpleString()}, b {id_type.simpleString()}")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Every round hangs the neighbours of each node on the smallest one among them, which
    at least halves long chains.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    while True:
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))))
        after = small.where("u <> v").distinct().checkpoint()
        changed = after.exceptAll(edges).limit(1).count() or edges.exceptAll(after).limit(1).count()
        edges = after
        if not changed:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def find_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_shingles, component_id, kept) for each row of ``docs``.

    Two documents are linked if their sets of distinct ``words``-word shingles are at
    least ``percent`` alike (shared over all). ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks that document. A document with fewer words is one
    shingle; one that is null or has no words is linked with nothing. Ids should be
    unique: rows that share one count as linked. Other columns are not read.
    """
    spark = docs.sparkSession
    signed = sketches(docs, words, id_column, text_column).checkpoint()
    placed = signed.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("node")).where("node is not null").checkpoint()
    one_each = signed.join(placed, (signed["set_key"] == placed["set_key"]) & (signed["id"] == placed["node"]), "left_semi")
    # Dealt out by bucket once, for finding shared buckets and for picking their rows.
    rows = one_each.select(F.col("id").alias("node"), F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket")).repartition("bucket")
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    rows = rows.join(shared, "bucket").checkpoint()
    # The document that meets most others, such as the original of many edited copies, is the best centre.
    met = rows.groupBy("node").agg(F.struct((-F.sum("members")).alias("met"), F.col("node").alias("id")).alias("place"))
    rows = rows.drop("members").join(met, "node").checkpoint()

    # Only texts in shared buckets are ever compared; both comparisons read this part alone.
    path = new_run_dir(spark, "near-copies")
    all_texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    nodes = rows.select(F.col("node").alias("id")).distinct()
    all_texts.join(nodes, "id", "left_semi").write.option("compression", "zstd").parquet(path)
    texts = spark.read.parquet(path)
    # Sets whose sizes differ by more than the similarity allows can't be linked.
    near_size = F.least("size", "size_a") * 100 >= F.greatest("size", "size_a") * percent
    first = rows.groupBy("bucket").agg(F.min(F.struct("place", "size")).alias("c")).select("bucket", F.col("c.place.id").alias("a"), F.col("c.size").alias("size_a"))
    pairs = rows.join(first, "bucket").where((F.col("node") != F.col("a")) & near_size).select("a", F.col("node").alias("b")).distinct().checkpoint()
    links = confirmed(pairs, texts, words, percent).checkpoint()
    parts = components(links)
    # Documents around the same centre may also be linked with each other, unless one component holds them all.
    around = rows.join(first, "bucket").where(F.col("node") != F.col("a")).select(F.col("a").alias("centre"), "node", "size").distinct()
    named = around.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    shares = named.groupBy("centre", "component").agg(F.count(F.lit(1)).alias("members"))
    largest = shares.groupBy("centre").agg(F.max(F.struct("members", "component")).alias("most"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    groups = named.join(largest.select("centre", "most"), "centre").withColumn("outside", F.col("component") != F.col("most.component")).drop("most").checkpoint()
    found = joining_links(groups, texts, words, percent).checkpoint()
    if not found.isEmpty():
        parts = components(links.union(found))
    named = placed.select("set_key", "node").join(parts, "node", "left").select("set_key", F.coalesce("component", "node").alias("component")).checkpoint()
    result = signed.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
