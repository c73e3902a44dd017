"""Each operation over its whole table, with production settings: (spark, data_dir) -> DataFrame.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import benchmark_passages, exact_copies, languages, main_text, near_copies, packing, personal_data, secrets, sentence_pieces, token_counts, vector_search
from orderlens.plans.workspace import new_run_dir, shared_root

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder; steps that cut their lineage write to the shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest integer inner product, for every twentieth vector."""
    return vector_search.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after a change of tokenizer.

    A second batch takes out the counts of the earlier tokenizer and puts in the new ones.
    It is applied twice, as when a job is rerun, and counts once.
    """
    docs, root = table(spark, data_dir, "documents"), new_run_dir(spark, "token-totals")
    earlier, now = (token_counts.count_tokens(docs, tokenizer_file(f"{name}.tiktoken"), name) for name in ("byte_bpe_multi_50k", "byte_bpe_50k"))
    earlier = earlier.checkpoint()
    token_counts.apply_batch(token_counts.changes_between(None, earlier), root, batch=1)
    for _ in range(2):
        token_counts.apply_batch(token_counts.changes_between(earlier, now), root, batch=2)
    return token_counts.totals(spark, root)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = sentence_pieces.encode_texts(table(spark, data_dir, "documents"), model)
    return sentence_pieces.decode_ids(ids, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = document_pieces(table(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), SEQUENCE_LENGTH)


def document_pieces(docs: DataFrame) -> DataFrame:
    """The tokens of every document in pieces no longer than a training sequence."""
    return packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), SEQUENCE_LENGTH, END_OF_DOCUMENT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(pages.withColumn("page", F.struct("page_id", "url")), id_column="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def _digest(rows: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the spans of each fixed kind, a digest of these, and all spans as text."""
    fixed = F.filter(F.col(spans), lambda x: x["kind"].isin(*kinds))
    counts = [_count(F.col(spans), kind).alias(f"n_{kind}") for kind in kinds]
    return rows.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans"))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return _digest(found, "secrets", ("assign", "access", "hex"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_copies.find_near_copies(table(spark, data_dir, "documents"), words=4, percent=80)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = languages.learn_languages(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.learn_span_classifier(docs))
    return _digest(found, "personal_data", personal_data.KINDS)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for white space."""
    return exact_copies.find_copies(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    found = benchmark_passages.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
