"""A training corpus from raw documents, in stages that are written and read again one by one.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import exact_copies, languages, near_copies, packing, personal_data
from orderlens.llm.queries import SEQUENCE_LENGTH, document_pieces, table, tokenizer_file
from orderlens.plans.workspace import new_run_dir


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is among the chosen ones, with their own columns alone."""
    keys = chosen.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["chosen_id"]), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified, those without any letter.

    Without labelled documents there is no language to learn, and only the letters count.
    """
    model = languages.learn_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify_languages(docs, model)
    return _only(docs, found.where(F.col("language") != languages.UNKNOWN))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group with the same text."""
    return _only(docs, exact_copies.find_copies(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return _only(docs, near_copies.find_near_copies(docs, words=5, percent=80).where("kept"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by marks such as ``[EMAIL]``; every document stays."""
    classifier = personal_data.learn_span_classifier(docs)
    found = personal_data.with_personal_data(docs, classifier, spans_column="found_personal_data")
    text = F.when(F.size("found_personal_data") > 0, personal_data.masked(F.col("text"), F.col("found_personal_data"))).otherwise(F.col("text"))
    cleaned = found.withColumn("text", text).drop("found_personal_data")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its tokens and its place in a training sequence."""
    return packing.pack(document_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents table, writing each result to the shared folder."""
    docs, root = table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
