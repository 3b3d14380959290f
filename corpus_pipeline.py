"""Prepare a corpus for language-model training: from raw documents to sampled token sequences.

Each stage takes the documents that the one before it kept (doc_id, text, lang, source, n_chars) and
returns them with its decisions applied; the last returns token ids.  ``run`` applies them in order
and writes every stage's result to the shared work folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import language, mixing, near_duplicates, pieces, pii
from kestrel.llm.expressions import limit_batches
from kestrel.llm.jobs import language_model
from kestrel.session import fresh_dir, table, work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without any letter go.

    The model learns from the documents' own labels.  Where no label can be learned from, documents
    keep the ``lang`` they have.
    """
    work_dir(spark)
    limit_batches(spark)
    model = language_model(docs)
    found = language.predicted_language(F.col("text"), model)["lang_pred"] if model.languages else F.col("lang")
    return docs.filter(language.has_letter(F.col("text"))).select(
        "doc_id", "text", found.alias("lang"), "source", "n_chars"
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    work_dir(spark)
    limit_batches(spark)
    return near_duplicates.without_near_duplicates(docs.select(*COLUMNS))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by placeholders."""
    limit_batches(spark)
    clean = docs.withColumn("text", pii.redacted(F.col("text"))).withColumn("n_chars", F.length("text"))
    return clean.select("doc_id", "text", "lang", "source", F.col("n_chars").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs.select(*COLUMNS))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of a sampled segmentation of every document, with its log-probability.

    The copies of a document get distinct segmentations; if it has fewer, they take turns.
    """
    limit_batches(spark)
    distinct = docs.groupBy(*COLUMNS).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    found = pieces.sampled_segmentations(F.col("text"), F.col("doc_id"), F.col("copies"), pieces.load_vocabulary())
    cuts = distinct.select("doc_id", "lang", "source", "copies", found.alias("found"))
    each = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda i: F.get("found", i % F.size("found")))
    return cuts.select("doc_id", "lang", "source", F.inline(each)).withColumnRenamed("pieces", "token_ids")


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("token sampling", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the token sequences."""
    docs = table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
