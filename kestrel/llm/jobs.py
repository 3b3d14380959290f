"""Jobs over the stored tables ``documents``, ``pages`` and ``embeddings``.

Each is a function of (spark, folder of tables) that reads whole tables and returns rows for every
document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    archives, fingerprints, language, mixing, near_duplicates, pieces, pii, quality, repeats, urls, whitening,
)
from kestrel.llm.expressions import hex_digest, limit_batches
from kestrel.session import fresh_dir, table, work_dir

SITE_RULES = (
    urls.Rule("org", "/", urls.ALLOW),
    urls.Rule("example.org", "/es/", urls.BLOCK),
    urls.Rule("example.org", "/en/1", urls.BLOCK),
    urls.Rule("com", "/fr/", urls.ALLOW),
    urls.Rule("com", "/de/", urls.BLOCK),
)
# Words in host names that mark a URL as unwanted when labelling training URLs.
UNWANTED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL: site rules first, a trained classifier for the rest.

    Training URLs are labelled by unwanted words in their host names.
    """
    work_dir(spark)
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    bad = urls.host(F.col("url")).rlike(rf"(^|[.-])({'|'.join(UNWANTED_HOST_WORDS)})([.-]|$)")
    classifier = urls.train_url_classifier(pages.select("url", bad.alias("bad")))
    return urls.judge_urls(pages, SITE_RULES, classifier)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the keep verdict of every document."""
    return quality.judge_documents(table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return fingerprints.edited_fingerprints(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mix_plan(table(spark, data_dir, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the four basic kinds, all spans."""
    limit_batches(spark)
    basic = ("email", "ip", "card", "phone")
    found = table(spark, data_dir, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in basic],
        hex_digest(pii.span_list(F.filter("found", lambda s: s["kind"].isin(*basic)))).alias("base_sha256"),
        pii.span_list(F.col("found")).alias("spans"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Documents that the language model never learns from: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def language_model(docs: DataFrame) -> language.LanguageModel:
    """The model learned from the labelled documents that are not held out."""
    return language.train_language_model(docs.filter(~is_held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    limit_batches(spark)
    docs = table(spark, data_dir, "documents")
    found = language.predicted_language(F.col("text"), language_model(docs))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, samples: int = 2, model_path: str | None = None
) -> DataFrame:
    """Sampled segmentations of every document: one row per sample, checked by decoding it again."""
    limit_batches(spark)
    vocabulary = pieces.load_vocabulary(model_path)
    found = pieces.sampled_segmentations(F.col("text"), F.col("doc_id"), samples, vocabulary)
    rows = table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("body"), F.posexplode(found).alias("sample", "cut")
    )
    return rows.select(
        "doc_id",
        "sample",
        F.size("cut.pieces").cast("long").alias("n_pieces"),
        "cut.log_prob",
        "cut.log_inclusion",
        (pieces.decoded(F.col("cut.pieces"), vocabulary) == F.col("body")).alias("decodes_exactly"),
        "cut.pieces",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, similarity 0.85 or more."""
    work_dir(spark)
    groups = near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"), size=3, threshold=0.85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when strings of 100 bytes that occurred earlier are removed."""
    left = repeats.without_repeats(table(spark, data_dir, "documents"), fresh_dir(spark, "repeats"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write all pages as WARC archives, read these back and list what they hold for every page."""
    folder = path or fresh_dir(spark, "archives")
    archives.write_archives(table(spark, data_dir, "pages"), folder)
    held = archives.record_sizes(archives.read_archives(spark, folder), fresh_dir(spark, "archive-records"))
    key = lambda c: archives.record_key(F.col(c)).cast("long")
    return held.select(
        key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        key("refers_to").alias("refers_to"), "url", "problem",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """Every embedding on the leading principal components of all, each scaled to unit variance."""
    x = whitening.fixed_point(F.col("embedding"), steps=64, offset=1_000_000)
    vectors = table(spark, data_dir, "embeddings").select("vec_id", x.alias("x"))
    model = whitening.fit_whitening(vectors, components=components)
    error = whitening.identity_error(vectors, model)
    explained = F.array(*[F.lit(float(e / model.total_variance)) for e in model.eigenvalues]).cast("array<double>")
    values = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return values.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("i")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
