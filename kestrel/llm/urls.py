"""URL filter: listed rules first, gradient-boosted trees on lexical features for the rest.

A rule names a host and a path prefix and fits that host and all its subdomains; the longest
fitting rule decides.  URLs that no rule fits are judged by a classifier trained from labelled
URLs.  Its features are read from the URL text alone: length, path depth, share of digits and
hyphens, character entropy, number of query parameters, and how often URLs under the same host
suffix were labelled bad.  That rate is taken from all labelled URLs; only the trees are fitted to a
sample.

Nulls and edge cases: a null URL, or one without ``://``, has an empty host and path, fits no rule
and is judged by the classifier like any other text.  Without labelled URLs of both kinds there is
nothing to learn and unlisted URLs are allowed.  Repeated rows are judged alike; an empty table
gives an empty result.  Only the id and URL columns are read.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = (
    "url_length", "host_length", "host_labels", "path_depth", "digit_ratio", "hyphens", "entropy", "parameters",
    "suffix_bad_rate",
)
ALLOW, BLOCK = "allow", "block"
# Training URLs get the bad rate of their host suffix from the other folds.
FOLDS = 5
# Host and path behind the first "://".
URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``verdict`` for every URL on ``host`` or below it whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """Host behind the first ``://``, ASCII letters in lower case; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """Path behind the host up to ``?`` or ``#``; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_suffix(host: Column) -> Column:
    """The last three labels of a host: a site with its registered name."""
    return F.substring_index(host, ".", -3)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Features read from the text of one URL."""
    text = F.coalesce(url, F.lit(""))
    length = F.length(text)
    share = lambda c: F.regexp_count(text, F.lit(c)) / F.greatest(length, F.lit(1))
    entropy = F.aggregate(
        F.transform(
            F.array_distinct(F.split(text, "")),
            lambda c: (length - F.length(F.replace(text, c, F.lit("")))) / F.greatest(length, F.lit(1)),
        ),
        F.lit(0.0),
        lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0),
    )
    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    return {
        "url_length": length.cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
        "path_depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "digit_ratio": share("[0-9]").cast("double"),
        "hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "entropy": entropy,
        "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
    }


class UrlClassifier(NamedTuple):
    """Boosted trees with the bad rate of each host suffix among the labelled URLs."""

    trees: PipelineModel | None
    suffix_rates: DataFrame | None
    prior: float

    def blocked(self, urls: DataFrame, id_col: str, url_col: str) -> DataFrame:
        """(id, host, path, blocked) for every row of ``urls``."""
        parts = _with_parts(urls.select(id_col, F.col(url_col).alias("_url")))
        if self.trees is None:
            return parts.select(id_col, "host", "path", F.lit(False).alias("blocked"))
        scored = self.trees.transform(_with_features(parts, self.suffix_rates, self.prior))
        return scored.select(id_col, "host", "path", (F.col("prediction") > 0.5).alias("blocked"))


def _with_parts(urls: DataFrame) -> DataFrame:
    return urls.withColumns({"host": host(F.col("_url")), "path": path(F.col("_url"))})


def _with_features(parts: DataFrame, suffix_rates: DataFrame, prior: float, on: Sequence[str] = ("suffix",)) -> DataFrame:
    features = parts.withColumns(lexical_features(F.col("_url"), F.col("host"), F.col("path")))
    return (
        features.withColumn("suffix", host_suffix(F.col("host")))
        .join(suffix_rates, list(on), "left")
        .withColumn("suffix_bad_rate", F.coalesce("suffix_bad_rate", F.lit(prior)))
    )


def train_url_classifier(
    labelled: DataFrame,
    url_col: str = "url",
    label_col: str = "bad",
    max_rows_per_label: int = 5000,
    trees: int = 10,
    depth: int = 4,
    seed: int = 7,
) -> UrlClassifier:
    """Fit the trees to at most ``max_rows_per_label`` labelled URLs of each kind.

    The rows are those with the smallest hash of their URL.  The bad rate of a host suffix is
    smoothed towards the overall rate and taken from all labelled URLs.  For a training URL, those of
    its own fold are left out, so that the rate does not give its label away.  (Without its own label
    alone, the rate would be a little lower for the bad URLs of a suffix than for the good ones.)
    """
    rows = labelled.select(
        F.col(url_col).alias("_url"),
        F.col(label_col).cast("double").alias("label"),
        F.pmod(F.xxhash64(F.col(url_col), F.lit(seed + 1)), F.lit(FOLDS)).alias("fold"),
    ).filter(F.col("label").isNotNull())
    counts = (
        rows.groupBy(host_suffix(host(F.col("_url"))).alias("suffix"), "fold")
        .agg(F.sum("label").alias("bad"), F.count("label").alias("n"))
        .checkpoint()
    )
    n_bad, n = counts.agg(F.sum("bad"), F.sum("n")).first()
    if not n_bad or n_bad == n:
        return UrlClassifier(None, None, 0.0)
    prior = n_bad / n
    rate = lambda bad, n: ((bad + prior) / (n + 1)).alias("suffix_bad_rate")
    rates = counts.groupBy("suffix").agg(rate(F.sum("bad"), F.sum("n")))
    others = lambda name: F.sum(name).over(Window.partitionBy("suffix")) - F.col(name)
    rates_of_others = counts.select("suffix", "fold", rate(others("bad"), others("n")))
    order = F.xxhash64("_url", F.lit(seed))
    sample = None
    for label in (0.0, 1.0):
        part = rows.filter(F.col("label") == label).orderBy(order).limit(max_rows_per_label)
        sample = part if sample is None else sample.unionAll(part)
    parts = _with_parts(sample).checkpoint()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = _with_features(parts, rates_of_others, prior, on=("suffix", "fold"))
    training = assembler.transform(training).select("features", "label")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, maxBins=32).fit(training)
    return UrlClassifier(PipelineModel([assembler, model]), rates, prior)


def judge_urls(
    urls: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """(id, host, path, rule, verdict) for every URL."""
    judged = classifier.blocked(urls, id_col, url_col).withColumn(
        "listed", matching_rule(F.col("host"), F.col("path"), rules)
    )
    learned = F.when(F.col("blocked"), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.select(
        id_col, "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce(F.col("listed.verdict"), learned).alias("verdict"),
    )
