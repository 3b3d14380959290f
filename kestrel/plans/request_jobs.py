"""Cold-start clustering, the feed snapshot and the answering service.

``feed_snapshot`` publishes the feed job's four result tables as a new version
below the shared work folder; ``answer_requests`` publishes one and answers from it.  All
other request jobs compute what they need from the tables.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import clustering as K
from kestrel.operators import requests as Q
from kestrel.operators.metrics import CORRECTED, LITERAL
from kestrel.operators.ratings import FACT_COLUMNS
from kestrel.plans.feed_jobs import League
from kestrel.session import fresh_dir, kept, work_dir
from kestrel.sources import dimensions as D
from kestrel.sources import snapshot as SN
from kestrel.sources.sinks import write_json_lines


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career profiles, checkpointed: k-means and the joins after it read them several times."""
    work_dir(spark)
    return League.load(spark, data_dir).profiles(LITERAL).checkpoint(eager=True)


def cold_start_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career feature vectors of players with fewer than five matches."""
    return K.cold_start_features(_profiles(spark, data_dir))


def cold_start_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of the cold-start players."""
    return K.cold_start_clusters(K.cold_start_features(_profiles(spark, data_dir)))


def _clustered(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    clusters = K.cold_start_clusters(K.cold_start_features(profiles)).checkpoint(eager=True)
    return clusters, K.cluster_ratings(clusters, profiles)


def cluster_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member count and mean rating of each cold-start cluster."""
    profiles = _profiles(spark, data_dir)
    return _clustered(profiles)[1]


def impute_ratings(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cold-start players given their cluster's mean rating; the full profiles are written as JSON lines."""
    profiles = _profiles(spark, data_dir)
    clusters, ratings = _clustered(profiles)
    imputed = kept(K.impute_ratings(profiles, clusters, ratings))
    write_json_lines(K.imputed_profiles(profiles, imputed), path or fresh_dir(spark, "imputed_profiles"))
    return imputed


def snapshot_root(spark: SparkSession, data_dir: str) -> str:
    """Publication folder of the feed job for one input folder, under the work folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/feed_snapshot/{tag}"


def publish_feed_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> tuple[int, dict[str, int]]:
    """Publish facts, profiles, reports and chemistry as one new version."""
    lg = League.load(spark, data_dir)
    tables = {
        "facts": lg.facts(LITERAL).select(*FACT_COLUMNS),
        "profiles": lg.profiles(LITERAL),
        "reports": lg.reports(),
        "chemistry": lg.chemistry(LITERAL),
    }
    return SN.publish(spark, root or snapshot_root(spark, data_dir), tables, json_tables=("profiles",))


def feed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed job's tables as a new version; one row per table with its row count."""
    _, rows = publish_feed_snapshot(spark, data_dir)
    return spark.createDataFrame(list(rows.items()), "table_name string, rows bigint")


class Service:
    """The answering service: everything it needs is computed from the tables as they are now.

    ``published`` names a snapshot folder to read profiles, reports and chemistry from instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str, published: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.published = published
        self.players = D.players_clean(spark.read.parquet(f"{data_dir}/players.parquet"))
        self.name_index = D.player_name_index(self.players)
        self.requests = Q.classify_requests(spark.read.parquet(f"{data_dir}/requests.parquet"))

    @cached_property
    def league(self) -> League:
        work_dir(self.spark)
        return League.load(self.spark, self.data_dir)

    def _published(self, name: str) -> DataFrame | None:
        return SN.read_table(self.spark, self.published, name) if self.published else None

    @cached_property
    def profiles(self) -> DataFrame:
        return self._published("profiles") or self.league.profiles(LITERAL).checkpoint()

    @cached_property
    def reports(self) -> DataFrame:
        return self._published("reports") or self.league.reports()

    @cached_property
    def chemistry(self) -> DataFrame:
        return self._published("chemistry") or self.league.chemistry(LITERAL)

    @property
    def squads(self) -> DataFrame:
        return Q.resolve_squads(self.requests, self.name_index, self.players)

    @property
    def validity(self) -> DataFrame:
        return Q.validate_squads(self.requests, self.squads)

    @property
    def ratings(self) -> DataFrame:
        clusters, ratings = _clustered(self.profiles)
        return K.impute_ratings(self.profiles, clusters, ratings)

    def strengths(self, rules: str = LITERAL) -> DataFrame:
        return Q.player_strength(self.squads, self.ratings, self.chemistry, rules)

    def team_strength(self, rules: str = LITERAL) -> DataFrame:
        return Q.team_strength(self.requests, self.strengths(rules))

    def predictions(self, rules: str = LITERAL) -> DataFrame:
        return Q.predict_matches(self.requests, self.validity, self.team_strength(rules))

    @property
    def player_lookups(self) -> DataFrame:
        return Q.lookup_players(self.requests, self.name_index, self.profiles)

    @property
    def match_lookups(self) -> DataFrame:
        return Q.lookup_matches(self.requests, self.reports)

    def answers(self) -> DataFrame:
        return Q.answer_requests(
            self.requests, self.player_lookups, self.predictions(LITERAL), self.match_lookups, self.reports
        )


def _published_service(spark: SparkSession, data_dir: str) -> Service:
    root = snapshot_root(spark, data_dir)
    publish_feed_snapshot(spark, data_dir, root)
    return Service(spark, data_dir, root)


def resolve_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad names of prediction requests resolved to player ids and roles."""
    return Service(spark, data_dir).squads


def validate_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role counts and validity of each proposed squad."""
    return Service(spark, data_dir).validity


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of each player of each proposed squad."""
    return Service(spark, data_dir).strengths(LITERAL)


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean player strength of each proposed squad."""
    return Service(spark, data_dir).team_strength(LITERAL)


def predict_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win chances of the proposed squads of every prediction request."""
    return Service(spark, data_dir).predictions(LITERAL)


def predict_matches_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win chances seeing each squad pair from both members."""
    return Service(spark, data_dir).predictions(CORRECTED)


def lookup_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to player lookups."""
    return Service(spark, data_dir).player_lookups


def lookup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to match lookups."""
    return Service(spark, data_dir).match_lookups


def answer_requests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Exactly one JSON answer per request, from a snapshot newly published for them.

    Also written as JSON lines with each request's kind and answer.
    """
    answers = kept(_published_service(spark, data_dir).answers())
    write_json_lines(answers, path or fresh_dir(spark, "answers"))
    return answers
