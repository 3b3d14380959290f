"""Decoding of the football feed: one JSON line per match record or event.

The keys of a line tell whether it is exactly one JSON object and which kind it is (a
match record has ``wyId``, an event has ``matchId``, and a line with both is both); ``from_json`` with a declared schema then types the fields, so a
field with an unexpected JSON type (for example substitutions sent as the text
"null") becomes null without losing the rest of the line.  Undecodable lines are
kept apart with their offsets instead of failing the job.

A cheap substring test on the key name runs before the JSON parse of each branch,
so the match branch never parses the event lines that make up almost all of the
feed.  Re-sent lines are resolved per key with ``min_by(..., feed_offset)``, an
aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions import int_text, long_text, single_object_keys, strip_ws

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

_COUNTER = T.StringType()  # lineup counters are text digits, sometimes the text "null"

LINEUP_ENTRY = T.StructType(
    [
        T.StructField("playerId", T.LongType()),
        T.StructField("goals", _COUNTER),
        T.StructField("ownGoals", _COUNTER),
        T.StructField("yellowCards", _COUNTER),
        T.StructField("redCards", _COUNTER),
    ]
)

SUBSTITUTION = T.StructType(
    [
        T.StructField("playerIn", T.StringType()),
        T.StructField("playerOut", T.StringType()),
        T.StructField("minute", T.StringType()),
    ]
)

TEAM_SIDE = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("scoreP", T.IntegerType()),
        T.StructField(
            "formation",
            T.StructType(
                [
                    T.StructField("lineup", T.ArrayType(LINEUP_ENTRY)),
                    T.StructField("substitutions", T.ArrayType(SUBSTITUTION)),
                ]
            ),
        ),
    ]
)

MATCH_RECORD = T.StructType(
    [
        T.StructField("wyId", T.LongType()),
        T.StructField("dateutc", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("winner", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("gameweek", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("teamsData", T.MapType(T.StringType(), TEAM_SIDE)),
    ]
)

EVENT_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("matchId", T.LongType()),
        T.StructField("playerId", T.LongType()),
        T.StructField("teamId", T.LongType()),
        T.StructField("eventId", T.IntegerType()),
        T.StructField("subEventId", T.StringType()),
        T.StructField("matchPeriod", T.StringType()),
        T.StructField("eventSec", T.DoubleType()),
        T.StructField("tags", T.ArrayType(T.StructType([T.StructField("id", T.IntegerType())]))),
        T.StructField("seq", T.LongType()),
    ]
)


POSITIONS = T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Stored feed lines (feed_offset, arrived_at, value) with the declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def _keys() -> Column:
    return single_object_keys(strip_ws("value"))


def _undecodable(keys: Column) -> Column:
    """Whether a line is no JSON object, neither kind of record, or a record without an integer id."""
    v = strip_ws("value")

    def has(k: str) -> Column:
        return F.coalesce(F.array_contains(keys, k), F.lit(False))

    def integer(path: str) -> Column:
        return F.coalesce(F.get_json_object(v, path).rlike(r"^-?[0-9]+$"), F.lit(False))

    return keys.isNull() | ~((has("wyId") & integer("$.wyId")) | (has("matchId") & integer("$.id")))


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Lines set aside: not a JSON object, neither kind of record, or a record without an integer id."""
    return lines.filter(_undecodable(_keys())).select("feed_offset", "arrived_at", "value")


def _parsed(lines: DataFrame, key: str, schema: T.StructType) -> DataFrame:
    return (
        lines.filter(F.col("value").contains(f'"{key}"'))
        .filter(F.coalesce(F.array_contains(_keys(), key), F.lit(False)))
        .select("feed_offset", "arrived_at", F.from_json(strip_ws("value"), schema).alias("r"))
    )


def match_records(lines: DataFrame) -> DataFrame:
    """Every decoded match-record line (repeats kept): offset, arrival and the record."""
    return _parsed(lines, "wyId", MATCH_RECORD).filter(F.col("r.wyId").isNotNull())


def event_records(lines: DataFrame, schema: T.StructType = EVENT_RECORD) -> DataFrame:
    """Every decoded event line (repeats kept): offset, arrival and the record."""
    return _parsed(lines, "matchId", schema).filter(F.col("r.id").isNotNull())


def _side(pos: int) -> Column:
    return F.get(F.map_entries(F.col("teamsData")), pos)


REJECT = "reject"


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Lines with their kind, item id, match id and typed record, each line parsed once.

    ``match`` and ``event`` hold the records that ``match_records`` and ``event_records`` give.
    A line that is both appears once as each kind.  Lines without either record that ``feed_rejects``
    sets aside have the kind ``reject`` and no ids.
    """
    v = strip_ws("value")

    def record(key: str, schema: T.StructType) -> Column:
        is_kind = F.col("value").contains(f'"{key}"') & F.array_contains("keys", key)
        return F.when(is_kind, F.from_json(v, schema))

    def item(kind: str, found: Column, item_id: Column, match_id: Column) -> Column:
        return F.when(found, F.struct(F.lit(kind).alias("kind"), item_id.alias("item_id"), match_id.alias("match_id")))

    wy_id, event_id, no_id = F.col("match.wyId"), F.col("event.id"), F.lit(None).cast("long")
    rejected = wy_id.isNull() & event_id.isNull() & _undecodable(F.col("keys"))
    items = F.array_compact(F.array(
        item("match", wy_id.isNotNull(), wy_id, wy_id),
        item("event", event_id.isNotNull(), event_id, F.col("event.matchId")),
        item(REJECT, rejected, no_id, no_id),
    ))
    return (
        lines.select("feed_offset", "arrived_at", "value", _keys().alias("keys"))
        .select(
            "feed_offset", "arrived_at", "value", "keys",
            record("wyId", MATCH_RECORD).alias("match"), record("matchId", EVENT_RECORD).alias("event"),
        )
        .select("*", F.inline(items))
        .drop("keys")
    )


def feed_matches_full(lines: DataFrame) -> DataFrame:
    """One typed row per match id (earliest line wins), keeping ``teamsData`` for the sides."""
    return typed_matches(match_records(lines))


def typed_matches(records: DataFrame) -> DataFrame:
    """``feed_matches_full`` of decoded match records (feed_offset, r)."""
    first = (
        records
        .groupBy(F.col("r.wyId").alias("match_id"))
        .agg(F.min_by(F.col("r"), F.col("feed_offset")).alias("r"))
        .select("match_id", "r.*")
    )
    kickoff = F.try_to_timestamp(F.concat(F.col("dateutc"), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    home, away = _side(0), _side(1)
    return first.select(
        "match_id",
        kickoff.alias("kickoff"),
        F.try_to_date(F.substring("dateutc", 1, 10), "yyyy-MM-dd").alias("match_date_text"),
        "duration",
        "winner",
        "venue",
        "gameweek",
        "label",
        long_text(home["key"]).alias("home_team_id"),
        long_text(away["key"]).alias("away_team_id"),
        (home["value"]["score"] + home["value"]["scoreP"]).alias("home_score"),
        (away["value"]["score"] + away["value"]["scoreP"]).alias("away_score"),
        "teamsData",
    ).withColumn(
        "match_date", F.when(F.col("kickoff").isNotNull(), F.col("match_date_text"))
    ).drop("match_date_text")


MATCH_COLUMNS = (
    "match_id", "kickoff", "match_date", "duration", "winner", "venue", "gameweek", "label",
    "home_team_id", "away_team_id", "home_score", "away_score",
)


def feed_matches(lines: DataFrame) -> DataFrame:
    """One typed row per match record."""
    return feed_matches_full(lines).select(*MATCH_COLUMNS)


EVENT_COLUMNS = (
    "event_id", "match_id", "player_id", "team_id", "event_type", "sub_type", "tags", "seq",
    "period", "event_sec", "feed_offset", "arrived_at",
)


def feed_events(lines: DataFrame) -> DataFrame:
    """One typed row per event id; a re-sent id keeps its earliest line."""
    return typed_events(event_records(lines))


def typed_events(records: DataFrame) -> DataFrame:
    """``feed_events`` of decoded event records (feed_offset, arrived_at, r)."""
    recs = records.select(
        F.col("r.id").alias("event_id"),
        F.struct(
            F.col("r.matchId").alias("match_id"),
            F.col("r.playerId").alias("player_id"),
            F.col("r.teamId").alias("team_id"),
            F.col("r.eventId").alias("event_type"),
            int_text(F.col("r.subEventId")).alias("sub_type"),
            F.coalesce(F.transform(F.col("r.tags"), lambda t: t["id"]), F.array().cast("array<int>")).alias("tags"),
            F.col("r.seq").alias("seq"),
            F.col("r.matchPeriod").alias("period"),
            F.col("r.eventSec").alias("event_sec"),
            F.col("feed_offset"),
            F.col("arrived_at"),
        ).alias("e"),
        "feed_offset",
    )
    return (
        recs.groupBy("event_id")
        .agg(F.min_by(F.col("e"), F.col("feed_offset")).alias("e"))
        .select("event_id", "e.*")
        .select(*EVENT_COLUMNS)
    )


def event_positions(lines: DataFrame) -> DataFrame:
    """(event_id, positions) of the lines that ``feed_events`` keeps: start and end in percent of the pitch."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("positions", POSITIONS)])
    return (
        event_records(lines, schema)
        .groupBy(F.col("r.id").alias("event_id"))
        .agg(F.min_by(F.struct("r.positions"), F.col("feed_offset")).alias("e"))
        .select("event_id", "e.positions")
    )
