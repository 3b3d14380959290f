"""The answering service as table operators: one answer row per request row.

Requests are JSON bodies of three shapes: a prediction of two proposed squads, a
player lookup by name, and a match lookup by date and label.  Rather than answering
one request at a time from in-memory dictionaries, each kind is answered for the
whole request table with joins: squads resolve names through the name index, pair
chemistry is looked up with equi-joins on player ids (so no squad ever expands into
all of its pairs), and lookups are left joins that keep unanswered requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions import int_text, single_object_keys, strip_ws, without_club_suffix
from kestrel.operators.metrics import LITERAL

REQUEST_BODY = T.StructType(
    [
        T.StructField("req_type", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("team1", T.MapType(T.StringType(), T.StringType())),
        T.StructField("team2", T.MapType(T.StringType(), T.StringType())),
        T.StructField("date", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

PLAYER_LOOKUP_TYPE = 2.0
# Squad rules: exactly one goalkeeper, at least three defenders, two midfielders, one forward.
ROLES = ("GK", "DF", "MD", "FW")
INVALID_TEAM = "Invalid Team"
INVALID_PLAYER = "INVALID PLAYER"


def decode_requests(requests: DataFrame) -> DataFrame:
    """(request_id, keys, body fields): the parsed body and its top-level keys (null when not a JSON object)."""
    body = strip_ws("body")
    keys = single_object_keys(body)
    return requests.select("request_id", keys.alias("keys"), F.from_json(body, REQUEST_BODY).alias("b")).select(
        "request_id", "keys", "b.*"
    )


def _kind(keys: Column) -> Column:
    def has(k: str) -> Column:
        return F.coalesce(F.array_contains(keys, k), F.lit(False))

    return (
        F.when(keys.isNull(), F.lit("invalid"))
        .when(has("req_type") & F.coalesce(F.col("req_type") == PLAYER_LOOKUP_TYPE, F.lit(False)), F.lit("player"))
        .when(has("req_type"), F.lit("prediction"))
        .when(F.col("date").isNotNull() & F.col("label").isNotNull(), F.lit("match"))
        .otherwise(F.lit("invalid"))
    )


def classify_requests(requests: DataFrame) -> DataFrame:
    """Decoded requests with their kind: player, prediction, match or invalid."""
    decoded = decode_requests(requests)
    return decoded.withColumn("kind", _kind(F.col("keys"))).drop("keys")


def resolve_squads(requests: DataFrame, name_index: DataFrame, players: DataFrame) -> DataFrame:
    """(request_id, side, entry, player_id, role) for every squad name that resolves."""
    preds = requests.filter(F.col("kind") == "prediction")
    entries = preds.select(
        "request_id",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("side"), F.col("team1").alias("squad")),
                F.struct(F.lit(2).alias("side"), F.col("team2").alias("squad")),
            )
        ),
    ).select("request_id", "side", F.explode("squad").alias("entry", "player_name"))
    return (
        entries.filter(F.col("entry") != "name")
        .join(name_index.select(F.col("name").alias("player_name"), "player_id"), "player_name", "inner")
        .join(players.select("player_id", "role"), "player_id", "left")
        .select("request_id", F.col("side").cast("int").alias("side"), "entry", "player_id", "role")
    )


def _prediction_sides(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("kind") == "prediction").select(
        "request_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("side")
    )


def validate_squads(requests: DataFrame, squads: DataFrame) -> DataFrame:
    """Role counts and validity of both sides of every prediction request."""
    counts = squads.groupBy("request_id", "side").agg(
        *[F.count_if(F.col("role") == r).cast("int").alias(r.lower()) for r in ROLES]
    )
    out = _prediction_sides(requests).join(counts, ["request_id", "side"], "left")
    zero = F.lit(0)
    out = out.select("request_id", "side", *[F.coalesce(r.lower(), zero).alias(r.lower()) for r in ROLES])
    return out.withColumn(
        "valid", (F.col("gk") == 1) & (F.col("df") >= 3) & (F.col("md") >= 2) & (F.col("fw") >= 1)
    )


def player_strength(squads: DataFrame, ratings: DataFrame, chemistry: DataFrame, rules: str = LITERAL) -> DataFrame:
    """Rating times mean stored chemistry with squad mates, per request, side and player.

    Literal: only stored pairs (p, q) with p < q are seen from p, so a pair counts for
    its lower id alone.  Corrected: a pair counts for both members.  Players with no
    such pair get no row; a player without a rating uses 0.5.
    """
    members = squads.select("request_id", "side", "player_id").distinct()
    pairs = chemistry.filter(F.col("p") != F.col("q")).select("p", "q", "chemistry")
    if rules != LITERAL:
        pairs = pairs.unionByName(pairs.select(F.col("q").alias("p"), F.col("p").alias("q"), "chemistry"))
    else:
        pairs = pairs.filter(F.col("p") < F.col("q"))
    mates = members.select("request_id", "side", F.col("player_id").alias("q"))
    # A squad has few pairs, a player's career has many: pair the members first.
    seen = (
        members.withColumnRenamed("player_id", "p")
        .join(mates, ["request_id", "side"])
        .filter("p <> q")
        .join(pairs, ["p", "q"])
    )
    mean = seen.groupBy("request_id", "side", "p").agg(F.avg("chemistry").alias("chem"))
    return (
        mean.join(ratings.select(F.col("player_id").alias("p"), "rating"), "p", "left")
        .select(
            "request_id", "side", F.col("p").alias("player_id"),
            (F.coalesce(F.col("rating"), F.lit(0.5)) * F.col("chem")).alias("strength"),
        )
    )


def team_strength(requests: DataFrame, strengths: DataFrame) -> DataFrame:
    """Mean player strength per prediction request and side (null when none)."""
    agg = strengths.groupBy("request_id", "side").agg(
        F.avg("strength").alias("strength"), F.count(F.lit(1)).alias("players")
    )
    return (
        _prediction_sides(requests)
        .join(agg, ["request_id", "side"], "left")
        .select("request_id", "side", "strength", F.coalesce("players", F.lit(0).cast("bigint")).alias("players"))
    )


def predict_matches(requests: DataFrame, validity: DataFrame, strengths: DataFrame) -> DataFrame:
    """Win chances of the two squads of each prediction, or 'Invalid Team'."""
    v = validity.groupBy("request_id").agg(F.bool_and("valid").alias("valid"))
    s = strengths.groupBy("request_id").agg(
        F.max(F.when(F.col("side") == 1, F.col("strength"))).alias("s1"),
        F.max(F.when(F.col("side") == 2, F.col("strength"))).alias("s2"),
    )
    chance = F.when(
        F.col("s1").isNotNull() & F.col("s2").isNotNull(), 50 + 50 * (F.col("s1") - F.col("s2"))
    ).otherwise(F.lit(50.0))
    preds = requests.filter(F.col("kind") == "prediction").select("request_id")
    out = preds.join(v, "request_id", "left").join(s, "request_id", "left")
    ok = F.coalesce(F.col("valid"), F.lit(False))
    return out.select(
        "request_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit(INVALID_TEAM)).alias("status"),
        F.when(ok, chance).alias("chance_a"),
        F.when(ok, 100 - chance).alias("chance_b"),
    )


LOOKUP_COLUMNS = (
    "name", "birth_area", "birth_date", "foot", "role", "height", "weight", "foul", "goals", "owngoal",
    "passacc", "targetshots",
)


def lookup_players(requests: DataFrame, name_index: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile of each looked-up name (ratios as whole percents) or 'INVALID PLAYER'."""
    looks = requests.filter(F.col("kind") == "player").select("request_id", F.col("name").alias("asked"))
    prof = profiles.select(
        "player_id", "name", "birth_area", "birth_date", "foot", "role", "height", "weight", "foul", "goals",
        "owngoal",
        F.bround(F.col("passacc") * 100).cast("int").alias("passacc"),
        F.bround(F.col("targetshots") * 100).cast("int").alias("targetshots"),
    )
    found = (
        looks.join(name_index.select(F.col("name").alias("asked"), "player_id"), "asked", "left")
        .join(prof, "player_id", "left")
    )
    ok = F.col("player_id").isNotNull() & F.col("name").isNotNull()
    return found.select(
        "request_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit(INVALID_PLAYER)).alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in LOOKUP_COLUMNS],
    )


def parse_match_label(label: Column) -> dict[str, Column]:
    """Team names and scores of a label like 'Home - Away, 2 - 1' (null parts on failure)."""
    comma = F.instr(label, ",")
    left = F.when(comma > 0, label.substr(F.lit(1), comma - 1))
    right = F.when(comma > 0, label.substr(comma + 1, F.lit(1 << 30)))
    dash_l = F.instr(left, "-")
    dash_r = F.instr(right, "-")
    team_a = F.when(dash_l > 0, strip_ws(left.substr(F.lit(1), dash_l - 1)))
    team_b = F.when(dash_l > 0, strip_ws(left.substr(dash_l + 1, F.lit(1 << 30))))
    score_a = F.when(dash_r > 0, int_text(right.substr(F.lit(1), dash_r - 1)))
    score_b = F.when(dash_r > 0, int_text(right.substr(dash_r + 1, F.lit(1 << 30))))
    return {
        "team_a": without_club_suffix(team_a),
        "team_b": without_club_suffix(team_b),
        "score_a": score_a,
        "score_b": score_b,
    }


def lookup_matches(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Match id of the report matching each lookup's date and label, or null."""
    looks = requests.filter(F.col("kind") == "match")
    parts = parse_match_label(F.col("label"))
    keyed = looks.select(
        "request_id",
        F.try_to_date(strip_ws("date"), "yyyy-MM-dd").alias("match_date"),
        parts["team_a"].alias("home_team"),
        parts["team_b"].alias("away_team"),
        parts["score_a"].alias("home_score"),
        parts["score_b"].alias("away_score"),
    )
    keys = ["match_date", "home_team", "away_team", "home_score", "away_score"]
    hits = keyed.join(reports.select("match_id", *keys), keys, "inner").groupBy("request_id").agg(
        F.min("match_id").alias("match_id")
    )
    return looks.select("request_id").join(hits, "request_id", "left")


def _json(c: Column) -> Column:
    return F.to_json(c, {"ignoreNullFields": "false"})


def _json_text(text: str) -> Column:
    return F.lit('"' + text.replace('"', '\\"') + '"')


def answer_requests(
    requests: DataFrame, players: DataFrame, predictions: DataFrame, matches: DataFrame, reports: DataFrame
) -> DataFrame:
    """Exactly one (request_id, kind, answer JSON) per request row."""
    player_answer = players.select(
        "request_id",
        F.when(F.col("status") == "ok", _json(F.struct("status", *LOOKUP_COLUMNS)))
        .otherwise(_json_text(INVALID_PLAYER))
        .alias("answer"),
    )
    prediction_answer = predictions.select(
        "request_id",
        F.when(
            F.col("status") == "ok",
            _json(F.struct(F.col("chance_a").alias("A"), F.col("chance_b").alias("B"))),
        )
        .otherwise(_json_text(INVALID_TEAM))
        .alias("answer"),
    )
    report_json = reports.select("match_id", _json(F.struct(*reports.columns)).alias("answer"))
    match_answer = matches.join(report_json, "match_id", "left").select("request_id", "answer")
    answers = player_answer.unionByName(prediction_answer).unionByName(match_answer)
    return requests.select("request_id", "kind").join(answers, "request_id", "left")
