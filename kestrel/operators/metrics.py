"""Per (match, player) event metrics under the two readings of the formulas.

``rules="literal"`` reproduces the metrics exactly as they were first coded:
passes counted per tag, duels scoring -1 when absent, free kicks refreshed only
after a tagged kick, shots never counting goals, own goals by event type 102.
``rules="corrected"`` counts events, scores no duels as 0, treats every tagless kick
as ineffective, counts goals (tags 101 and 1801) and own goals by tag 102.

All metrics come from one hash aggregation keyed on (match_id, player_id), which
Spark pre-aggregates map-side.  The one order-dependent value (literal free kicks)
needs the position of each player's last tagged kick, found with an aggregate over
the free-kick events only, a small fraction of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import count_tag, has_tag, safe_ratio

LITERAL = "literal"
CORRECTED = "corrected"

# Tag and code values of the feed: accurate, inaccurate, key pass, goal, own goal,
# neutral duel, duel won; sub-types normal pass and penalty.
ACCURATE, INACCURATE, KEY_PASS, GOAL, OWN_GOAL_TAG = 1801, 1802, 302, 101, 102
NEUTRAL_DUEL, DUEL_WON = 702, 703
NORMAL_PASS, PENALTY = 85, 35

METRIC_COLUMNS = ("pass_acc", "duel_eff", "fk_eff", "shot_eff", "fouls", "own_goals", "own_goals_tagged", "goals")


def _check(rules: str) -> None:
    if rules not in (LITERAL, CORRECTED):
        raise ValueError(f"rules must be {LITERAL!r} or {CORRECTED!r}, not {rules!r}")


def _with_free_kick_order(events: DataFrame) -> DataFrame:
    """Mark kicks that count under the literal rule: tagged ones and tagless ones
    that come before the player's last tagged kick in (seq, event_id) order.

    The last tagged position is a map-side combined ``max`` per (match, player),
    joined back to the free kicks; unlike a window, a player with a huge share of
    the kicks is then split by adaptive skew-join handling instead of landing in
    one task.
    """
    pos = F.struct("seq", "event_id")
    tagged = F.size("tags") > 0
    fk = events.filter(F.col("kind") == "free_kick")
    rest = events.filter(F.col("kind") != "free_kick").withColumn("fk_counted", F.lit(False))
    last = fk.filter(tagged).groupBy("match_id", "player_id").agg(F.max(pos).alias("last_tagged"))
    fk = (
        fk.join(last, ["match_id", "player_id"], "left")
        .withColumn("fk_counted", tagged | F.coalesce(pos < F.col("last_tagged"), F.lit(False)))
        .drop("last_tagged")
    )
    return rest.unionByName(fk)


def _sum_if(cond: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _aggregate(events: DataFrame, rules: str) -> DataFrame:
    kind, sub, tags = F.col("kind"), F.col("sub_type"), F.col("tags")
    is_pass, is_duel, is_fk, is_shot = kind == "pass", kind == "duel", kind == "free_kick", kind == "shot"
    normal_pass = is_pass & F.coalesce(sub == NORMAL_PASS, F.lit(False))
    tagless = F.size(tags) == 0
    is_goal = is_shot & has_tag(tags, GOAL) & has_tag(tags, ACCURATE)
    aggs = [
        _count_if(is_duel).alias("duels"),
        _sum_if(is_duel, count_tag(tags, DUEL_WON)).alias("duel_won"),
        _sum_if(is_duel, count_tag(tags, NEUTRAL_DUEL)).alias("duel_neutral"),
        _count_if(is_shot).alias("shots"),
        _count_if(kind == "foul").alias("fouls"),
        _count_if(F.col("event_type") == 102).alias("own_goals_typed"),
        _count_if(has_tag(tags, OWN_GOAL_TAG)).alias("own_goals_tagged"),
        _count_if(is_goal).alias("goals"),
    ]
    if rules == LITERAL:
        counted = is_fk & F.col("fk_counted")
        aggs += [
            _sum_if(normal_pass, F.size(tags)).alias("pass_den_a"),
            _sum_if(normal_pass, count_tag(tags, ACCURATE)).alias("pass_num"),
            _sum_if(is_pass, count_tag(tags, KEY_PASS)).alias("pass_key"),
            _sum_if(counted, count_tag(tags, ACCURATE)).alias("fk_good"),
            _sum_if(counted & F.coalesce(sub == PENALTY, F.lit(False)), count_tag(tags, GOAL)).alias("fk_bonus"),
            _sum_if(counted, count_tag(tags, INACCURATE) + F.when(tagless, 1).otherwise(0)).alias("fk_bad"),
            _sum_if(is_shot, count_tag(tags, ACCURATE)).alias("shot_on"),
        ]
    else:
        key = is_pass & has_tag(tags, KEY_PASS)
        normal = normal_pass & ~has_tag(tags, KEY_PASS)
        acc = has_tag(tags, ACCURATE)
        aggs += [
            _count_if(normal).alias("pass_normal"),
            _count_if(key).alias("pass_key"),
            _count_if(normal & acc).alias("pass_normal_acc"),
            _count_if(key & acc).alias("pass_key_acc"),
            _sum_if(is_fk, count_tag(tags, ACCURATE)).alias("fk_good"),
            _sum_if(is_fk & F.coalesce(sub == PENALTY, F.lit(False)), count_tag(tags, GOAL)).alias("fk_bonus"),
            _sum_if(is_fk, count_tag(tags, INACCURATE) + F.when(tagless, 1).otherwise(0)).alias("fk_bad"),
            _count_if(is_shot & acc & ~is_goal).alias("shot_other_on"),
        ]
    return events.groupBy("match_id", "player_id").agg(*aggs)


def _finish(agg: DataFrame, rules: str) -> DataFrame:
    c = F.col
    fk_value = safe_ratio(c("fk_good") + c("fk_bonus"), c("fk_good") + c("fk_bonus") + c("fk_bad"))
    if rules == LITERAL:
        pass_acc = safe_ratio(c("pass_num"), c("pass_den_a") + 2 * c("pass_key"))
        duel = F.when(c("duels") > 0, safe_ratio(c("duel_won") + 0.5 * c("duel_neutral"), c("duels"))).otherwise(-1.0)
        fk = fk_value
        shot = safe_ratio(0.5 * c("shot_on"), c("shots"))
        own = c("own_goals_typed")
    else:
        pass_acc = safe_ratio(
            c("pass_normal_acc") + 2 * c("pass_key_acc"), c("pass_normal") + 2 * c("pass_key")
        )
        duel = F.when(c("duels") > 0, safe_ratio(c("duel_won") + 0.5 * c("duel_neutral"), c("duels"))).otherwise(0.0)
        fk = fk_value
        shot = safe_ratio(c("goals") + 0.5 * c("shot_other_on"), c("shots"))
        own = c("own_goals_tagged")
    return agg.select(
        "match_id",
        "player_id",
        pass_acc.alias("pass_acc"),
        duel.cast("double").alias("duel_eff"),
        fk.alias("fk_eff"),
        shot.alias("shot_eff"),
        c("fouls"),
        own.alias("own_goals"),
        c("own_goals_tagged"),
        c("own_goals_typed"),
        c("goals"),
    )


def player_metrics(
    events: DataFrame, appearances: DataFrame, rules: str = LITERAL, free_kicks: bool = True
) -> DataFrame:
    """Metrics for every appearance; players without events get the defaults.

    ``events`` are participant events (kind, sub_type, tags, seq, event_id, keys).  Without
    ``free_kicks`` the literal free-kick value is 0 and the order of kicks is not worked out,
    for callers that read other metrics only.
    """
    _check(rules)
    source = events
    if rules == LITERAL:
        source = _with_free_kick_order(events) if free_kicks else events.withColumn("fk_counted", F.lit(False))
    metrics = _finish(_aggregate(source, rules), rules)
    no_duel = -1.0 if rules == LITERAL else 0.0
    joined = appearances.join(metrics, ["match_id", "player_id"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *appearances.columns,
        F.coalesce("pass_acc", F.lit(0.0)).alias("pass_acc"),
        F.coalesce("duel_eff", F.lit(no_duel)).alias("duel_eff"),
        F.coalesce("fk_eff", F.lit(0.0)).alias("fk_eff"),
        F.coalesce("shot_eff", F.lit(0.0)).alias("shot_eff"),
        F.coalesce("fouls", zero).alias("fouls"),
        F.coalesce("own_goals", zero).alias("own_goals"),
        F.coalesce("own_goals_tagged", zero).alias("own_goals_tagged"),
        F.coalesce("own_goals_typed", zero).alias("own_goals_typed"),
        F.coalesce("goals", zero).alias("goals"),
    )
