"""Facts, rating histories, running averages and career profiles.

A player's matches are ordered by (kickoff, match_id).  Ratings and halving averages are
recurrences in which every further match halves the weight of all earlier ones, so a match
that lies ``MEMORY`` matches back no longer shows in a double.  ``career_folds`` therefore
folds only the latest ``MEMORY`` matches of each row, and its work grows linearly with a career.
The literal reading restarts every match from a prior of 0.5;
the corrected one carries the previous rating forward.  Profiles take the last
values with ``max_by`` in the same partitioning as the windows, so Spark adds no
second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.metrics import CORRECTED, LITERAL, player_metrics

PRIOR = 0.5
STARTER_BONUS = 1.05
FULL_MATCH = 90.0
FOUL_PENALTY = 0.005
OWN_GOAL_PENALTY = 0.05

FACT_COLUMNS = (
    "match_id", "player_id", "team_id", "subst", "minutes", "pass_acc", "duel_eff", "fk_eff", "shot_eff",
    "fouls", "own_goals", "contribution", "performance", "rating", "delta",
)


MEMORY = 64  # a value this many matches back weighs less than 2^-63


def _career() -> Window:
    return Window.partitionBy("player_id").orderBy("kickoff", "match_id")


def _half_step(s: Column, x: Column) -> Column:
    return (s + x) / 2


def _halving_step(s: Column, x: Column) -> Column:
    return F.when(s == 0, x).otherwise((s + x) / 2)


def career_folds(df: DataFrame, folds: dict[str, tuple[str, float | Column, bool]]) -> DataFrame:
    """Add one column per fold: the state after each of a player's matches.

    ``folds`` maps an output column to (value column, initial state, restart), where
    restart means the halving rule (take the value while the state is 0).  Values of a
    restarting fold must not be negative (pass accuracy and shot effectiveness are
    ratios of counts), so its state stays positive from the first positive value on.
    The initial state may be a column that is the same in all rows of a player.
    ``df`` needs player_id, match_id and kickoff.
    """
    recent = _career().rowsBetween(1 - MEMORY, Window.currentRow)
    older = _career().rowsBetween(Window.unboundedPreceding, -MEMORY)
    for out, (value, init, restart) in folds.items():
        x = F.col(value).cast("double")
        df = df.withColumn("_recent", F.collect_list(x).over(recent)).withColumn("_older", F.max(x).over(older))
        first = init if isinstance(init, Column) else F.lit(float(init))
        start = F.when(F.col("_older").isNull(), first).otherwise(F.lit(0.0))
        state = F.aggregate("_recent", start, _half_step)
        if restart:
            state = F.when((F.col("_older") > 0) | (first > 0), state).otherwise(F.aggregate("_recent", start, _halving_step))
        df = df.withColumn(out, state).drop("_recent", "_older")
    return df


def carried_ratings(facts: DataFrame) -> DataFrame:
    """``facts`` (with kickoff) rated from match to match: each rating starts from the one before."""
    return career_folds(facts, {"rating": ("performance", PRIOR, False)}).withColumn(
        "delta", F.col("rating") - F.coalesce(F.lag("rating").over(_career()), F.lit(PRIOR))
    )


def player_match_facts(
    events: DataFrame, appearances: DataFrame, matches: DataFrame, rules: str = LITERAL
) -> DataFrame:
    """Per (match, player): metrics, contribution, performance, rating and its change.

    ``matches`` supplies (match_id, kickoff) for the corrected carried-over rating.
    """
    m = player_metrics(events, appearances, rules)
    minutes = F.col("minutes") if rules == LITERAL else F.col("minutes_played")
    base = (F.col("pass_acc") + F.col("duel_eff") + F.col("fk_eff") + F.col("shot_eff")) / 4
    contribution = F.when(F.col("subst") == 0, base * STARTER_BONUS).otherwise(base * minutes / FULL_MATCH)
    m = m.withColumn("minutes", minutes.cast("int")).withColumn("contribution", contribution)
    m = m.withColumn(
        "performance",
        F.col("contribution") - FOUL_PENALTY * F.col("fouls") - OWN_GOAL_PENALTY * F.col("own_goals"),
    )
    if rules == LITERAL:
        rated = m.withColumn("rating", (F.col("performance") + PRIOR) / 2).withColumn(
            "delta", F.col("rating") - PRIOR
        )
    else:
        rated = carried_ratings(m.join(matches.select("match_id", "kickoff"), "match_id", "left")).drop("kickoff")
    return rated.select(*FACT_COLUMNS, "own_goals_tagged", "goals")


def _with_kickoff(facts: DataFrame, matches: DataFrame) -> DataFrame:
    return facts.join(matches.select("match_id", "kickoff"), "match_id", "left")


def rating_history(facts: DataFrame, matches: DataFrame, rules: str = LITERAL) -> DataFrame:
    """Rating and change after each of a player's matches, with the match's position."""
    f = _with_kickoff(facts, matches).withColumn("match_no", F.row_number().over(_career()))
    if rules == LITERAL:
        f = f.withColumn("rating", (F.col("performance") + PRIOR) / 2).withColumn("delta", F.col("rating") - PRIOR)
    else:
        f = career_folds(f, {"rating": ("performance", PRIOR, False)}).withColumn(
            "delta", F.col("rating") - F.coalesce(F.lag("rating").over(_career()), F.lit(PRIOR))
        )
    return f.select("player_id", "match_id", F.col("match_no").cast("int"), "rating", "delta")


_ACCURACY_FOLDS = {"passacc": ("pass_acc", 0.0, True), "targetshots": ("shot_eff", 0.0, True)}


def running_accuracy(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Halving running averages of pass accuracy and shot effectiveness after each match."""
    f = career_folds(_with_kickoff(facts, matches), _ACCURACY_FOLDS)
    return f.select("player_id", "match_id", "passacc", "targetshots")


def _career_totals(facts: DataFrame, matches: DataFrame, rules: str) -> DataFrame:
    f = career_folds(_with_kickoff(facts, matches), _ACCURACY_FOLDS).select(
        "player_id", "match_id", "kickoff", "fouls", "own_goals", "goals", "rating", "passacc", "targetshots"
    )
    goals = F.sum("goals") if rules == CORRECTED else F.lit(0)
    last = F.max_by(F.struct("rating", "passacc", "targetshots"), F.struct("kickoff", "match_id"))
    return f.groupBy("player_id").agg(
        F.sum("fouls").cast("bigint").alias("foul"),
        goals.cast("bigint").alias("goals"),
        F.sum("own_goals").cast("bigint").alias("owngoal"),
        F.count(F.lit(1)).cast("bigint").alias("no_matches"),
        last.alias("last"),
    )


PROFILE_COLUMNS = (
    "player_id", "name", "birth_area", "birth_date", "foot", "role", "height", "passport_area", "weight",
    "foul", "goals", "owngoal", "passacc", "targetshots", "rating", "no_matches",
)


def player_profiles(players: DataFrame, facts: DataFrame, matches: DataFrame, rules: str = LITERAL) -> DataFrame:
    """One career profile per known player; never fielded players get zeros and 0.5."""
    totals = _career_totals(facts, matches, rules)
    zero = F.lit(0).cast("bigint")
    return players.join(totals, "player_id", "left").select(
        *[c for c in players.columns],
        F.coalesce("foul", zero).alias("foul"),
        F.coalesce("goals", zero).alias("goals"),
        F.coalesce("owngoal", zero).alias("owngoal"),
        F.coalesce("last.passacc", F.lit(0.0)).alias("passacc"),
        F.coalesce("last.targetshots", F.lit(0.0)).alias("targetshots"),
        F.coalesce("last.rating", F.lit(PRIOR)).alias("rating"),
        F.coalesce("no_matches", zero).alias("no_matches"),
    ).select(*PROFILE_COLUMNS)


CONTINUED_COLUMNS = (
    "player_id", "name", "foul", "goals", "owngoal", "passacc", "targetshots", "rating", "no_matches",
)


def continue_profiles(stored: DataFrame, facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Stored profiles carried on through the matches of ``facts`` (corrected rules).

    Counts grow, running averages and the rating go on from their stored values.  Players without a
    match keep theirs; players without a stored profile start from zero and a rating of 0.5.
    """
    start = stored.select(
        "player_id", "name",
        *[F.coalesce(c, F.lit(0.0)).alias(f"{c}_0") for c in CONTINUED_COLUMNS[2:] if c != "rating"],
        F.coalesce("rating", F.lit(PRIOR)).alias("rating_0"),
    )
    states = ("rating", "passacc", "targetshots")
    played = _with_kickoff(facts, matches).drop("rating").join(start.select("player_id", *[f"{c}_0" for c in states]), "player_id", "left")
    initial = lambda c: F.coalesce(f"{c}_0", F.lit(PRIOR if c == "rating" else 0.0))
    folds = {"rating": ("performance", initial("rating"), False)}
    folds |= {name: (value, initial(name), True) for name, (value, _, _) in _ACCURACY_FOLDS.items()}
    season = career_folds(played, folds).groupBy("player_id").agg(
        F.sum("fouls").alias("foul"), F.sum("goals").alias("goals"), F.sum("own_goals").alias("owngoal"),
        F.count(F.lit(1)).alias("no_matches"),
        F.max_by(F.struct(*states), F.struct("kickoff", "match_id")).alias("last"),
    )
    both = start.join(season, "player_id", "full")
    count = lambda c: (F.coalesce(F.col(f"{c}_0").cast("long"), F.lit(0)) + F.coalesce(c, F.lit(0))).cast("long").alias(c)
    state = lambda c: F.coalesce(f"last.{c}", initial(c)).alias(c)
    return both.select(
        "player_id", "name", *[state(c) if c in states else count(c) for c in CONTINUED_COLUMNS[2:]]
    )
