"""Football jobs over the stored ``match_feed``, ``players`` and ``teams`` tables.

``League`` builds the shared intermediate results lazily, so each job's plan holds
only the branches it needs.  The two results that most jobs read several times --
the decoded match rows and the per-player facts -- are written once as tables below
the work folder when first needed, so the JSON decode of the feed runs once per job
instead of once per branch of the plan, and each reader takes only its own columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import chemistry as C
from kestrel.operators import forecasts, gaps, passing, season, threat, title
from kestrel.operators import matches as M
from kestrel.operators import ratings as R
from kestrel.operators.metrics import CORRECTED, LITERAL, player_metrics
from kestrel.sources import dimensions as D
from kestrel.session import fresh_dir, work_dir
from kestrel.sources import feed as FD
from kestrel.sources import profiles as P
from kestrel.sources.sinks import write_json_lines, write_table


class League:
    """Lazily derived tables of one feed with its player and club tables."""

    def __init__(self, lines: DataFrame | None, players_raw: DataFrame, teams_raw: DataFrame, materialize: bool = True):
        self.lines = lines
        self.players_raw = players_raw
        self.teams_raw = teams_raw
        self.materialize = materialize
        self._facts: dict[str, DataFrame] = {}

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, fresh_dir(df.sparkSession, name)) if self.materialize else df

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "League":
        return cls(
            FD.read_feed(spark, f"{data_dir}/match_feed.parquet"),
            spark.read.parquet(f"{data_dir}/players.parquet"),
            spark.read.parquet(f"{data_dir}/teams.parquet"),
        )

    @classmethod
    def of_records(
        cls, match_records: DataFrame, event_records: DataFrame, players_raw: DataFrame, teams_raw: DataFrame
    ) -> "League":
        """A league from records that were decoded before."""
        league = cls(None, players_raw, teams_raw)
        league.matches_full = league._keep(FD.typed_matches(match_records), "matches")
        league.events = FD.typed_events(event_records)
        # The metrics read these several times.
        league.appearances = league._keep(M.match_appearances(league.matches_full), "appearances")
        league.participant_events = league._keep(M.participant_events(league.events, league.appearances), "events")
        return league

    def only(self, match_ids: DataFrame) -> "League":
        """The league as it would be if the feed had no other match records than these."""
        part = League(self.lines, self.players_raw, self.teams_raw, self.materialize)
        part.matches_full = self.matches_full.join(match_ids.select("match_id"), "match_id", "left_semi")
        return part

    @cached_property
    def matches_full(self) -> DataFrame:
        return self._keep(FD.feed_matches_full(self.lines), "matches")

    @cached_property
    def matches(self) -> DataFrame:
        return self.matches_full.select(*FD.MATCH_COLUMNS)

    @cached_property
    def events(self) -> DataFrame:
        return FD.feed_events(self.lines)

    @cached_property
    def players(self) -> DataFrame:
        return D.players_clean(self.players_raw)

    @cached_property
    def teams(self) -> DataFrame:
        return D.teams_clean(self.teams_raw)

    @cached_property
    def appearances(self) -> DataFrame:
        return M.match_appearances(self.matches_full)

    @cached_property
    def participant_events(self) -> DataFrame:
        return M.participant_events(self.events, self.appearances)

    def facts(self, rules: str = LITERAL) -> DataFrame:
        if rules not in self._facts:
            self._facts[rules] = self._keep(
                R.player_match_facts(self.participant_events, self.appearances, self.matches, rules), "facts"
            )
        return self._facts[rules]

    def profiles(self, rules: str = LITERAL) -> DataFrame:
        return R.player_profiles(self.players, self.facts(rules), self.matches, rules)

    def pairs(self, rules: str = LITERAL) -> DataFrame:
        return C.player_pairs(self.facts(rules), rules)

    def chemistry(self, rules: str = LITERAL) -> DataFrame:
        return C.pair_chemistry(self.pairs(rules))

    def reports(self) -> DataFrame:
        return M.match_reports(self.matches_full, self.players, self.teams)


def _league(spark: SparkSession, data_dir: str) -> League:
    return League.load(spark, data_dir)


def _set_aside(lines: DataFrame, path: str | None) -> None:
    """Write the feed lines that do not decode, so they can be looked into."""
    write_table(FD.feed_rejects(lines), path or fresh_dir(lines.sparkSession, "feed_rejects"))


def feed_matches(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """One typed row per match record of the feed; lines that do not decode are set aside."""
    lg = _league(spark, data_dir)
    _set_aside(lg.lines, rejects_path)
    return lg.matches


def feed_events(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """One typed row per event of the feed; lines that do not decode are set aside."""
    lg = _league(spark, data_dir)
    _set_aside(lg.lines, rejects_path)
    return lg.events


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that decode as neither a match record nor an event."""
    return FD.feed_rejects(_league(spark, data_dir).lines)


def match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team side of each match."""
    return M.match_sides(_league(spark, data_dir).matches_full)


def match_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per starter of each match with lineup counters."""
    return M.match_lineups(_league(spark, data_dir).matches_full)


def match_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-in and player-out rows of every substitution."""
    return M.match_substitutions(_league(spark, data_dir).matches_full)


def match_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player who took the field in a match."""
    return _league(spark, data_dir).appearances


def players_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per player id."""
    return _league(spark, data_dir).players


def teams_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team id with the club suffix removed."""
    return _league(spark, data_dir).teams


def player_name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player name resolved to its lowest id."""
    return D.player_name_index(_league(spark, data_dir).players)


def named_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starters with player and club names."""
    lg = _league(spark, data_dir)
    return M.named_lineups(M.match_lineups(lg.matches_full), lg.players, lg.teams).select(
        "match_id", "team_id", "team_name", "player_id", "player_name"
    )


def participant_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of players on the field in recorded matches, labelled by kind."""
    return _league(spark, data_dir).participant_events


def _metric(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Single metrics straight from the events, so that only their own sums are computed."""
    lg = _league(spark, data_dir)
    metrics = player_metrics(lg.participant_events, lg.appearances, LITERAL, free_kicks="fk_eff" in columns)
    return metrics.select("match_id", "player_id", *columns)


def pass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass accuracy per player and match, counted per tag."""
    return _metric(spark, data_dir, "pass_acc")


def duel_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duel effectiveness per player and match (-1 without duels)."""
    return _metric(spark, data_dir, "duel_eff")


def free_kick_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-kick effectiveness per player and match, refreshed after tagged kicks."""
    return _metric(spark, data_dir, "fk_eff")


def shot_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shot effectiveness per player and match (on-target shots count half)."""
    return _metric(spark, data_dir, "shot_eff")


def foul_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fouls per player and match."""
    return _metric(spark, data_dir, "fouls")


def own_goal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own goals per player and match, by event type and by tag."""
    return _metric(spark, data_dir, "own_goals", "own_goals_tagged")


def player_match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and match facts under the literal rules."""
    return _league(spark, data_dir).facts(LITERAL).select(*R.FACT_COLUMNS)


def player_match_facts_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and match facts under the corrected rules."""
    return _league(spark, data_dir).facts(CORRECTED).select(*R.FACT_COLUMNS)


def match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per recorded match."""
    return _league(spark, data_dir).reports()


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating after every match, each match starting from 0.5."""
    lg = _league(spark, data_dir)
    return R.rating_history(lg.facts(LITERAL), lg.matches, LITERAL)


def rating_history_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating after every match, carried from match to match."""
    lg = _league(spark, data_dir)
    return R.rating_history(lg.facts(CORRECTED), lg.matches, CORRECTED)


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halving running averages of pass accuracy and shot effectiveness."""
    lg = _league(spark, data_dir)
    return R.running_accuracy(lg.facts(LITERAL), lg.matches)


def player_profiles(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Career profile of every known player under the literal rules, written as a table and read back."""
    return write_table(_league(spark, data_dir).profiles(LITERAL), path or fresh_dir(spark, "profiles"))


def player_profiles_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career profile of every known player under the corrected rules."""
    return _league(spark, data_dir).profiles(CORRECTED).select(
        "player_id", "name", "foul", "goals", "owngoal", "passacc", "targetshots", "rating", "no_matches"
    )


def player_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every participant pair of every match with its chemistry step."""
    return _league(spark, data_dir).pairs(LITERAL)


def pair_chemistry(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Chemistry of every pair who shared a match, written as a table and read back."""
    return write_table(_league(spark, data_dir).chemistry(LITERAL), path or fresh_dir(spark, "chemistry"))


def pair_chemistry_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry with carried-over rating changes and two-way agreement."""
    return _league(spark, data_dir).chemistry(CORRECTED)


def chemistry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry of each pair right after each match it shared."""
    lg = _league(spark, data_dir)
    return C.chemistry_history(lg.pairs(LITERAL), lg.matches).select("p", "q", "match_id", "chemistry")


def match_win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win chances of both sides of each played match."""
    lg = _league(spark, data_dir)
    facts = lg.facts(LITERAL)
    history = C.chemistry_history(C.player_pairs(facts, LITERAL), lg.matches)
    return C.match_win_chances(facts, history, lg.matches, LITERAL)


def match_win_chances_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win chances with two-way pair chemistry and no self-pairs, corrected ratings."""
    lg = _league(spark, data_dir)
    facts = lg.facts(CORRECTED)
    history = C.chemistry_history(C.player_pairs(facts, CORRECTED), lg.matches)
    return C.match_win_chances(facts, history, lg.matches, CORRECTED).select(
        "match_id", "home_chance", "away_chance"
    )


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season standings of all clubs from the recorded matches."""
    lg = _league(spark, data_dir)
    return season.standings(season.match_results(lg.matches), lg.teams)


def best_elevens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest valid eleven of every gameweek."""
    lg = _league(spark, data_dir)
    return season.best_elevens(lg.facts(CORRECTED), lg.matches, lg.players)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of every match from what was known before kick-off, compared with its result."""
    lg = _league(spark, data_dir)
    return forecasts.forecast_backtest(lg.matches, M.match_lineups(lg.matches_full), lg.facts(CORRECTED), lg.pairs(CORRECTED))


def pass_network_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much passing play runs through every player."""
    work_dir(spark)
    return passing.pass_network_ranks(_league(spark, data_dir).participant_events)


def pass_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every player's passes raise the chance of a goal."""
    work_dir(spark)
    lg = _league(spark, data_dir)
    return threat.pass_threat(lg.participant_events.join(FD.event_positions(lg.lines), "event_id", "left"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records and stretches of events that the feed lost."""
    work_dir(spark)
    lg = _league(spark, data_dir)
    return gaps.feed_gaps(lg.events, lg.matches)


def title_race(spark: SparkSession, data_dir: str, played_weeks: int = 19) -> DataFrame:
    """Every club's chance of the title after ``played_weeks`` gameweeks.

    Forecasts of the open matches use ratings and chemistry from the played ones alone.
    """
    work_dir(spark)
    lg = _league(spark, data_dir)
    counted = season.counted_matches(lg.matches).filter("gameweek IS NOT NULL")
    played = counted.filter(F.col("gameweek") <= played_weeks)
    known = lg.only(played)
    chances = forecasts.forecast_backtest(counted, M.match_lineups(lg.matches_full), known.facts(CORRECTED), known.pairs(CORRECTED))
    open_matches = counted.filter(F.col("gameweek") > played_weeks).join(chances.select("match_id", "home_chance"), "match_id")
    race = title.title_race(season.match_results(played), open_matches)
    return race.join(lg.teams.select("team_id", F.col("short_name").alias("team")), "team_id", "left").select(
        "team_id", "team", "points", "expected_points", "title_chance"
    )


def continue_profiles(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Last season's stored profiles carried on through this season's feed.

    Below ``path``, the updated profiles are written as JSON lines (``profiles_json``) and stored files
    that are incomplete are set aside (``broken_files``).
    """
    path = path or fresh_dir(spark, "continued_profiles")
    files = spark.read.parquet(f"{data_dir}/profile_files.parquet").select("file_no", "content")
    write_table(P.broken_profile_files(files), f"{path}/broken_files")
    lg = _league(spark, data_dir)
    profiles = write_table(
        R.continue_profiles(P.stored_profiles(files), lg.facts(CORRECTED), lg.matches), f"{path}/profiles"
    )
    write_json_lines(profiles, f"{path}/profiles_json")
    return profiles
