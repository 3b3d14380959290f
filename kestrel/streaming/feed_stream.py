"""The live feed job: Structured Streaming with state kept in tables.

The feed has no end-of-match marker and its state is keyed three ways (match,
player, pair), so instead of one stateful operator the job keeps its state as
tables and uses ``foreachBatch``:

1. Each micro-batch's lines are stored by match bucket and batch id, together with
   their decoded records, so that no line is parsed again by later batches;
   undecodable lines are set aside in a bucket of their own with their offsets.  The write replaces
   only this batch's partitions, so a retried batch rewrites the same files instead of adding copies.
2. The matches the batch touches are recomputed from every stored record of those
   matches (which batches touched a match is kept too, so no other files are read), with the same batch operators as the table jobs.  Events that arrived before
   their match record are stored and count as soon as the record arrives; late events and
   re-sent lines simply revise the match.
3. Careers are kept in player buckets.  Only the buckets of players in touched matches are
   read, rated again and written.  Where ratings carry over from match to match, a late match
   changes the later matches of its players too; these are found by comparing the new ratings
   with the stored ones.
4. Pairs are kept in the bucket of their lower player.  Only pairs of matches whose ratings
   changed get new steps, and only their buckets are summed up again.

So the work of a batch depends on the matches it touches and on the careers of their players.
Everything is published as version ``batch_id + 1``, which is visible only once its manifest row
is written, after all tables.

Source progress is tracked by the query's checkpoint, so after a stop the job
resumes at the first uncommitted batch and every line counts exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import chemistry as C
from kestrel.operators import ratings as R
from kestrel.operators.metrics import LITERAL
from kestrel.plans.feed_jobs import League
from kestrel.session import work_dir
from kestrel.sources import dimensions as D
from kestrel.sources import feed as FD
from kestrel.sources import snapshot as SN

DEFAULT_BUCKETS = 64
# Tables by the key whose bucket holds their rows; a pair (p, q) lies in the bucket of p.
BUCKET_KEYS = {
    "matches": "match_id", "reports": "match_id", "facts": "match_id",
    "careers": "player_id", "profiles": "player_id", "history": "p", "chemistry": "p",
}
REJECTS = -1  # the bucket of undecodable lines
LINE_BITS = 32  # lines of one batch that can be told apart


def numbered_lines(batch: DataFrame, batch_id: int) -> DataFrame:
    """Lines with a ``feed_offset``; where the source gives none, it grows within and across batches.

    The number is the batch's and, in its lower half, the line's place in the batch, so a retried batch
    numbers alike.  There is room for two billion batches of four billion lines.  Lines of ``text_files``
    follow the names of their files, other lines their partitions.
    """
    if "feed_offset" in batch.columns:
        return batch
    row = F.monotonically_increasing_id()  # the partition, then the place in it
    placed = batch.select(F.spark_partition_id().alias("part"), row.bitwiseAND((1 << 33) - 1).alias("row"), "*")
    blocks = ["file", "block"] if "file" in batch.columns else ["part"]
    sizes = placed.groupBy(*blocks).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).collect()
    starts, start = [], batch_id << LINE_BITS
    for *block, first, n in sorted(sizes):
        starts.append((*block, start - first))
        start += n
    columns = "file string, block long, start long" if "file" in batch.columns else "part int, start long"
    starts = batch.sparkSession.createDataFrame(starts, columns)
    return placed.join(F.broadcast(starts), blocks).select(
        (F.col("start") + F.col("row")).alias("feed_offset"), "arrived_at", "value"
    )


class FeedStreamJob:
    """State folders and the micro-batch function of the live feed job."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        players_raw: DataFrame,
        teams_raw: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
        rules: str = LITERAL,
    ):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.players_raw = players_raw
        self.teams_raw = teams_raw
        self.buckets = buckets
        self.rules = rules

    @property
    def raw_dir(self) -> str:
        return f"{self.state_dir}/raw"

    @property
    def touched_dir(self) -> str:
        return f"{self.state_dir}/touched"

    @property
    def published_dir(self) -> str:
        return f"{self.state_dir}/published"

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.col(key), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, *keys: DataFrame) -> list[int]:
        """Buckets of the first column of each frame; at most as many as there are buckets."""
        found = reduce(DataFrame.union, [df.select(self._bucket(df.columns[0])) for df in keys]).distinct().collect()
        return sorted({r[0] for r in found} - {None})

    # -- step 1 -----------------------------------------------------------------
    def store_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's lines, undecodable ones apart; returns the matches it touches."""
        bucket = F.when(F.col("kind") == FD.REJECT, REJECTS).otherwise(self._bucket("match_id"))
        items = FD.decoded_lines(batch).withColumn("bucket", bucket).withColumn("batch_id", F.lit(batch_id).cast("long"))
        # One task per bucket, or every task would write a file for each of them.
        items.repartition(self.buckets, "bucket").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("bucket", "batch_id").parquet(self.raw_dir)
        try:
            stored = self.spark.read.schema("match_id long").parquet(f"{self.raw_dir}/bucket=*/batch_id={batch_id}")
        except AnalysisException:  # no line of the batch was stored
            stored = self.spark.createDataFrame([], "match_id long")
        touched = stored.filter("match_id IS NOT NULL").distinct().withColumn("bucket", self._bucket("match_id"))
        path = f"{self.touched_dir}/batch_id={batch_id}"
        touched.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(touched.schema).parquet(path)

    # -- step 2 -----------------------------------------------------------------
    def record_folders(self, touched: DataFrame, batch_id: int) -> list[str]:
        """Folders that hold records of the touched matches, of this batch and earlier ones."""
        seen = self.spark.read.schema("match_id long, bucket int, batch_id long").parquet(self.touched_dir)
        seen = seen.filter(F.col("batch_id") <= batch_id).join(touched.select("match_id"), "match_id", "left_semi")
        return [
            f"{self.raw_dir}/bucket={r['bucket']}/batch_id={r['batch_id']}"
            for r in seen.select("bucket", "batch_id").distinct().collect()
        ]

    def touched_league(self, touched: DataFrame, batch_id: int) -> League:
        """The league of the touched matches, from all their stored records; other batches' folders are not read."""
        schema = T.StructType([
            *FD.FEED_SCHEMA.fields[:2], T.StructField("kind", T.StringType()), T.StructField("match_id", T.LongType()),
            T.StructField("match", FD.MATCH_RECORD), T.StructField("event", FD.EVENT_RECORD),
        ])
        folders = self.record_folders(touched, batch_id)
        if folders:
            stored = self.spark.read.schema(schema).parquet(*folders)
        else:
            stored = self.spark.createDataFrame([], schema)

        def records(kind: str) -> DataFrame:
            rows = stored.filter(F.col("kind") == kind).select("match_id", "feed_offset", "arrived_at", F.col(kind).alias("r"))
            return rows.join(touched, "match_id", "left_semi").drop("match_id")

        return League.of_records(records("match"), records("event"), self.players_raw, self.teams_raw)

    # -- steps 3 and 4 ------------------------------------------------------------
    def refresh(self, touched: DataFrame, batch_id: int, version: SN.NewVersion) -> None:
        """Write the new contents of all changed buckets; tables that do not need each other are made side by side."""
        folders = SN.bucket_folders(self.spark, self.published_dir, batch_id)
        has_previous = bool(folders)
        every = list(range(self.buckets))

        def stored(name: str, buckets: list[int], like: DataFrame) -> DataFrame:
            if not has_previous:
                return like.limit(0)
            return SN.read_buckets(self.spark, self.published_dir, name, None, buckets, folders, like.schema)

        def write(name: str, rows: DataFrame, buckets: list[int]) -> DataFrame:
            return self.write(version, name, rows, buckets if has_previous else every)

        matches_in = self._buckets_of(touched)
        league = self.touched_league(touched, batch_id)

        def write_matches(name: str, rows: DataFrame) -> None:
            kept = stored(name, matches_in, rows).join(touched, "match_id", "left_anti")
            write(name, kept.unionByName(rows), matches_in)

        self._at_once(
            lambda: write_matches("matches", league.matches),
            lambda: write_matches("reports", league.reports()),
            lambda: self._refresh_players(touched, league, matches_in, stored, write, has_previous),
        )

    def _refresh_players(
        self, touched: DataFrame, league: League, matches_in: list[int], stored: Callable, write: Callable, has_previous: bool
    ) -> None:
        # Careers of the players who are or were in a touched match.
        fresh = league.facts(self.rules).join(league.matches.select("match_id", "kickoff"), "match_id")
        before = stored("facts", matches_in, fresh.drop("kickoff")).join(touched, "match_id", "left_semi")
        players_in = list(range(self.buckets))
        if has_previous:
            players_in = self._buckets_of(fresh.select("player_id"), before.select("player_id"))
        old = stored("careers", players_in, fresh)

        def write_careers() -> DataFrame:
            careers = old.join(touched, "match_id", "left_anti").unionByName(fresh)
            if self.rules != LITERAL:
                careers = R.carried_ratings(careers)
            return write("careers", careers.select(*fresh.columns), players_in)

        def write_profiles(careers: DataFrame) -> None:
            kickoffs = careers.select("match_id", "kickoff").distinct()
            here = D.players_clean(self.players_raw).filter(self._bucket("player_id").isin(players_in))
            write("profiles", R.player_profiles(here, careers.drop("kickoff"), kickoffs, self.rules), players_in)

        def write_facts(rated: DataFrame, revised: DataFrame, revised_in: list[int]) -> DataFrame:
            new_facts = rated.drop("kickoff").join(revised, "match_id", "left_semi")
            facts = (
                stored("facts", revised_in, new_facts)
                .join(touched, "match_id", "left_anti")
                .join(new_facts.select("match_id", "player_id"), ["match_id", "player_id"], "left_anti")
                .unionByName(new_facts)
            )
            return write("facts", facts, revised_in)

        def write_pairs(played: DataFrame, rated: DataFrame, revised: DataFrame, pairs_in: list[int]) -> None:
            # A pair's chemistry is summed up again from its steps.
            steps = C.player_pairs(played, self.rules).join(rated.select("match_id", "kickoff").distinct(), "match_id")
            steps = stored("history", pairs_in, steps).join(revised, "match_id", "left_anti").unionByName(steps)
            history = write("history", C.running_chemistry(steps), pairs_in)
            write("chemistry", C.pair_chemistry(history), pairs_in)

        if self.rules == LITERAL:  # ratings of one match do not reach others
            self._at_once(
                lambda: write_profiles(write_careers()),
                lambda: write_facts(fresh, touched, matches_in),
                lambda: write_pairs(fresh, fresh, touched, players_in),
            )
            return

        careers = write_careers()

        def write_revised() -> None:
            # Matches in which a rating changed, and what their players did in them.
            key = ["match_id", "player_id", "rating", "delta"]
            moved = careers.select(*key).join(old.select(*key), key, "left_anti").select("match_id")
            revised = moved.union(touched).distinct().checkpoint()
            played = write_facts(careers, revised, self._buckets_of(revised)).join(revised, "match_id", "left_semi")
            pairs_in = players_in
            if has_previous:
                pairs_in = self._buckets_of(played.select("player_id"), before.select("player_id"))
            write_pairs(played, careers, revised, pairs_in)

        self._at_once(lambda: write_profiles(careers), write_revised)

    def _at_once(self, *steps: Callable) -> None:
        SN.at_once(self.spark, lambda step: step(), steps)

    def write(self, version: SN.NewVersion, name: str, rows: DataFrame, buckets: list[int]) -> DataFrame:
        """Write changed buckets of one table; returns their rows as written."""
        return version.write_buckets(name, rows.withColumn("bucket", self._bucket(BUCKET_KEYS[name])), buckets).drop("bucket")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        work_dir(self.spark)
        if not batch.isEmpty():
            touched = self.store_lines(numbered_lines(batch, batch_id), batch_id)
            version = SN.NewVersion(self.spark, self.published_dir, batch_id + 1)
            self.refresh(touched.select("match_id"), batch_id, version)
            version.commit()

    # -- running ------------------------------------------------------------------
    def start(self, stream: DataFrame, checkpoint_dir: str, processing_time: str | None = "4 seconds",
              available_now: bool = False) -> StreamingQuery:
        """Start the job on a streaming frame of feed lines (feed_offset, arrived_at, value)."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_dir)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def latest(self, table: str) -> DataFrame:
        """The latest published version of one state table."""
        return SN.read_buckets(self.spark, self.published_dir, table)

    def decoded(self) -> DataFrame:
        """Every distinct decoded item with the lowest offset carrying it."""
        raw = self.spark.read.parquet(self.raw_dir).filter(F.col("kind") != FD.REJECT)
        first = raw.groupBy("kind", F.col("item_id").alias("id")).agg(
            F.min_by(F.struct("match_id", "feed_offset"), F.col("feed_offset")).alias("f")
        )
        return first.select("kind", "id", "f.match_id", "f.feed_offset")

    def rejects(self) -> DataFrame:
        """Undecodable lines with their offsets."""
        raw = self.spark.read.parquet(self.raw_dir).filter(F.col("bucket") == REJECTS)
        return raw.select("feed_offset", "arrived_at", "value", "batch_id")


def feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines arriving as Parquet files in ``source_dir`` as a streaming frame."""
    reader = spark.readStream.schema(FD.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def socket_feed(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Feed lines from a text socket (for a live producer)."""
    return text_feed(spark.readStream.format("socket").option("host", host).option("port", port).load())


def text_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text lines arriving as files in ``source_dir``, whose names grow in the order of arrival, as a streaming frame."""
    return spark.readStream.text(source_dir).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )


def text_feed(lines: DataFrame) -> DataFrame:
    """Feed lines from any stream of text lines; the job numbers them by arrival."""
    return lines.select(F.current_timestamp().alias("arrived_at"), "value", *[c for c in ("file", "block") if c in lines.columns])
