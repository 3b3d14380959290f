"""The live league table, kept from a source of plain text lines.

Such a source brings neither offsets nor arrival times, so the lines are numbered by batch and place.
Of several records of one match the first to arrive counts and is never revised.  The table is therefore
a running total: a batch adds the results of its new matches to the last published table.  Which matches
are known is kept in buckets, and a batch reads only those of its own matches.

A retried batch numbers its lines alike, compares them with earlier batches only and replaces its own
files, so stopping and starting again changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions import strip_ws
from kestrel.operators import season
from kestrel.session import work_dir
from kestrel.sources import dimensions as D
from kestrel.sources import feed as FD
from kestrel.sources import snapshot as SN
from kestrel.streaming.feed_stream import numbered_lines, text_feed

TABLE = "league_table"


class LeagueTableJob:
    """State folder and micro-batch function of the live league table."""

    def __init__(self, spark: SparkSession, state_dir: str, teams_raw: DataFrame, buckets: int = 64):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.teams = D.teams_clean(teams_raw)
        self.buckets = buckets

    @property
    def published_dir(self) -> str:
        return f"{self.state_dir}/published"

    def _store(self, rows: DataFrame, name: str, batch_id: int, *keys: str) -> None:
        """Write the batch's rows to folders of their own, which a retry replaces."""
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows = rows.repartition(*keys) if keys else rows  # one file for each folder
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys, "batch_id").parquet(
            f"{self.state_dir}/{name}"
        )

    def _known(self, buckets: list[int], batch_id: int) -> DataFrame:
        """Matches of these buckets that arrived in earlier batches."""
        root = f"{self.state_dir}/matches"
        try:
            stored = self.spark.read.schema("match_id long, bucket int, batch_id long").parquet(root)
        except AnalysisException:
            return self.spark.createDataFrame([], "match_id long")
        return stored.filter(F.col("bucket").isin(buckets) & (F.col("batch_id") < batch_id)).select("match_id")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        work_dir(self.spark)
        lines = numbered_lines(text_feed(batch), batch_id).filter(strip_ws("value") != "")
        matches = FD.feed_matches(lines).withColumn("bucket", F.pmod("match_id", F.lit(self.buckets)).cast("int")).persist()
        try:
            self._store(FD.feed_rejects(lines).select("feed_offset", "value"), "rejects", batch_id)
            buckets = [r[0] for r in matches.select("bucket").distinct().collect()]
            # Cut off from the folder of known matches, which is written to next.
            new = matches.join(self._known(buckets, batch_id), "match_id", "left_anti").checkpoint()
            self._store(new.select("match_id", "bucket"), "matches", batch_id, "bucket")
            results = season.match_results(new)
            if not results.isEmpty():
                self._publish(results.select("team_id", *season.TOTALS), batch_id)
        finally:
            matches.unpersist()

    def _publish(self, results: DataFrame, batch_id: int) -> None:
        try:
            results = results.unionByName(
                SN.read_buckets(self.spark, self.published_dir, TABLE, batch_id).select(*results.columns)
            )
        except (FileNotFoundError, AnalysisException):
            pass  # nothing was published before this batch
        table = season.standings(results, self.teams).withColumn("bucket", F.lit(0))
        SN.publish(
            self.spark, self.published_dir, {}, version=batch_id + 1, count_rows=False,
            bucketed={TABLE: table}, changed={TABLE: [0]},
        )

    def start(self, lines: DataFrame, checkpoint_dir: str, processing_time: str = "4 seconds",
              available_now: bool = False) -> StreamingQuery:
        """Start the job on a streaming frame of text lines (value)."""
        writer = lines.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_dir)
        trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
        return writer.trigger(**trigger).start()

    def latest(self) -> DataFrame:
        """The latest published table."""
        return SN.read_buckets(self.spark, self.published_dir, TABLE)

    def rejects(self) -> DataFrame:
        """Lines that did not decode, with their numbers."""
        return self.spark.read.parquet(f"{self.state_dir}/rejects")
