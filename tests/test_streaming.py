"""The live feed job gives the batch results whatever the batch boundaries."""

from __future__ import annotations

import threading

from pyspark.sql.classic.dataframe import DataFrame

from kestrel.operators import chemistry as C
from kestrel.operators.metrics import CORRECTED, LITERAL
from kestrel.operators.ratings import FACT_COLUMNS
from kestrel.sources import snapshot as SN
from kestrel.streaming.feed_stream import FeedStreamJob, feed_stream, numbered_lines
from tests.football_fixture import feed_values, league, lines_frame, players_frame, teams_frame


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_stream_equals_batch(spark, scratch):
    a = feed_values(500, 1000, date="2024-01-06 15:00:00")
    b = feed_values(501, 2000, date="2024-01-13 15:00:00")
    values = a + b
    frame = lines_frame(spark, values)
    # batch 0: events of match 500 before its record, plus all of match 501 (two matches' lines);
    # batch 1: the record of 500 and a re-sent event of 501; batch 2: a re-sent record of 500
    chunks = [
        list(range(1, len(a))) + list(range(len(a), len(values))),
        [0, len(a) + 3],
        [0],
    ]
    for i, offsets in enumerate(chunks):
        rows = frame.filter(frame.feed_offset.isin(offsets))
        if i > 0:
            rows = rows.selectExpr(f"feed_offset + {1000 * i} AS feed_offset", "arrived_at", "value")
        rows.coalesce(1).write.parquet(f"{scratch}/source/part-{i}")
    job = FeedStreamJob(spark, f"{scratch}/state", players_frame(spark), teams_frame(spark), buckets=4)
    job.start(feed_stream(spark, f"{scratch}/source/*", 1), f"{scratch}/ckpt", available_now=True).awaitTermination()
    batch = league(spark, values)
    assert _rows(job.latest("facts"), FACT_COLUMNS) == _rows(batch.facts(LITERAL), FACT_COLUMNS)
    assert _rows(job.latest("chemistry"), ["p", "q", "chemistry"]) == _rows(C.pair_chemistry(batch.pairs(LITERAL)), ["p", "q", "chemistry"])
    assert _rows(job.latest("reports"), ["match_id", "home_score"]) == [(500, 1), (501, 1)]
    prof_cols = ["player_id", "foul", "rating", "no_matches"]
    assert _rows(job.latest("profiles"), prof_cols) == _rows(batch.profiles(LITERAL), prof_cols)
    decoded = job.decoded()
    assert decoded.filter("kind = 'match'").count() == 2
    assert decoded.filter("kind = 'event'").count() == 2 * (len(a) - 1)


def test_retried_batch_is_idempotent(spark, scratch):
    a = feed_values(500, 1000)
    frame = lines_frame(spark, a)
    first = frame.filter(frame.feed_offset < 6)
    second = frame.filter(frame.feed_offset >= 6)

    def run(state, retry):
        job = FeedStreamJob(spark, state, players_frame(spark), teams_frame(spark), buckets=4)
        job.process_batch(first, 0)
        job.process_batch(second, 1)
        if retry:
            job.process_batch(second, 1)
        return job

    once, twice = run(f"{scratch}/once", False), run(f"{scratch}/twice", True)
    for table, cols in [("facts", FACT_COLUMNS), ("chemistry", ["p", "q", "chemistry"]), ("profiles", ["player_id", "rating", "no_matches"])]:
        assert _rows(twice.latest(table), cols) == _rows(once.latest(table), cols)
    assert twice.decoded().count() == once.decoded().count() == len(a)
    assert spark.read.parquet(twice.raw_dir).count() == len(a)


def test_untouched_buckets_keep_their_files(spark, scratch):
    job = FeedStreamJob(spark, f"{scratch}/state", players_frame(spark), teams_frame(spark), buckets=4)
    job.process_batch(lines_frame(spark, feed_values(500, 1000)), 0)
    before = {f for f in job.latest("facts").inputFiles() if "bucket=" in f}
    later = lines_frame(spark, feed_values(501, 2000)).selectExpr("feed_offset + 100 AS feed_offset", "arrived_at", "value")
    job.process_batch(later, 1)
    after = {f for f in job.latest("facts").inputFiles() if "bucket=" in f}
    assert before and before < after
    assert {r[0] for r in job.latest("facts").select("match_id").distinct().collect()} == {500, 501}


def season(renamed=None):
    """Three made-up matches a week apart; ``renamed`` gives the second one's players other ids."""
    values = {}
    for i, day in enumerate(("06", "13", "20")):
        values[500 + i] = feed_values(500 + i, 1000 * (i + 1), date=f"2024-01-{day} 15:00:00")
    for old, new in (renamed or {}).items():
        values[501] = [
            v.replace(f'"playerId": {old},', f'"playerId": {new},').replace(f'"playerIn": {old},', f'"playerIn": {new},')
            .replace(f'"playerOut": {old},', f'"playerOut": {new},')
            for v in values[501]
        ]
    return values


def test_late_match_revises_later_steps(spark, scratch):
    """Under carried-over ratings the history is the same for any batches, the first match arriving last."""
    values = season()
    frame = lines_frame(spark, [v for m in (501, 502, 500) for v in values[m]]).persist()
    n = len(values[500])
    expected = league(spark, [v for m in values.values() for v in m])
    pairs = expected.pairs(CORRECTED)
    history = _rows(C.chemistry_history(pairs, expected.matches), ["p", "q", "match_id", "chemistry"])
    for name, bounds in (("late", [0, n, 2 * n, 3 * n]), ("mixed", [0, 2 * n + 5, 3 * n])):
        job = FeedStreamJob(spark, f"{scratch}/{name}", players_frame(spark), teams_frame(spark), 4, CORRECTED)
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            job.process_batch(frame.filter(frame.feed_offset.between(start, end - 1)), i)
        assert _rows(job.latest("history"), ["p", "q", "match_id", "chemistry"]) == history
        assert _rows(job.latest("chemistry"), ["p", "q", "chemistry"]) == _rows(C.pair_chemistry(pairs), ["p", "q", "chemistry"])
        assert _rows(job.latest("facts"), FACT_COLUMNS) == _rows(expected.facts(CORRECTED), FACT_COLUMNS)
        cols = ["player_id", "goals", "passacc", "rating", "no_matches"]
        assert _rows(job.latest("profiles"), cols) == _rows(expected.profiles(CORRECTED), cols)


def test_a_match_rewrites_only_its_players_buckets(spark, scratch):
    values = season({1: 17, 2: 18, 3: 19, 4: 20})
    job = FeedStreamJob(spark, f"{scratch}/state", players_frame(spark), teams_frame(spark), buckets=16)
    job.process_batch(lines_frame(spark, values[500]), 0)

    def files(table):
        return {f.split("bucket=")[1].split("/")[0]: f for f in job.latest(table).inputFiles() if "bucket=" in f}

    tables = ("careers", "history", "chemistry")
    before = {t: files(t) for t in tables}
    assert all(set(before[t]) == {"1", "2", "3", "4"} for t in tables)
    later = lines_frame(spark, [v.replace(": 20,", ": 21,") for v in values[501]])
    job.process_batch(later.selectExpr("feed_offset + 100 AS feed_offset", "arrived_at", "value"), 1)
    for t in tables:  # players 17, 18, 19 and 21 lie in buckets 1, 2, 3 and 5
        after = files(t)
        assert after["4"] == before[t]["4"]
        assert all(after[b] != before[t][b] for b in "123") and "5" in after


def test_line_numbers_grow_with_the_batches(spark):
    lines = spark.range(0, 50, 1, 7).selectExpr("current_timestamp() AS arrived_at", "cast(id AS string) AS value")
    last = -1
    for batch_id in (0, 1, 2**20 - 1, 2**20, 2**30):
        found = {r["value"]: r["feed_offset"] for r in numbered_lines(lines, batch_id).collect()}
        offsets = [found[str(i)] for i in range(50)]
        assert offsets == list(range(offsets[0], offsets[0] + 50)) and offsets[0] > last
        assert found == {r["value"]: r["feed_offset"] for r in numbered_lines(lines, batch_id).collect()}
        last = offsets[-1]


def test_records_are_stored_once_per_bucket(spark, scratch):
    """A batch from many partitions leaves one file per bucket, with records that need no second parse."""
    values = feed_values(500, 1000) + feed_values(501, 2000)
    job = FeedStreamJob(spark, f"{scratch}/state", players_frame(spark), teams_frame(spark), buckets=4)
    job.process_batch(lines_frame(spark, values).repartition(7), 0)
    raw = spark.read.parquet(job.raw_dir)
    assert len(raw.inputFiles()) == len({f.rsplit("/", 1)[0] for f in raw.inputFiles()}) == 2
    assert raw.filter("match.wyId = item_id AND event IS NULL").count() == 2
    assert raw.filter("event.id = item_id AND event.matchId = match_id").count() == len(values) - 2


def test_only_folders_of_touched_matches_are_read(spark, scratch):
    """Matches 500 and 504 share a bucket; the later batch reads its own folder only.  The broken line is made up."""
    job = FeedStreamJob(spark, f"{scratch}/state", players_frame(spark), teams_frame(spark), buckets=4)
    job.store_lines(lines_frame(spark, feed_values(500, 1000) + ["{broken"]), 0)
    later = job.store_lines(lines_frame(spark, feed_values(504, 2000)), 1)
    assert job.record_folders(later, 1) == [f"{job.raw_dir}/bucket=0/batch_id=1"]
    assert [r["value"] for r in job.rejects().collect()] == ["{broken"]
    assert job.decoded().filter("kind = 'match'").count() == 2


def test_buckets_are_written_by_several_tasks(spark, scratch):
    rows = spark.range(0, 80, 1, 1).selectExpr("id", "cast(id % 8 AS int) AS bucket")
    SN.publish(spark, scratch, {}, bucketed={"t": rows}, changed={"t": list(range(8))})
    stored = SN.read_buckets(spark, scratch, "t")
    assert len({f.rsplit("/", 1)[1].split("-")[1] for f in stored.inputFiles()}) > 1
    assert sorted(r["id"] for r in stored.select("id").collect()) == list(range(80))


def test_tables_of_a_version_are_written_at_the_same_time(spark, scratch, monkeypatch):
    """Both writes wait for each other before they look at their files, so one after another would never end."""
    meeting, files = threading.Barrier(2, timeout=60), DataFrame.inputFiles
    monkeypatch.setattr(DataFrame, "inputFiles", lambda df: meeting.wait() is not None and files(df))
    rows = spark.range(0, 8, 1, 1).selectExpr("id", "cast(id % 2 AS int) AS bucket")
    SN.publish(spark, scratch, {}, bucketed={"a": rows, "b": rows}, changed={"a": [0, 1], "b": [0, 1]})
    assert SN.read_buckets(spark, scratch, "a").count() == SN.read_buckets(spark, scratch, "b").count() == 8


def test_many_buckets_are_read_without_listing_jobs(spark, scratch):
    rows = spark.range(0, 80, 1, 2).selectExpr("id", "cast(id % 40 AS int) AS bucket")
    SN.publish(spark, scratch, {}, bucketed={"t": rows}, changed={"t": list(range(41))})
    folders, group = SN.bucket_folders(spark, scratch), "reads-many-buckets"
    spark.sparkContext.setJobGroup(group, group)
    try:
        stored = SN.read_buckets(spark, scratch, "t", None, list(range(41)), folders, rows.select("id").schema)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r["id"] for r in stored.collect()) == list(range(80))


def test_independent_tables_of_a_batch_are_made_at_the_same_time(spark, scratch, monkeypatch):
    """Five tables wait for each other before they are written, so one after another would never end."""
    meeting, write = threading.Barrier(5, timeout=120), FeedStreamJob.write

    def waits(job, version, name, rows, buckets):
        if name not in ("profiles", "chemistry"):  # these are made from careers and history
            meeting.wait()
        return write(job, version, name, rows, buckets)

    monkeypatch.setattr(FeedStreamJob, "write", waits)
    job = FeedStreamJob(spark, f"{scratch}/state", players_frame(spark), teams_frame(spark), buckets=4)
    values = feed_values(500, 1000)
    job.process_batch(lines_frame(spark, values), 0)
    assert _rows(job.latest("facts"), FACT_COLUMNS) == _rows(league(spark, values).facts(LITERAL), FACT_COLUMNS)
