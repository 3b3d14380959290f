"""Strict decoding of feed lines and numbering of unnumbered streams; every line is made up."""

from __future__ import annotations

from kestrel.sources import feed as FD
from kestrel.streaming.feed_stream import numbered_lines, text_feed, text_files

LINES = [
    '{"id": 1, "matchId": 7}',
    '{"id": 2, "matchId": 7} junk',
    '{"id": 3, "matchId": 7}{"id": 4, "matchId": 7}',
    '  {"id": 5, "matchId": 7, "wyId": 8}\r',
    '{"id": "x", "matchId": 7}',
    '[1]',
]


def test_only_single_objects_are_decoded(spark):
    rows = [(i, None, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, FD.FEED_SCHEMA)
    assert {r["event_id"] for r in FD.feed_events(lines).collect()} == {1, 5}
    assert {r["match_id"] for r in FD.feed_matches(lines).collect()} == {8}
    assert {r["feed_offset"] for r in FD.feed_rejects(lines).collect()} == {1, 2, 4, 5}


def test_text_streams_are_numbered_across_batches(spark, scratch):
    for i in range(3):
        spark.createDataFrame([(f"{i}-{n}",) for n in range(4)], "value string").coalesce(1).write.text(f"{scratch}/in/{i}")
    offsets: dict[int, list[int]] = {}

    def keep(batch, batch_id):
        offsets[batch_id] = [r["feed_offset"] for r in numbered_lines(batch, batch_id).collect()]
        assert offsets[batch_id] == [r["feed_offset"] for r in numbered_lines(batch, batch_id).collect()]

    stream = text_feed(spark.readStream.option("maxFilesPerTrigger", 1).text(f"{scratch}/in/*"))
    writer = stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{scratch}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    numbers = [n for batch in sorted(offsets) for n in offsets[batch]]
    assert len(numbers) == 12 and numbers == sorted(set(numbers))


def test_lines_of_several_files_keep_their_order(spark, scratch):
    """Lines spread over many files in one batch are numbered by file name and place, not by partition."""
    spark.range(0, 500, 1, 5).selectExpr("concat(repeat('0', int(id % 90)), id) AS value").write.text(f"{scratch}/in/0")
    found = []

    def keep(batch, batch_id):
        found.extend(r["value"] for r in numbered_lines(text_feed(batch), batch_id).orderBy("feed_offset").collect())

    lines = text_files(spark, f"{scratch}/in/*")
    lines.writeStream.foreachBatch(keep).option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start().awaitTermination()
    assert [int(v) for v in found] == list(range(500))
