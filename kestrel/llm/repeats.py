"""Remove byte strings that already occurred earlier in a corpus.

Every window of ``LENGTH`` bytes that also starts earlier (in a document with a smaller id, or
further ahead in the same one) is repeated, and every byte that a repeated window covers is removed.
Repeats are judged on the input, overlapping ones count, and no window crosses documents.

A corpus is too large for one suffix array, so equal windows are brought together first:

1. Each window is assigned to an anchor, the run of ``ANCHOR`` bytes in it with the smallest hash.
   Equal windows have equal anchors, and neighbouring windows mostly share one; together they form a
   segment.  Segments are shuffled by the hash of their anchor.
2. Of segments with equal content, all but the earliest are repeated as a whole.
3. Where one anchor has segments of differing content (at the edges of a repeated passage), their
   texts are joined into blocks, and a Burrows-Wheeler transform of each block finds equal windows:
   starting from the intervals of single characters, intervals are extended backwards level by
   level, which yields the lengths of common prefixes in increasing order, and the search stops at
   ``LENGTH``.  Whatever is still undivided then are equal windows.

Nulls and edge cases: null text is empty; texts shorter than a window lose nothing; texts of any
length are cut into pieces that overlap by a window, which changes no result; rows are told apart
by id, so different texts must have different ids; rows that repeat an id with its text are judged as
one document; rows without an id lose nothing; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.shingles import mixed

LENGTH = 100
ANCHOR = 32
PIECE_BYTES = 1 << 21
BLOCK_BYTES = 1 << 21
_U = np.uint64
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.int64).astype(_U)

SEGMENT = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("n", pa.int32())])
SEGMENT_TYPE = "anchor long, content long, doc long, start long, n int"
FOUND_TYPE = "anchor long, doc long, start long, n int"
RUN_TYPE = "doc long, start long, n int"


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    powers = np.ones(1, _U)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * _U(pow(base, len(powers), 1 << 64))])
    return powers[:n]


def window_segments(raw: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, content, start, n) of the segments of ``raw``; ``usable`` marks the window starts that count."""
    n = len(raw) - LENGTH + 1
    hashes, width = _BYTES[raw], 1
    while width < ANCHOR:
        hashes = hashes[:-width] * _U(pow(_FACTOR, width, 1 << 64)) + hashes[width:]
        width *= 2
    smallest = hashes = mixed(hashes)
    place, seen, wanted = np.arange(len(hashes), dtype=np.int32), 1, LENGTH - ANCHOR + 1
    while seen < wanted:
        step = min(seen, wanted - seen)
        later = smallest[step:] < smallest[:-step]
        smallest = np.where(later, smallest[step:], smallest[:-step])
        place = np.where(later, place[step:], place[:-step])
        seen += step
    heads = np.flatnonzero(usable & np.concatenate([[True], (place[1:] != place[:-1]) | ~usable[:-1]]))
    ends = np.flatnonzero(usable & np.concatenate([(place[1:] != place[:-1]) | ~usable[1:], [True]])) + 1
    # A segment's content hash is its stretch of one running sum, moved to the sum's beginning.
    running = np.concatenate([np.zeros(1, _U), np.cumsum(_BYTES[raw] * _powers(_FACTOR, len(raw)))])
    moved = _powers(pow(_FACTOR, -1, 1 << 64), n)[heads]
    content = mixed((running[ends + LENGTH - 1] - running[heads]) * moved + (ends - heads).astype(_U))
    return hashes[place[heads]], content, heads, (ends - heads).astype(np.int32)


def merged_runs(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Adjacent runs of windows joined; runs do not overlap."""
    order = np.lexsort((start, doc))
    doc, start, n = doc[order], start[order], n[order]
    opens = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1])])[: len(doc)]
    heads = np.flatnonzero(opens)
    total = np.add.reduceat(n, heads) if len(heads) else n
    return doc[heads], start[heads], total.astype(np.int32)


def _split_repeats(anchor, content, doc, start, n) -> tuple[np.ndarray, np.ndarray]:
    """Order by anchor, content, document and start, and which of these are not the first of their content."""
    order = np.lexsort((start, doc, content, anchor))
    a, c = anchor[order], content[order]
    return order, np.concatenate([[False], (a[1:] == a[:-1]) & (c[1:] == c[:-1])])[: len(order)]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of documents (doc, body); repeats within a batch are told at once, with content 0.

    Rows that repeat an earlier one are skipped: all rows of a document are in one partition.
    """
    known = set()
    for batch in batches:
        texts, docs = batch.column("body"), batch.column("doc").to_numpy(zero_copy_only=False)
        pieces, owners, offsets, parts, size = [], [], [], [], 0

        def cut() -> None:
            lengths = np.array([len(p) for p in pieces])
            ends = np.cumsum(lengths)
            usable = np.zeros(max(0, ends[-1] - LENGTH + 1), bool)
            for end, length in zip(ends, lengths):
                usable[end - length : end - LENGTH + 1] = True
            anchor, content, start, n = window_segments(np.concatenate(pieces), usable)
            piece = np.searchsorted(ends, start, side="right")
            begin = np.array(offsets) - (ends - lengths)
            parts.append((anchor.view(np.int64), content.view(np.int64), np.array(owners)[piece], start + begin[piece], n))
            pieces.clear(), owners.clear(), offsets.clear()

        for doc, text in zip(docs, texts):
            raw = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            if len(raw) < LENGTH or (row := (doc, hash(raw.tobytes()))) in known:
                continue
            known.add(row)
            for at in range(0, len(raw) - LENGTH + 1, PIECE_BYTES):
                pieces.append(raw[at : at + PIECE_BYTES + LENGTH - 1])
                owners.append(doc)
                offsets.append(at)
                size += len(pieces[-1])
                if size >= PIECE_BYTES:
                    cut()
                    size = 0
        if pieces:
            cut()
        if parts:
            anchor, content, doc, start, n = map(np.concatenate, zip(*parts))
            order, again = _split_repeats(anchor, content, doc, start, n)
            first = order[~again]
            runs = merged_runs(doc[order[again]], start[order[again]], n[order[again]])
            none = np.zeros(len(runs[0]), np.int64)
            rows = [
                np.concatenate(x) for x in zip(
                    (anchor[first], content[first], doc[first], start[first], n[first]),
                    (mixed(runs[1].astype(_U) + runs[0].astype(_U)).view(np.int64), none, *runs),
                )
            ]
            yield pa.record_batch([pa.array(r, t.type) for r, t in zip(rows, SEGMENT)], schema=SEGMENT)


def _compare_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs (anchor null) and, for anchors with differing contents, the first segment of each."""
    columns = [[], [], [], [], []]
    for batch in batches:
        for kept, column in zip(columns, batch.columns):
            kept.append(column.to_numpy(zero_copy_only=False))
    if not columns[0]:
        return
    anchor, content, doc, start, n = map(np.concatenate, columns)
    told = content == 0
    runs = doc[told], start[told], n[told]
    anchor, content, doc, start, n = (x[~told] for x in (anchor, content, doc, start, n))
    order, again = _split_repeats(anchor, content, doc, start, n)
    runs = merged_runs(*(np.concatenate([r, x[order[again]]]) for r, x in zip(runs, (doc, start, n))))
    first = order[~again]
    a = anchor[first]
    same = a[1:] == a[:-1]
    several = first[np.concatenate([same, [False]])[: len(a)] | np.concatenate([[False], same])[: len(a)]]
    yield pa.record_batch({
        "anchor": pa.array(np.concatenate([np.zeros(len(runs[0]), np.int64), anchor[several]]),
                           mask=np.arange(len(runs[0]) + len(several)) < len(runs[0])),
        "doc": pa.array(np.concatenate([runs[0], doc[several]])),
        "start": pa.array(np.concatenate([runs[1], start[several]])),
        "n": pa.array(np.concatenate([runs[2], n[several]]).astype(np.int32)),
    })


def burrows_wheeler_classes(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``text`` and, along it, a class number shared by suffixes equal in ``length`` places.

    ``text`` holds numbers from 1 to 256, with 0 between and after its parts.
    """
    n = len(text)
    order, place = _suffix_order(text, length)
    # Where the transform's backward step comes from: the suffix one character further on.
    following = place[(order + 1) % n]
    first_character = text[order]
    divided = np.concatenate([[True], first_character[1:] != first_character[:-1]])
    open_ = np.flatnonzero(~divided).astype(np.int32)
    this, before = following[open_], following[open_ - 1]
    # Where both came from neighbours, a division between these is all that needs to be looked up.
    near = this == before + 1
    (open_, this), (far, far_this, far_before) = (x[near] for x in (open_, this)), (x[~near] for x in (open_, this, before))
    for _ in range(length - 1):
        # An interval divided at the last level divides those that extend it backwards by one character.
        interval = np.cumsum(divided, dtype=np.int32)
        split, far_split = divided[this], interval[far_this] != interval[far_before]
        if not (split.any() or far_split.any()):
            break
        divided[open_[split]] = True
        divided[far[far_split]] = True
        open_, this = open_[~split], this[~split]
        far, far_this, far_before = (x[~far_split] for x in (far, far_this, far_before))
    return order, np.cumsum(divided)


def _suffix_order(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ordered by more than ``length`` characters, and the place of each in that order.

    The first sort compares seven characters packed into one number; each further one doubles the
    distance and takes only suffixes that are still level with others.
    """
    n, seen = len(text), 7
    padded = np.concatenate([text.astype(np.int64), np.zeros(seen, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(seen):
        key = (key << 9) | padded[i : n + i]
    open_ = np.arange(n, dtype=np.int32)
    order = np.argsort(key).astype(np.int32)
    key = key[order]
    # A suffix's rank is the place, from 1, of the first suffix that is level with it; 0 lies behind the text.
    rank = np.zeros(n + 1, np.int32)
    while True:
        changes = np.concatenate([[True], key[1:] != key[:-1]])
        heads = np.flatnonzero(changes)
        rank[order[open_]] = open_[heads][np.cumsum(changes) - 1] + 1
        alone = changes & np.concatenate([changes[1:], [True]])
        open_ = open_[~alone]
        if seen > length or not len(open_):
            break
        suffixes = order[open_]
        key = rank[suffixes].astype(np.int64) * (n + 1) + rank[np.minimum(suffixes + seen, n)]
        by_key = np.argsort(key)
        order[open_], key = suffixes[by_key], key[by_key]
        seen *= 2
    place = np.empty(n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    return order, place


def repeated_windows(segments: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs (doc, start, n) of windows that have an earlier equal one among the segments."""
    lengths = np.array([len(s) for s in segments])
    text = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum(lengths + 1)
    text[ends - 1] = 0
    order, classes = burrows_wheeler_classes(text)
    part = np.searchsorted(ends, order, side="right")
    whole = ends[part] - 1 - order >= LENGTH
    order, classes, part = order[whole], classes[whole], part[whole]
    doc, start = docs[part], starts[part] + order - (ends - lengths - 1)[part]
    by_age = np.lexsort((start, doc, classes))
    again = np.concatenate([[False], classes[by_age][1:] == classes[by_age][:-1]])[: len(by_age)]
    late = by_age[again]
    return merged_runs(doc[late], start[late], np.ones(len(late), np.int32))


def _transform_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs among segments (anchor, doc, start, bytes); an anchor's segments share a block."""
    tables = [pa.Table.from_batches([b]) for b in batches if b.num_rows]
    if not tables:
        return
    keys = ("anchor", "doc", "start")
    table = pa.concat_tables(tables).sort_by([(key, "ascending") for key in keys])
    # A repeated row brings its document's segments again.
    table = table.filter(pa.array(np.concatenate([
        [True], np.any([np.diff(table.column(key).to_numpy()) != 0 for key in keys], axis=0)
    ])))
    anchor, docs, starts = (table.column(c).to_numpy() for c in ("anchor", "doc", "start"))
    segments = table.column("bytes")
    size = np.cumsum(np.concatenate([[0], pa.compute.binary_length(segments).to_numpy()]))
    heads = np.concatenate([np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])), [len(anchor)]])
    begin = 0
    for end in heads[1:].tolist():
        if size[end] - size[begin] >= BLOCK_BYTES or end == len(anchor):
            runs = repeated_windows(segments.slice(begin, end - begin).to_pylist(), docs[begin:end], starts[begin:end])
            yield pa.record_batch({name: pa.array(x) for name, x in zip(("doc", "start", "n"), runs)})
            begin = end


def _segment_texts(text: Column, wanted: Column) -> Column:
    """The bytes behind each wanted segment (anchor, start, n) of a text."""

    @F.arrow_udf("array<struct<anchor:long,start:long,bytes:binary>>")
    def cut(texts: pa.Array, segments: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("anchor", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary())]))
        rows = []
        for body, found in zip(texts, segments.to_pylist()):
            raw = body.as_py().encode() if found else b""
            rows.append([
                {"anchor": s["anchor"], "start": s["start"], "bytes": raw[s["start"] : s["start"] + s["n"] + LENGTH - 1]}
                for s in found or ()
            ])
        return pa.array(rows, kind)

    return cut(text, wanted)


def repeated_runs(docs: DataFrame, workspace: str) -> DataFrame:
    """(doc, start, n): runs of repeated windows of ``docs`` (doc, body).

    ``workspace`` is a new folder that all executors share; the compared segments are written there.
    """
    spark: SparkSession = docs.sparkSession
    found = (
        docs.mapInArrow(_segments, SEGMENT_TYPE).repartition("anchor").mapInArrow(_compare_contents, FOUND_TYPE)
    )
    found.write.parquet(workspace)
    found = spark.read.schema(FOUND_TYPE).parquet(workspace)
    wanted = (
        found.filter("anchor is not null")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("anchor", "start", "n")).alias("wanted"))
    )
    edges = (
        docs.join(wanted, "doc", "left")
        .select("doc", F.inline(_segment_texts(F.col("body"), F.col("wanted"))))
        .repartition("anchor")
        .mapInArrow(_transform_blocks, RUN_TYPE)
    )
    return found.filter("anchor is null").select("doc", "start", "n").unionAll(edges)


def _cut_out(text: Column, runs: Column) -> Column:
    """(n_bytes, n_removed, n_spans, kept) of a text without the bytes that runs of windows cover."""
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def remove(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for body, runs in zip(texts, found.to_pylist()):
            raw = (body.as_py() or "").encode()
            parts, done, removed, spans = [], 0, 0, 0
            for start, end in sorted((r["start"], r["start"] + r["n"] + LENGTH - 1) for r in runs or ()):
                if start > done or not spans:
                    parts.append(raw[done:start])
                    spans += 1
                removed += max(0, end - max(start, done))
                done = max(done, end)
            parts.append(raw[done:])
            rows.append({"n_bytes": len(raw), "n_removed": removed, "n_spans": spans, "kept": b"".join(parts)})
        return pa.array(rows, kind)

    return remove(text, runs)


def without_repeats(docs: DataFrame, workspace: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): what is left of every text, as bytes.

    A repeated string may begin or end inside a character, so ``kept`` need not be valid UTF-8.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("body")).repartition("doc")
    runs = repeated_runs(texts.filter("doc is not null"), workspace)
    by_doc = runs.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return texts.join(by_doc, "doc", "left").select(
        F.col("doc").alias(id_col), F.inline(F.array(_cut_out(F.col("body"), F.col("runs"))))
    )
