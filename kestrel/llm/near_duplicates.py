"""Groups of near-duplicate documents: MinHash banding, exact verification, connected components.

Two documents are linked if their word shingles have a Jaccard similarity of ``threshold`` or more;
a group is whatever links connect.  The steps:

1. Every text becomes a set of shingle hashes and ``bands`` keys of ``rows`` universal-hash minima
   each.  Documents with equal sets are one node from here on.
2. Within each band, nodes with equal keys are joined to the smallest of them.  The components of
   these few edges are candidate groups: all links lie inside one of them.
3. The texts of each candidate group are compared on their full sets.  Only links that connect
   something new are kept, and their components are the result.

A candidate group larger than ``BLOCK_SETS`` sets or ``BLOCK_SHINGLES`` shingles is cut into blocks,
and every pair of blocks is compared by a task of its own; no task holds more than two blocks and no
pair is skipped.  At the default settings a pair right at a threshold of 0.85 shares no band with a
chance below 1e-8 (below 1e-5 at 0.8).

Nulls and edge cases: a document without words (null, empty or blank) has no shingles and no links.
A text shorter than a shingle has one shingle, the whole sequence.  A row without an id is not
linked and has no group.  Rows may repeat.  An empty table gives an empty result.  Only the id and
text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.shingles import MinHasher, mixed, shingle_set

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 32, 5
BLOCK_SETS = 2000
BLOCK_SHINGLES = 2_000_000
# Shingles found in more sets than this are counted by a matrix product, others pair by pair.
COMMON = 24
SKETCH_TYPE = "struct<n_shingles:long,set_key:binary,bands:array<long>>"


def sketch(text: Column, size: int, bands: int = BANDS, rows: int = ROWS) -> Column:
    """(n_shingles, set_key, bands) of a text column; equal sets have equal keys."""
    hasher = MinHasher(bands, rows)

    @F.arrow_udf(SKETCH_TYPE)
    def sketched(texts: pa.Array) -> pa.Array:
        counts, names, keys = [], [], []
        for t in texts:
            shingles = shingle_set(t.as_py(), size)
            counts.append(len(shingles))
            halves = (mixed(shingles).sum(dtype=np.uint64), mixed(~shingles).sum(dtype=np.uint64))
            names.append(np.array(halves, np.uint64).tobytes())
            keys.append(hasher.keys(shingles).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
        offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                pa.array(names, pa.binary()),
                pa.ListArray.from_arrays(offsets, np.concatenate([*keys, np.zeros(0, np.int64)])),
            ],
            ["n_shingles", "set_key", "bands"],
        )

    return sketched(text)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes of all pairs of sets."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    heads = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    spread = np.diff(np.concatenate([heads, [len(values)]]))
    counts = np.zeros(n * n, np.float32)
    rare = np.repeat((spread > 1) & (spread <= COMMON), spread)
    some, group = owner[rare], np.repeat(np.arange(len(heads)), spread)[rare]
    for step in range(1, COMMON):
        same = np.flatnonzero(group[step:] == group[:-step])
        if not len(same):
            break
        counts += np.bincount(some[same] * n + some[same + step], minlength=n * n)
    counts = counts.reshape(n, n)
    counts += counts.T
    common = np.flatnonzero(spread > COMMON)
    for i in range(0, len(common), 4096):
        part = common[i : i + 4096]
        table = np.zeros((n, len(part)), np.float32)
        for column, (start, length) in enumerate(zip(heads[part], spread[part])):
            table[owner[start : start + length], column] = 1
        counts += table @ table.T
    return counts


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of similarity ``percent`` or more, as few as connect the same ids."""
    sizes = np.array([len(s) for s in sets], np.int64)
    both = shared_counts(sets).astype(np.int64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    links, open_ = [], np.ones(len(ids), bool)
    for first in range(len(ids)):
        reached = [first] if open_[first] else []
        open_[first] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & open_)
            open_[new] = False
            reached += new.tolist()
            links += [(int(ids[at]), int(ids[i])) for i in new]
    return links


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """(node, component): nodes that share a band key, directly or through others."""
    keys = nodes.select("node", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return connected_components(keys.join(hubs, "key").select(F.col("node").alias("u"), F.col("hub").alias("v")))


def _verified_links(texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """(u, v): links between nodes, compared on their full shingle sets."""
    groups = _candidate_groups(nodes).join(nodes.select("node", "n_shingles"), "node")
    blocks = groups.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n")
    )
    own = F.pmod(F.xxhash64("node"), F.col("n")).cast("int")
    # A node meets every block of its group, each in the task of that pair of blocks.
    units = groups.join(blocks, "component").select(
        "node", "component", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"), own.alias("own")
    )
    rows = texts.join(units, F.col("id") == F.col("node")).select(
        "component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "node", "body"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        for batch in batches:
            for node, body in zip(batch.column("node").to_pylist(), batch.column("body")):
                if node not in sets:
                    sets[node] = shingle_set(body.as_py(), size)
        links = spanning_links(np.array(list(sets)), list(sets.values()), percent)
        yield pa.record_batch({
            "u": pa.array([u for u, _ in links], pa.int64()), "v": pa.array([v for _, v in links], pa.int64())
        })

    return rows.groupBy("component", "a", "b").applyInArrow(compare, "u long, v long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """(id, n_shingles, component_id) for every row; a group is named by its smallest id.

    Ids are whole numbers.  Intermediate results are checkpointed.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
    sketches = texts.select("id", sketch(F.col("body"), size).alias("s")).select("id", "s.*").checkpoint()
    nodes = (
        sketches.filter("n_shingles > 0 and id is not null")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    links = _verified_links(texts, nodes, size, round(100 * threshold)).checkpoint()
    named = nodes.join(connected_components(links), "node", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "node").alias("component_id")
    )
    return (
        sketches.drop("bands")
        .join(named, ["set_key", "n_shingles"], "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
    )


def without_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Of rows that repeat an id, one stays.  Rows without an id all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, size, threshold)
    kept = (
        groups.filter(F.col(id_col) == F.col("component_id"))
        .groupBy(F.col(id_col).alias("_kept_id"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    found = docs.join(kept, F.col(id_col) == F.col("_kept_id"))
    columns = [docs[c] for c in docs.columns]
    once = found.filter("_rows = 1").select(*columns)
    repeated = found.filter("_rows > 1").dropDuplicates(["_kept_id"]).select(*columns)
    return once.unionAll(repeated).unionAll(docs.filter(F.col(id_col).isNull()))
