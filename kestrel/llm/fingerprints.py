"""Positional document fingerprints from closed syncmers.

A text is read as a sequence of word hashes.  Of its runs of ``K`` words, those are kept whose
smallest word hash stands at the first or last place (closed syncmers).  Whether a run is kept
depends on its own words only, so an edit changes the fingerprint just around itself and equal
passages keep equal anchors wherever they stand.  The fingerprint lists the anchors in text order,
eight hexadecimal digits each.  Two fingerprints are compared by the share of distinct anchors that
stand at corresponding places: all shifted alike, but for ``SLACK`` of the longer fingerprint.  A
passage put in front moves all anchors and changes little; the same passages in another order do not
match.

Nulls and edge cases: null text is the empty text, whose fingerprint is empty.  A text in
which no run is kept, as happens below eight words, has a single anchor made of all its words, so
only texts without words have an empty fingerprint.  Two empty fingerprints are alike (1), an empty
and a non-empty one are not (0).  Equal texts have equal fingerprints.  Only the id and text columns
are read; repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.expressions import bind, hex_digest, words

K = 5
ANCHOR_DIGITS = 8
SLACK = 1 / 8


def anchors(text: Column, k: int = K) -> Column:
    """The closed syncmers of ``text`` in order, each as a 32-bit hash of its ``k`` words.

    Without any, the hash of all words stands for the text.
    """

    def chosen(hashes: Column) -> Column:
        def syncmer(first: Column, i: Column) -> Column:
            run = [first, *[F.get(hashes, i + j) for j in range(1, k)]]
            at_edge = F.least(run[0], run[-1]) <= F.least(*run[1:-1])
            return F.when(run[-1].isNotNull() & at_edge, F.xxhash64(*run))

        whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
        kept = F.filter(F.transform(hashes, syncmer), lambda a: a.isNotNull())
        return bind(kept, lambda runs: F.when(F.size(runs) > 0, runs).otherwise(whole))

    found = bind(F.transform(words(text), lambda w: F.xxhash64(w)), chosen)
    return F.transform(found, lambda a: a.bitwiseAND(F.lit((1 << 4 * ANCHOR_DIGITS) - 1)))


def fingerprint(anchors: Column) -> Column:
    """The anchors as one string of ``ANCHOR_DIGITS`` hexadecimal digits each."""
    digits = lambda a: F.substring(F.hex(a + F.lit(1 << 4 * ANCHOR_DIGITS)), 2, ANCHOR_DIGITS)
    return F.lower(F.array_join(F.transform(anchors, digits), ""))


def _shifts(a: Column, b: Column) -> Column:
    """How far each anchor of both lists moves from its first place in ``a`` to its first in ``b``, sorted."""
    # One number per anchor and place.  Places in ``a`` count down and those in ``b`` up from the middle of
    # the lower half, so that sorting puts an anchor's first places in both lists next to each other.
    middle, low = 1 << 31, (1 << 32) - 1
    placed = lambda marks, place: F.transform(marks, lambda m, i: F.shiftleft(m, 32).bitwiseOR(place(i)))
    down, up = placed(a, lambda i: F.lit(middle - 1) - i), placed(b, lambda i: F.lit(middle) + i)

    def moved(marks: Column) -> Column:
        def shift(mark: Column, i: Column) -> Column:
            here, after = mark.bitwiseAND(F.lit(low)), F.get(marks, i + 1)
            # Both places differ in the highest bit of the lower half and in no bit above it.
            met = F.shiftrightunsigned(mark.bitwiseXOR(after), 31) == 1
            return F.when(met, here + after.bitwiseAND(F.lit(low)) - F.lit(low))

        return F.sort_array(F.filter(F.transform(marks, shift), lambda s: s.isNotNull()))

    return bind(F.sort_array(F.concat(down, up)), moved)


def likeness(a: Column, b: Column) -> Column:
    """Distinct anchors at corresponding places, as a share of the larger set; 1 for two empty sets.

    Places correspond if their shift is near the median shift of the anchors in common.
    """
    slack = F.greatest(F.size(a), F.size(b)) * SLACK

    def agreeing(shifts: Column) -> Column:
        middle = F.get(shifts, F.floor(F.size(shifts) / 2).cast("int"))
        return bind(F.struct(middle.alias("shift"), slack.alias("slack")), lambda m: F.size(
            F.filter(shifts, lambda s: F.abs(s - m["shift"]) <= m["slack"])
        ))

    larger = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    # Most texts have nothing in common, which is seen without sorting.
    return (
        F.when(F.arrays_overlap(a, b), bind(_shifts(a, b), agreeing) / larger)
        .when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def with_next_row(
    rows: DataFrame, id_col: str, derive: dict[str, Column], parts: int | None = None
) -> DataFrame:
    """Add ``next_<name>`` for each derived column: its value in the row with the next larger id.

    The last row is followed by the first.  Ids are cut into ``parts`` ranges (by default one for
    each shuffle partition, so that tasks stay small on large tables) that begin at ids taken
    from the table, so the row after a range is known beforehand; it is sent to both ranges, and no
    task sees more than one range.  Rows without an id stand before all others.
    """
    key = F.col(id_col)
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.percentile_approx(id_col, [i / parts for i in range(parts)], 100 * parts)).first()[0] or []
    starts = sorted(set(found))
    before = F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= key)) if starts else F.lit(0)
    place = F.greatest(before - 1, F.lit(0))
    last = max(len(starts) - 1, 0)
    home = F.struct(place.alias("part"), F.lit(False).alias("guard"))
    guard = F.struct(F.when(place == 0, last).otherwise(place - 1).alias("part"), F.lit(True).alias("guard"))
    places = F.when(key.isin(starts), F.array(home, guard)).otherwise(F.array(home)) if starts else F.array(home)
    order = Window.partitionBy("_part").orderBy("_guard", key.asc_nulls_first())
    return (
        rows.select("*", F.inline(places).alias("_part", "_guard"))
        .repartition("_part")
        .withColumns(derive)
        .withColumns({f"next_{name}": F.lead(name).over(order) for name in derive})
        .filter(~F.col("_guard"))
        .drop("_part", "_guard")
    )


def edited_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = K, parts: int | None = None
) -> DataFrame:
    """Fingerprint every text and an edited form of it, to see how far an edit moves a fingerprint.

    The edited text ends in the beginning of the next document (by id; after the last comes the
    first): the last quarter of its characters is replaced.  Returns id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness to the edited text and to
    the next document).
    """
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    paired = with_next_row(texts, id_col, {"whole": F.col("body"), "marks": anchors(F.col("body"), k)}, parts)
    n_chars = F.length("body")
    tail = F.floor(n_chars / 4).cast("int")
    edited = F.concat(
        F.substring(F.col("body"), F.lit(1), n_chars - tail), F.substring(F.col("next_whole"), F.lit(1), tail)
    )
    return (
        paired.withColumn("edited", edited)
        .withColumn("edited_marks", anchors(F.col("edited"), k))
        .select(
            id_col,
            n_chars.cast("long").alias("n_chars"),
            hex_digest(F.col("edited")).alias("edited_sha256"),
            fingerprint(F.col("marks")).alias("fingerprint"),
            fingerprint(F.col("edited_marks")).alias("edited_fingerprint"),
            likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
            likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
        )
    )
