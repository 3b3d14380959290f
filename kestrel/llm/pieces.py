"""Encode text into subword pieces by sampling distinct segmentations, and decode pieces into text.

All ways to cut a text into pieces of a SentencePiece vocabulary form a lattice.  A BPE vocabulary
stores merge ranks, not probabilities, so a piece's weight follows Zipf's law on its rank; a
segmentation is as likely as the product of its weights.  ``sampled_segmentations`` draws the ``k``
segmentations with the largest Gumbel-perturbed log-probabilities, which is sampling without
replacement.  They are found best first (A*): the agenda holds regions, each a fixed beginning plus
the first word that must differ, with the exact perturbed maximum of everything inside as its bound;
taking the best region yields one segmentation and splits the rest of the region into new ones.

No piece reaches from one word into the next, so the lattice of a text is a chain of word lattices.
Those are built once per distinct word, for many texts at once.  Every random draw is a hash of the
row's key, the draw's number and the place in the text, so a row gives the same samples wherever and
whenever it is processed.

Each sample has its log-probability and a log-inclusion score: the log of the chance that a sample
of this size contains it, given the next-best perturbed value.

Nulls and edge cases: null and empty texts have one segmentation, without pieces; a text with fewer
than ``k`` segmentations gives all of them, each with a score of 0 (words' segmentations less likely than
1e-12 may be missing).  Characters outside the
vocabulary are written as their UTF-8 bytes, so decoding returns every text exactly.  Whole texts
are encoded.  Rows with equal key and text get equal samples.
"""

from __future__ import annotations

import heapq
import math
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = 0x2581  # how the vocabulary writes a space
LITERAL_SPACE_SIGN = 0x110000  # stands for that sign where a text contains it, and is in no piece
MODEL_FILE = "piece_bpe_32k.model"
SAMPLE_TYPE = "array<struct<log_prob:double,log_inclusion:double,pieces:array<int>>>"
CHARS_AT_ONCE = 500_000
NONE = -1  # no piece starts at this character
_U = np.uint64
# Beginnings less likely than this cannot hold the best region in double precision.
NEGLIGIBLE = -45.0


class Vocabulary(NamedTuple):
    """Pieces as a trie: ``step_keys`` (state and character) lead to ``step_states``."""

    piece_bytes: tuple[bytes, ...]
    byte_ids: np.ndarray
    step_keys: np.ndarray
    step_states: np.ndarray
    state_piece: np.ndarray
    weights: np.ndarray
    byte_weight: float


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    size = model.vocab_size()
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    of_byte = {int(i): bytes([b]) for b, i in enumerate(byte_ids)}
    names = [model.id_to_piece(i) for i in range(size)]
    special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    piece_bytes = tuple(
        b"" if i in special else of_byte.get(i) or names[i].replace(chr(SPACE), " ").encode() for i in range(size)
    )
    steps: dict[int, int] = {}
    state_piece = [NONE]

    def add(codes: list[int], piece: int) -> None:
        state = 0
        for code in codes:
            key = state << 21 | code
            if key not in steps:
                steps[key] = len(state_piece)
                state_piece.append(NONE)
            state = steps[key]
        state_piece[state] = piece

    for i in range(size):
        if i not in special and i not in of_byte:
            add([ord(c) for c in names[i]], i)
    for b in range(128):
        if (0 << 21 | b) not in steps:
            add([b], int(byte_ids[b]))
    keys = np.array(sorted(steps), np.int64)
    weights = -np.log(np.arange(size) + 2.0) - math.log(math.log(size + 2.0))
    return Vocabulary(
        piece_bytes, byte_ids, keys, np.array([steps[k] for k in keys.tolist()], np.int32),
        np.array(state_piece, np.int32), weights, float(weights[byte_ids].mean()),
    )


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _draws(keys: np.ndarray, number: int, place: np.ndarray) -> np.ndarray:
    """Uniform draws from (0, 1) for rows ``keys``, the draw's number and places in the text."""
    offset = _U((number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    mixed = _mixed(keys + offset + place.astype(_U) * _U(0xD1342543DE82EF95))
    return ((mixed >> _U(12)).astype(np.float64) + 0.5) / (1 << 52)


class WordLattices(NamedTuple):
    """Lattices of distinct words laid end to end.

    Node ``v`` has edges ``first[v]:first[v + 1]``, longest first; ``below[e]`` is the chance of an
    edge up to ``e``, ``span`` its length in characters and ``log_p`` its log-probability.
    """

    first: np.ndarray
    span: np.ndarray
    piece: np.ndarray
    log_p: np.ndarray
    below: np.ndarray


def build_lattices(codes: np.ndarray, room: np.ndarray, vocabulary: Vocabulary) -> WordLattices:
    """Lattices over ``codes``; ``room[i]`` is the number of characters from ``i`` to its word's end."""
    n = len(codes)
    at, state, length = np.arange(n), np.zeros(n, np.int64), 0
    starts, spans, pieces = [], [], []
    while len(at):
        key = state << 21 | codes[at + length]
        if length:
            slot = np.searchsorted(vocabulary.step_keys, key)
        else:  # few characters occur, so each is looked up once
            present = np.flatnonzero(np.bincount(codes))
            slot_of = np.zeros(present[-1] + 1 if n else 0, np.int64)
            slot_of[present] = np.searchsorted(vocabulary.step_keys, present)
            slot = slot_of[key]
        slot = np.minimum(slot, len(vocabulary.step_keys) - 1)
        known = vocabulary.step_keys[slot] == key
        length += 1
        at, state = at[known], vocabulary.step_states[slot[known]].astype(np.int64)
        found = vocabulary.state_piece[state]
        is_piece = found != NONE
        starts.append(at[is_piece])
        spans.append(np.full(len(starts[-1]), length, np.int32))
        pieces.append(found[is_piece])
        more = room[at] > length
        at, state = at[more], state[more]
    single = np.zeros(n, bool)
    single[starts[0]] = True
    lost = np.flatnonzero(~single)  # written as bytes: the piece is coded by the character itself
    start = np.concatenate([lost, *starts[::-1]])
    span = np.concatenate([np.ones(len(lost), np.int32), *spans[::-1]])
    character = np.where(codes[lost] == LITERAL_SPACE_SIGN, SPACE, codes[lost])
    known = np.concatenate(pieces[::-1])
    piece = np.concatenate([(-2 - character).astype(np.int32), known])
    n_bytes = 2 + (character >= 1 << 11).astype(int) + (character >= 1 << 16)
    weight = np.concatenate([vocabulary.byte_weight * n_bytes, vocabulary.weights[known]])

    # Edges by node, longest first; then all words at once by distance from the word's end.
    order = np.argsort(start, kind="stable")
    start, span, piece, weight = start[order], span[order], piece[order], weight[order]
    left = room[start]
    ends_word = left == span
    by_distance = np.argsort(left.astype(np.uint16) if room.max(initial=0) < 1 << 16 else left, kind="stable")
    bounds = np.r_[0, np.cumsum(np.bincount(left))] if n else np.zeros(1, np.int64)
    total = np.zeros(n + 1)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if lo == hi:
            continue
        edge = by_distance[lo:hi]
        s = start[edge]
        value = weight[edge] + np.where(ends_word[edge], 0.0, total[np.minimum(s + span[edge], n)])
        heads = np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]]))
        top = np.maximum.reduceat(value, heads)
        spread = np.repeat(top, np.diff(np.concatenate([heads, [hi - lo]])))
        total[s[heads]] = top + np.log(np.add.reduceat(np.exp(value - spread), heads))
    log_p = weight + np.where(ends_word, 0.0, total[np.minimum(start + span, n)]) - total[start]
    first = np.concatenate([[0], np.cumsum(np.bincount(start, minlength=n))])
    running = np.cumsum(np.exp(log_p))
    below = running - np.concatenate([[0.0], running])[first[start]]
    below[first[1:] - 1] = 2.0  # the last edge takes whatever rounding leaves
    return WordLattices(first, span, piece, log_p, below)


class _Texts:
    """Many texts laid end to end, cut into words, with one lattice per distinct word."""

    def __init__(self, texts: list[str], keys: np.ndarray, vocabulary: Vocabulary):
        parts = [np.frombuffer(f" {t}".encode("utf-32-le"), np.uint32) if t else np.zeros(0, np.uint32) for t in texts]
        self.text_start = np.r_[0, np.cumsum([len(p) for p in parts])]
        codes = np.concatenate([*parts, np.zeros(0, np.uint32)]).astype(np.int64)
        n = self.n = len(codes)
        codes = np.where(codes == SPACE, LITERAL_SPACE_SIGN, np.where(codes == ord(" "), SPACE, codes))
        blank = codes == SPACE
        opens = np.zeros(n, bool)
        opens[self.text_start[:-1][np.diff(self.text_start) > 0]] = True
        opens[1:] |= blank[1:] & ~blank[:-1]
        self.word_start = np.flatnonzero(opens)
        self.word_length = np.diff(np.r_[self.word_start, n])
        self.text_words = np.searchsorted(self.word_start, self.text_start)
        word_text = np.repeat(np.arange(len(texts)), np.diff(self.text_words))
        self.word_key = keys[word_text]
        self.word_place = self.word_start - self.text_start[word_text]

        # Equal words have equal sums of mixed characters at their places; lengths are hashed along.
        place = np.arange(n) - np.repeat(self.word_start, self.word_length)
        mixed = _mixed(codes.astype(_U) << _U(32) | place.astype(_U))
        name = np.add.reduceat(mixed, self.word_start) if n else np.zeros(0, _U)
        _, example, which = np.unique(name + self.word_length.astype(_U), return_index=True, return_inverse=True)
        lengths = self.word_length[example]
        base = np.r_[0, np.cumsum(lengths)]
        self.node = base[:-1][which]
        inside = np.arange(base[-1]) - np.repeat(base[:-1], lengths)
        self.lattices = build_lattices(
            codes[np.repeat(self.word_start[example], lengths) + inside], np.repeat(lengths, lengths) - inside, vocabulary
        )

    def draw(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """One random segmentation of every word: pieces at their first characters, log-probabilities."""
        grid = self.lattices
        pieces, log_p = np.full(self.n, NONE, np.int32), np.zeros(len(self.word_start))
        word, done = np.arange(len(self.word_start)), np.zeros(len(self.word_start), np.int64)
        while len(word):
            u = _draws(self.word_key[word], number, self.word_place[word] + done)
            edge = grid.first[self.node[word] + done]
            wait = np.flatnonzero(u >= grid.below[edge])
            while len(wait):
                edge[wait] += 1
                wait = wait[u[wait] >= grid.below[edge[wait]]]
            pieces[self.word_start[word] + done] = grid.piece[edge]
            log_p[word] += grid.log_p[edge]
            done = done + grid.span[edge]
            more = done < self.word_length[word]
            word, done = word[more], done[more]
        return pieces, log_p

    def redraw(self, word: int, without: list[tuple[int, ...]], u: np.ndarray) -> tuple[tuple[int, ...], float]:
        """Edges and log-probability of a random segmentation of one word, ``without`` some."""
        grid, done, edges, total = self.lattices, 0, [], 0.0
        while done < self.word_length[word]:
            node = self.node[word] + done
            options = range(grid.first[node], grid.first[node + 1])
            mass = [math.exp(grid.log_p[e]) for e in options]
            depth = len(edges)
            for other in without:
                mass[other[depth] - options[0]] -= math.exp(sum(grid.log_p[e] for e in other[depth:]))
            # A branch whose every segmentation is excluded keeps nothing but rounding.
            mass = [m if m > 1e-12 else 0.0 for m in mass]
            aim, pick = u[done % len(u)] * sum(mass), int(np.argmax(mass))
            for i, m in enumerate(mass):
                aim -= m
                if m and aim < 0:
                    pick = i
                    break
            edge = options[pick]
            edges.append(edge)
            without = [other for other in without if other[depth] == edge]
            total += grid.log_p[edge]
            done += grid.span[edge]
        return tuple(edges), float(total)

    def log_p_of(self, edges: tuple[int, ...]) -> float:
        return float(sum(self.lattices.log_p[e] for e in edges))

    def edges_of(self, word: int, pieces: np.ndarray) -> tuple[int, ...]:
        """Edges of a word's segmentation, given as pieces at their first characters."""
        grid, start, length, edges, done = self.lattices, self.word_start[word], self.word_length[word], [], 0
        while done < length:
            edge = int(grid.first[self.node[word] + done])
            while grid.piece[edge] != pieces[start + done]:
                edge += 1
            edges.append(edge)
            done += int(grid.span[edge])
        return tuple(edges)

    def begin_like(self, drawn: list, region: "Region", c0: int, w0: int, key: np.ndarray) -> tuple:
        """Give the newest draw of a text the region's beginning and a new segmentation of its word.

        Returns all segmentations of the word that are now taken.
        """
        (pieces, log_p), (old_pieces, old_log_p), word = drawn[-1], drawn[region.source], region.word
        without = region.without or (self.edges_of(word, old_pieces),)
        place, end = self.word_start[word], self.word_start[word] + self.word_length[word]
        pieces[c0:place], log_p[w0:word] = old_pieces[c0:place], old_log_p[w0:word]
        edges, log_p[word] = self.redraw(word, list(without), _draws(key, 1000 + len(drawn), np.arange(32)))
        pieces[place:end] = NONE
        for e in edges:
            pieces[place] = self.lattices.piece[e]
            place += self.lattices.span[e]
        return (*without, edges)


def _below(bound: np.ndarray, location: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel values at ``location`` under the condition that they do not exceed ``bound``."""
    return location - np.logaddexp(location - bound, np.log(-np.log(u)))


class Region(NamedTuple):
    """Segmentations that begin like result ``source`` and differ from it in ``word``.

    ``bound`` is minus the best perturbed value inside; ``without`` lists the segmentations that the
    word may not have, or is None if only the one of ``source`` is excluded.
    """

    bound: float
    source: int
    word: int
    without: tuple[tuple[int, ...], ...] | None


def sample_texts(
    texts: list[str], keys: np.ndarray, k: int, vocabulary: Vocabulary
) -> list[list[tuple[float, float, np.ndarray]]]:
    """For every text its samples (log_prob, log_inclusion, pieces), best perturbed value first.

    A* over the regions of each text, one result of every text at a time.  The words behind the one
    that must differ come from a fresh draw of the whole text.
    """
    many = _Texts(texts, keys, vocabulary)
    text_words, text_start = many.text_words, many.text_start
    drawn: list[tuple[np.ndarray, np.ndarray]] = []
    results: list[list[tuple[float, np.ndarray]]] = [[] for _ in texts]
    agendas: list[list[Region]] = [[] for _ in texts]
    bound = np.log(-np.log(_draws(keys, -1, np.zeros(len(texts)))))
    for number in range(k):
        pieces, log_p = many.draw(number)
        drawn.append((pieces, log_p))
        opened = text_words[:-1].copy()  # the first word at which each text's new regions differ
        open_mass: dict[int, float] = {}
        taken: dict[int, tuple] = {}
        live = np.diff(text_words) > 0
        for i, agenda in enumerate(agendas if number else ()):
            live[i] = bool(agenda)
            if agenda:
                region = heapq.heappop(agenda)
                word, bound[i] = region.word, region.bound
                opened[i] = word
                taken[word] = many.begin_like(drawn, region, text_start[i], text_words[i], keys[i : i + 1])
                open_mass[word] = 1.0 - sum(math.exp(many.log_p_of(edges)) for edges in taken[word])
        before = np.concatenate([[0.0], np.cumsum(log_p)])
        counts = np.diff(text_words)
        words = np.flatnonzero(
            np.repeat(live, counts)
            & (before[:-1] - np.repeat(before[text_words[:-1]], counts) > NEGLIGIBLE)
            & (np.arange(len(log_p)) >= np.repeat(opened, counts))
        )
        owner = np.searchsorted(text_words, words, side="right") - 1
        location = before[words] - before[text_words[owner]]
        rest = -np.expm1(np.minimum(log_p[words], 0.0))
        if open_mass:
            at = np.searchsorted(words, list(open_mass))
            listed = at < len(words)
            at[~listed] = 0
            listed &= words[at] == list(open_mass)
            rest[at[listed]] = np.array(list(open_mass.values()))[listed]
        possible = rest > 1e-12
        words, owner = words[possible], owner[possible]
        values = _below(-bound[owner], location[possible] + np.log(rest[possible]),
                        _draws(keys[owner], 2000 + number, words - text_words[owner]))
        order = np.lexsort((-values, owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        for e in order[rank < k - number].tolist():
            region = Region(-float(values[e]), number, int(words[e]), taken.get(int(words[e])))
            heapq.heappush(agendas[owner[e]], region)
        for i in np.flatnonzero(live).tolist():
            log_prob = float(before[text_words[i + 1]] - before[text_words[i]])
            results[i].append((log_prob, pieces[text_start[i] : text_start[i + 1]]))
    return [
        [(lp, _log_inclusion(lp + agenda[0].bound if agenda else math.inf), _flat(p, vocabulary)) for lp, p in found]
        or [(0.0, 0.0, np.zeros(0, np.int32))]
        for found, agenda in zip(results, agendas)
    ]


def _log_inclusion(excess: float) -> float:
    """log(1 - exp(-exp(excess))), without loss for very unlikely samples."""
    if excess > 3.5:
        return 0.0
    return excess if excess < -30 else math.log(-math.expm1(-math.exp(excess)))


def _flat(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Piece ids in order; characters outside the vocabulary become the ids of their bytes."""
    ids = pieces[pieces != NONE]
    if len(ids) and ids.min() < NONE:
        split = [vocabulary.byte_ids[list(chr(-2 - i).encode())] if i < NONE else [i] for i in ids.tolist()]
        ids = np.concatenate(split).astype(np.int32)
    return ids


def sampled_segmentations(text: Column, key: Column, k: int | Column, vocabulary: Vocabulary) -> Column:
    """``k`` distinct sampled segmentations of a text column, seeded by ``key``; ``k`` may differ by row."""

    @F.arrow_udf(SAMPLE_TYPE)
    def sample(texts: pa.Array, seeds: pa.Array, sizes: pa.Array) -> pa.Array:
        keys, sizes = seeds.to_numpy(zero_copy_only=False).view(_U), sizes.to_numpy(zero_copy_only=False)
        counts, log_probs, inclusions, ids = [], [], [], []
        for start, stop in _slices(texts):
            part = [t or "" for t in texts.slice(start, stop - start).to_pylist()]
            found = [[] for _ in part]
            for size in np.unique(sizes[start:stop]).tolist():
                rows = np.flatnonzero(sizes[start:stop] == size)
                for i, samples in zip(rows, sample_texts([part[i] for i in rows], keys[start + rows], size, vocabulary)):
                    found[i] = samples
            for samples in found:
                counts.append(len(samples))
                for log_prob, inclusion, pieces in samples:
                    log_probs.append(log_prob)
                    inclusions.append(inclusion)
                    ids.append(pieces)
        offsets = np.r_[0, np.cumsum([len(i) for i in ids])].astype(np.int32)
        pieces = pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.zeros(0, np.int32)]))
        rows = pa.StructArray.from_arrays(
            [pa.array(log_probs, pa.float64()), pa.array(inclusions, pa.float64()), pieces],
            ["log_prob", "log_inclusion", "pieces"],
        )
        return pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), rows)

    return sample(text, F.xxhash64(key), (F.lit(k) if isinstance(k, int) else k).cast("int"))


def _slices(texts: pa.Array) -> list[tuple[int, int]]:
    """Ranges of rows with about CHARS_AT_ONCE characters each; a longer text stands alone."""
    ranges, start, size = [], 0, 0
    for i, t in enumerate(texts):
        n = len(t.as_buffer()) if t.is_valid else 0
        if size and size + n > CHARS_AT_ONCE:
            ranges.append((start, i))
            start, size = i, 0
        size += n
    return [*ranges, (start, len(texts))]


def decoded(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array column of piece ids."""
    piece_bytes = vocabulary.piece_bytes

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        texts = []
        for ids in rows:
            joined = b"".join(map(piece_bytes.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else None
            texts.append(None if joined is None else joined[1:])
        return pa.array(texts, pa.binary()).cast(pa.string())

    return decode(pieces)
