"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pre-tokens without a regular expression: every code point
gets a class, each class acts on the states of a small automaton as a function,
and because composing functions is associative, a blocked prefix scan over the
code points gives the state everywhere at once. Each distinct pre-token is then
merged once and cached. A token's start byte is kept, so ids decode to the text
and any token can be traced back to it.

The splitting rule is that of the common English contractions, optional leading
space, runs of letters, numbers, other signs, and white space that leaves its
last character to what follows.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from closeloop.llm.texts import chunks

# Symbols the automaton reads.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, BREAK, BLANK = range(8)
# SHORT and LONG: an apostrophe before a one- or two-letter contraction ending.
# SPACE and BREAK: the last white space before a visible character (a plain space
# or another one). BLANK: any other white space. +8: first character of a text.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, LED, TWO_LEFT, ONE_LEFT = range(8)
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# First and last code points of letters and numbers that came with Unicode 16, which
# older versions of Python don't know.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B),
    (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1),
    (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D),
    (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139),
    (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]
CACHE_PIECES = 200_000
LONG_PIECE = 64
NO_RANK = np.int32(2**31 - 1)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a pre-token starts at this character."""
    if symbol >= 8:
        return _step(FRESH, symbol - 8)
    if symbol == LETTER:
        follow = {IN_LETTERS: IN_LETTERS, LED: IN_LETTERS, TWO_LEFT: ONE_LEFT, ONE_LEFT: FRESH}
        return follow.get(state, IN_LETTERS), state not in follow
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, LED)
    if symbol in (OTHER, SHORT, LONG):
        if state in (IN_OTHERS, LED):
            return IN_OTHERS, False
        return {OTHER: IN_OTHERS, SHORT: ONE_LEFT, LONG: TWO_LEFT}[symbol], True
    if symbol == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    return (LED if symbol == SPACE else FRESH), True


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next states and start flags by symbol and state; the function each symbol
    stands for; the composition table of all functions that can arise; what each
    function does to the states. Symbol 16 leaves every state as it is."""
    table = [[_step(s, c) for s in range(8)] for c in range(16)] + [[(s, False) for s in range(8)]]
    acts = [tuple(n for n, _ in row) for row in table]
    functions = {f: i for i, f in enumerate(dict.fromkeys(acts))}
    queue = list(functions)
    for f in queue:
        for g in dict.fromkeys(acts):
            if (h := tuple(g[x] for x in f)) not in functions:
                functions[h] = len(functions)
                queue.append(h)
    known = list(functions)
    compose = np.array([[functions[tuple(g[x] for x in f)] for g in known] for f in known], np.int16)
    return (np.array([[n for n, _ in row] for row in table], np.uint8), np.array([[b for _, b in row] for row in table]),
            np.array([functions[a] for a in acts], np.int16), compose, np.array(known, np.uint8))


@functools.cache
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK for every code point, by Unicode 16."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[WHITE] = BLANK
    return table


def _symbols(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    classes = code_point_classes()[points]
    after = np.zeros(len(points) + 2, np.uint32)
    after[:-2] = points
    last = np.zeros(len(points), bool)  # last character of its text
    last[starts[1:] - 1] = True
    last[-1] = True
    symbols = classes.copy()
    blank = classes == BLANK
    ends = blank & ~last
    ends[:-1] &= ~blank[1:]
    symbols[ends] = np.where(points[ends] == 0x20, SPACE, BREAK)
    quotes = np.flatnonzero((points == 0x27) & ~last)
    one, two = after[quotes + 1], after[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    symbols[quotes[pair & ~last[np.minimum(quotes + 1, len(last) - 1)]]] = LONG
    symbols[starts] += 8
    return symbols


def piece_starts(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions at which pre-tokens start. ``starts``: first code point of each
    text that has any."""
    if not len(points):
        return np.zeros(0, np.int64)
    steps, begins, function, compose, acts = _automaton()
    width = 128
    symbols = np.full(-(-len(points) // width) * width, 16, np.uint8)
    symbols[: len(points)] = _symbols(points, starts)
    columns = np.ascontiguousarray(symbols.reshape(-1, width).T)
    whole = function[columns[0]]
    for column in columns[1:]:
        whole = compose[whole, function[column]]
    prefix, reach = whole.copy(), 1
    while reach < len(prefix):  # doubling: after each round an entry covers twice as many blocks
        prefix[reach:] = compose[prefix[:-reach], prefix[reach:]]
        reach *= 2
    state = np.concatenate(([FRESH], acts[prefix[:-1], FRESH])).astype(np.uint8)
    found = np.empty(columns.shape, bool)
    for i, column in enumerate(columns):
        found[i] = begins[column, state]
        state = steps[column, state]
    return np.flatnonzero(found.T.reshape(-1)[: len(points)])


class PairMerger:
    """Merges byte sequences by ranked pairs of token ids: lowest rank first,
    leftmost first among equals."""

    def __init__(self, tokens: dict[bytes, int], pairs: Iterable[tuple[int, int, int, int]]):
        """``pairs``: left id, right id, rank, merged id."""
        rows = np.array(sorted(pairs, key=lambda p: (p[0], p[1])), np.int64).reshape(-1, 4)
        self.keys = (rows[:, 0] << 32) | rows[:, 1]
        self.ranks = np.concatenate((rows[:, 2], [NO_RANK])).astype(np.int32)
        self.merged = np.zeros(int(rows[:, 2].max(initial=0)) + 1, np.int32)
        self.merged[rows[:, 2]] = rows[:, 3]
        self.byte_ids = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        self.vocabulary = {i: t for t, i in tokens.items()}
        self.cache: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(left), NO_RANK)
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each non-empty piece as little-endian 32-bit integers."""
        out = [b""] * len(pieces)
        short = [i for i, p in enumerate(pieces) if len(p) <= LONG_PIECE]
        for i, p in enumerate(pieces):
            if len(p) > LONG_PIECE:
                out[i] = self._merge_long(p)
        if not short:
            return out
        lengths = np.array([len(pieces[i]) for i in short])
        ids = self.byte_ids[np.frombuffer(b"".join([pieces[i] for i in short]), np.uint8)]
        word = np.repeat(np.arange(len(short)), lengths)
        done_ids, done_words = [], []

        def ranks_at(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(ids) - 1)
            return np.where((after > at) & (word[at] == word[after]), self._rank(ids[at], ids[after]), NO_RANK)

        rank = ranks_at(np.arange(len(ids)))
        while len(ids):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(first, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
            open_ = lowest != NO_RANK
            done_ids.append(ids[~open_])
            done_words.append(word[~open_])
            ids, word, rank, lowest = ids[open_], word[open_], rank[open_], lowest[open_]
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                break
            run = np.concatenate(([True], np.diff(at) > 1))  # of overlapping equal pairs, every second one merges
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(run, order, 0))) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, word, rank = ids[keep], word[keep], rank[keep]
            at = at - np.arange(len(at))
            touched = np.concatenate((at, at[at > 0] - 1))
            rank[touched] = ranks_at(touched)
        words = np.concatenate(done_words)
        order = np.argsort(words, kind="stable")
        flat = np.concatenate(done_ids)[order].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(words, minlength=len(short))) * 4
        begin = 0
        for i, end in zip(short, ends.tolist()):
            out[i] = flat[begin:end]
            begin = end
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same for a long piece, with a heap of pairs over a linked list."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._rank(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r != NO_RANK]
        heapq.heapify(heap)
        pair_ranks = self._pair_dict()
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := pair_ranks.get((ids[a] << 32) | ids[b])) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _pair_dict(self) -> dict[int, int]:
        if not hasattr(self, "_pairs"):
            self._pairs = dict(zip(self.keys.tolist(), self.ranks.tolist()))
        return self._pairs

    def learn(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The cache, after merging those distinct pieces that it lacks."""
        wanted = set(pieces)
        new = list(wanted.difference(self.cache))
        if len(self.cache) + len(new) > CACHE_PIECES:
            self.cache.clear()
            new = list(wanted)
        if new:
            self.cache.update(zip(new, self.merge([p.encode() for p in new])))
        return self.cache

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        pieces, splits = split_pieces(texts)
        ids = self.learn(pieces)
        return [b"".join(map(ids.__getitem__, pieces[a:b])) for a, b in zip(splits, splits[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids.tolist()))


def split_pieces(texts: list[str]) -> tuple[list[str], list[int]]:
    """All pre-tokens of the texts, in order, and where each text starts among them."""
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    begins = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    starts = piece_starts(points, np.unique(begins[begins < len(points)]))
    cuts = [*starts.tolist(), len(joined)]
    return [joined[a:b] for a, b in zip(cuts, cuts[1:])], np.searchsorted(starts, begins).tolist()


@functools.cache
def load_ranks(path: str) -> PairMerger:
    """From a rank file: a base64 token and its rank on each line. Any two
    neighbours whose bytes together are a token can merge."""
    with open(path, "rb") as file:
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pairs = ((tokens[t[:i]], tokens[t[i:]], rank, rank) for t, rank in tokens.items() for i in range(1, len(t))
             if t[:i] in tokens and t[i:] in tokens)
    return PairMerger(tokens, pairs)


@functools.cache
def load_merges(path: str) -> tuple[PairMerger, tuple[str, ...]]:
    """From a tokenizer description in JSON that uses byte-level BPE: the merger,
    and the added tokens that are recognised inside texts."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    split, model = described["pre_tokenizer"] or {}, described["model"]
    added = described["added_tokens"]
    plain = not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip"))
    if (split.get("type"), model["type"], split.get("add_prefix_space"), split.get("use_regex")) != ("ByteLevel", "BPE", False, True) \
            or described["normalizer"] or model.get("ignore_merges") or not plain:
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")
    # Such files write each byte as a printable character: itself if printable, else one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ids = {t: i for t, i in model["vocab"].items() if all(c in letters for c in t)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    tokens = {bytes(letters[c] for c in t): i for t, i in ids.items()}
    return PairMerger(tokens, ((ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges))), tuple(t["content"] for t in added)


def _texts(column: pa.Array) -> list[str]:
    return pc.fill_null(column, "").to_pylist()


def encode(documents: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, ``token_starts`` (the byte at which each token starts) and
    ``restored`` (whether the ids decode to exactly the text).

    Null and empty texts get empty lists. Rows, order and other columns stay;
    columns with the added names are replaced.
    """
    kept = documents.drop("token_ids", "token_starts", "restored")
    schema = T.StructType([*kept.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("token_starts", T.ArrayType(T.LongType(), False)), T.StructField("restored", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = load_ranks(ranks_path)
        sizes = np.zeros(max(merger.vocabulary) + 1, np.int64)
        sizes[list(merger.vocabulary)] = [len(t) for t in merger.vocabulary.values()]
        for batch in batches:
            for a, b in chunks(batch.column(text)):
                part = batch.slice(a, b - a)
                texts = _texts(part.column(text))
                encoded = merger.encode(texts)
                restored = [merger.decode(np.frombuffer(x, np.uint32)) == t.encode() for x, t in zip(encoded, texts)]
                ends = np.cumsum([0, *(len(x) // 4 for x in encoded)])
                ids = np.frombuffer(b"".join(encoded), np.uint32)
                total = np.concatenate(([0], np.cumsum(sizes[ids])))
                starts = total[:-1] - np.repeat(total[ends[:-1]], np.diff(ends))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v)) for v in (ids.astype(np.int32), starts)]
                yield pa.RecordBatch.from_arrays([*part.columns, *lists, pa.array(restored)], names=[*part.schema.names, "token_ids", "token_starts", "restored"])
        merger.cache.clear()  # the Python process outlives the task

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that a list of ids stands for (null: none)."""
    kept = encoded.drop("decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = load_ranks(ranks_path)
        for batch in batches:
            column = batch.column(token_ids)
            found = [merger.decode(x.values.to_numpy()) if x.is_valid else b"" for x in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, schema)


def round_trip_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document, the number of tokens, the SHA-256 of the ids (as little-endian
    32-bit integers) and the SHA-256 of the bytes that they decode to, in one pass
    that never stores the ids. Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = load_ranks(ranks_path)
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                encoded = merger.encode(_texts(batch.column("text").slice(a, b - a)))
                decoded = [merger.decode(np.frombuffer(x, np.uint32)) for x in encoded]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array([len(x) // 4 for x in encoded], pa.int64()),
                     *(pa.array([hashlib.sha256(x).hexdigest() for x in side]) for side in (encoded, decoded))],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        merger.cache.clear()  # the Python process outlives the task

    return documents.select("doc_id", "text").mapInArrow(run, T.StructType([
        documents.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]))
