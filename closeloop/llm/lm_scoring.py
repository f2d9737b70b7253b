"""Log-probability of texts under a word n-gram model, as a weighted backoff automaton.

The states are the empty context, single words and word pairs; an arc reads a word and
carries its smoothed probability, and a failure arc leads to the shorter context at a
cost. A text is read once from left to right, from state to state.

The model has every word, pair and triple of words of the training texts, whatever their
number, and never sits in one place. Texts are dealt into blocks. Each block asks for the
counts of its own n-grams with sorted, compressed keys, dealt by ranges of the keys, and
gets back bare counts in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeloop.llm.texts import SPACED_WORDS, chunks, mix, word_hashes

# Weight of the shorter context, in occurrences, after one word and after two.
PRIOR = (100.0, 30.0)
BLOCK_BYTES = 32 << 20
# Bits of a key beyond those that number the bytes of the corpus. Words are never confused;
# of pairs and triples, fewer than one in a hundred thousand is taken for another.
SPARE_BITS = (28, 18, 18)
FACTS = ("total", "known", "once", "twice")
START, END = np.uint64(0x57A2757A2757A275), np.uint64(0xE0D0E0D0E0D0E0D1)
WORD, PAIR, TRIPLE = range(3)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and where each text starts."""
    words, splits = word_hashes(texts, SPACED_WORDS)
    return np.insert(words, splits[1:], END), splits + np.arange(len(splits))


def _grams(hashes: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the pair and the triple that it ends, and whether it has a triple:
    the first token of a text has none. The start of a text counts as a word."""
    before = np.concatenate((hashes[:1], hashes[:-1])) * np.uint64(3)
    before[splits[:-1]] = START
    words = mix(hashes)
    before += words
    pairs = mix(before)
    inner = np.ones(len(hashes), bool)
    inner[splits[:-1]] = False
    return pairs, mix(np.concatenate((pairs[:1], pairs[:-1])) * np.uint64(5) + words), inner


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, first bytes first, so that compression finds the empty high bytes."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _own_keys(texts: pa.Table, bits: dict[int, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For words, pairs and triples of a block: sorted distinct keys of as many bits as
    asked for, and how often each occurs in training texts. One kind is held at a time."""
    for kind in (WORD, PAIR, TRIPLE):
        found = []
        for part in _parts(texts):
            hashes, splits = tokens(part.column("text"))
            # The lowest bit says whether the text is a training text, so that one plain sort is enough.
            own = np.repeat(part.column("training").to_numpy(zero_copy_only=False).astype(np.uint64), np.diff(splits))
            if kind != WORD:
                pairs, triples, inner = _grams(hashes, splits)
                hashes, own = (pairs, own) if kind == PAIR else (triples[inner], own[inner])
            found.append(hashes >> np.uint64(64 - bits[kind]) << np.uint64(1) | own)
        keys = np.concatenate(found)
        del found
        keys.sort()
        own = (keys & np.uint64(1)).astype(np.int32)
        keys >>= np.uint64(1)
        at = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
        yield kind, keys[at], np.add.reduceat(own, at) if len(at) else own


def _look_up(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Counts of some of the keys; in ascending order they are found much faster."""
    order = np.argsort(wanted)
    found = np.empty(len(wanted))
    found[order] = counts[np.searchsorted(keys, wanted[order])]
    return found


def _parts(texts: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in texts.to_batches():
        for a, b in chunks(batch.column("text")):
            yield batch.slice(a, b - a)


def _counts(blocks: DataFrame, bits: dict[int, int], ranges: int) -> DataFrame:
    """``block, kind, range, n, counts`` for the n-grams of each block. Rows of words also
    tell how many occurrences and words the range has, and how many occur once and twice;
    every block gets those of all ranges."""

    def ask(texts: pa.Table) -> pa.Table:
        rows = []
        for kind, keys, own in _own_keys(texts, bits):
            cut = np.searchsorted(keys, np.array([(r << bits[kind]) // ranges for r in range(ranges)], np.uint64))
            for r, (a, b) in enumerate(zip(cut, [*cut[1:], len(keys)])):
                if a < b or kind == WORD:
                    rows.append((texts["block"][0].as_py(), kind, r, int(b - a), _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(own[a:b])))
        return pa.table(list(map(pa.array, zip(*rows))), names=asked.names).cast(asked)

    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        keys = np.concatenate([np.cumsum(_unpack(r["steps"], r["n"]), dtype=np.uint64) for r in rows])
        order = np.argsort(keys, kind="stable")  # fast, since the rows are sorted
        keys = keys[order]
        same = np.empty(len(keys), np.int64)
        same[order] = np.cumsum(np.concatenate((np.zeros(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
        total = np.bincount(same, np.concatenate([_unpack(r["own"], r["n"]) for r in rows])).astype(np.int64)
        facts = [int(total.sum()), *(int(np.count_nonzero(found)) for found in (total, total == 1, total == 2))]
        ends = np.cumsum([r["n"] for r in rows])
        given = [(r["block"], r["kind"], r["range"], r["n"], _pack(total[same[end - r["n"]: end]]), *facts) for r, end in zip(rows, ends)]
        return pa.table(list(map(pa.array, zip(*given))), names=answered.names).cast(answered)

    head = [("block", pa.int32()), ("kind", pa.int32()), ("range", pa.int32()), ("n", pa.int64())]
    asked = pa.schema([*head, ("steps", pa.binary()), ("own", pa.binary())])
    answered = pa.schema([*head, ("counts", pa.binary()), *((c, pa.int64()) for c in FACTS)])
    return (blocks.groupBy("block").applyInArrow(ask, "block int, kind int, range int, n long, steps binary, own binary")
            .groupBy("kind", "range").applyInArrow(answer, "block int, kind int, range int, n long, counts binary, " + ", ".join(f"{c} long" for c in FACTS)))


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Score every text with a model of those for which ``training`` holds.

    Tokens are the words between ASCII white space, with A-Z lower-cased, and an end.
    Returns ``doc_id, training, n_tokens, n_known`` (tokens that occur in training
    texts), ``train_tokens, base_score`` and ``score``. ``base_score`` is the log10
    probability under word shares with 0.1 added to every count, for comparison. Null
    and empty texts consist of an end only; repeated rows are scored each; a null
    condition counts as false. Without training texts both scores are those of a model
    that knows no word.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = {kind: min(63, math.ceil(math.log2(size + 2)) + SPARE_BITS[kind]) for kind in (WORD, PAIR, TRIPLE)}
    n_blocks = size // BLOCK_BYTES + 1
    # Both uses of the blocks read one and the same shuffle.
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int"))
    schema = T.StructType([documents.schema["doc_id"], T.StructField("training", T.BooleanType())]
                          + [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")]
                          + [T.StructField(c, T.DoubleType()) for c in ("base_score", "score")])

    def run(own: pa.Table, answers: pa.Table) -> pa.Table:
        answers = sorted(answers.to_pylist(), key=lambda r: (r["kind"], r["range"]))
        total, known, once, twice = (sum(r[c] for r in answers if r["kind"] == WORD) for c in FACTS)
        discount = min(0.9, max(0.1, once / max(once + 2 * twice, 1)))
        given = {kind: np.concatenate([np.zeros(0, np.uint32), *(_unpack(r["counts"], r["n"]).astype(np.uint32) for r in answers if r["kind"] == kind)]) for kind in bits}
        keys = {kind: own_keys for kind, own_keys, _ in _own_keys(own, bits)}

        def count(kind: int, hashes: np.ndarray) -> np.ndarray:
            return _look_up(keys[kind], given[kind], hashes >> np.uint64(64 - bits[kind]))

        found = []
        for part in _parts(own):
            hashes, splits = tokens(part.column("text"))
            pairs, triples, inner = _grams(hashes, splits)
            n, n_pair, n_triple = count(WORD, hashes), count(PAIR, pairs), np.zeros(len(hashes))
            n_triple[inner] = count(TRIPLE, triples[inner])
            # The start of a text is as frequent as its end.
            n_before = np.where(inner, np.concatenate((n[-1:], n[:-1])), n[-1])
            n_state = np.where(inner, np.concatenate(([0], n_pair[:-1])), 0)
            base = np.log10((n + 0.1) / (total + 0.1 * (known + 1)))
            # What the discount frees is the probability that the next word is new.
            share = np.where(n > 0, n - discount, discount * known) / total if total else np.ones(len(n))
            for seen, context, prior in ((n_pair, n_before, PRIOR[0]), (n_triple, n_state, PRIOR[1])):
                share = (seen + prior * share) / (context + prior)
            values = [np.diff(splits), np.add.reduceat((n > 0).astype(np.int64), splits[:-1]), np.full(len(part), total),
                      np.add.reduceat(base, splits[:-1]), np.add.reduceat(np.log10(share), splits[:-1])]
            found.append(pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("training"), *map(pa.array, values)], names=schema.names))
        return pa.Table.from_batches(found)

    return blocks.groupBy("block").cogroup(_counts(blocks, bits, n_blocks).groupBy("block")).applyInArrow(run, schema)
