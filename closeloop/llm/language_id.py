"""Language identification with character language models.

Every language has an interpolated Kneser-Ney model of character 4-grams inside
words. The grams of all languages share sorted key arrays, so one binary search
gives a character's log-probability in every language. The language with the
lowest cross-entropy per character wins; a text whose cross-entropy is far above what
that language's own documents show is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeloop.llm.byte_bpe import LETTER, code_point_classes
from closeloop.llm.texts import chunks

ORDER = 4
DISCOUNT = 0.75
SAMPLE_DOCUMENTS = 2000
MARGIN = 1.0  # nats per character above a language's own documents before a text is rejected
CACHE_WORDS = 150_000
UNKNOWN = "und"


def letter_words(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Lower-case runs of letters of all texts, and where each text starts among them."""
    texts = [t.lower() for t in texts]
    joined = " ".join(texts)
    letter = code_point_classes()[np.frombuffer(f" {joined} ".encode("utf-32-le"), np.uint32)] == LETTER
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())], np.searchsorted(starts, begins)


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the 4-grams that end at each letter and at the end of each word, 16 bits
    a character, and where each word starts among them. Spaces fill short contexts."""
    text = "   ".join(["", *words, ""])
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    points = ((points & 0xFFFF) ^ (points >> 16)).astype(np.uint64)
    keys = (points[:-3] << np.uint64(48)) | (points[1:-2] << np.uint64(32)) | (points[2:-1] << np.uint64(16)) | points[3:]
    lengths = np.array([len(w) for w in words], np.int64)
    begins = np.concatenate(([0], np.cumsum(lengths + 1)))
    at = np.arange(begins[-1]) + np.repeat(np.arange(len(words)) * 2, lengths + 1)
    return keys[at], begins


@dataclass
class LanguageModels:
    """Log-probabilities by gram and language, for each order from 1 to ORDER."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    logs: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoffs: list[np.ndarray] = field(default_factory=list)
    floor: float = 0.0
    limits: np.ndarray | None = None
    cache: dict[str, int] = field(default_factory=dict)
    rows: np.ndarray | None = None

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModels:
        """``counts``: ``lang, gram, n`` with the 4-grams of every language."""
        model = cls(sorted(counts["lang"].unique()))
        lang = counts["lang"].map({name: i for i, name in enumerate(model.languages)}).to_numpy()
        keys, n = counts["gram"].to_numpy(np.int64).view(np.uint64), counts["n"].to_numpy(float)
        levels = [(keys, lang, n)]
        for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters before a gram
            short = pd.DataFrame({"k": levels[-1][0] & np.uint64((1 << (16 * order)) - 1), "l": levels[-1][1]}).value_counts().reset_index()
            levels.append((short["k"].to_numpy(np.uint64), short["l"].to_numpy(), short["count"].to_numpy(float)))
        model.floor = -np.log(len(levels[-1][0]) + 1)
        width = len(model.languages)
        for keys, lang, n in reversed(levels):
            grams, g = np.unique(keys, return_inverse=True)
            contexts, c = np.unique(grams >> np.uint64(16), return_inverse=True)
            table, total, kinds = np.zeros((len(grams), width)), np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
            table[g, lang] = n
            np.add.at(total, c, table)
            np.add.at(kinds, c, table > 0)
            seen = np.where(total > 0, total, 1)
            backoff = np.where(total > 0, DISCOUNT * kinds / seen, 1)
            lower = np.exp(model._log(grams & np.uint64((1 << (16 * len(model.grams))) - 1), len(model.grams)))
            model.logs.append(np.log(np.maximum(table - DISCOUNT, 0) / seen[c] + backoff[c] * lower))
            model.grams.append(grams)
            model.contexts.append(contexts)
            model.backoffs.append(np.log(backoff))
        return model

    def _log(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Log-probability of each gram's last character after the others."""
        if not order:
            return np.full((len(keys), len(self.languages)), self.floor)
        grams, contexts = self.grams[order - 1], self.contexts[order - 1]
        at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
        out = self.logs[order - 1][at]
        rare = np.flatnonzero(grams[at] != keys)
        if len(rare):
            own = keys[rare]
            at = np.minimum(np.searchsorted(contexts, own >> np.uint64(16)), len(contexts) - 1)
            known = contexts[at] == own >> np.uint64(16)
            out[rare] = np.where(known[:, None], self.backoffs[order - 1][at], 0) + self._log(own & np.uint64((1 << (16 * (order - 1))) - 1), order - 1)
        return out

    def forget(self) -> None:
        """Free the memory of words seen; the Python process outlives the task."""
        self.cache, self.rows = {}, None

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters of each text (letters, and an end for each word) and its
        cross-entropy per character in every language; 0 where a text has no letter."""
        words, splits = letter_words(texts)
        distinct = set(words)
        new = [w for w in distinct if w not in self.cache]
        if self.rows is None or len(self.cache) + len(new) > CACHE_WORDS:
            self.cache, new, self.rows = {}, list(distinct), np.zeros((0, len(self.languages) + 1))
        if new:
            keys, begins = word_grams(new)
            self.cache.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            logs = np.add.reduceat(self._log(keys, ORDER), begins[:-1])
            self.rows = np.concatenate((self.rows, np.column_stack((np.diff(begins), logs))))
        total = np.zeros((len(texts), len(self.languages) + 1))
        some = np.flatnonzero(np.diff(splits))
        if len(some):
            at = np.fromiter(map(self.cache.__getitem__, words), np.int64, len(words))
            total[some] = np.add.reduceat(self.rows[at], splits[some])
        return total[:, 0], -total[:, 1:] / np.maximum(total[:, :1], 1)


def fit_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModels:
    """Learn from ``doc_id, text, lang``; rows without text or label teach nothing.

    About ``sample_documents`` whole documents of each language are used, chosen by a
    hash of doc_id. That bounds the model, whatever the corpus holds. The limit for
    rejection lies MARGIN above the cross-entropy that one in a thousand of these
    documents exceeds, so that unusual texts of a language stay.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    shares = {r["lang"]: sample_documents / r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    if not shares:
        return LanguageModels([])
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                words, splits = letter_words(batch.column("text").slice(a, b - a).to_pylist())
                if not words:
                    continue
                keys, begins = word_grams(words)
                langs, own = np.unique(np.array(batch.column("lang").slice(a, b - a).to_pylist(), object), return_inverse=True)
                owner = np.repeat(own, np.diff(begins[splits]))
                for i, lang in enumerate(langs):
                    found, n = np.unique(keys[owner == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counts = sample.mapInArrow(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return LanguageModels([])
    model = LanguageModels.fit(counts)

    def entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                size, h = model.entropies(batch.column("text").slice(a, b - a).to_pylist())
                some = size > 0
                yield pa.RecordBatch.from_arrays([pa.array(h.argmin(axis=1)[some]), pa.array((h.min(axis=1) - _slack(size))[some])], names=["best", "h"])
        model.forget()

    limits = sample.mapInArrow(entropies, "best long, h double").groupBy("best").agg(F.percentile_approx("h", 0.999, 10000).alias("h")).collect()
    model.limits = np.full(len(model.languages), np.inf)
    for row in limits:
        model.limits[row["best"]] = row["h"] + MARGIN
    return model


def _slack(size: np.ndarray) -> np.ndarray:
    """How far above its language's mean a text of so many characters may lie by chance."""
    return 6 / np.sqrt(np.maximum(size, 1))


def identify_languages(documents: DataFrame, model: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the language's probability among those learned)
    and ``accepted``.

    Null texts, texts without a letter and all texts under an empty model are ``und``
    with score 0 and are not accepted. Equal texts get equal results; ties go to the
    alphabetically first language. Columns with the added names are replaced.
    """
    kept = documents.drop("lang_pred", "score", "accepted")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                part = batch.slice(a, b - a)
                if model.languages:
                    size, h = model.entropies(pc.fill_null(part.column("text"), "").to_pylist())
                    best = h.argmin(axis=1)
                    score = 1 / np.exp((h.min(axis=1, keepdims=True) - h) * size[:, None]).sum(axis=1)
                    accepted = (size > 0) & (h.min(axis=1) - _slack(size) <= model.limits[best])
                else:
                    size = best = score = np.zeros(len(part), np.int64)
                    accepted = size > 0
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[np.where(size > 0, best, -1)], pa.string()), pa.array(np.where(size > 0, score, 0.0)), pa.array(accepted)],
                    names=[*part.schema.names, "lang_pred", "score", "accepted"])
        model.forget()

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added]))
