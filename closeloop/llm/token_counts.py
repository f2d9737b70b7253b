"""Token counts of whole texts without producing token ids.

Each task merges every distinct pre-token once, joins the number of its tokens
to the pre-token frequencies of each document, and sums. The join stays inside
the task: exchanging the frequencies would move more bytes than the texts have.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeloop.llm.byte_bpe import load_merges, split_pieces
from closeloop.llm.texts import chunks


def count_tokens(documents: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``: how many tokens the tokenizer file (JSON, byte-level BPE)
    makes of each text. Added tokens found inside a text count as one token each.

    Null and empty texts have none. Other columns and repeated rows stay; a column
    named ``n_tokens`` is replaced.
    """
    kept = documents.drop("n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, added = load_merges(tokenizer_path)
        special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        for batch in batches:
            for a, b in chunks(batch.column(text)):
                part = batch.slice(a, b - a)
                segments = [special.split(t) for t in pc.fill_null(part.column(text), "").to_pylist()]
                pieces, splits = split_pieces([s for own in segments for s in own])
                ends = np.cumsum([0, *map(len, segments)]).tolist()
                tokens = merger.learn(pieces)
                counts = [len(own) - 1 + sum(n * (len(tokens[p]) >> 2) for p, n in Counter(pieces[splits[i]: splits[j]]).items())
                          for own, i, j in zip(segments, ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts, pa.int64())], names=[*part.schema.names, "n_tokens"])
        merger.cache.clear()  # the Python process outlives the task

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("n_tokens", T.LongType())]))


def utf8_bytes(text: Column) -> Column:
    """Length of a text in bytes; a null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
