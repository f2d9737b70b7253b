import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from closeloop.llm import byte_bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n  x", "it's we'll I'd '' 'tis they 're", "a" * 5000, "ab" * 9000, " " * 3000 + "x", "é漢😀 ½ 12    z", "<|endoftext|> a<|endoftext|>", "x\x00y"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    signs = ["'", "s", "re", "ll", " ", "\n", "\t", "1", "é", "²", "漢", "😀", "!", "a", "B", "The", " of", "'ve"]
    return ODD + ["".join(pick.choices(signs, k=pick.randint(0, 30))) for _ in range(3000)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, documents, tokenizers, texts):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = documents(enumerate(texts))
    for row in byte_bpe.decode(byte_bpe.encode(table, path), path).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode() and row.restored
        raw = text.encode()
        starts = [*row.token_starts, len(raw)]
        assert all(raw[a:b] == library.decode_single_token_bytes(i) for i, a, b in zip(row.token_ids, starts, starts[1:]))
        assert (row.n_words, row.node) == ("w", None)
    for row in byte_bpe.round_trip_digests(table, path).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_token_counts_equal_the_library(documents, tokenizers, texts):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(documents(enumerate(texts)), path).collect():
        assert row.n_tokens == len(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)


def test_classes_of_all_code_points_equal_the_library():
    # A character joins a letter, a number or a sign in one pre-token if it is of that class.
    # Tokens of a first character and one byte show whether they were joined.
    single = [bytes([b]) for b in range(256)]
    joined = [first + b for first in (b"a", b"1", b"!") for b in single]
    library = tiktoken.Encoding("classes", pat_str=PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(single + joined)})
    classes = byte_bpe.code_point_classes()
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for n, (first, kind) in enumerate(((97, byte_bpe.LETTER), (49, byte_bpe.NUMBER), (33, byte_bpe.OTHER)), 1):
        for at in range(0, len(points), 5000):
            block = points[at : at + 5000]
            expected = []
            for c in block:
                lead, *rest = chr(c).encode()
                expected += [256 * n + lead, *rest, 10] if classes[c] == kind else [first, lead, *rest, 10]
            assert library.encode_ordinary("".join(f"{chr(first)}{chr(c)}\n" for c in block)) == expected


def test_empty_tables_and_other_tokenizers(documents, tokenizers):
    none = documents([(1, "a")]).where("false")
    assert byte_bpe.round_trip_digests(none, os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(none, os.path.join(tokenizers, "byte_bpe_50k.json")).count() == 0
    with pytest.raises(ValueError):
        byte_bpe.load_merges(os.path.join(tokenizers, "word_bpe_49k.json"))
