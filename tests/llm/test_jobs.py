"""Digest and flag columns of the corpus reports, compared with plain Python."""

import hashlib
import os
import re
import zlib

import pytest

from closeloop.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}


def by_id(table):
    rows = table.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_line_removal(spark, odd_dir, texts):
    key = lambda line: lower(line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    found = by_id(jobs.repeated_line_removal(spark, odd_dir))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 2 or min(holders[key(x)]) == i]
        assert tuple(found[i])[1:] == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_benchmark_overlap(spark, odd_dir, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = {}
    for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        own = words(r.text)
        n = min(13, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[k: k + n]), set()).add(str(r.item_id))
    sizes = {len(w) for w in windows}
    found = by_id(jobs.benchmark_overlap(spark, odd_dir))
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for n in sizes:
            for k in range(len(own) - n + 1):
                if (seen := windows.get(tuple(own[k: k + n]))):
                    hit.update(range(k, k + n))
                    items |= seen
        assert tuple(found[i])[1:] == (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(own))
    assert any(r.contaminated for r in found.values())


def test_shards_and_token_counts(spark, odd_dir, texts, tokenizers):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    shards, counts = by_id(jobs.corpus_shards(spark, odd_dir)), by_id(jobs.document_token_counts(spark, odd_dir))
    for i, text in texts.items():
        raw = (text or "").encode()
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (shards[i]["size"], shards[i].text_crc32, shards[i].law, shards[i].grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
        assert tuple(counts[i])[1:] == (len(raw), n, n > 512)
    slots = {}
    for r in shards.values():
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_held_out_documents(spark, odd_dir, texts):
    scores, languages = by_id(jobs.document_likelihoods(spark, odd_dir)), by_id(jobs.document_languages(spark, odd_dir))
    for i in texts:
        digest = zlib.crc32(str(i).encode())
        assert (scores[i].held_out, languages[i].held_out) == (digest % 10 == 0, digest % 4 == 2)


def test_page_texts(spark, odd_dir):
    found = jobs.page_texts(spark, odd_dir).collect()
    assert len(found) == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in found) and any(r.n_chars == 0 for r in found)
