import re
import time

from closeloop.llm import decontamination
from closeloop.llm.decontamination import find_benchmark_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        own = words(item)
        n = min(13, len(own))
        for window in {tuple(own[i: i + n]) for i in range(len(own) - n + 1)} if n else ():
            for i in range(len(found) - n + 1):
                if tuple(found[i: i + n]) == window:
                    hit.update(range(i, i + n))
                    names.add(name or "")
    return len(found), sorted(hit), sorted(names)


def test_passages_equal_a_search_of_all_windows(spark, documents, prose, monkeypatch):
    items = [("q1", prose(1, 40)), ("q10", prose(2, 13)), ("q2", "two words"), ("q3", "Once"), ("q4", None), ("q5", "..."), (None, prose(3, 20)), ("q1", prose(4, 20)), ("q6", "der der der der")]
    first = items[0][1]
    texts = [prose(9, 300), f"{prose(8, 30)} {first.upper()}! {prose(7, 5)}", " ".join(first.split()[:12]), " ".join(first.split()[5:19]), "once", "two, WORDS two words", None, "", "two",
             f"{items[1][1]}\n{items[1][1]}", items[6][1], "der " * 9, prose(6, 200_000) + " " + first, "über Once äß"]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (decontamination.BLOCK_BYTES, 200):  # in one block and in several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        for row in find_benchmark_passages(documents(enumerate(texts)), benchmark).collect():
            assert (row.n_words, row.hit_words, row.item_ids) == expected(texts[row.doc_id], items), row.doc_id


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([("q", "some words")], "item_id string, text string")
    assert find_benchmark_passages(documents([(1, "a")]).where("false"), benchmark).count() == 0
    row = find_benchmark_passages(documents([(1, "some words")]), benchmark.where("false")).first()
    assert (row.n_words, row.hit_words, row.item_ids) == (2, [], [])


def test_many_equal_short_items_against_a_long_text(spark, documents):
    items = [(f"{i:05}", ("yes", "no", "yes no")[i % 3]) for i in range(9000)]
    started = time.time()
    (row,) = find_benchmark_passages(documents([(1, "yes well " * 35_000)]), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert time.time() - started < 60
    assert row.n_words == 70_000 and len(row.hit_words) == 35_000 and row.item_ids == [i for i, t in items if t == "yes"]
