import itertools
import math
import random
import re
from collections import Counter

from closeloop.llm import near_duplicates
from closeloop.llm.components import connected_components
from closeloop.llm.near_duplicates import FREQUENT, WORDS, drop_near_duplicates, near_duplicate_groups


def test_groups_link_near_copies_only(documents, prose, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # large buckets take several blocks
    base, other = prose(1, 200), prose(2, 200)
    edited = [" ".join(w if i != 5 * k else f"new{k}" for i, w in enumerate(base.split())) for k in range(1, 40)]
    rows = [(10, base), (11, base), (12, base), *((100 + k, t) for k, t in enumerate(edited)), (20, other), (21, other + " end"), (22, other[: len(other) // 2]),
            (30, None), (31, None), (32, ""), (33, ""), (34, "one"), (35, "one"), (36, "two"), (None, other), (None, "without id"), (20, prose(3, 50)), (40, prose(4, 50_000))]
    table = documents(rows)
    found = {(r.doc_id, r.text): r.class_id for r in near_duplicate_groups(table).collect()}
    assert {found[i, t] for i, t in rows if i in (10, 11, 12) or (i or 0) >= 100} == {10}
    assert found[21, other + " end"] == found[None, other] == 20
    assert (found[30, None], found[31, None], found[33, ""], found[35, "one"], found[36, "two"]) == (30, 31, 32, 34, 36)
    assert found[22, other[: len(other) // 2]] == 22 and found[None, "without id"] is None and found[20, prose(3, 50)] == 20
    kept = sorted(((r.doc_id, r.text) for r in drop_near_duplicates(table).collect()), key=repr)
    gone = {11, 12, 21, 33, 35, *(100 + k for k in range(39))}
    assert kept == sorted(((i, t) for i, t in rows if i not in gone and (i, t) != (None, other)), key=repr)
    assert near_duplicate_groups(table.where("false")).count() == 0


def test_text_that_many_documents_share_still_links_copies(documents, prose):
    base = prose(1, 400).split()
    copy = [f"new{i}" if i % 100 == 50 else w for i, w in enumerate(base)]
    copy[20] = copy[70] = copy[120] = copy[220] = "other"  # 40 of 396 shingles differ
    quotes = [(10 + i, " ".join(base) + " " + prose(100 + i, 1500)) for i in range(60)]
    rows = near_duplicate_groups(documents([(1, " ".join(base)), (2, " ".join(copy)), *quotes])).collect()
    assert {r.doc_id: r.class_id for r in rows} == {1: 1, 2: 1, **{i: i for i, _ in quotes}}


def test_rare_text_counts_as_rare_in_a_large_corpus(documents, prose):
    rare, one, two = prose(1, 400), prose(2, 70), prose(3, 70)
    quotes = [(10 + i, f"{one} {prose(100 + i, 900)} {two}") for i in range(60)]
    large = [(100 + i, " ".join(map(str, range(i * 1_000_000, (i + 1) * 1_000_000)))) for i in range(4)]
    rows = near_duplicate_groups(documents([(1, f"{rare} {one}"), (2, f"{rare} {two}"), *quotes, *large])).collect()
    assert {r.doc_id: r.class_id for r in rows} == {1: 1, 2: 1, **{i: i for i, _ in quotes + large}}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7), (300, 299), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 109)}, 299: 299, 300: 299}


def weighted_jaccard(texts):
    """Similarities of all pairs with weights from true document frequencies: plain and by TF-IDF."""
    bags = []
    for text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        bags.append(Counter(tuple(words[i:i + WORDS]) for i in range(max(1, len(words) - WORDS + 1))))
    found_in = Counter(s for bag in bags for s in bag)
    rare = {s: 2 if n - 1 <= len(texts) / FREQUENT else 1 - math.log((n - 1) / len(texts)) / math.log(FREQUENT) for s, n in found_in.items()}
    for (i, a), (j, b) in itertools.combinations(enumerate({s: (1 + math.log(n)) * rare[s] for s, n in bag.items()} for bag in bags), 2):
        both = a.keys() & b.keys()
        shared = sum(min(a[s], b[s]) for s in both)
        yield i, j, len(both) / len(a.keys() | b.keys()), shared / (sum(a.values()) + sum(b.values()) - shared)


def test_classes_equal_all_pairs(documents, prose):
    texts = []
    for family in range(25):
        base = prose(family, 150).split()
        for copy in range(6):
            pick = random.Random(family * 10 + copy)
            texts.append(" ".join(f"new{pick.random()}" if pick.random() < 0.01 * copy else w for w in base) + " all rights of this text are kept by the one who wrote it down")
    pairs = list(weighted_jaccard(texts))
    parent = list(range(len(texts)))
    for i, j, plain, weighted in pairs:
        if max(plain, weighted) >= 0.8:
            a, b = parent[i], parent[j]
            parent = [min(a, b) if p in (a, b) else p for p in parent]
    found = {r.doc_id: r.class_id for r in near_duplicate_groups(documents(list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(parent)) and 25 < len(set(parent)) < len(texts)
