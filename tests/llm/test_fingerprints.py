import hashlib

from closeloop.llm.fingerprints import fingerprint, halfway_edits, similar_texts


def shingles(text):
    words = text.split()
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_edited_texts_and_likeness(documents, prose):
    rows = [(i * 3, prose(i, 5 + i * 7)) for i in range(60)] + [(1, None), (2, ""), (4, "é漢😀 x"), (500, "last")]
    order = sorted(rows)
    found = {r.doc_id: r for r in halfway_edits(documents(rows)).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = shingles(text), shingles(edited)
        assert abs(row.near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.2


def test_repeated_missing_and_single_ids(documents):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, None)]
    found = halfway_edits(documents(rows)).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "1", "None", "None"]
    alone = halfway_edits(documents([(7, "all by itself")])).first()
    assert alone.near_next == 1
    assert halfway_edits(documents(rows).where("false")).count() == 0


def test_similar_texts_equal_all_pairs(documents, prose):
    base = prose(1, 120)
    texts = [base, base, base + " more", base.replace("amber", "amberX", 1), prose(2, 120), " ".join(base.split()[:70]), "short text", "short text here", None, ""]
    found = {(r.text_id, r.other_id) for r in similar_texts(documents(enumerate(texts))).collect()}
    first = {t: i for i, t in reversed(list(enumerate(texts))) if t}
    likeness = {(i, j): len(shingles(s) & shingles(t)) / len(shingles(s) | shingles(t)) for s, i in first.items() for t, j in first.items() if i < j}
    assert found == {pair for pair, x in likeness.items() if x >= 0.8}
    prints = {r.doc_id: r.fingerprint for r in fingerprint(documents(enumerate(texts))).collect()}
    assert prints[0] == prints[1] and prints[8] == prints[9] != prints[0]
