import math
import re
from collections import Counter

from pyspark.sql import functions as F

from closeloop.llm import lm_scoring
from closeloop.llm.lm_scoring import PRIOR, score_texts


def tokens(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [None]


def model(training):
    """A word-by-word backoff model, written with dictionaries."""
    one, two, three = Counter(), Counter(), Counter()
    for text in training:
        own = tokens(text)
        one.update(own)
        line = ["<s>", *own]
        two.update(zip(line, line[1:]))
        three.update(zip(line, line[1:], line[2:]))
    total, kinds = sum(one.values()), Counter(one.values())
    free = min(0.9, max(0.1, kinds[1] / max(kinds[1] + 2 * kinds[2], 1)))
    size = Counter(one) + Counter({"<s>": len(training)})

    def p1(w):
        return (one[w] - free) / total if one[w] else free * len(one) / total

    def p2(v, w):
        return (two[v, w] + PRIOR[0] * p1(w)) / (size[v] + PRIOR[0])

    def p3(u, v, w):
        return (three[u, v, w] + PRIOR[1] * p2(v, w)) / (two[u, v] + PRIOR[1])

    def score(text):
        line = ["<s>", *tokens(text)]
        return sum(math.log10(p3(line[i - 2], line[i - 1], line[i]) if i > 1 else p2(line[0], line[1])) for i in range(1, len(line)))

    def base(text):
        return sum(math.log10((one[w] + 0.1) / (total + 0.1 * (len(one) + 1))) for w in tokens(text))
    return total, one, base, score


def test_scores_equal_a_plain_backoff_model(documents, prose):
    texts = ["the cat sat on the mat", "the cat sat on the rug", "the dog sat on the mat", "a dog ran", None, "", "The CAT\tsat", *(prose(i, 60) for i in range(40)), "x " * 50_000]
    new = ["the cat ran on the mat", "unseen words only", None, prose(99, 80), "the"]
    total, one, base, score = model(texts)
    rows = list(enumerate(texts + new))
    found = score_texts(documents(rows), F.col("doc_id") < len(texts)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row.doc_id][1]
        own = tokens(text)
        assert (row.n_tokens, row.n_known, row.train_tokens, row.training) == (len(own), sum(w in one for w in own), total, row.doc_id < len(texts))
        assert math.isclose(row.base_score, base(text), rel_tol=1e-9)
        if len(own) < 1000:
            assert math.isclose(row.score, score(text), rel_tol=1e-6), text


def test_rare_sequences_keep_their_arcs_in_a_large_corpus(documents):
    texts = ["the cat sat on the mat", "the cat sat on the rug", *["x " * 100_000] * 35]
    score = model(texts)[3]
    rows = score_texts(documents(list(enumerate(texts))), F.lit(True)).where("doc_id < 2").collect()
    assert len(rows) == 2
    for row in rows:
        assert math.isclose(row.score, score(texts[row.doc_id]), rel_tol=1e-6)


def test_without_training_and_empty(documents):
    table = documents([(1, "a b"), (1, "a b"), (None, None)])
    rows = score_texts(table, F.lit(None).cast("boolean")).collect()
    assert [(r.train_tokens, r.n_known, r.base_score, r.score) for r in rows] == [(0, 0, 0.0, 0.0)] * 3
    assert score_texts(table.where("false"), F.lit(True)).count() == 0


def test_blocks_and_key_ranges_do_not_change_scores(documents, prose, monkeypatch):
    rows = [(i, prose(i, 200)) for i in range(60)]
    whole = {r.doc_id: r for r in score_texts(documents(rows), F.col("doc_id") % 5 != 0).collect()}
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 5_000)
    for row in score_texts(documents(rows), F.col("doc_id") % 5 != 0).collect():
        assert row[:5] == whole[row.doc_id][:5] and math.isclose(row.score, whole[row.doc_id].score, rel_tol=1e-9)
