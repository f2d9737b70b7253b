import random

from pyspark.sql import functions as F

from closeloop.llm.language_id import fit_languages, identify_languages

# Made-up languages: words are built from the syllables of each.
SYLLABLES = {"aa": "ka to mi ra no shi ku".split(), "bb": "sch ung ver ein ich keit".split(), "cc": "eau oux ille ment que é".split()}


def sentence(lang, seed, n=40):
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(n))


def test_held_out_texts_are_recognised_and_strange_ones_rejected(spark):
    rows = [(i, sentence(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 100)]
    model = fit_languages(spark.createDataFrame([*rows, (1000, None, "aa"), (1001, "ka to", None)], "doc_id long, text string, lang string"))
    assert model.languages == list(SYLLABLES)
    tests = [(i, sentence(lang, f"new{i}"), lang) for i, lang in enumerate(list(SYLLABLES) * 50)]
    # Unusual texts stay: capitals with many marks, and two languages in one text.
    tests += [(600, sentence("aa", "x").upper().replace(" ", "!! "), "aa"), (601, f"{sentence('bb', 'y', 60)} {sentence('cc', 'y', 6)}", "bb")]
    odd = [(900, None, None), (901, "", None), (902, "12 ½ !?", None), (903, "zxq wvp " * 40, None), (904, "ka" * 300_000, "aa")]
    table = spark.createDataFrame(tests + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    found = {r.doc_id: r for r in identify_languages(table, model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in tests) >= 0.98 * len(tests)
    assert all(found[i].accepted for i, _, _ in tests)
    assert all((found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0.0, False) for i in (900, 901, 902))
    assert not found[903].accepted and found[904].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_character_probabilities_add_up():
    import numpy as np
    import pandas as pd

    from closeloop.llm.language_id import LanguageModels, word_grams

    words = ["abba", "bab", "aa", "b"]
    keys, n = np.unique(word_grams(words)[0], return_counts=True)
    model = LanguageModels.fit(pd.DataFrame({"lang": "x", "gram": keys.view(np.int64), "n": n}))
    for context in ("   ", " ab", "bba", "zzz"):
        ahead = sum(ord(c) << (16 * (3 - i)) for i, c in enumerate(context))
        total = np.exp(model._log(np.array([ahead | ord(c) for c in "ab "], np.uint64), 4)).sum()
        assert 0.8 < total <= 1 + 1e-9  # the rest is left for unseen characters


def test_no_labels_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    row = identify_languages(table, fit_languages(table)).first()
    assert (row.lang_pred, row.score, row.accepted) == ("und", 0.0, False)
    assert identify_languages(table.where("false"), fit_languages(table)).count() == 0
