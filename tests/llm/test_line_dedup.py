import re

from closeloop.llm.line_dedup import drop_repeated_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))


def expected(rows):
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add((doc_id is None, doc_id or 0))
    out = []
    for doc_id, text in rows:
        own = (doc_id is None, doc_id or 0)
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), [])) < 2 or min(holders[key(x)]) == own]
        out.append((doc_id, text if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_lines_go_except_in_the_first_document(documents):
    shared = "All of these words repeat"
    rows = [(5, f"{shared}\nown line of five\n\n"), (3, f" {shared.upper()}\r\nshort\n{shared}"), (9, f"short\n{shared}\nshort\n{shared}\n"), (9, f"x\n{shared}"),
            (4, None), (6, ""), (7, "ÄÄÄÄÄÄÄÄÄÄ"), (8, "ääääääääää"), (None, f"{shared}\nonly without an id"), (None, "only without an id"), (5, f"{shared}\nown line of five\n\n"),
            (10, "\n".join([shared, "kept"] * 30000))]
    got = sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(documents(rows)).collect()), key=repr)
    assert got == expected(rows)


def test_threshold_and_empty_table(documents):
    table = documents([(1, "a line of words"), (2, "a line of words"), (3, "another long line")])
    assert drop_repeated_lines(table, min_documents=3).agg({"n_dropped": "sum"}).first()[0] == 0
    assert drop_repeated_lines(table.where("false")).count() == 0


def test_columns_with_names_that_the_operator_uses(spark):
    names = ["doc", "digest", "gone", "doc_at", "at", "key", "keeper", "h1", "n"]
    rows = [(1, "a shared line\nown", *names), (2, "other\na shared line", *names)]
    found = drop_repeated_lines(spark.createDataFrame(rows, ["doc_id", "text", *names])).collect()
    assert {r.doc_id: r.text for r in found} == {1: "a shared line\nown", 2: "other"}
    assert all(r[name] == name for r in found for name in names)
