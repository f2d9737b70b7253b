"""Main text of web pages.

A page becomes a flat list of text blocks. A decision tree decides for each one whether
it belongs to the main text, by its number of words and the share of them in links, the
same figures of the blocks before and after it, and what the elements around it are
called. The tree is trained on the labelled pages in ``labelled_pages.txt``.

Tasks cut pages into blocks; the tree becomes a Spark expression that filters them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeloop.llm.texts import chunks

LABELLED_PAGES = Path(__file__).with_name("labelled_pages.txt")

# Elements that end a text block; all others are part of the running text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset(["hr"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Elements, and words in class, id and role, for what is not the main text.
ASIDE = frozenset("""nav aside footer form menu dialog button search
ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion promoted banner cookie cookies consent gdpr notice alert popup modal overlay
newsletter subscribe signup login navigation navbar breadcrumb breadcrumbs sidebar widget complementary contentinfo copyright disclaimer toolbar topbar
share sharing social related recommended comment comments disqus replies respond pagination pager""".split())
TOP = frozenset(["header", "masthead"])  # part of the main text if inside of it
MAIN = frozenset("main content article post entry story".split())
EXCEPT = frozenset(["has", "with", "no", "without"])  # as in "with-sidebar", which names what lies inside

_ATTRIBUTES = r"""(?:[^>=]++|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?+)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|title|textarea|noscript|template|iframe|svg|select)(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/].*?(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s>]+)""", re.I)
FEATURES = ["place", "heading", "words", "linked", "words_before", "linked_before", "words_after", "linked_after"]
OTHER, UNNAMED, NAMED, ARTICLE = range(4)


def _place(tag: str, attributes: str, around: int) -> int:
    """Where an element lies: in an article, in a part named as the main text, in one
    named for something else (which also holds for all that it contains), or in neither."""
    if around == OTHER or tag in ("html", "body"):
        return around
    names = set(re.split("[^a-z]+", " ".join(_NAMES.findall(attributes)).lower())) if "=" in attributes else set()
    if tag in ASIDE or not names.isdisjoint(ASIDE) and names.isdisjoint(EXCEPT):
        return OTHER
    if around == UNNAMED and (tag in TOP or not names.isdisjoint(TOP) and names.isdisjoint(EXCEPT)):
        return OTHER
    if tag == "article":
        return ARTICLE
    return max(around, NAMED) if tag == "main" or not names.isdisjoint(MAIN) else around


def text_blocks(page: str) -> list[tuple[str, int, int, int, int]]:
    """``text, place, heading, words, words in links`` of each block of a page.

    Character references are decoded and white space becomes one space. Broken markup is
    read as browsers do: a tag or comment without an end reaches to the end of the page.
    """
    found, pieces, linked = [], [], 0
    around: list[tuple[str, int]] = []  # open elements and their places
    is_open: Counter[str] = Counter()
    link = None  # number of elements around an open link
    block = ""

    def close() -> None:
        nonlocal linked
        if pieces:
            words = "".join(pieces).split()
            if words:
                found.append((" ".join(words), around[-1][1] if around else UNNAMED, int(block in HEADINGS), len(words), min(linked, len(words))))
            pieces.clear()
            linked = 0

    def leave(n: int) -> None:
        for tag, _ in around[n:]:
            is_open[tag] -= 1
        del around[n:]

    at = 0
    for markup in [*_MARKUP.finditer(page), None]:
        text = page[at: markup.start() if markup else len(page)]
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            if link is not None:
                linked += len(text.split())
        if not markup:
            break
        at = markup.end()
        tag = (markup[3] or "").lower()
        if tag == "a":
            link = None if markup[2] else len(around)
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            close()
            block = "" if markup[2] else tag
            if around and around[-1][0] == "p" and (tag != "p" or not markup[2]):
                leave(len(around) - 1)  # a paragraph ends where the next block starts
            if markup[2]:
                if is_open[tag]:
                    leave(next(k for k in range(len(around) - 1, -1, -1) if around[k][0] == tag))
                    link = link if link is not None and link <= len(around) else None
            elif tag not in EMPTY:
                around.append((tag, _place(tag, markup[4], around[-1][1] if around else UNNAMED)))
                is_open[tag] += 1
    close()
    return found


def _block_rows(pages: list[str | None]) -> pa.ListArray:
    """For each page its blocks with their text and the figures named in ``FEATURES``."""
    cut = [text_blocks(page or "") for page in pages]
    ends = np.cumsum([0, *map(len, cut)])
    flat = [block for blocks in cut for block in blocks]
    figures = np.array([block[1:] for block in flat], np.float64).reshape(-1, 4)
    figures[:, 3] /= np.maximum(figures[:, 2], 1)
    around = np.zeros((len(flat) + 2, 2))
    around[1:-1] = figures[:, 2:]
    before, after = around[:-2].copy(), around[2:].copy()
    some = ends[:-1] < ends[1:]
    before[ends[:-1][some]] = 0  # no neighbours from other pages
    after[ends[1:][some] - 1] = 0
    columns = [pa.array([block[0] for block in flat], pa.string()), *map(pa.array, np.column_stack((figures, before, after)).T.copy())]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["text", *FEATURES]))


def labelled_blocks() -> list[tuple[float, ...]]:
    """Figures of all blocks of the labelled pages, each followed by 1 for main text."""
    pages: list[str] = []
    for line in LABELLED_PAGES.read_text().splitlines():
        if line[:1] == "=":
            pages.append("")
        elif line[:1] in ("+", "-") and pages:
            word = "main " if line[0] == "+" else "other "
            pages[-1] += re.sub(r"\{(\d+)\}", lambda n: word * int(n[1]), line[2:])
    blocks = _block_rows(pages).flatten().to_pylist()
    return [(*(b[name] for name in FEATURES), float(b["text"].startswith("main"))) for b in blocks]


def train_block_tree(spark: SparkSession) -> Callable[[Column], Column]:
    """A tree trained on the labelled pages, as a condition on the figures of a block."""
    table = spark.createDataFrame(labelled_blocks(), ", ".join(f"{c} double" for c in [*FEATURES, "label"])).coalesce(1)
    tree = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=2, seed=1).fit(table.select("label", array_to_vector(F.array(*FEATURES)).alias("features")))
    steps = [line.strip() for line in tree.toDebugString.splitlines()[1:] if line.strip()]

    def condition(block: Column) -> Column:
        rest = iter(steps)

        def branch() -> Column:
            step = next(rest)
            if step.startswith("Predict"):
                return F.lit(float(step.split()[1]) == 1)
            feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", step).groups()
            low = branch()
            next(rest)  # the Else of this step
            return F.when(block[FEATURES[int(feature)]] <= float(limit), low).otherwise(branch())

        return branch()

    return condition


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``: one line per block, in the order of the page.

    A null or empty page, and one without main text, has an empty text. A column ``text``
    is replaced; all others and repeated rows stay.
    """
    pages = pages.drop("text")
    kept = train_block_tree(pages.sparkSession)
    block = T.StructType([T.StructField("text", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in FEATURES])
    schema = T.StructType([*pages.schema.fields, T.StructField("text", T.ArrayType(block))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("html")):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, _block_rows(part.column("html").to_pylist())], names=schema.names)

    return pages.mapInArrow(run, schema).withColumn("text", F.array_join(F.transform(F.filter("text", kept), lambda b: b["text"]), "\n"))
