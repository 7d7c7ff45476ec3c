"""Extract the main text of web pages.

A page becomes a flat list of text blocks.  Each has its number of words, the
share of them inside links, the same two figures of its neighbours, and what
kind of container it stands in.  A decision tree fitted to a small labelled
table of blocks says which belong to the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table
from gavel.llm.trees import Condition, tree_paths

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<skip>script|style|noscript|template|svg|iframe|textarea|select|button|title|object)\b
    .*?(?:</(?P=skip)\s*(?:>|\Z)|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)""",
                    re.IGNORECASE | re.DOTALL | re.VERBOSE)
#: Elements that do not end a block.
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold blocks, with what they say about them: 1 article, -1 not.
HOLDERS = {"article": 1, "main": 1, "nav": -1, "footer": -1, "aside": -1, "menu": -1, "dialog": -1, "header": 0, "div": 0, "section": 0,
           "ul": 0, "ol": 0, "table": 0, "form": 0, "body": 0, "head": -1}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_THING = (r"(?:ads?|advert[a-z]*|banner|promo[a-z]*|sponsor[a-z]*|cookies?|consent|notice|comments?|disqus|replies|sidebar|menu|nav[a-z]*"
          r"|breadcrumbs?|footer|related|share|social|newsletter|subscribe|popup|modal)")
_WITH = (r"(?:site|page|main|primary|secondary|global|top|bottom|sticky|fixed|mobile|desktop|widgets?|list|items?|links?|icons?|buttons?|bar|box|area"
         r"|section|block|unit|slot|form|signup|thread|text|body|message|policy|posts?|articles?|entry|story|stories|news|media|div|gpt|google|\d[a-z0-9]*)")
#: Class names and ids of what is not the article. Every part must fit, as in "site-footer": "no-sidebar" and "content-sidebar-wrap" are names of layouts.
OTHER = re.compile(rf"(?:{_WITH}[_-]+)*{_THING}(?:[_-]+(?:{_THING}|{_WITH}|content|wrap|wrapper|container|inner))*", re.IGNORECASE)
#: Those of what readers wrote, which may be longer than the article.
REPLIES = re.compile(r"(?<![^_-])(?:comments?|disqus|replies)(?![^_-])", re.IGNORECASE)
#: Said of containers with a name of ``OTHER``: not main text, but an article inside may be.
NAMED_OTHER = -2
#: A form with a block of so many words holds running text.
RUNNING = 20
#: What a container says about its text; its name and place if that depends on how much it holds.
Kind = int | tuple[str, int]

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "holder"]
# Blocks of typical pages: the features in order, then 1 for main text.
LABELLED_BLOCKS = [
    (12, 0.0, 0, 0.0, 80, 0.0, 1, 1), (80, 0.0, 12, 0.0, 95, 0.0, 1, 1), (95, 0.1, 80, 0.0, 2, 0.0, 1, 1), (2, 0.0, 95, 0.1, 60, 0.0, 1, 1),
    (1, 0.0, 3, 0.0, 0, 0.0, 1, 1), (3, 0.0, 60, 0.0, 1, 0.0, 1, 1), (6, 1.0, 70, 0.0, 50, 0.0, 1, 1), (40, 0.3, 6, 1.0, 9, 0.0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (3, 1.0, 1, 1.0, 12, 0.0, -1, 0), (15, 0.0, 3, 1.0, 12, 0.0, -1, 0),
    (60, 0.0, 15, 0.0, 80, 0.0, -1, 0), (25, 0.2, 90, 0.0, 0, 0.0, -1, 0), (2, 0.0, 90, 0.0, 25, 0.2, -1, 0), (9, 0.5, 2, 0.0, 4, 1.0, -1, 0),
    (8, 0.6, 90, 0.0, 0, 0.0, -1, 0), (7, 1.0, 120, 0.0, 3, 1.0, -1, 0), (30, 0.5, 60, 0.0, 70, 0.0, -1, 0), (5, 1.0, 90, 0.0, 4, 0.0, -1, 0),
    (5, 1.0, 90, 0.0, 80, 0.0, 1, 1), (9, 0.6, 70, 0.0, 60, 0.1, 1, 1), (4, 1.0, 5, 1.0, 6, 1.0, 1, 1), (7, 0.5, 3, 1.0, 0, 0.0, 1, 1),
    (2, 0.0, 6, 1.0, 60, 0.0, 1, 1), (1, 0.0, 9, 1.0, 30, 0.0, 1, 1), (3, 0.0, 5, 1.0, 8, 0.0, 1, 1), (4, 0.0, 3, 1.0, 90, 0.1, 1, 1),
    (70, 0.0, 8, 0.0, 55, 0.0, 0, 1), (55, 0.05, 70, 0.0, 90, 0.0, 0, 1), (90, 0.1, 55, 0.05, 30, 0.0, 0, 1), (30, 0.0, 90, 0.1, 3, 1.0, 0, 1),
    (8, 0.0, 2, 1.0, 70, 0.0, 0, 1), (14, 0.0, 60, 0.0, 45, 0.0, 0, 1), (45, 0.0, 14, 0.0, 2, 0.9, 0, 1), (11, 0.0, 0, 0.0, 75, 0.0, 0, 1),
    (2, 1.0, 0, 0.0, 3, 1.0, 0, 0), (3, 1.0, 2, 1.0, 2, 1.0, 0, 0), (12, 0.9, 3, 1.0, 8, 0.0, 0, 0), (5, 0.8, 30, 0.0, 4, 1.0, 0, 0),
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 0), (3, 0.0, 5, 0.8, 0, 0.0, 0, 0), (40, 0.7, 4, 1.0, 20, 0.8, 0, 0), (20, 0.8, 40, 0.7, 3, 0.0, 0, 0),
]


def _kind(tag: re.Match[str], name: str, outer: list[tuple[str, Kind]]) -> Kind:
    """What the container that ``tag`` opens says about its text, given those around it."""
    around, kind = outer[-1][1], HOLDERS[name]
    if name == "body":
        return 0
    if name == "header" and not any(n in ("article", "main") for n, _ in outer):
        kind = -1
    named = [n for m in NAMED.findall(tag["rest"]) for n in "".join(m).split() if OTHER.fullmatch(n)] if name != "main" else []
    if -1 in (kind, around) or any(map(REPLIES.search, named)):
        return -1
    if name == "article" and (named or around == NAMED_OTHER):
        return name, tag.start()
    if named or around == NAMED_OTHER and name != "main":
        return NAMED_OTHER
    if name == "article" and isinstance(around, tuple) and around[0] == name:
        return around
    return (name, tag.start()) if name == "form" else kind or around


def _settle(blocks: list[tuple[str, float, Kind]]) -> list[tuple[str, float, int]]:
    """Judge forms, and articles in containers named as something else, by how much they hold.

    Either counts if it has more words outside links than the rest of the page, and a form
    also if it has running text.  Others are a few fields, or teasers of other articles.
    """
    sizes: dict[Kind, list[float]] = defaultdict(list)
    for text, links, kind in blocks:
        sizes[kind if isinstance(kind, tuple) else int(kind >= 0)].append((text.count(" ") + 1) * (1 - links))
    means: dict[Kind, int] = {NAMED_OTHER: -1}
    for kind, words in sizes.items():
        if isinstance(kind, tuple):
            whole = sum(words) > sum(sizes.get(1, [])) or kind[0] == "form" and max(words) >= RUNNING
            means[kind] = -1 if not whole else 1 if kind[0] == "article" else 0
    return [(text, links, means.get(kind, kind)) for text, links, kind in blocks]


def text_blocks(html: str) -> list[tuple[str, float, int]]:
    """The text of each block in page order, the share of its words inside links, and its kind of container.

    Character references are decoded, and white space becomes single spaces.
    Scripts, styles, form fields and other elements without running text are skipped.
    """
    blocks: list[tuple[str, float, Kind]] = []
    holders: list[tuple[str, Kind]] = [("", 0)]
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            raw = unescape(raw) if "&" in raw else raw
            text.append(raw)
            linked += len(raw.split()) if in_link else 0

    def close() -> None:
        nonlocal linked
        words = "".join(text).split()
        if words:
            blocks.append((" ".join(words), min(1.0, linked / len(words)), holders[-1][1]))
        text.clear()
        linked = 0

    for tag in MARKUP.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            in_link = not tag["end"]
        elif name == "br":
            text.append(" ")
        elif name and name not in INLINE or tag["skip"]:
            close()
            if name in HOLDERS and not tag["end"]:
                holders.append((name, _kind(tag, name, holders)))
            elif tag["end"]:
                for depth in range(len(holders) - 1, 0, -1):
                    if holders[depth][0] == name:
                        del holders[depth:]
                        break
    add(html[at:])
    close()
    return _settle(blocks)


def fit_blocks(spark: SparkSession) -> list[list[Condition]]:
    """Fit the tree to the labelled blocks; return the paths that lead to main text."""
    rows = spark.createDataFrame([tuple(map(float, r)) for r in LABELLED_BLOCKS], [*FEATURES, "label"]).coalesce(1)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    tree = DecisionTreeClassifier(maxDepth=5, maxBins=64, seed=1).fit(rows)
    return [path for path, label in tree_paths(tree) if label == 1]


def _main(blocks: list[tuple[str, float, int]], paths: list[list[Condition]]) -> str:
    size = np.array([0, *(b[0].count(" ") + 1 for b in blocks), 0], float)
    links = np.array([0, *(b[1] for b in blocks), 0], float)
    features = [size[1:-1], links[1:-1], size[:-2], links[:-2], size[2:], links[2:], np.array([b[2] for b in blocks], float)]
    chosen = np.zeros(len(blocks), bool)
    for path in paths:
        chosen |= np.logical_and.reduce([np.ones(len(blocks), bool), *(
            features[i] <= limit if at_most else features[i] > limit for i, at_most, limit in path)])
    return "\n".join(blocks[i][0] for i in np.flatnonzero(chosen))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return all columns of ``pages`` but ``html``, and ``text``: the main text,
    a line for each block.  It is empty if there is none, as for null or empty
    html.  Cut-off and unclosed markup is read as far as it goes; repeated rows
    each get their text.  A column ``text`` of the input is replaced."""
    paths = fit_blocks(pages.sparkSession)
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_main(text_blocks(html.as_py() or ""), paths) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])
    return pages.select(*kept, "html").mapInArrow(run, pages.select(*kept, F.lit("").alias("text")).schema)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))
