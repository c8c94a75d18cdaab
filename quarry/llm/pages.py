"""Main text of web pages from flat text blocks.

A page becomes a flat list of text blocks. Each is judged by its words and link
density, those of its neighbours, and whether it lies in an article or in a page's
surroundings. A decision tree, trained on the small labelled pages below, weighs these.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ATTRIBUTES = r"""((?:[^>"']|"[^"]*"|'[^']*')*+)"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|select|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*){_ATTRIBUTES}>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>|<[!?/a-z][^>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
OUTSIDE = set("head nav header footer aside form button dialog menu".split())
# Words of class, id and role names that mark a page's surroundings.
SURROUNDINGS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header masthead "
    "menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies respond share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
# Those of them that, after the article has begun, hold articles by others: comments and teasers.
FOREIGN = set(
    "ad ads advert adverts advertisement comment comments disqus promo promoted related replies respond sidebar sponsor sponsored widget".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6 header hgroup".split())

# A made-up page to learn from, beside those of untagged(): "+" opens a block of the article, "-" any other one.
LABELLED = (
    "<div><a>-Start</a> <a>-Shop</a> <a>-Help</a></div><div><p>+This page has no container that names its article, but it has long blocks of plain"
    " text without links, one after the other.<p>+That is how older pages were written, and readers found their way all the same, as the text"
    " stood in the middle.</div><div>-Terms</div><div><a>-Contact us</a></div>"
)


def untagged(seed: int) -> str:
    """A made-up labelled page without an article tag, with short blocks between long ones and long link lists."""
    rng = Random(seed)
    words = lambda low, high: " ".join(["word"] * rng.randint(low, high))
    links = lambda low, high: [f"<a>-{words(1, 8)}</a>" for _ in range(rng.randint(low, high))]
    row = lambda found: f"<div>{' '.join(found)}</div>" if rng.random() < 0.5 else f"<ul><li>{'<li>'.join(found)}</ul>"
    page = [row(links(2, 40)), f"<div><h1>+{words(2, 14)}</h1>"]
    for _ in range(rng.randint(2, 5)):
        page += [f"<p>+{words(15, 120)} <a>{words(1, 4)}</a> {words(1, 20)}</p>" for _ in range(rng.randint(1, 3))]
        items = ["<ul>", *[f"<li>+{words(1, 15)}" for _ in range(rng.randint(2, 7))], "</ul>"]
        page += rng.choice([[f"<p>+{words(1, 12)}</p>"], [f"<h2>+{words(1, 9)}</h2>"], items])
    page += [f"<p>+{words(15, 120)}</p></div>"]
    if rng.random() < 0.3:
        return "".join(page)
    for _ in range(rng.randint(1, 3)):
        page += [rng.choice(["", f"<h3>-{words(1, 4)}</h3>"]), row(links(3, 60))]
    return "".join([*page, f"<div>-{words(2, 20)}</div>", *rng.choice([[], links(1, 1)])])


def tagged(seed: int) -> str:
    """A made-up labelled page with an article tag: short and long blocks, adverts and comments inside and outside it."""
    rng = Random(seed)
    words = lambda low, high: " ".join(["word"] * rng.randint(low, high))
    links = lambda low, high: " ".join(f"<a>-{words(1, 8)}</a>" for _ in range(rng.randint(low, high)))
    aside = lambda: f"<div class={rng.choice(['ad', 'comments', 'related', 'newsletter'])}><p>-{words(1, 120)}</p><p>-{words(1, 30)}</p></div>"
    page = [f"<nav><p>{links(1, 12)}</p></nav>", rng.choice(["", aside(), f"<div>{links(2, 9)}</div>"])]
    page += ["<article>", f"<h1>+{words(1, 14)}</h1>"]
    for _ in range(rng.randint(1, 9)):
        page.append(rng.choice([f"<p>+{words(1, 12)}</p>", f"<p>+{words(15, 120)}</p>", f"<p><a>+{words(1, 12)}</a></p>", f"<ul><li>+{words(1, 9)}<li>+{words(1, 9)}</ul>"]))
    page += [rng.choice(["", f"<div class=ad><p>-{words(1, 120)}</p></div>"]), "</article>"]
    return "".join([*page, *(aside() for _ in range(rng.randint(0, 3))), f"<footer>-{words(1, 30)}</footer>"])


class _Page:
    """Text blocks of a page with their words, words in links, and container."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, int, int, bool, bool]] = []
        # Tag; in surroundings: 0 no, 1 unless an article starts inside, 2 for good; in an article.
        self.open: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.link, self.begun, at = False, False, 0  # begun: the article has text below its title
        for m in _MARKUP.finditer(html):
            self.add(html[at : m.start()])
            at = m.end()
            tag = (m[3] or m[6] or "").lower()
            if tag:
                self.tag(tag, bool(m[2] or m[5]), m[4] or m[7] or "")
            elif m[1]:
                self.parts.append(" ")
        self.add(html[at:])
        self.close()

    def add(self, text: str) -> None:
        if text:
            self.parts.append(text)
            if self.link:
                self.linked.append(text)

    def close(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            tag, outside, article = self.open[-1] if self.open else ("", 0, False)
            self.begun |= article and tag not in HEADINGS
            self.blocks.append((text, len(text.split()), len(" ".join(self.linked).split()), outside > 0, article))
        self.parts, self.linked = [], []

    def tag(self, tag: str, closes: bool, attributes: str) -> None:
        if tag == "a":
            self.link = not closes
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE:
            return
        self.close()
        if closes:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break
        elif tag not in VOID and tag not in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
            _, outside, article = self.open[-1] if self.open else ("", 0, False)
            names = {w for found in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower())} if attributes else set()
            foreign = self.begun and bool(names & FOREIGN)
            if tag in ("article", "main"):
                # An article in an article can be a comment on it; else its names speak of the layout.
                if tag == "article" and foreign and any(t == "article" for t, _, _ in self.open):
                    outside, article = 2, False
                elif outside < 2:
                    outside, article = 0, True
            elif tag in OUTSIDE and not (tag == "header" and article):
                outside, article = 1 if tag == "form" else 2, False  # a form can hold the whole page
            elif tag not in ("html", "body") and names & SURROUNDINGS - ({"header"} if article else set()):
                outside, article = max(outside, 2 if foreign else 1), False
            self.open.append((tag, outside, article))

    def features(self) -> np.ndarray:
        """Per block: words and link density of it, the one before and the one after; surroundings; article."""
        own = np.array([(words, linked / words) for _, words, linked, _, _ in self.blocks], float).reshape(-1, 2)
        edge = np.zeros((1, 2))
        place = np.array([b[3:] for b in self.blocks], float).reshape(-1, 2)
        return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], place])


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6):
    """A decision tree by Gini impurity: a share, or (feature, limit, below, above)."""
    if not depth or y.min() == y.max():
        return float(y.mean())
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, None, None)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            sides = y[x[:, feature] < limit], y[x[:, feature] >= limit]
            best = min(best, (sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), feature, limit), key=lambda b: b[0])
    _, feature, limit = best
    if feature is None:
        return float(y.mean())
    low = x[:, feature] < limit
    return feature, float(limit), grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


@cache
def trained():
    """The tree learned from all labelled pages, with and without an article tag."""
    pages = [_Page(html) for html in (LABELLED, *map(untagged, range(60)), *map(tagged, range(200)))]
    labels = np.array([block[0][0] == "+" for page in pages for block in page.blocks], float)
    return grow(np.vstack([page.features() for page in pages]), labels, depth=8)


def _judge(tree, x: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    if not isinstance(tree, tuple):
        out[rows] = tree
        return
    feature, limit, below, above = tree
    low = x[rows, feature] < limit
    _judge(below, x, rows[low], out)
    _judge(above, x, rows[~low], out)


def main_text(html: str | None, tree=None) -> str:
    """The article of a page: its blocks in order, each on one line, with an empty line between."""
    page = _Page(html or "")
    share = np.zeros(len(page.blocks))
    if page.blocks:
        _judge(tree or trained(), page.features(), np.arange(len(share)), share)
    return "\n\n".join(block[0] for block, s in zip(page.blocks, share) if s >= 0.5)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page, or one without an article, gives an empty text.
    """
    tree = trained()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html.as_py(), tree) for html in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))
