"""The main text of web pages, chosen by boosted trees over the nodes of the page.

Every element is described by the words of its tag and attributes, its depth,
its place among its siblings, and how much text, links and punctuation its
subtree holds. Gradient-boosted trees give the odds that it belongs to the
main text. The choice is made for the whole tree at once: an element can only
be kept if its ancestors are, and among all such choices the likeliest one
is taken.

The trees are trained on page layouts that this module composes from the
usual parts of web pages, so no page needs to be labelled by hand.

NULL and empty pages have an empty text. Broken markup is read as browsers
do: missing end tags are implied, and a tag cut off at the end is ignored.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Elements that browsers do not show as text, and elements without content.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video select datalist".split())
# Elements that can stand in a head; any other one, or text, ends it.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that continue the line they stand in; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Open elements that a new element of the same kind ends.
SELF_CLOSING = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
# Words in tags, classes, ids and roles that name the parts of a page.
SURROUNDING_WORDS = frozenset(
    "nav navbar navigation menu menubar topbar header masthead banner footer colophon aside sidebar widget related recommended notice "
    "cookie cookies consent alert popup modal newsletter subscribe ad ads advert advertisement adverts sponsor sponsored "
    "promo promotion form search login comment comments reply replies discussion disqus respond share social breadcrumb "
    "breadcrumbs pagination pager toolbar copyright legal contentinfo complementary tags meta".split()
)
TEXT_WORDS = frozenset("article main content post entry story body text prose blog page news".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG_START = re.compile(r"<[/!?A-Za-z]")

TRAINING_PAGES = 240
TREES, DEPTH = 15, 4


class _Page(HTMLParser):
    """Elements in page order, and the pieces of text with the element they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent: list[int] = []
        self.tag: list[str] = []
        self.words: list[set[str]] = []
        self.label: list[bool] = []
        self.pieces: list[tuple[int, str]] = []  # element, text; element -1 ends a block
        self.open: list[int] = []
        # Depths at which each tag is open, and those of all elements that an implied end tag cannot reach past.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.walls: list[int] = []
        self.add("html", [])

    def add(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        named = dict(attributes)
        words = {tag}
        for name in ("class", "id", "role"):
            words.update(w.lower() for w in _WORD.findall(named.get(name) or ""))
        parent = self.open[-1] if self.open else -1
        self.parent.append(parent)
        self.tag.append(tag)
        self.words.append(words)
        self.label.append("data-surrounding" not in named and (parent < 0 or self.label[parent]))
        self.depths[tag].append(len(self.open))
        if tag not in INLINE and tag != "p":
            self.walls.append(len(self.open))
        self.open.append(len(self.tag) - 1)

    def innermost(self, tags: Iterable[str]) -> int:
        """The depth of the last opened element with one of the tags; 0 if there is none below the root."""
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0)

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.tag[self.open.pop()]].pop()
        while self.walls[-1] >= depth:
            self.walls.pop()

    def end_head(self) -> None:
        """Close an open head, unless a hidden part of it holds what follows."""
        if len(self.open) > 1 and self.tag[self.open[1]] == "head":
            if not self.innermost(("noscript", "template")):
                self.pieces.append((-1, ""))
                self.close_to(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS and tag not in ("html", "head"):
            self.end_head()
        if tag in ("html", "body"):
            return
        block = tag not in INLINE
        if block:
            self.pieces.append((-1, ""))
        ends = SELF_CLOSING.get(tag, {"p"} if block else ())
        depth = self.innermost(ends)
        if depth and depth >= self.walls[-1]:
            self.close_to(depth)
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag not in EMPTY:
            self.add(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((-1, ""))
        depth = self.innermost((tag,))
        if depth:
            self.close_to(depth)

    def handle_data(self, data: str) -> None:
        if self.tag[self.open[-1]] == "head" and data.strip():
            self.end_head()
        self.pieces.append((self.open[-1], data))


def _parse(html: str) -> _Page:
    page = _Page()
    # A tag that begins after the last ">" never ends.
    cut_off = _TAG_START.search(html, html.rfind(">") + 1)
    page.feed(html[: cut_off.start()] if cut_off else html)
    page.close()
    return page


def _features(page: _Page) -> np.ndarray:
    """One row per element."""
    n = len(page.tag)
    chars, links, marks = np.zeros(n), np.zeros(n), np.zeros(n)
    depth, hidden = [0] * n, [False] * n
    above_bad, above_good = [0] * n, [0] * n
    bad = [len(w & SURROUNDING_WORDS) for w in page.words]
    good = [len(w & TEXT_WORDS) for w in page.words]
    linked = [False] * n
    for i in range(1, n):
        p = page.parent[i]
        depth[i] = depth[p] + 1
        above_bad[i], above_good[i] = above_bad[p] + bad[p], above_good[p] + good[p]
        linked[i] = linked[p] or page.tag[i] == "a"
        hidden[i] = hidden[p] or page.tag[i] in HIDDEN
    for i, text in page.pieces:
        if i >= 0 and not hidden[i]:
            size = len(text.strip())
            chars[i] += size
            links[i] += size * linked[i]
            marks[i] += text.count(".") + text.count(",")
    tags, bad_below = np.ones(n), np.zeros(n)
    for i in range(n - 1, 0, -1):
        p = page.parent[i]
        for total in (chars, links, marks, tags):
            total[p] += total[i]
        bad_below[p] += bad_below[i] + (bad[i] > 0)
    parent = np.array(page.parent)
    siblings = np.bincount(parent[1:], minlength=n)
    place, seen = np.zeros(n), np.zeros(n)
    for i in range(1, n):
        place[i] = seen[parent[i]]
        seen[parent[i]] += 1
    among = np.where(parent >= 0, siblings[parent], 1)
    beside = np.where(parent >= 0, (chars[parent] - chars) / np.maximum(among - 1, 1), 0)
    return np.column_stack([
        np.minimum(bad, 1), np.minimum(good, 1), np.minimum(above_bad, 1), np.minimum(above_good, 1),
        np.log1p(chars), links / np.maximum(chars, 1), marks / np.maximum(chars, 1), np.log1p(chars / tags),
        depth, np.log1p(among), place / among, np.log1p(np.maximum(beside, 0)), bad_below / tags,
        [t in ("p", "pre", "blockquote") for t in page.tag], [t in ("li", "ul", "ol", "a") for t in page.tag],
    ]).astype(np.float64)


def _layout(rng: random.Random) -> str:
    """A made-up page with the usual parts; those around the main text are marked for training."""
    letters = "abcdefghijklmnopqrstuvwxyz"

    def sentence(low: int, high: int) -> str:
        words = ["".join(rng.choices(letters, k=rng.randint(1, 10))) for _ in range(rng.randint(low, high))]
        return " ".join(words).capitalize() + "."

    def wrapped(tag_names: str, class_names: str, inner: str, mark: str = "") -> str:
        if rng.random() < 0.4:
            tag, attributes = rng.choice(tag_names.split()), ""
        else:
            tag = rng.choice(("div", "div", "section"))
            name = rng.choice(class_names.split()) + rng.choice(("", "", "-box", "_wrap", "-1", " clear"))
            attributes = f' {rng.choice(("class", "class", "id"))}="{name}"'
        return f"<{tag}{attributes}{mark}>{inner}</{tag}>"

    def surrounding(names: tuple[str, str]) -> str:
        kind = rng.random()
        if kind < 0.4:
            items = "".join(f'<li><a href="#">{sentence(1, 3)}</a></li>' for _ in range(rng.randint(2, 12)))
            inner = f"<ul>{items}</ul>"
        elif kind < 0.6:
            inner = sentence(1, 20)
        else:
            inner = "".join(f"<p>{sentence(2, 40)}</p>" for _ in range(rng.randint(1, 4)))
        return wrapped(*names, inner, " data-surrounding")

    def paragraph() -> str:
        text = sentence(1, 12) if rng.random() < 0.3 else " ".join(sentence(4, 20) for _ in range(rng.randint(1, 6)))
        if rng.random() < 0.1:
            text += f' <a href="#">{sentence(1, 4)}</a>'
        tag = rng.choices(("p", "h1", "h2", "blockquote", "li", "pre", "div"), (70, 6, 8, 3, 6, 1, 6))[0]
        return f"<ul><li>{text}</li></ul>" if tag == "li" else f"<{tag}>{text}</{tag}>"

    parts = (
        ("nav", "nav menu navigation navbar breadcrumbs"), ("header", "header masthead banner"),
        ("aside", "sidebar widget related"), ("aside", "notice cookie-consent alert newsletter"),
        ("aside", "ad ads advert sponsored promo"), ("form", "search login subscribe"),
    )
    before = [surrounding(rng.choice(parts)) for _ in range(rng.randint(1, 4))]
    after = [surrounding(rng.choice(parts + (("footer", "comments discussion replies"),))) for _ in range(rng.randint(0, 3))]
    after.append(surrounding(("footer", "footer colophon copyright")))
    text = [paragraph() for _ in range(rng.randint(1, 14))]
    if rng.random() < 0.3:
        text.insert(rng.randint(0, len(text)), surrounding(rng.choice(parts)))
    main = "".join(text)
    if rng.random() < 0.9:
        main = wrapped("article main", "article content post entry story main-content post-body", main)
    page = "".join(before) + main + "".join(after)
    return f'<div id="page">{page}</div>' if rng.random() < 0.3 else page


def _flat(node) -> list[tuple[int, float, int, int, float]]:
    """A fitted tree as rows of feature, threshold, left, right and value; leaves have feature -1."""
    rows: list = []

    def visit(n) -> int:
        at = len(rows)
        rows.append(None)
        if n.subtreeDepth() == 0:
            rows[at] = (-1, 0.0, at, at, n.prediction())
        else:
            split = n.split()
            rows[at] = (split.featureIndex(), split.threshold(), visit(n.leftChild()), visit(n.rightChild()), 0.0)
        return at

    visit(node)
    return rows


class TextModel:
    """Boosted trees in a form that scores all elements of many pages at once."""

    def __init__(self, trees: list, weights: list[float]) -> None:
        self.trees = [tuple(np.array(c) for c in zip(*tree)) for tree in trees]
        self.weights = weights

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for (feature, threshold, left, right, value), weight in zip(self.trees, self.weights):
            at = np.zeros(len(features), dtype=np.int64)
            for _ in range(DEPTH):
                at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
            total += weight * value[at]
        return 2 * total

    def text(self, html: str | None) -> str:
        return self.texts([html])[0]

    def texts(self, pages: list[str | None]) -> list[str]:
        parsed = [_parse(html or "") for html in pages]
        features = [_features(page) for page in parsed]
        odds = np.split(self.log_odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
        return [_main_text(page, gain.tolist()) for page, gain in zip(parsed, odds)]


def _main_text(page: _Page, gain: list[float]) -> str:
    """The text of the likeliest set of elements that holds every element's ancestors."""
    for i in range(len(gain) - 1, 0, -1):
        if page.tag[i] in HIDDEN:
            gain[i] = -math.inf
        elif gain[i] > 0:
            gain[page.parent[i]] += gain[i]
    kept = [True] * len(gain)
    for i in range(1, len(gain)):
        kept[i] = kept[page.parent[i]] and gain[i] > 0
    blocks, current = [], []
    for i, text in [*page.pieces, (-1, "")]:
        if i >= 0:
            if kept[i]:
                current.append(text)
        elif current:
            blocks.append(" ".join("".join(current).split()))
            current = []
    return "\n".join(block for block in blocks if block)


def fit_text_model(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 7) -> TextModel:
    """Train the trees on composed layouts; the same seed gives the same model."""
    rng = random.Random(seed)
    rows = []
    for _ in range(pages):
        page = _parse(_layout(rng))
        rows += [(float(label), Vectors.dense(f)) for label, f in list(zip(page.label, _features(page)))[1:]]
    examples = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(examples)
    return TextModel([_flat(tree._call_java("rootNode")) for tree in model.trees], list(model.treeWeights))


def main_text(model: TextModel, html: Column) -> Column:
    """The main text of a column of pages: one line per block."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pages = list(batch)
            yield pd.Series([t for i in range(0, len(pages), 64) for t in model.texts(pages[i : i + 64])], dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "string")(html)
