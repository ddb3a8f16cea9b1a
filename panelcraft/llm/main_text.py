"""Main text of web pages, by a linear-chain conditional random field.

A page is a chain of leaf blocks of its document tree.  Each block has features of its
ancestors (tags, class and id words), of its place in the tree beside the part that holds
most prose, and of its text.  The model is trained on labelled pages,
many of them without telling names, and the Viterbi algorithm finds the best chain of labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.page_layouts import labelled_pages

#: Elements inside a line of text; all others end the block before them.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small "
             "span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = set("script style template noscript head title svg math iframe object select textarea".split())
#: An opening tag ends an open element of these, as their end tags may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold a single block or a row of them, not a part of the page.
TEXT_LEVEL = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table tbody thead tfoot tr td th figure "
                 "figcaption address hr".split())
NAME_WORDS = re.compile(r"[a-z]+")
#: Names such as has-sidebar tell what an element contains or lacks, not what it is.
ABOUT_CONTENT = re.compile(r"(has|with|no|without|show|hide)[-_]")
#: A link's text is no prose, nor is a block with fewer characters.
PROSE_CHARS = 40
#: Features of the innermost part only; all others also hold for what is inside an element.
PLACES = frozenset(("heart", "in heart", "around heart", "apart", "with title", "no title", "much prose", "some prose",
                    "no prose"))


class Node:
    """An element outside lines of text: its parent, its names, and what the page holds in it."""

    __slots__ = ("parent", "tag", "names", "part", "own", "inner", "all", "title", "inside", "around", "features")

    def __init__(self, parent: Node | None, tag: str, names: tuple[str, ...]):
        self.parent, self.tag, self.names = parent, tag, names
        self.part = parent.part if parent and tag in TEXT_LEVEL else self
        self.own = self.inner = self.all = 0
        self.title = self.inside = self.around = False
        self.features: frozenset[str] = frozenset()


class Blocks(HTMLParser):
    """Collects a page's elements and its leaf blocks as (element, text, characters inside links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(None, "", ())]
        self.found: list[tuple[Node, str, int]] = []
        self.open: list[tuple[str, Node]] = []
        self.counts: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = self.hidden = 0

    def node(self) -> Node:
        return self.open[-1][1] if self.open else self.nodes[0]

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.found.append((self.node(), text, self.linked))
            self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            if tag == "body":  # ends a head that was left open
                self._close_to("head")
            closes = CLOSES.get(tag, {"p"})
            if any(self.counts[c] for c in closes):
                for i in range(len(self.open) - 1, -1, -1):
                    name = self.open[i][0]
                    if name in closes:
                        self._cut(i)
                        break
                    if name not in INLINE and name not in {"p", "td", "th"}:
                        break
        if tag in VOID:
            return
        node = self.node()
        if tag not in INLINE:
            given = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
            words = (w for name in given if not ABOUT_CONTENT.match(name) for w in NAME_WORDS.findall(name))
            node = Node(node, tag, (tag, *(f".{w}" for w in words)))
            self.nodes.append(node)
        self.open.append((tag, node))
        self.counts[tag] += 1
        self.hidden += tag in HIDDEN

    def _cut(self, i: int) -> None:
        """Ends the open elements from the i-th on."""
        for tag, _ in self.open[i:]:
            self.hidden -= tag in HIDDEN
            self.counts[tag] -= 1
        del self.open[i:]

    def _close_to(self, tag: str) -> None:
        if self.counts[tag]:
            i = len(self.open) - 1
            while self.open[i][0] != tag:
                i -= 1
            self._cut(i)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        self._close_to(tag)

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            if self.counts["a"]:
                self.linked += len(data)

    def parse_marked_section(self, i, report=1):  # an unknown <![...]> is a comment
        return self.parse_bogus_comment(i)


def _describe(nodes: list[Node], blocks: list[tuple[Node, str, int]]) -> None:
    """Sets the features of all elements.  The heart of a page is the part with most prose in
    it or directly below it."""
    for node, text, linked in blocks:
        size = len(text) - linked
        node.all += size
        if size >= PROSE_CHARS:
            node.part.own += size
        node.title |= node.tag == "h1"
    for node in reversed(nodes[1:]):  # children come after their parents
        node.parent.all += node.all
        node.parent.title |= node.title
        if node.part is node:
            node.parent.part.inner += node.own
    heart = max(nodes, key=lambda n: 2 * n.own + n.inner)
    above = heart
    while above := above.parent:
        above.around = True
    heart.inside, half = True, nodes[0].all / 2
    for node in nodes:
        parent, names = node.parent, node.names
        if parent:
            node.inside |= parent.inside
        if node.part is not node:
            kind = ()
        else:
            kind = ("heart" if node is heart else "in heart" if node.inside else "around heart" if node.around else "apart",
                    "with title" if node.title else "no title",
                    "much prose" if 2 * node.own > heart.own else "some prose" if 8 * node.own > heart.own else "no prose")
        if node.all > half:  # such names often describe the whole page
            names = tuple(f"wide {n}" for n in names)
        known = parent.features if parent else node.features
        if kind:
            known = known - PLACES
        new = {*names, *kind}
        node.features = known if new <= known else known | new


def leaf_blocks(html: str) -> list[tuple[frozenset[str], str, int]]:
    """The page's blocks as (features of its elements, text, characters inside links)."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    _describe(parser.nodes, parser.found)
    return [(node.features, text, linked) for node, text, linked in parser.found]


@lru_cache(1000)
def _text_features(bits: int, links: int, end: bool, sign: bool) -> tuple[str, ...]:
    return (f"size {min(7, bits // 2 * 2)}" if bits < 9 else "size long", f"links {('few', 'many', 'all')[links]}",
            "ends a sentence" if end else "no end", "©" if sign else "no ©")


def text_features(text: str, linked: int) -> tuple[str, ...]:
    """Features of a block's text that do not depend on its language."""
    density = linked / len(text)
    return _text_features(min(9, len(text).bit_length()), (density > 0.3) + (density > 0.9), text[-1] in ".!?…。", "©" in text)


class PageModel:
    """Weights of two labels (0 other, 1 main text): for features of a block and for steps
    from one label to the next."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps.tolist()
        self.score = lru_cache(50_000)(self._score)

    def __reduce__(self):
        return PageModel, (self.weights, np.array(self.steps))

    def _score(self, features: frozenset[str] | tuple[str, ...]) -> float:
        return sum(self.weights.get(f, 0.0) for f in features)

    def main_text(self, html: str) -> str:
        """Blocks labelled as main text, in page order, one per line."""
        blocks = leaf_blocks(html)
        (s00, s01), (s10, s11) = self.steps
        other, main, back = 0.0, 0.0, []
        for path, text, linked in blocks:
            score = self.score(path) + self.score(text_features(text, linked))
            from_other, from_main = main + s10 > other + s00, main + s11 >= other + s01
            back.append((from_other, from_main))
            other, main = max(other + s00, main + s10), max(other + s01, main + s11) + score
        label, kept = main > other, []
        for (_, text, _), came_from in zip(reversed(blocks), reversed(back)):
            if label:
                kept.append(text)
            label = came_from[label]
        return "\n".join(reversed(kept))


def train(rounds: int = 30, rate: float = 0.3, decay: float = 1e-4) -> PageModel:
    """Maximise the likelihood of the labelled pages by adaptive gradient ascent, the
    expected labels coming from the forward-backward algorithm.  The weights are averages over
    the second half of the rounds, as single pages sway the last ones."""
    names: dict[str, int] = {"bias": 0}
    chains = []
    for page in labelled_pages():
        blocks, labels = leaf_blocks("".join(f"{m}<!--{n}-->" for m, n in page)), []
        for piece, label in page:
            if label is not None:
                labels += [label] * len(leaf_blocks(piece))
        own = [[names.setdefault(f, len(names)) for f in {"bias", *path, *text_features(text, linked)}]
               for path, text, linked in blocks]
        if len(labels) == len(blocks):
            chains.append((own, np.array(labels)))
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    squares, step_squares = np.full(len(names), 1e-3), np.full((2, 2), 1e-3)
    sums, step_sums = np.zeros(len(names)), np.zeros((2, 2))
    for turn in range(rounds):
        for own, labels in chains:
            n = len(own)
            scores = np.array([[0.0, weights[f].sum()] for f in own])
            forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
            forward[0] = scores[0]
            for i in range(1, n):
                forward[i] = scores[i] + np.logaddexp(*(forward[i - 1][:, None] + steps))
            for i in range(n - 2, -1, -1):
                backward[i] = np.logaddexp(*(steps + scores[i + 1] + backward[i + 1]).T)
            total = np.logaddexp(*forward[-1])
            error = labels - np.exp(forward[:, 1] + backward[:, 1] - total)
            gradient = -decay * weights
            for f, e in zip(own, error):
                gradient[f] += e
            pairs = np.exp(forward[:-1, :, None] + steps + (scores + backward)[1:, None, :] - total)
            step_gradient = -pairs.sum(axis=0) - decay * steps
            np.add.at(step_gradient, (labels[:-1], labels[1:]), 1)
            squares += gradient ** 2
            step_squares += step_gradient ** 2
            weights += rate * gradient / np.sqrt(squares)
            steps += rate * step_gradient / np.sqrt(step_squares)
            if 2 * turn >= rounds:
                sums += weights
                step_sums += steps
    used = len(chains) * (rounds // 2)
    weights, steps = sums / used, step_sums / used
    found = {name: float(weights[i]) for name, i in names.items() if name != "bias"}
    return PageModel(found, steps + np.array([[0, weights[0]]] * 2))


def main_text(html: str | Column, model: PageModel | None = None) -> Column:
    """Main text of a column of pages: its blocks, one per line.  White space inside a
    block becomes one space; a null, empty or textless page gives the empty string."""
    shared = SparkSession.active().sparkContext.broadcast(model or train())

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for batch in batches:
            yield pa.array([own.main_text(h.as_py() or "") for h in batch], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its main text and that text's length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    found = pages.select("page_id", "url", main_text("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
