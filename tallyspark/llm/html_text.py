"""Main text of web pages, by boosted trees over the nodes of the page.

Every element that can hold blocks of text is described by its place in the
page, by the text, links and markup below it, by its siblings and by telling
tokens in its tag and attributes. Boosted trees turn this into the odds that the
element belongs to the article. Decisions are made for the whole page at once:
an article may contain boilerplate, but boilerplate contains no article.

The trees are trained on pages whose parts are known: texts of real pages laid
out anew, with menus, notices, forms, comments and adverts around and inside
the article.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import escape, unescape

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.sampling import hash_sample

#: Elements that start and end blocks of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
#: Elements without text of their own to read.
SILENT = frozenset("button head iframe noscript object option script select style svg template textarea title".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that an opening tag of the same group closes.
_CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                   "th": {"td", "th"}}
_TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Tokens of tags and attributes that tell roles apart; each is a feature.
TOKENS = (
    "article main post entry content story text body nav menu header footer sidebar aside widget related ad ads advert "
    "advertisement sponsored promo banner cookie consent notice alert popup modal comment comments reply discussion form "
    "newsletter subscribe signup login search share social breadcrumb pagination copyright p div section ul ol li table"
).split()
_TOKEN_INDEX = {token: i for i, token in enumerate(TOKENS)}
_NUMBERS = 12


class Node:
    """An element that can hold blocks; ``parts`` are its own texts and child nodes in order."""

    __slots__ = ("tag", "tokens", "parent", "parts", "links", "inline")

    def __init__(self, tag: str, names: str, parent: Node | None):
        self.tag, self.parent, self.parts, self.links, self.inline = tag, parent, [], 0, 0
        self.tokens = {_TOKEN_INDEX[t] for t in (tag, *(n.lower() for n in _TOKEN.findall(names))) if t in _TOKEN_INDEX}


def parse(html: str) -> list[Node]:
    """The page's nodes in order, the root first; broken markup is read as far as it goes."""
    root = at = Node("html", "", None)
    nodes, place, link = [root], 0, 0
    last_end = html.rfind(">")  # past it no tag can end, which is not to be found out again at every "<"
    unclosed: set[str] = set()
    opened: Counter[str] = Counter()

    def add_text(text: str) -> None:
        if text and not text.isspace():
            at.parts.append(text)
            if link:
                at.links += len(text)
        elif text:
            at.parts.append(" ")

    while place <= last_end and (tag := _TAG.search(html, place)):
        add_text(html[place:tag.start()])
        place = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in SILENT:
            if not tag[1] and not tag[3].endswith("/"):
                end = None if name in unclosed else re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, place)
                if end:
                    place = end.end()
                elif name in ("script", "style", "title"):
                    place = len(html)
                else:
                    unclosed.add(name)
            continue
        if name == "a":
            link = 0 if tag[1] else 1
        if name not in BLOCKS:
            at.inline += 1
            if name == "br":
                at.parts.append(" ")
            continue
        if name in ("html", "body") or name in _VOID:
            at.parts.append(None)
            continue
        if tag[1]:
            if opened[name]:
                while at.tag != name:
                    opened[at.tag] -= 1
                    at = at.parent
                opened[name] -= 1
                at = at.parent
            continue
        closed = _CLOSED_BY_NEXT.get(name, ())
        while at.parent and (at.tag == "p" or at.tag in closed):
            opened[at.tag] -= 1
            at = at.parent
        opened[name] += 1
        names = " ".join("".join(m) for m in _NAMES.findall(tag[3])) if "=" in tag[3] else ""
        node = Node(name, names, at)
        at.parts.append(node)
        nodes.append(node)
        at = node
    add_text(html[place:].partition("<!--")[0])
    return nodes


def features(nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Per node its description, and the length of its own text."""
    index = {id(node): i for i, node in enumerate(nodes)}
    size = len(nodes)
    parent = np.array([index[id(n.parent)] if n.parent else 0 for n in nodes])
    own = np.array([sum(len(p) for p in n.parts if isinstance(p, str)) for n in nodes], dtype=float)
    sums = np.column_stack((own, [n.links for n in nodes], [n.inline + 1 for n in nodes], np.ones(size),
                            [sum(p.count(". ") + p.count(", ") for p in n.parts if isinstance(p, str)) for n in nodes]))
    depth, rank, children = np.zeros(size), np.zeros(size), np.zeros(size)
    for i in range(1, size):
        depth[i] = depth[parent[i]] + 1
        rank[i] = children[parent[i]]
        children[parent[i]] += 1
    for i in range(size - 1, 0, -1):
        sums[parent[i]] += sums[i]
    text, links, tags, below, marks = sums.T
    above = sums[parent]
    x = np.zeros((size, _NUMBERS + 2 * len(TOKENS)), dtype=np.float32)
    x[:, :_NUMBERS] = np.column_stack((
        np.log1p(text), np.log1p(own), links / (text + 1), text / (tags + below), marks / (text + 1) * 100, depth, rank,
        children[parent], text / (above[:, 0] + 1), text / (text[0] + 1), np.log1p(text / below), np.arange(size) / size))
    for i, node in enumerate(nodes):
        for token in node.tokens:
            x[i, _NUMBERS + token] = 1
        if i:  # tokens of all elements around it
            x[i, _NUMBERS + len(TOKENS):] = np.maximum(x[parent[i], _NUMBERS + len(TOKENS):],
                                                       x[parent[i], _NUMBERS:_NUMBERS + len(TOKENS)])
    return x, own


def choose(nodes: list[Node], odds: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The likeliest consistent choice of article nodes.

    Down from the root a page is frame, then article, then boilerplate, and
    never turns back. Each node votes with its log odds, weighted by its own
    text; text directly in the frame is boilerplate.
    """
    index = {id(node): i for i, node in enumerate(nodes)}
    vote = odds * np.log1p(own)
    frame, article = -vote.copy(), vote.copy()
    boilerplate = -vote.copy()
    best_in_frame = np.zeros(len(nodes), dtype=int)
    best_in_article = np.zeros(len(nodes), dtype=bool)
    for i in range(len(nodes) - 1, 0, -1):
        up = index[id(nodes[i].parent)]
        states = (boilerplate[i], article[i] - 0.5, frame[i])
        best_in_frame[i] = int(np.argmax(states))
        best_in_article[i] = article[i] >= boilerplate[i] - 0.5
        frame[up] += max(states)
        article[up] += max(article[i], boilerplate[i] - 0.5)
        boilerplate[up] += boilerplate[i]
    state = np.zeros(len(nodes), dtype=int)
    state[0] = 2 if frame[0] >= article[0] else 1
    for i in range(1, len(nodes)):
        up = state[index[id(nodes[i].parent)]]
        state[i] = best_in_frame[i] if up == 2 else int(best_in_article[i]) if up == 1 else 0
    return state == 1


def blocks(nodes: list[Node], chosen: np.ndarray) -> str:
    """The chosen nodes' text: white space as single spaces, blocks set apart by an empty line."""
    found: list[str] = []
    wanted = {id(node) for node, take in zip(nodes, chosen) if take}
    stack = [iter(nodes[0].parts)]
    owners, text = [nodes[0]], []

    def close() -> None:
        block = " ".join(unescape("".join(text)).split())
        if block:
            found.append(block)
        text.clear()

    while stack:
        for part in stack[-1]:
            if isinstance(part, str):
                if id(owners[-1]) in wanted:
                    text.append(part)
            else:
                close()
                if part is not None:
                    stack.append(iter(part.parts))
                    owners.append(part)
                    break
        else:
            close()
            stack.pop(), owners.pop()
    return "\n\n".join(found)


class Trees:
    """Boosted regression trees as arrays, so that many nodes are scored at once."""

    def __init__(self, model):
        self.weights, self.trees = list(model.treeWeights), []
        for tree in model.trees:
            rows, todo = [], [tree._java_obj.rootNode()]
            for node in todo:  # grows while it is read
                if node.getClass().getSimpleName() == "LeafNode":
                    rows.append((-1, 0.0, 0, node.prediction()))
                else:
                    rows.append((node.split().featureIndex(), node.split().threshold(), len(todo), 0.0))
                    todo += [node.leftChild(), node.rightChild()]
            feature, threshold, left, value = (np.array(column) for column in zip(*rows))
            self.trees.append((feature, threshold, left, value))

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for weight, (feature, threshold, left, value) in zip(self.weights, self.trees):
            at = np.zeros(len(x), dtype=int)
            while (inner := feature[at] >= 0).any():
                right = x[rows, np.maximum(feature[at], 0)] > threshold[at]
                at = np.where(inner, left[at] + right, at)
            total += weight * value[at]
        return 2 * total


_CONTENT = ("<article>{}</article>", '<main>{}</main>', '<div class="post-content">{}</div>', '<div id="content">{}</div>',
            '<div class="entry"><div>{}</div></div>', "<section>{}</section>", "<div>{}</div>", '<div class="article-body">{}</div>')
_LINKS = ("<nav><ul>{}</ul></nav>", '<div class="menu"><ul>{}</ul></div>', "<header><ul>{}</ul></header>",
          '<div class="related"><ul>{}</ul></div>', '<div class="breadcrumb">{}</div>', '<aside class="sidebar"><ul>{}</ul></aside>')
_ASIDES = ('<div class="ad">{}</div>', '<div class="advert sponsored"><p>{}</p></div>', "<aside><p>{}</p></aside>",
           '<div class="cookie-notice"><p>{}</p></div>', '<div id="sidebar"><p>{}</p></div>', '<div class="newsletter"><p>{}</p></div>',
           "<form><p>{}</p><input></form>", '<div class="promo banner">{}</div>', '<div class="notice">{}</div>',
           '<div class="share social">{}</div>')
_ENDS = ("<footer>{}</footer>", "<footer><p>{}</p></footer>", '<div class="footer copyright">{}</div>')
_COMMENTS = ('<section class="comments"><h3>{}</h3><div class="comment"><p>{}</p></div></section>',
             '<div id="comments"><ul><li>{}</li><li><p>{}</p></li></ul></div>', '<div class="discussion"><div class="reply">{}{}</div></div>')


def lay_out(texts: list[str], rng: random.Random) -> tuple[list[Node], np.ndarray]:
    """A page made from given texts, and which of its nodes belong to the article.

    Text of the article carries a mark while the page is built, so labels
    follow from where each text went.
    """
    mark = "\ue000"
    words = lambda most: escape(" ".join(rng.choice(texts).split()[:rng.randint(1, most)]))
    aside = lambda: rng.choice(_ASIDES).format(words(25))
    story = [f"<h{rng.randint(1, 2)}>{mark}{words(12)}</h2>"] * rng.randint(0, 1)
    for text in rng.choices(texts, k=rng.randint(1, 12)):
        tag = rng.choices(("p", "div", "blockquote", "h3", "li"), (12, 1, 1, 1, 1))[0]
        body = mark + (words(8) if tag == "h3" else escape(text))
        story.append(f"<ul><li>{body}</li></ul>" if tag == "li" else f"<{tag}>{body}</{tag}>")
    if rng.random() < 0.3:
        story.insert(rng.randint(0, len(story)), aside())
    links = lambda: rng.choice(_LINKS).format("".join(f'<li><a href="#">{words(3)}</a></li>' for _ in range(rng.randint(2, 9))))
    before = [f() for f in rng.choices((links, aside), k=rng.randint(0, 4))]
    after = [f() for f in rng.choices((links, aside), k=rng.randint(0, 3))]
    if rng.random() < 0.4:
        after.insert(0, rng.choice(_COMMENTS).format(words(30), words(40)))
    if rng.random() < 0.8:
        after.append(rng.choice(_ENDS).format("&copy; " + words(14)))
    page = "".join((*before, rng.choice(_CONTENT).format("".join(story)), *after))
    nodes = parse(f'<body><div class="page">{page}</div></body>' if rng.random() < 0.4 else page)
    return nodes, np.array([any(isinstance(p, str) and mark in p for p in n.parts) for n in nodes])


def train(pages: DataFrame, sample_pages: int = 300, layouts: int = 1500) -> Trees:
    """Fit the trees on new layouts of the texts of about ``sample_pages`` pages."""
    spark = pages.sparkSession
    texts: list[str] = []
    for row in hash_sample(pages.where("html <> ''"), "page_id", sample_pages).select("html").collect():
        nodes = parse(row.html)
        texts += [t for t in blocks(nodes, np.ones(len(nodes), dtype=bool)).split("\n\n") if t]
    rng, rows = random.Random(11), []
    for _ in range(layouts):
        nodes, labels = lay_out(texts or ["text"], rng)
        x, own = features(nodes)
        rows += [(float(label), Vectors.dense(row)) for row, label, n in zip(x.astype(float), labels, own) if n > 0]
    rows = spark.createDataFrame(rows, ["label", "features"]).coalesce(2)
    return Trees(GBTClassifier(maxIter=20, maxDepth=4, maxBins=64, stepSize=0.3, seed=5).fit(rows))


def main_text(html: str | None, trees: Trees) -> str:
    if not html:
        return ""
    nodes = parse(html)
    x, own = features(nodes)
    return blocks(nodes, choose(nodes, trees.odds(x), own))


def extract_pages(pages: DataFrame, **training) -> DataFrame:
    """One row per page with its main text.

    Returns ``page_id``, ``url``, ``text`` (empty for a page without any, or a
    null one) and ``n_chars``. Nothing is cut from what was chosen.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train(pages, **training))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda html: main_text(html, shared.value))

    return (pages.select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
