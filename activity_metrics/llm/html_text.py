"""Main text of web pages by a tree-structured graphical model.

Every element of a page is a node that is either content or not.  A node's own
look (tag, class names, length, links) speaks for one or the other, and so do
its parent and children: potentials on the edges say how often a content element
lies in a content element.  Messages passed from the leaves to the root and back
(sum-product) give each element's exact probability, and the text of content
elements is kept.

Menus, forms, asides, comments, notices and the like are known by their tags and common
class names, also by names that no training page has.  They can't be content, nor can
what lies in them.

The model is fitted on pages that mark up their article; a share of the training
pages is read with that markup hidden, so that pages without it work too.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_metrics.llm.compression import bounded_sample
from activity_metrics.sources.tables import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME = re.compile(r"[a-z]+")
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
RAW_ENDS = {tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>", re.I) for tag in RAW}
# Elements whose text is a block of its own; all others run on within a block.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# An element that begins closes open ones of these kinds, up to the listed limits.
CLOSES = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}
ARTICLE = frozenset(("article", "main"))
NOT_CONTENT = frozenset("nav header footer aside form script style noscript template iframe svg button select head title".split())
NOT_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus "
    "footer header login menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe teaser "
    "toolbar widget".split())
# Log-odds of an element that can't be content.
IMPOSSIBLE = -1000.0


@dataclass
class Node:
    """One element: its place in the tree, its names and the text directly in it."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    characters: int = 0
    linked: int = 0
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Node], list[tuple[int, int, str]]]:
    """The elements in page order, and texts as (element, block number, text).

    Unclosed and wrongly nested elements are closed where browsers close them in
    the common cases: a block ends an open paragraph, an item ends the item
    before it, and an end tag without a start is ignored.  What scripts and the like
    hold is passed over up to their own end tag, or to the end of the page.
    """
    nodes, stack, texts, block, at = [Node("html", -1)], [0], [], 0, 0
    while token := TOKEN.match(page, at):
        at, tag = token.end(), token[2]
        if tag is None:
            if not token[0].startswith(("<!", "<?")):
                texts.append((stack[-1], block, token[0]))
            continue
        tag, closing = tag.lower(), bool(token[1])
        if tag in BLOCKS:
            block += 1
        if tag == "br" and not closing:
            texts.append((stack[-1], block, " "))
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if nodes[stack[depth]].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in RAW:
            if not (tag == "svg" and token[0].endswith("/>")):
                end = RAW_ENDS[tag].search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in EMPTY or tag == "html":
            continue
        kinds, limits = CLOSES.get(tag, ((), ()))
        if tag in BLOCKS and not kinds:
            kinds, limits = ("p",), BLOCKS - {"p"}
        for depth in range(len(stack) - 1, 0, -1):
            if nodes[stack[depth]].tag in kinds:
                del stack[depth:]
                break
            if nodes[stack[depth]].tag in limits:
                break
        names: list[str] = []
        for attribute in ATTRIBUTE.finditer(token[3]):
            names += NAME.findall((attribute[2] or attribute[3] or attribute[4] or "").lower())
        nodes[stack[-1]].children.append(len(nodes))
        nodes.append(Node(tag, stack[-1], tuple(names)))
        stack.append(len(nodes) - 1)
    for node, _, text in texts:
        size = len(text.strip())
        nodes[node].characters += size
    for i in range(len(nodes) - 1, 0, -1):
        node, above = nodes[i], nodes[nodes[i].parent]
        above.characters += node.characters
        above.linked += node.characters if node.tag == "a" else node.linked
    return nodes, texts


def features(node: Node, hidden: bool = False) -> list[str]:
    """What a node looks like by itself; ``hidden`` leaves out article markup."""
    tag = "div" if hidden and node.tag in ARTICLE else node.tag
    size = min(6, node.characters.bit_length() // 2)
    links = 4 * node.linked // max(1, node.characters)
    return [f"tag {tag}", f"size {size}", f"links {links}", *(f"name {n}" for n in set(node.names))]


def excluded(nodes: list[Node]) -> list[bool]:
    """Which elements can't be content, by their tag or names or those of an element around them.

    Names often stand on wrappers of the whole page ("with-sidebar"), and some pages
    lie in a form.  Such an element isn't excluded if it holds the page's article
    or, on pages without article markup, most of the text.
    """
    by_name = [n.tag != "body" and not NOT_CONTENT_NAMES.isdisjoint(n.names) for n in nodes]
    holds = [n.tag in ARTICLE and not named for n, named in zip(nodes, by_name)]
    marked = any(holds)
    for i in range(len(nodes) - 1, 0, -1):
        holds[nodes[i].parent] |= holds[i]
    out: list[bool] = []
    for node, named, article in zip(nodes, by_name, holds):
        wraps = article if marked else 2 * node.characters > nodes[0].characters
        own = node.tag in NOT_CONTENT and node.tag != "form" or (named or node.tag == "form") and not wraps
        out.append(own or node.parent >= 0 and out[node.parent])
    return out


def marked_content(nodes: list[Node]) -> list[bool] | None:
    """Which elements are content by the page's own markup, or None without any."""
    if not any(n.tag in ARTICLE for n in nodes):
        return None
    inside: list[bool] = []
    for node, out in zip(nodes, excluded(nodes)):
        above = node.parent >= 0 and inside[node.parent]
        inside.append(not out and (above or node.tag in ARTICLE))
    return inside


@dataclass
class PageModel:
    """Log-odds of each feature, and log potentials by (parent, child) state."""

    odds: dict[str, float]
    edges: np.ndarray
    root: float

    def marginals(self, nodes: list[Node]) -> np.ndarray:
        """Each element's probability of being content, by sum-product."""
        own = [IMPOSSIBLE if out else sum(self.odds.get(f, 0.0) for f in features(n)) for n, out in zip(nodes, excluded(nodes))]
        own[0] += self.root
        e00, e01, e10, e11 = self.edges.ravel().tolist()
        both = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
        up = own[:]  # log-odds of a node from itself and all below it
        message = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            message[i] = both(e10, e11 + up[i]) - both(e00, e01 + up[i])
            up[nodes[i].parent] += message[i]
        whole = up[:]
        for i in range(1, len(nodes)):
            rest = whole[nodes[i].parent] - message[i]
            whole[i] = up[i] + both(e01, e11 + rest) - both(e00, e10 + rest)
        return 1 / (1 + np.exp(-np.clip(whole, -50, 50)))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for number, page in zip(batch["page_id"], batch["html"]):
            nodes, _ = parse(page)
            states = marked_content(nodes)
            if states is None:
                continue
            for node, state in zip(nodes, states):
                counts.update((f, state) for f in features(node, hidden=number % 4 == 0))
                counts["nodes", state] += 1
                if node.parent >= 0:
                    counts[f"edge {int(states[node.parent])}", state] += 1
        yield pd.DataFrame([(f, s, n) for (f, s), n in counts.items()], columns=["feature", "content", "n"])


def learn_pages(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html", most_pages: int = 2000) -> PageModel:
    """Fit on about ``most_pages`` pages that have an article or main element.

    Within it, everything is content but menus, asides, forms and the like.
    Pages with nulls are left out; without any page the model knows nothing and
    keeps no text.
    """
    rows = (pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html"), F.lit(1).alias("one"))
            .filter("page_id is not null and html is not null"))
    found = (bounded_sample(rows, "page_id", "one", most_pages).select("page_id", "html")
             .mapInPandas(_count, "feature string, content boolean, n long")
             .groupBy("feature", "content").agg(F.sum("n").alias("n")).filter("n > 1").collect())
    counts = {(r["feature"], r["content"]): r["n"] for r in found}
    count = lambda f, s: counts.get((f, s), 0) + 0.5
    names = {f for f, _ in counts if f != "nodes" and not f.startswith("edge ")}
    prior = np.log(count("nodes", True) / count("nodes", False))
    odds = {f: float(np.log(count(f, True) / count(f, False)) - prior) for f in names}
    edges = np.array([[count(f"edge {p}", bool(s)) for s in (0, 1)] for p in (0, 1)])
    return PageModel(odds, np.log(edges / edges.sum(axis=1, keepdims=True)), -5.0)


def main_text(page: str | None, model: PageModel) -> str:
    """The content of a page: blocks in page order, one a line."""
    nodes, texts = parse(page or "")
    content = model.marginals(nodes) > 0.5
    blocks: dict[int, list[str]] = {}
    for node, block, text in texts:
        if content[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, model: PageModel, *, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every row's whole page.

    Null and empty pages, and pages without content, have an empty text.  Repeated
    rows are read each on their own.  Besides the id and the page, ``url`` is needed;
    other columns don't matter.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, shared.value) for page in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return (pages.select(F.col(id_col).alias("page_id"), "url", F.col(html_col).alias("html"))
            .mapInPandas(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every one of ``pages``."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, learn_pages(pages))
