"""Main text of web pages, chosen by boosted trees over the nodes of a page."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.units import hash_sample

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)", re.S)
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in (
    "script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "button")}
VOID = {"br", "hr", "img", "input", "link", "meta", "area", "base", "col", "embed", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# A start tag of these ends an open paragraph.
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4",
            "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ATTRIBUTE = re.compile(r"(?:class|id|role|aria-label|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
SPACE = re.compile(r"\s+")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Kinds of page parts: the tags and the attribute words that usually mark them.
KINDS = {
    "content": ("article main", "article content body entry main post story text"),
    "menu": ("nav menu", "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager tabs"),
    "header": ("header", "header masthead banner topbar logo branding"),
    "footer": ("footer", "footer copyright legal colophon bottom"),
    "side": ("aside", "sidebar aside widget related recommended trending popular complementary rail more"),
    "notice": ("dialog", "cookie cookies consent gdpr notice alert modal popup overlay newsletter subscribe signup"),
    "advert": ("", "adsbygoogle ad ads advert advertisement adsense sponsor sponsored promo promotion"),
    "form": ("form fieldset", "form search login contact"),
    "share": ("", "share sharing social follow"),
    "comment": ("", "comment comments reply replies discussion disqus respond"),
}
WORDS = {w: i for i, (_, words) in enumerate(KINDS.values()) for w in words.split()}
TAGS = {t: i for i, (tags, _) in enumerate(KINDS.values()) for t in tags.split()}


class Node:
    """An element or a piece of text of a page."""

    __slots__ = ("tag", "kinds", "parent", "text", "children")

    def __init__(self, tag: str, attributes: str, parent: Node | None, text: str = ""):
        self.tag, self.parent, self.text, self.children = tag, parent, text, []
        self.kinds = {TAGS[tag]} if tag in TAGS else set()
        # A heading is named for what it says, so that links can point to it.
        for value in ATTRIBUTE.findall(attributes) if attributes and tag not in HEADINGS else ():
            # The last known word of a name says what the part is, as in "post-footer".
            for name in value.split():
                words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
                self.kinds.update([WORDS[w] for w in words if w in WORDS][-1:])


def parse(html: str) -> list[Node]:
    """All nodes in page order, the root first. Unclosed and stray tags are tolerated."""
    root = Node("html", "", None)
    nodes, at, now = [root], 0, root
    while match := TOKEN.match(html, at):
        at = match.end()
        closing, tag, attributes, text = match.groups()
        if text is not None:
            nodes.append(Node("", "", now, text))
            now.children.append(nodes[-1])
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            node = now
            while node is not None and node.tag != tag:
                node = node.parent
            if node is not None and node.parent is not None:
                now = node.parent
            continue
        if tag in ("html", "body"):
            continue
        if tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        ends = ({"p"} if tag in CLOSES_P else set()) | SAME.get(tag, set())
        node = now
        while ends and node.parent is not None and (node.tag in INLINE or node.tag in ends):
            if node.tag in ends:
                now = node.parent
            node = node.parent
        node = Node(tag, attributes, now)
        now.children.append(node)
        nodes.append(node)
        if tag not in VOID and not attributes.endswith("/"):
            now = node
    return nodes


def part_kinds(nodes: list[Node]) -> tuple[list[set[int]], set[int]]:
    """What each node is marked as, and which nodes are layout: parts with over half of the page's text.

    Layout is no page furniture, whatever its name says.
    """
    size = {id(n): len(n.text.strip()) for n in nodes}
    for n in reversed(nodes[1:]):
        size[id(n.parent)] += size[id(n)]
    most = size[id(nodes[0])] / 2
    layout = {i for i, n in enumerate(nodes) if size[id(n)] > most}
    return [n.kinds & {0} if i in layout else n.kinds for i, n in enumerate(nodes)], layout


def in_furniture(x: np.ndarray) -> np.ndarray:
    """Which rows of `features` are marked as anything but content, themselves or by a part around them."""
    return x[:, -2 * len(KINDS):].reshape(-1, 2, len(KINDS))[:, :, 1:].any(axis=(1, 2))


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node: its subtree's size, density and links, depth, siblings and marked kinds."""
    index = {id(n): i for i, n in enumerate(nodes)}
    up = np.array([index[id(n.parent)] if n.parent else -1 for n in nodes])
    # Characters, words, linked characters, tags, paragraphs, sentence marks.
    sums, depth, kinds, marks = [], [], [], []
    linked: list[bool] = []
    own, layout = part_kinds(nodes)
    for n, above, marked in zip(nodes, up, own):
        linked.append(n.tag == "a" or above >= 0 and linked[above])
        # Parts with most of the page's text do not count, so a frame around the page changes nothing.
        depth.append(depth[above] + (above not in layout) if above >= 0 else 0)
        inherited = kinds[above] | own[above] if above >= 0 else set()
        kinds.append(inherited)
        marks.append([k in marked for k in range(len(KINDS))] + [k in inherited for k in range(len(KINDS))])
        text = n.text
        size = len(text.strip()) if text else 0
        stops = text.count(".") + text.count("!") + text.count("?") if text else 0
        sums.append((size, text.count(" ") + 1 if size else 0, size * linked[-1], n.tag != "", n.tag == "p", stops))
    sums, depth, kinds = np.array(sums, float), np.array(depth, float), np.array(marks, float)
    for i in range(len(nodes) - 1, 0, -1):
        sums[up[i]] += sums[i]
    whole, above = np.maximum(sums[0], 1), np.maximum(sums[up], 1)
    siblings = np.array([len(n.parent.children) if n.parent else 1 for n in nodes])
    size = np.maximum(sums[:, 0], 1)
    return np.column_stack([
        np.log1p(sums[:, 0]), sums[:, 0] / whole[0], sums[:, 0] / above[:, 0], size / np.maximum(sums[:, 3], 1),
        sums[:, 2] / size, sums[:, 4], sums[:, 5] / np.maximum(sums[:, 1], 1), size / np.maximum(sums[:, 1], 1),
        depth, siblings, np.arange(len(nodes)) / len(nodes), kinds])


class BoostedTrees:
    """Gradient-boosted regression trees for a yes-or-no label, over features cut into bins."""

    def __init__(self, rounds: int = 25, depth: int = 4, rate: float = 0.3, bins: int = 32):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)])
        self.trees, score = [], np.zeros(len(y))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p)
            # Complete trees: a feature and a cut for each inner node, a value for each leaf.
            feature, cut = np.zeros(2 ** self.depth - 1, int), np.full(2 ** self.depth - 1, np.inf)
            leaf = np.zeros(len(y), int)
            for level in range(self.depth):
                first, width = 2 ** level - 1, 2 ** level
                best = np.zeros(width)
                for f, edges in enumerate(cuts):
                    cells = leaf * (self.bins + 1) + binned[:, f]
                    g, h = (np.bincount(cells, v, width * (self.bins + 1)).reshape(width, -1).cumsum(axis=1) for v in (slope, curve))
                    gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    at = gain[:, :len(edges)].argmax(axis=1)
                    for node in np.flatnonzero(gain[np.arange(width), at] > best + 1e-6):
                        best[node] = gain[node, at[node]]
                        feature[first + node], cut[first + node] = f, edges[at[node]]
                leaf = 2 * leaf + (x[np.arange(len(y)), feature[first + leaf]] > cut[first + leaf])
            g, h = (np.bincount(leaf, v, 2 ** self.depth) for v in (slope, curve))
            value = self.rate * g / (h + 1)
            self.trees.append((feature, cut, value))
            score += value[leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        rows, score = np.arange(len(x)), np.zeros(len(x))
        for feature, cut, value in self.trees:
            leaf = np.zeros(len(x), int)
            for level in range(self.depth):
                node = 2 ** level - 1 + leaf
                leaf = 2 * leaf + (x[rows, feature[node]] > cut[node])
            score += value[leaf]
        return score


def marked_labels(nodes: list[Node]) -> np.ndarray:
    """1 for nodes inside a part marked as content and no other kind, else 0; for pages with such marks."""
    found = np.zeros(len(nodes))
    index, own = {id(n): i for i, n in enumerate(nodes)}, part_kinds(nodes)[0]
    for i, n in enumerate(nodes[1:], 1):
        other = bool(own[i] - {0})
        found[i] = -1 if other or found[index[id(n.parent)]] < 0 else max(found[index[id(n.parent)]], 0 in own[i])
    return (found > 0).astype(float)


def disguise(nodes: list[Node], random: np.random.Generator) -> None:
    """Move a page's parts to other kinds of markup, so that the trees learn more than one template.

    Parts keep or lose their marks at random, and menus, adverts and footers swap the kind of
    page furniture they are marked as; text and shape stay. Some unmarked parts become furniture,
    as comments and teasers read like main text.
    """
    for n in nodes:
        if n.kinds == {0}:
            n.kinds = {0} if random.random() < 0.6 else set()
        elif n.kinds:
            n.kinds = {int(random.integers(1, len(KINDS)))} if random.random() < 0.85 else set()
        elif n.tag and n.tag not in INLINE and random.random() < 0.15:
            n.kinds = {int(random.integers(1, len(KINDS)))}


def train(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", most: int = 600) -> BoostedTrees:
    """Learn from about ``most`` pages, picked by a hash of their id, whose markup names its parts.

    Such pages label their own nodes, all of which are used: as they are and with their marks changed.
    """
    rows = hash_sample(pages.where(F.col(html_col).isNotNull()), id_col, most).select(html_col)

    def nodes_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for html in frame[html_col]:
                nodes = parse(html)
                labels = marked_labels(nodes)
                random = np.random.default_rng(len(html))
                if labels.any():
                    for changed in range(3):
                        if changed:
                            kept = [n.kinds for n in nodes]
                            disguise(nodes, random)
                        x = features(nodes)
                        found.append(np.column_stack([labels * ~in_furniture(x), x]).astype(np.float32).tobytes())
                        if changed:
                            for n, kinds in zip(nodes, kept):
                                n.kinds = kinds
            yield pd.DataFrame({"rows": found})

    sample = rows.repartition(16).mapInPandas(nodes_of, "rows binary").collect()
    if not sample:
        return BoostedTrees(rounds=0).fit(np.zeros((1, 1)), np.zeros(1))
    table = np.frombuffer(b"".join(sorted(r.rows for r in sample)), np.float32).reshape(-1, 1 + features(parse("")).shape[1])
    table = table.astype(float)
    return BoostedTrees().fit(table[:, 1:], table[:, 0])


def choose(nodes: list[Node], score: np.ndarray) -> np.ndarray:
    """Which text pieces to keep, so that no part contradicts the part it stands in.

    Each element is dropped or kept with all it holds, or it leaves the choice to its children,
    whichever gives the highest sum of scores, weighted by their text. A part marked as page
    furniture is dropped, unless it is layout or holds a part marked as content. One marked as
    content is kept whole if any of it is.
    """
    index = {id(n): i for i, n in enumerate(nodes)}
    own = np.array([score[i] * len(n.text.strip()) if not n.tag else 0.0 for i, n in enumerate(nodes)])
    total, best = own.copy(), np.where(own > 0, own, 0.0)
    size = np.array([float(len(n.text.strip())) for n in nodes])
    whole = np.array([not n.tag for n in nodes])
    furniture = np.array([bool(kinds - {0}) and 0 not in kinds for kinds in part_kinds(nodes)[0]])
    holds = np.array([0 in n.kinds for n in nodes])
    for i in range(len(nodes) - 1, 0, -1):
        holds[index[id(nodes[i].parent)]] |= holds[i]
    furniture &= ~holds
    for i in range(len(nodes) - 1, 0, -1):
        n = nodes[i]
        if furniture[i]:
            continue
        if n.tag:
            together = total[i] + score[i] * size[i]
            whole[i] = together >= best[i] or 0 in n.kinds and best[i] > 0
            best[i] = max(best[i], together)
        up = index[id(n.parent)]
        total[up] += total[i]
        size[up] += size[i]
        best[up] += max(best[i], 0.0)
    kept = np.zeros(len(nodes), bool)
    dropped = furniture.copy()
    for i, n in enumerate(nodes[1:], 1):
        up = index[id(n.parent)]
        dropped[i] |= dropped[up] or not kept[up] and best[i] <= 0
        kept[i] = not dropped[i] and (kept[up] or whole[i])
    return kept


def main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    """The kept text of each page: one space for white space inside a block and between blocks.

    Where nothing looks like main text, all text outside of marked page furniture is taken.
    """
    parsed = [parse(html) for html in pages]
    scores = trees.predict(np.vstack([features(nodes) for nodes in parsed])) if parsed else np.zeros(0)
    texts, at = [], 0
    for nodes in parsed:
        score, at = scores[at:at + len(nodes)], at + len(nodes)
        kept = choose(nodes, score)
        if not kept.any():
            kept = choose(nodes, np.ones(len(nodes)))
        pieces, blocks, last = [], {}, None
        for n, k in zip(nodes, kept):
            # The block around a node; text of another block than the text before it is parted from that.
            blocks[id(n)] = block = blocks[id(n.parent)] if n.parent and (not n.tag or n.tag in INLINE) else id(n)
            if n.tag:
                pieces.append("" if n.tag in INLINE else " ")
            elif k:
                pieces.append(unescape(n.text) if block == last else " " + unescape(n.text))
                last = block
        texts.append(SPACE.sub(" ", "".join(pieces)).strip())
    return texts


def extract_main_text(pages: DataFrame, trees: BoostedTrees, html_col: str = "html") -> DataFrame:
    """Add ``text``, the page's main text, and ``n_chars`` to all columns but the html.

    A null or empty page has an empty text, and so has one without main text.
    """
    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        htmls = pages.fillna("").tolist()
        return pd.Series([t for i in range(0, len(htmls), 100) for t in main_texts(htmls[i:i + 100], trees)], dtype=object)

    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*others, text(html_col).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, train(pages))
