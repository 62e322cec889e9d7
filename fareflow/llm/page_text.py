"""The main text of web pages, split from menus, adverts and other boilerplate by a minimum cut.

A page is cut into blocks of text at its block-level elements. Each block has a cost for being called content
and one for being called boilerplate; together they are a log-odds score from two sources:

* a classifier of its text (words, share of words in links, whether it ends like a sentence), learnt from the
  pages' own blocks whose markup says what they are;
* the markup around it: elements such as ``article`` or ``nav``, and the words in class, id and role.

Neighbours in the page, and blocks that follow each other inside one element, pay for being told apart, the
less the further apart they are in the tree. The labelling with the least total cost is a minimum cut of the
graph that joins the blocks to a content and a boilerplate terminal, found by maximum flow.

Defined results: a null or empty page, or one without content, has an empty text; unclosed elements end with
the page, and an unclosed comment or script hides the rest of it; character references are decoded; white
space within a block becomes one space; blocks are joined by one line feed in page order; an empty table
works, and without any marked blocks the classifier keeps its built-in odds; all columns stay, except that
columns called text and n_chars are replaced.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol option p pre search section select summary table tbody "
    "td textarea tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of the page.
HIDDEN_TAGS = frozenset("script style title textarea noscript template iframe svg math object select".split())
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog button fieldset label search".split())
# Words in class, id and role that tell content and boilerplate.
CONTENT_WORDS = frozenset("article blog content entry main post story".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright dialog disqus footer gdpr legal login menu modal nav navbar navigation newsletter notice notices overlay pager "
    "pagination popup promo promotion recommendations recommended related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toolbar trending widget widgets".split()
)
# A header is boilerplate unless it is the article's own.
HEADER_WORDS = frozenset(["header", "masthead"])

# A tag with its attributes; a quoted value may hold ">". Possessive, so that no text is read twice.
TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|[!?/][^>]*+>)""")
UNFINISHED = re.compile("<(?:!--|/?[a-zA-Z])")
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# "with-sidebar" says what lies beside an element, not what it is.
BESIDE = frozenset(["with", "has", "no", "without"])

# Log odds of markup. Boilerplate inside an article is boilerplate.
MARKED_CONTENT, MARKED_BOILERPLATE = 3.0, -8.0
# The most that the text of a block can say for or against it.
MOST_TEXT_ODDS = 2.0
# What it costs to tell blocks apart: neighbours one step apart in the tree, and followers in one element.
NEIGHBOURS, SIBLINGS = 1.5, 0.5
# Capacities are whole numbers of thousandths.
SCALE = 1000

WORD_BOUNDS = (3, 10, 25)
LINK_BOUNDS = (0.01, 0.33, 0.66)
# Log odds of each range of words and of link share before any page is seen, and how many blocks they count for.
WORD_ODDS = (-1.0, -0.3, 0.6, 1.5)
LINK_ODDS = (0.3, -0.3, -1.2, -2.0)
SENTENCE_ODDS = 0.5
PRIOR_BLOCKS = 50
KINDS = len(WORD_ODDS) * len(LINK_ODDS) * 2
# About so many pages teach the classifier.
MOST_PAGES = 20_000


class Block(NamedTuple):
    text: str
    kind: int
    marked: int
    parent: int
    steps: int


class Element(NamedTuple):
    tag: str
    number: int
    depth: int
    content: bool
    boilerplate: bool
    in_form: bool
    hidden: bool
    link: bool


def text_kind(words: int, linked: int, text: str) -> int:
    """The classifier's cell of a block: its ranges of words and link share, and whether it ends like a sentence."""
    size = sum(words >= b for b in WORD_BOUNDS)
    links = sum(linked >= b * words for b in LINK_BOUNDS)
    return (size * len(LINK_ODDS) + links) * 2 + (text.rstrip("\"'»”’)")[-1:] in tuple(".!?…。！？"))


def _opened(tag: str, attributes: str, parent: Element, number: int) -> Element:
    content, boilerplate, in_form = parent.content, parent.boilerplate, parent.in_form
    if tag in CONTENT_TAGS:
        content = True
    elif tag == "form":
        in_form = True
    elif tag in BOILERPLATE_TAGS or (tag == "header" and not content):
        boilerplate = True
    if attributes and tag not in ("html", "body"):
        words = set()
        for _, *values in NAMES.findall(attributes):
            for name in "".join(values).split():
                for word in NAME_WORD.findall(name):
                    if word.lower() in BESIDE:
                        break
                    words.add(word.lower())
        content = content or not words.isdisjoint(CONTENT_WORDS)
        boilerplate = boilerplate or not words.isdisjoint(BOILERPLATE_WORDS) or (not content and not words.isdisjoint(HEADER_WORDS))
    # Some pages lie in one form as a whole.
    in_form = in_form and content == parent.content
    return Element(tag, number, parent.depth + 1, content, boilerplate, in_form, parent.hidden or tag in HIDDEN_TAGS, parent.link or tag == "a")


def blocks_of(page: str | None) -> list[Block]:
    """The blocks of text of a page, in order."""
    page = page or ""
    root = Element("", 0, 0, False, False, False, False, False)
    stack, opened, found = [root], Counter(), []
    parts: list[str] = []
    linked, number, at, lowest, last_depth = 0, 0, 0, 0, 0
    end = page.rfind(">") + 1

    def close() -> None:
        """End the block that is being read."""
        nonlocal linked, lowest, last_depth
        words = "".join(parts).split()
        if words:
            inside, text = stack[-1], " ".join(words)
            marked = -1 if inside.boilerplate or inside.in_form else int(inside.content)
            holder = next((e for e in reversed(stack[-3:-1]) if e.tag in BLOCK_TAGS), root)
            steps = last_depth + inside.depth - 2 * min(lowest, inside.depth)
            found.append(Block(text, text_kind(len(words), linked, text), marked, holder.number, steps))
            lowest = last_depth = inside.depth
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].hidden:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if stack[-1].link:
                linked += len(text.split())

    while tag := TAG.search(page, at, end):
        read(page[at : tag.start()])
        at = tag.end()
        comment, closing, name, attributes = tag.groups()
        if comment:
            at = page.find("-->", tag.start() + 2) + 3
            if at < 3:
                at = len(page)
                break
            continue
        if name is None:
            continue
        name = name.lower()
        block = name in BLOCK_TAGS
        if block:
            close()
        elif name == "br":
            parts.append(" ")
        if closing:
            if opened[name]:
                while stack[-1].tag != name:
                    opened[stack.pop().tag] -= 1
                opened[stack.pop().tag] -= 1
        else:
            if block and opened["p"]:
                while opened["p"]:
                    opened[stack.pop().tag] -= 1
            if name in VOID_TAGS:
                continue
            if name in ("script", "style", "title", "textarea"):
                hidden = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
                if not hidden:
                    at = len(page)
                    break
                at = hidden.start()
            number += 1
            opened[name] += 1
            stack.append(_opened(name, attributes, stack[-1], number))
        lowest = min(lowest, stack[-1].depth)
    # What follows the last ">" can end in an unfinished tag or comment.
    read(UNFINISHED.split(page[at:], 1)[0])
    close()
    return found


def least_cut(costs: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """Which nodes are on the source side of a minimum cut.

    A node with positive costs pays them on the sink side, one with negative costs pays them on the source
    side; both ends of an edge pay its capacity if they are told apart. Of equal cuts, the one with the fewest
    nodes on the source side is taken.
    """
    beside: list[dict[int, int]] = [{} for _ in costs]
    for (a, b), capacity in edges.items():
        beside[a][b] = beside[a].get(b, 0) + capacity
        beside[b][a] = beside[b].get(a, 0) + capacity

    # A node whose own costs outweigh all its edges can't be cut otherwise: its neighbours then pay for differing from it.
    costs, side = list(costs), [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        a = waiting.popleft()
        if side[a] is None and abs(costs[a]) > sum(beside[a].values()):
            side[a] = costs[a] > 0
            for b, capacity in beside[a].items():
                del beside[b][a]
                costs[b] += capacity if side[a] else -capacity
                waiting.append(b)
            beside[a] = {}
    left = [a for a, found in enumerate(side) if found is None]
    if left:
        for a, found in zip(left, _source_side(left, costs, beside), strict=True):
            side[a] = found
    return side


def _source_side(nodes: list[int], costs: list[int], beside: list[dict[int, int]]) -> list[bool]:
    """Which nodes the source still reaches once the flow to the sink is greatest: shortest ways are filled first."""
    place = {a: i for i, a in enumerate(nodes)}
    source, sink = len(nodes), len(nodes) + 1
    room: list[dict[int, int]] = [{place[b]: capacity for b, capacity in beside[a].items()} for a in nodes] + [{}, {}]
    for i, a in enumerate(nodes):
        if costs[a] > 0:
            room[source][i], room[i][source] = costs[a], 0
        elif costs[a] < 0:
            room[i][sink], room[sink][i] = -costs[a], 0
    while True:
        level, waiting = {source: 0}, deque([source])
        while waiting:
            a = waiting.popleft()
            for b, free in room[a].items():
                if free and b not in level:
                    level[b] = level[a] + 1
                    waiting.append(b)
        if sink not in level:
            return [i in level for i in range(len(nodes))]
        ahead = {a: [b for b in room[a] if level.get(b) == level[a] + 1] for a in level}
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[x][y] for x, y in steps)
                for x, y in steps:
                    room[x][y] -= flow
                    room[y][x] += flow
                # Go on from before the first edge that is full.
                del path[next(n for n, (x, y) in enumerate(steps, 1) if not room[x][y]) :]
                continue
            while ahead[a] and not room[a][ahead[a][-1]]:
                ahead[a].pop()
            if ahead[a]:
                path.append(ahead[a][-1])
            else:
                path.pop()
                if path:
                    ahead[path[-1]].pop()


def content_blocks(blocks: list[Block], odds: np.ndarray) -> list[str]:
    """The texts of the blocks that are content."""
    marks = (0.0, MARKED_CONTENT, MARKED_BOILERPLATE)
    costs = [round(SCALE * (odds[b.kind] + marks[b.marked])) for b in blocks]
    edges, last = {}, {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = round(SCALE * NEIGHBOURS / max(1, block.steps))
        before = last.get(block.parent)
        if before is not None:
            edges[before, i] = edges.get((before, i), 0) + round(SCALE * SIBLINGS)
        last[block.parent] = i
    return [b.text for b, content in zip(blocks, least_cut(costs, edges), strict=True) if content]


def built_in_odds() -> np.ndarray:
    return np.array([w + k + s for w in WORD_ODDS for k in LINK_ODDS for s in (-SENTENCE_ODDS, SENTENCE_ODDS)])


def fit_text_odds(pages: DataFrame, html_col: str = "html", most_pages: int = MOST_PAGES) -> np.ndarray:
    """Log odds of content for each kind of text, from blocks whose markup tells.

    About ``most_pages`` different pages are drawn by a hash of their text; copies of a page count once.
    """

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = ((page, Counter((b.kind, b.marked) for b in blocks_of(html) if b.marked)) for page, html in zip(batch["page"], batch["html"], strict=True))
            rows = [(page, kind, mark > 0, n) for page, counts in seen for (kind, mark), n in counts.items()]
            yield pd.DataFrame(rows, columns=["page", "kind", "content", "n"])

    digest, share = F.xxhash64(html_col), min(1.0, most_pages / max(1, pages.count()))
    drawn = pages.select(digest.alias("page"), F.col(html_col).alias("html")).where(F.pmod("page", F.lit(1 << 20)) < share * (1 << 20))
    counts = drawn.mapInPandas(marked, "page long, kind int, content boolean, n long").distinct().groupBy("kind", "content").agg(F.sum("n").alias("n"))
    prior = 1 / (1 + np.exp(-built_in_odds()))
    content, boilerplate = PRIOR_BLOCKS * prior, PRIOR_BLOCKS * (1 - prior)
    for row in counts.collect():  # at most two for each kind
        (content if row["content"] else boilerplate)[row["kind"]] += row["n"]
    return np.log(content / boilerplate)


def main_text(html: Column, odds: np.ndarray) -> Column:
    """The main text of a page."""
    odds = np.clip(odds, -MOST_TEXT_ODDS, MOST_TEXT_ODDS)

    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: "\n".join(content_blocks(blocks_of(page), odds)))

    return F.pandas_udf(extract, "string")(html)


def extract_main_text(pages: DataFrame, html_col: str = "html", most_pages: int = MOST_PAGES) -> DataFrame:
    """The pages with their main text and its length (text, n_chars)."""
    odds = fit_text_odds(pages, html_col, most_pages)
    found = pages.drop(*[c for c in ("text", "n_chars") if c != html_col]).withColumn("text", main_text(F.col(html_col), odds))
    return found.withColumn("n_chars", F.length("text").cast("long"))
