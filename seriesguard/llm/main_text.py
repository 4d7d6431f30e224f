"""Extracts a page's main text by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. What a block stands in (an article, a menu,
an element named as an advert) and its text (length, sentences, share of links)
give the costs of calling it content or boilerplate, which are the capacities
from and to the two ends of a network. Neighbouring blocks, and blocks of one
parent, are joined by edges, so an unclear block goes with those around it. The
maximal flow gives the labelling of least total cost.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesguard.llm.common import table
from seriesguard.session import ship_package

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title|select)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>|[^<]+|<",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr br img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
OUTSIDE = frozenset("nav aside footer form button menu dialog head".split())
NAMES = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
UNWANTED = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed|s)?|promos?|banner|cookies?|consent|notices?|popup"
    r"|modal|newsletter|subscribe|signup|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|comments?|replies|disqus"
    r"|related|recommended|share|sharing|social|widget|complementary|contentinfo|search|login)(?![a-z])", re.I,
)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
SURE, ARTICLE = 20.0, 8.0  # what an unwanted place and an article weigh against neighbours
NEXT, SAME_PARENT = 0.6, 0.6


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    place: float  # negative outside the content, positive in an article
    parent: int


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks in order; white space is one space and references are decoded."""
    found: list[Block] = []
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]
    parts: list[str] = []
    linked = in_link = opened = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, stack[-1][1], stack[-1][2]))
        parts.clear()
        linked = 0

    for m in TOKEN.finditer(html):
        tag = (m[3] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                parts.append(m[0])
                linked += len(m[0]) * bool(in_link)
            continue
        closing = bool(m[2])
        if tag == "br":
            parts.append(" ")
        if tag == "a":
            in_link = 0 if closing else 1
        named = not closing and tag not in VOID and ("=" in m[4] or "hidden" in m[4])
        place = _place(tag, m[4], stack[-1][1]) if named else None
        if tag in INLINE and (closing and all(s[0] != tag for s in stack[-3:]) or not closing and (place is None or place == stack[-1][1])):
            continue
        end_block()
        if closing:
            if tag in CLOSED_BY_NEXT and stack[-1][0] != tag:
                continue
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if tag in CLOSED_BY_NEXT and stack[-1][0] == tag:
                stack.pop()
            opened += 1
            plain = tag in CLOSED_BY_NEXT or re.fullmatch(r"h[1-6]", tag)
            stack.append((tag, _place(tag, m[4], stack[-1][1]), stack[-1][2] if plain else opened))
    end_block()
    return found


def _place(tag: str, attributes: str, outer: float) -> float:
    if outer < 0:
        return outer
    if tag in OUTSIDE or tag == "header" and outer < ARTICLE or HIDDEN.search(attributes):
        return -SURE
    if tag not in ("html", "body", "article", "main") and any(UNWANTED.search(n) for n in NAMES.findall(attributes)):
        return -SURE
    return max(outer, {"article": ARTICLE, "main": 2.0}.get(tag, 0.0))


def leaning(block: Block) -> float:
    """How much a block looks like content; below zero, like boilerplate."""
    words = block.text.count(" ") + 1
    sentences = len(re.findall(r"[.!?。…](?:\s|$)", block.text))
    by_text = min(2.0, words / 15) + min(1.0, sentences / 2) - 1.2 - 3.0 * min(1.0, block.linked / len(block.text))
    return block.place + by_text


def minimum_cut(leanings: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes are on the content side of the cheapest cut.

    A node on the other side than its leaning costs the leaning's amount; an
    edge between the sides costs its capacity. Ties go to boilerplate.
    """
    room: list[dict[int, float]] = [{} for _ in leanings]
    for (i, j), capacity in edges.items():
        room[i][j] = room[i].get(j, 0.0) + capacity
        room[j][i] = room[j].get(i, 0.0) + capacity
    supply, demand = [max(0.0, x) for x in leanings], [max(0.0, -x) for x in leanings]
    while True:
        came = {i: i for i, s in enumerate(supply) if s > 1e-9}
        queue, end = deque(came), -1
        while queue and end < 0:
            i = queue.popleft()
            for j, capacity in room[i].items():
                if capacity > 1e-9 and j not in came:
                    came[j] = i
                    if demand[j] > 1e-9:
                        end = j
                        break
                    queue.append(j)
        if end < 0:
            return [i in came for i in range(len(leanings))]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(supply[path[-1]], demand[end], *(room[a][b] for b, a in zip(path, path[1:])))
        supply[path[-1]] -= flow
        demand[end] -= flow
        for b, a in zip(path, path[1:]):
            room[a][b] -= flow
            room[b][a] += flow


def extract(html: str) -> str:
    """The page's main text, blocks parted by an empty line; empty if there is none."""
    blocks = blocks_of(html)
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT
        if block.parent in last:
            pair = (last[block.parent], i)
            edges[pair] = edges.get(pair, 0.0) + SAME_PARENT
        last[block.parent] = i
    content = minimum_cut([leaning(b) for b in blocks], edges)
    return "\n\n".join(b.text for b, kept in zip(blocks, content) if kept)


def main_text(html: Column) -> Column:
    """The main text of a column of pages; a missing page has an empty one."""

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p) if p else "" for p in pages.to_pylist()], pa.string())

    return text(html.cast("string"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's main text."""
    ship_package(spark)
    pages = table(spark, tables, "pages")
    texts = pages.select("page_id", "url", main_text(pages["html"]).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
