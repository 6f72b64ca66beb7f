"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read into blocks: runs of text between block-level tags. A classifier gives each block a
cost for calling it content and one for calling it boilerplate. Neighbouring blocks, and blocks that
stand next to each other in the same element, pay a penalty when they are labelled differently.
The labelling with the lowest total is a minimum cut: the costs are capacities from the source
and to the sink, the penalties capacities between blocks, and a maximum flow separates the two.

The classifier is a logistic regression on length, links, punctuation and surrounding elements. It
learns from pages that mark their parts by element (``article``, ``nav``, ``footer``), seeing every
block once with and once without these marks, so that it can also judge pages that lack them.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollboard.llm.samples import lowest_hashes

#: Pages read to train the classifier.
TRAINING_PAGES = 300

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S
)
#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "title", "template", "noscript", "textarea", "select", "button", "iframe", "svg", "object"}
#: Hidden elements that cannot hold each other: a second one shows that the first was never closed.
FLAT = {"button", "select"}
#: Hidden elements that reach to the end of the page if they are not closed.
RAW = {"script", "style"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements that end where a block of the same or another kind begins.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
MAIN = {"article", "main"}
#: Words in class names and ids that mark parts other than the article.
ASIDE_WORDS = set(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright footer header login"
    " menu modal nav navbar navigation newsletter notice notices popup promo related reply replies share sidebar social sponsor sponsored"
    " subscribe widget".split()
)
#: Words that say nothing at the end of a name, and words that make it describe the rest of the page.
PLACE_WORDS = set("area bar block body bottom box container content inner item left list outer right section top wrap wrapper".split())
STATE_WORDS = set("closed disabled enabled has hide is no not open show with without".split())
MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def marks_aside(name: str) -> bool:
    """Whether a class, id or role names a part other than the article.

    ``site-footer`` and ``comment-list`` do; ``has-sidebar`` and ``comment-open`` describe a page
    or an article that has such parts.
    """
    words = [w for w in re.split(r"[^a-z]+", name.split("--")[0]) if w]
    if not STATE_WORDS.isdisjoint(words):
        return False
    while len(words) > 1 and words[-1] in PLACE_WORDS:
        words.pop()
    return bool(words) and words[-1] in ASIDE_WORDS


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    aside: bool  # inside an element that marks boilerplate
    main: bool  # inside an element that marks the article
    heading: bool
    parent: int  # number of the enclosing element


def read_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, character references decoded, white space single."""
    blocks: list[Block] = []
    stack = [("", False, False, 0)]  # tag, aside, main, number
    parts: list[str] = []
    links: list[str] = []
    at, opened, in_link, heading = 0, 0, False, False
    never_closed: set[str] = set()
    places: dict[str, list[int]] = {}  # where each tag's open elements lie in the stack

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, aside, main, number = next(e for e in reversed(stack) if e[0] not in LOOSE)
            marked = stack[-1][1]
            blocks.append(Block(text, len(" ".join(html.unescape("".join(links)).split())), aside or marked, main, heading, number))
        parts.clear()
        links.clear()

    while True:
        token = TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text:
            parts.append(text)
            if in_link:
                links.append(text)
        if not token:
            close_block()
            return blocks
        at, tag = token.end(), (token["tag"] or "").lower()
        if tag in HIDDEN and not token["close"]:
            if tag in RAW or not token["rest"].endswith("/") and tag not in never_closed:
                end = re.compile(rf"<{'/?' if tag in FLAT else '/'}{tag}\b[^>]*>", re.I).search(page, at)
                if end and end[0][1] == "/":
                    at = end.end()
                elif tag in RAW:
                    at = len(page)
                elif not end:
                    never_closed.add(tag)
        elif tag == "a":
            in_link = not token["close"]
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        elif tag and tag not in INLINE and tag not in VOID or tag == "hr":
            close_block()
            in_link = False
            heading = tag[0] == "h" and tag[1:].isdigit() and not token["close"]
            if token["close"]:
                depth = places[tag][-1] if places.get(tag) else len(stack)
                while len(stack) > depth:
                    places[stack.pop()[0]].pop()
            elif tag != "hr":
                while stack[-1][0] in LOOSE:
                    places[stack.pop()[0]].pop()
                names = {n for m in MARK.findall(token["rest"]) for n in "".join(m).lower().split()}
                _, aside, main, _ = stack[-1]
                if tag == "main":
                    aside = False
                elif tag == "article":  # resets a mark, unless it is a teaser or a reader's comment
                    teaser = any(map(places.get, ("aside", "nav", "footer")))
                    aside = aside and teaser or not names.isdisjoint(("comment", "reply"))
                elif tag not in ("html", "body"):
                    aside = aside or tag in ASIDE or any(map(marks_aside, names)) or tag == "header" and not main
                opened += 1
                places.setdefault(tag, []).append(len(stack))
                stack.append((tag, aside, main or tag in MAIN, opened))


#: Weights before training: constant, length, linked share, sentence end, heading, aside, main.
PRIOR = np.array([-1.5, 0.5, -3.0, 1.0, 1.0, -8.0, 4.0])


def features(blocks: list[Block]) -> np.ndarray:
    return np.array(
        [(1, min(8, np.log1p(len(b.text))), b.linked / len(b.text), b.text[-1] in ".!?…\"”»", b.heading, b.aside, b.main and not b.aside) for b in blocks],
        float,
    ).reshape(-1, len(PRIOR))


def fit(rows: np.ndarray, steps: int = 30, pull: float = 20.0) -> np.ndarray:
    """Logistic regression by Newton steps, pulled towards PRIOR.

    Blocks inside marked elements are the labelled ones; they count with and without the marks.
    """
    known = rows[(rows[:, 5] > 0) | (rows[:, 6] > 0)]
    bare = known.copy()
    bare[:, 5:] = 0
    x, y = np.concatenate([known, bare]), np.tile(known[:, 6], 2)
    weights = PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - pull * (weights - PRIOR)
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(weights)), slope)
    return weights


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source side.

    ``gain`` is a node's capacity from the source less that to the sink; edges hold both ways.
    Flow goes from each node with a surplus to the nearest one with room. Once none can be
    reached, all that was reached is cut off from the sink for good and is not searched again.
    """
    around: list[dict[int, float]] = [{} for _ in gain]
    for a, b, c in edges:
        around[a][b] = around[a].get(b, 0.0) + c
        around[b][a] = around[b].get(a, 0.0) + c
    left, source = list(gain), [False] * len(gain)
    for start in range(len(gain)):
        while left[start] > 1e-9 and not source[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, room in around[a].items():
                    if room > 1e-9 and b not in came and not source[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end < 0:
                for a in came:
                    source[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(around[b][a] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                around[b][a] -= flow
                around[a][b] += flow
            left[start] -= flow
            left[end] += flow
    return source


def main_text(page: str | None, weights: np.ndarray, near: float = 0.3, same: float = 0.9) -> str:
    """The blocks labelled as content, joined by line breaks.

    ``near`` and ``same`` are the penalties for different labels on neighbouring blocks, and on
    blocks that follow each other in the same element.
    """
    blocks = read_blocks(page or "")
    if not blocks:
        return ""
    last: dict[int, int] = {}
    edges = [(i, i + 1, near) for i in range(len(blocks) - 1)]
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, same))
        last[block.parent] = i
    # log-odds are the difference of the two costs
    content = minimum_cut((features(blocks) @ weights).tolist(), edges)
    return "\n".join(b.text for b, kept in zip(blocks, content) if kept)


def train(pages: DataFrame) -> np.ndarray:
    """Classifier weights from at most TRAINING_PAGES pages."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [features(read_blocks(page)).ravel() for page in batch["html"]]})

    sample = lowest_hashes(pages.select("html").where("html is not null"), F.xxhash64("html"), TRAINING_PAGES, "html")
    rows = sample.mapInPandas(run, "x array<double>").collect()
    return fit(np.concatenate([np.zeros(0), *(r["x"] for r in rows)]).reshape(-1, len(PRIOR)))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks stand in page order, joined by one line break, with single spaces inside. A page
    without content, or with a null ``html``, has an empty text. Repeated rows give repeated
    results, an empty table an empty one; other columns are ignored.
    """
    weights = train(pages)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, weights) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return pages.select(*columns).mapInPandas(run, "page_id long, url string, text string, n_chars long")
