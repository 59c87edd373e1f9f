"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of the page.

A page is cut into blocks of text. Each block is described by the tags and names around it and by the look of its
text. The random field gives every block a chance to belong to the article that also depends on the block before
it, so a short paragraph inside an article stays. It is trained on pages whose article text is known, and the best
labelling of a page is found by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.shared import bounded_sample

# A tag that is never closed ends at the next one, so that no search runs past it.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>?|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>?|<""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Elements whose content is not text of the page.
HIDDEN = {"script", "style", "noscript", "template", "textarea", "select", "svg", "title", "iframe", "object"}
#: Elements without content.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text; every other element starts a new block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Open elements around a block that describe it, from the inside out. Damaged pages nest thousands.
NEAR = 50
Block = tuple[str, list[str]]


def page_blocks(html: str | None) -> list[Block]:
    """(text, features) of every block of text in page order, white space as single spaces."""
    html = html or ""
    stack: list[tuple[str, list[str]]] = []
    numbers: list[int] = []  # where each open element began
    opened: dict[str, int] = defaultdict(int)  # open elements by tag
    blocks: list[Block] = []
    parts: list[str] = []
    parents: list[int] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            outer = [(at, t) for at, (t, _) in zip(numbers[-NEAR:], stack[-NEAR:]) if t not in INLINE]
            blocks.append((text, [*{f for _, names in stack[-NEAR:] for f in names}, *_look(text, linked, [t for _, t in outer])]))
            parents.append(outer[-2][0] if len(outer) > 1 else 0)
        parts.clear()
        linked = 0

    while at < len(html):
        m = _MARKUP.search(html, at)
        text = html[at : m.start() if m else len(html)]
        if text:
            parts.append(text)
            linked += len(text) if opened["a"] else 0
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            if m[0] == "<":
                parts.append("<")
            continue
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            close()
        if m[1]:
            if opened[tag]:
                _close(tag, stack, numbers, opened)
        elif tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in EMPTY and not m[3].endswith("/"):
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and _open(stack, tag):
                _close(tag, stack, numbers, opened)
            names = {w for n in _NAMES.findall(m[3]) for w in _WORD.findall(n.lower())}
            stack.append((tag, [f"in {tag}", *(f"name {w}" for w in names)]))
            numbers.append(at)
            opened[tag] += 1
    close()
    # How much of the page's text shares the block's parent: articles hold most of it.
    held: dict[int, int] = defaultdict(int)
    for parent, (text, _) in zip(parents, blocks):
        held[parent] += len(text)
    whole = sum(held.values())
    for parent, (_, features) in zip(parents, blocks):
        features.append(f"share {5 * held[parent] // whole}")
    return blocks


def _close(tag: str, stack: list[tuple[str, list[str]]], numbers: list[int], opened: dict[str, int]) -> None:
    """Close the innermost open ``tag`` and all that is open inside it."""
    inner = None
    while inner != tag:
        inner = stack.pop()[0]
        numbers.pop()
        opened[inner] -= 1


def _open(stack: list[tuple[str, list[str]]], tag: str) -> bool:
    """Whether an element that ``tag`` implicitly closes is open above nothing but inline elements."""
    for t, _ in reversed(stack[-NEAR:]):
        if t == tag:
            return True
        if t not in INLINE:
            return False
    return False


def _look(text: str, linked: int, outer: list[str]) -> list[str]:
    return [
        "always", f"path {' '.join(outer[-3:])}", f"words {text.count(' ').bit_length()}", f"links {min(4 * linked // len(text), 4)}",
        f"ends {text[-1] in '.!?:;…'}", f"commas {min(text.count(','), 3)}",
    ]


class RandomField:
    """Weights of features for a block to be main text, and of each pair of neighbouring labels."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)
        self.steps = np.zeros((2, 2))

    def scores(self, blocks: list[Block]) -> np.ndarray:
        get = self.weights.get
        return np.array([sum(get(f, 0.0) for f in features) for _, features in blocks])

    def train(self, pages: list[tuple[list[Block], np.ndarray]], passes: int = 12, rate: float = 0.3, shrink: float = 1e-4) -> None:
        """Climb the likelihood of the known labels, page by page, with adaptive steps."""
        seen: dict[str, float] = defaultdict(lambda: 1.0)
        seen_steps = np.ones((2, 2))
        for turn in range(passes):
            for k in np.random.default_rng(turn).permutation(len(pages)):
                blocks, labels = pages[k]
                one, two = self._chances(self.scores(blocks))
                for (_, features), error in zip(blocks, labels - one):
                    for f in features:
                        seen[f] += error * error
                        self.weights[f] += rate * error / seen[f] ** 0.5 - shrink * self.weights[f]
                wanted = np.zeros((2, 2))
                np.add.at(wanted, (labels[:-1], labels[1:]), 1)
                seen_steps += (wanted - two) ** 2
                self.steps += rate * (wanted - two) / seen_steps**0.5 - shrink * self.steps

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each block to be main text, and the expected count of each pair of labels."""
        n, own = len(scores), np.stack([np.zeros(len(scores)), scores], axis=1)
        ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = own[0]
        for i in range(1, n):
            ahead[i] = own[i] + np.logaddexp(ahead[i - 1, 0] + self.steps[0], ahead[i - 1, 1] + self.steps[1])
        for i in range(n - 2, -1, -1):
            nxt = own[i + 1] + back[i + 1]
            back[i] = np.logaddexp(self.steps[:, 0] + nxt[0], self.steps[:, 1] + nxt[1])
        total = np.logaddexp(*ahead[-1])
        pairs = ahead[:-1, :, None] + self.steps + (own + back)[1:, None, :] - total
        return np.exp(ahead[:, 1] + back[:, 1] - total), np.exp(pairs).sum(axis=0)

    def best(self, scores: np.ndarray) -> list[bool]:
        """Viterbi: the likeliest labels of a page."""
        steps, paths, value = self.steps.tolist(), [], [0.0, 0.0]
        for k, s in enumerate(scores.tolist()):
            if k:
                came = [0 if value[0] + steps[0][y] >= value[1] + steps[1][y] else 1 for y in (0, 1)]
                value = [value[came[y]] + steps[came[y]][y] for y in (0, 1)]
                paths.append(came)
            value[1] += s
        label = int(value[1] > value[0])
        out = [bool(label)]
        for came in reversed(paths):
            label = came[label]
            out.append(bool(label))
        return out[::-1]


def train(labelled: DataFrame, sample: int = 2000) -> RandomField:
    """Fit on at most about ``sample`` rows (html, text), where text holds the article's blocks, one a line."""
    rows = bounded_sample(labelled.select("html", "text"), sample, F.col("html")).toArrow().to_pylist()
    pages = []
    for row in sorted(rows, key=lambda r: r["html"] or ""):
        main = set((row["text"] or "").split("\n"))
        if blocks := page_blocks(row["html"]):
            pages.append((blocks, np.array([int(text in main) for text, _ in blocks])))
    field = RandomField()
    field.train(pages)
    return field


def extract(pages: DataFrame, labelled: DataFrame, sample: int = 2000) -> DataFrame:
    """``pages`` with a column ``main_text``: the blocks of the article in page order, one a line.

    Every row comes back once with all its columns. Null and empty pages, pages without text and pages without an
    article give an empty text. Markup that is cut off or never closed counts as far as it goes.
    """
    field = train(labelled, sample)
    field.weights = dict(field.weights)

    @F.pandas_udf("string")
    def main(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(one)

    def one(html: str | None) -> str:
        blocks = page_blocks(html)
        keep = field.best(field.scores(blocks)) if blocks else []
        return "\n".join(text for (text, _), kept in zip(blocks, keep) if kept)

    return pages.withColumn("main_text", main("html"))
