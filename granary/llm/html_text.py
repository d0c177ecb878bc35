"""Main text of web pages by tag-path ratios.

Text blocks under the same path from the root, like ``html/body/div.post/p``, mostly play
the same part in a page. Paths whose blocks are long and punctuated, compared with the page
around them, are content; what stands beside them in the same container belongs to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HEADING = re.compile(r"h[1-6]\b")
MARK = re.compile(r"[.,;:!?…。、！？]")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text for the browser, up to their end tag.
RAW = set("script style title textarea noscript iframe template xmp noembed noframes".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split())
CONTAINERS = set("html body div section article main center table tbody tr td".split())
#: What the start of an element ends, and the elements that keep it from reaching further out.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
#: Elements, and words in class, id and role, that mark what is not the article.
ASIDE_TAGS = set("nav aside footer form button select menu dialog search svg canvas audio video object head datalist".split())
ASIDE_WORDS = set("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices pagination popup
    promo promotion related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: The same, but only outside the article, whose own header holds its headline.
HEADER = {"header"}


@dataclass
class Block:
    path: tuple[str, ...]
    text: str


@dataclass
class Reader:
    """Turns a page into text blocks with their tag paths, leaving out marked surroundings."""

    blocks: list[Block] = field(default_factory=list)
    stack: list[tuple[str, str, bool]] = field(default_factory=list)  # tag, label in the path, left out
    pending: list[str] = field(default_factory=list)

    def end_block(self) -> None:
        text = " ".join("".join(self.pending).split())
        if text:
            self.blocks.append(Block(tuple(label for tag, label, _ in self.stack if tag in BLOCKS), text))
        self.pending.clear()

    def leave(self, tags: set[str], stop: set[str] = frozenset()) -> None:
        """Ends the nearest open element of ``tags`` and all within it, unless ``stop`` comes first."""
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] in tags:
                if any(tag in BLOCKS for tag, _, _ in self.stack[at:]):
                    self.end_block()
                del self.stack[at:]
                return
            if self.stack[at][0] in stop:
                return

    def enter(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.leave({"p"}, {"td", "th", "button", "object"})
            self.end_block()
        if tag in ENDS:
            self.leave(*ENDS[tag])
        if tag in VOID:
            if tag == "br":
                self.add(" ")
            return
        named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
        words = set(re.split(r"[^a-z]+", " ".join(named.values()).lower()))
        inside = any(t in ("article", "main") for t, _, _ in self.stack)
        aside = (bool(self.stack) and self.stack[-1][2] or tag in ASIDE_TAGS or not inside and (tag in HEADER or bool(words & HEADER))
                 or tag not in ("html", "body", "article", "main") and bool(words & ASIDE_WORDS))
        label = tag + "." + named["class"].split()[0] if named.get("class", "").strip() else tag
        self.stack.append((tag, label, aside))

    def add(self, text: str) -> None:
        if not (self.stack and self.stack[-1][2]):
            self.pending.append(text)

    def read(self, html: str) -> list[Block]:
        at = 0
        while tag := TAG.search(html, at):
            if tag.start() > at:
                self.add(unescape(html[at:tag.start()]))
            at = tag.end()
            if name := (tag[2] or "").lower():
                if tag[1]:
                    self.leave({name})
                elif name in RAW:
                    end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                else:
                    self.enter(name, tag[3])
        self.add(unescape(html[at:]))
        self.end_block()
        return self.blocks


def smoothed(values: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Gaussian smoothing along the page."""
    kernel = np.exp(-0.5 * (np.arange(-3, 4) / width) ** 2)
    return np.convolve(np.pad(values, 3, mode="edge"), kernel / kernel.sum(), mode="valid")


def content(blocks: list[Block], threshold: float = 0.25, share: float = 0.8) -> list[Block]:
    """The blocks of the article.

    Text length and punctuation are averaged per path, smoothed over the page and multiplied.
    Blocks over ``threshold`` of the mean are content. From the root, the path then follows
    the containers that hold at least ``share`` of the content's characters, down to an article
    element or to where the next step would lose the heading just before it. All blocks
    below its end are the article, so headings and short paragraphs stay.
    """
    if not blocks:
        return []
    nodes, length, marks = Counter(), Counter(), Counter()
    for b in blocks:
        nodes[b.path] += 1
        length[b.path] += len(b.text)
        marks[b.path] += len(MARK.findall(b.text))
    text, points = (smoothed(np.array([total[b.path] / nodes[b.path] for b in blocks])) for total in (length, marks))
    fused = text * (1 + points)
    weights = [len(b.text) if f >= threshold * fused.mean() else 0 for b, f in zip(blocks, fused, strict=True)]
    prefix: tuple[str, ...] = ()
    while True:
        depth, held = len(prefix), Counter()
        below = [(i, b) for i, b in enumerate(blocks) if b.path[:depth] == prefix]
        for i, b in below:
            held.update({b.path[depth]: weights[i]} if len(b.path) > depth else {})
        step, weight = held.most_common(1)[0] if held else ("", 0)
        inner = [i for i, b in below if b.path[depth:depth + 1] == (step,)]
        titled = inner and any(i == inner[0] - 1 and b.path and HEADING.match(b.path[-1]) for i, b in below)
        if (step.split(".")[0] not in CONTAINERS or weight < share * sum(weights) or titled
                or prefix and prefix[-1].split(".")[0] in ("article", "main")):
            return [b for _, b in below]
        prefix += (step,)


def main_text(html: str) -> str:
    """The article of a page, one line for each block; empty if the page has no text."""
    return "\n".join(b.text for b in content(Reader().read(html)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row; a null page has no text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(html) for html in batch["html"]])

    return (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
            .mapInPandas(run, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, folder, "pages"))
