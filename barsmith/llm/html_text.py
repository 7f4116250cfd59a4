"""Main text of web pages by a graphical model over the page's element tree.

Every block element is either main text or not. Its tag, the words of its
class and id, and the length and links of its text speak for one or the
other, and so does the state of its parent. Sum-product messages, first from
the leaves up and then from the root down, give every element the exact
probability of being main text given the whole page. The tables behind the
messages are counted on labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.labelled_pages import labelled_pages
from barsmith.llm.store import null_safe, read_table

# Elements that are never text, dropped with all that is in them.
DROPPED = "script|style|noscript|template|svg|textarea|select|iframe|object|canvas|title"
# Elements that run on within a line of text; all others start a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the second kind ends where one of the first begins.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
        **{tag: {"p"} for tag in "article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header main nav ol pre section table ul".split()}}

# A mark this much rarer on main text than on other text speaks against an element by itself.
RARE = 0.2

_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>|<({DROPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>", re.S | re.I)
_NAMED = re.compile(r"(?<![-\w])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_ROLE = re.compile(r"data-role=(main|other)")


class Element:
    __slots__ = ("tag", "attrs", "parent", "words", "linked")

    def __init__(self, tag: str, attrs: str, parent: int):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.words = self.linked = 0


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements in page order (parents first), and the text pieces with the element each stands in.

    An empty piece text stands for a block boundary. Open, missing and crossed
    end tags are taken as browsers take them, near enough for text.
    """
    elements, pieces, stack = [Element("html", "", -1)], [], [0]
    at = links = 0

    def add(text: str) -> None:
        if text:
            here = stack[-1]
            pieces.append((here, html.unescape(text) if "&" in text else text))
            n = len(text.split())
            elements[here].words += n
            elements[here].linked += n if links else 0

    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag == "a":
            links = 0 if token[2] else 1
        if tag in INLINE or tag == "head":  # head may lack its end tag; what it holds is void or dropped by itself
            continue
        pieces.append((stack[-1], ""))
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].tag == tag:
                    del stack[depth:]
                    break
        elif tag in ("html", "body") and len(stack) == 1 and not token[4].strip():
            continue
        elif tag not in VOID:
            while len(stack) > 1 and elements[stack[-1]].tag in ENDS.get(tag, ()):
                stack.pop()
            elements.append(Element(tag, token[4], stack[-1]))
            stack.append(len(elements) - 1)
    add(page[at:])
    return elements, pieces


def _marks(tag: str, attrs: str) -> list[str]:
    names = {w for value in _NAMED.findall(attrs) for w in re.findall(r"[a-z]+", value.lower())} if attrs else ()
    return [*(["tag " + tag] if tag != "html" else []), *("name " + w for w in sorted(names))]  # every page is html


def _shape(e: Element) -> str:
    """Length of the element's own text and how much of it is links."""
    return f"text {min(e.words.bit_length(), 7)} {0 if not e.linked else 1 if 2 * e.linked < e.words else 2}"


class PageModel(NamedTuple):
    """For each mark how likely it is on main text over other text, and the chances of main text under either kind of parent."""

    odds: dict[str, float]
    root: float
    under_main: float
    under_other: float


def train(pages: Iterable[str], smoothing: float = 0.5) -> PageModel:
    """Counts on pages whose ``data-role`` attributes say where main text begins and ends."""
    marks, total, steps, roots = (Counter(), Counter()), Counter(), Counter(), Counter()
    for page in pages:
        elements, _ = parse(page)
        main: list[bool] = []
        for e in elements:
            role = _ROLE.search(e.attrs if e.parent >= 0 else page.partition(">")[0])
            main.append(role[1] == "main" if role else e.parent >= 0 and main[e.parent])
            own = main[-1]
            total[own] += 1
            marks[own].update([*_marks(e.tag, e.attrs), _shape(e)])
            if e.parent >= 0:
                steps[main[e.parent], own] += 1
            else:
                roots[own] += 1
    share = lambda yes, no: (yes + smoothing) / (yes + no + 2 * smoothing)
    odds = {m: ((marks[True][m] + smoothing) / (total[True] + 2 * smoothing)) / ((marks[False][m] + smoothing) / (total[False] + 2 * smoothing))
            for m in marks[True].keys() | marks[False].keys()}
    return PageModel(odds, share(roots[True], roots[False]), share(steps[True, True], steps[True, False]), share(steps[False, True], steps[False, False]))


class Extractor:
    def __init__(self, model: PageModel):
        self.model = model
        self._by_tag: dict[tuple[str, str], float] = {}

    def _odds(self, e: Element) -> float:
        key = (e.tag, e.attrs)
        if (odds := self._by_tag.get(key)) is None:
            odds = 1.0
            for mark in _marks(*key):
                odds *= self.model.odds.get(mark, 1.0)
            if len(self._by_tag) < 50_000:
                self._by_tag[key] = odds
        return min(max(odds * self.model.odds.get(_shape(e), 1.0), 1e-12), 1e12)

    def marginals(self, elements: list[Element]) -> list[float]:
        """The probability of main text for every element, by one pass up the tree and one down."""
        under_main, under_other = self.model.under_main, self.model.under_other
        belief = [self._odds(e) for e in elements]  # evidence of an element and all below it, as odds
        sent = [1.0] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            b = belief[i]
            sent[i] = (under_main * b + 1 - under_main) / (under_other * b + 1 - under_other)
            parent = elements[i].parent
            belief[parent] = min(max(belief[parent] * sent[i], 1e-100), 1e100)
        root = self.model.root
        chance = [belief[0] * root / (belief[0] * root + 1 - root)]
        for i in range(1, len(elements)):
            up = chance[elements[i].parent]
            b = belief[i]
            if_main = under_main * b / (under_main * b + 1 - under_main)
            if_other = under_other * b / (under_other * b + 1 - under_other)
            chance.append(up * if_main + (1 - up) * if_other)
        return chance

    def unopposed(self, elements: list[Element]) -> list[bool]:
        """Whether neither an element nor what it stands in has a mark that is rare on main text, as menus and footers do."""
        free: list[bool] = []
        for e in elements:
            rare = any(self.model.odds.get(mark, 1.0) < RARE for mark in _marks(e.tag, e.attrs))
            free.append(not rare and (e.parent < 0 or free[e.parent]))
        return free

    def text(self, page: str) -> str:
        """The text of the elements that are rather main text than not; if a page has none, of all that nothing speaks against."""
        elements, pieces = parse(page)
        chosen = [chance >= 0.5 for chance in self.marginals(elements)]
        if not any(chosen[i] and text.strip() for i, text in pieces):
            chosen = self.unopposed(elements)
        return " ".join("".join(text or " " for i, text in pieces if not text or chosen[i]).split())


def main_text(pages: DataFrame, html_col: str = "html", text_col: str = "main_text", model: PageModel | None = None) -> DataFrame:
    """``pages`` with the main text of each whole page.

    White space becomes single spaces. A page of plain text is main text. A null
    or empty page, and one of menus and the like alone, gives the empty text. ``text_col`` must be a new name; all
    other columns pass through, repeated rows get equal texts, and an empty
    table gives an empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train(labelled_pages()))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        extractor = Extractor(shared.value)
        for batch in batches:
            yield batch.map(extractor.text).astype("object")

    return pages.withColumn(text_col, extract(null_safe(html_col)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), text_col="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
