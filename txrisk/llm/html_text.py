"""The main text of web pages, without what belongs to the site rather than the page.

Every page is compared with those next to it in the order of URL paths on the same
host: their lines are aligned by longest common subsequence, and lines that a page
shares with a neighbour may be the site's template. Markup settles what is left open.
Elements whose markup names their purpose (menus, footers, sidebars, forms, adverts,
comments and the like) are left out, shared or not. An ``article`` or ``main`` element
bounds the main text; its lines stay although a neighbour shares some, as pages may
carry copies of a text, unless both neighbours carry the whole element and the page
has another one. On pages with neither element all shared lines are deleted.

Comparing takes a hash of each line, so only hashes are sorted by host and path
across the cluster. A host of any size spreads over many tasks, and a task holds three
pages at a time. The first and last page of each task are compared across tasks afterwards.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.url_rules import url_host, url_path

#: Elements that never hold main text.
SITE_ELEMENTS = frozenset(
    "head nav footer aside form script style noscript template iframe object svg canvas select button textarea dialog menu".split()
)
#: Elements that are part of the line they stand in.
INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that name a part of the site in an element's class or id.
SITE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them, as in "site-footer". Others, as in "has-sidebar", tell of what the element holds.
FILLER_WORDS = frozenset(
    "area bar block bottom box button buttons container inner item items link links list main page post primary secondary "
    "section site top wrap wrapper".split()
)
SITE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())


class PageLines(NamedTuple):
    """A page's lines in order, and whether they are known to be its main text.

    ``seen`` has every visible line of the page, those of the site too, each with
    the number of its article if it is in ``lines`` (-1 on pages without), else 0.
    """

    lines: list[str]
    bounded: bool
    seen: list[tuple[str, int]]


class _State(NamedTuple):
    """What is known of an element: ``of_site`` by its kind, ``named`` for the site by class or id alone.

    ``article`` is 2 in an article, 1 in one that stands inside a named element, and 0 elsewhere;
    ``number`` counts the page's articles.
    """

    of_site: bool = False
    named: bool = False
    article: int = 0
    number: int = 0


#: What a line is part of: the page, an element named for the site, or an element that is the site's by its kind.
_OF_PAGE, _NAMED, _OF_SITE = range(3)


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[str, _State]] = []
        #: Each line with what it is part of, and its article's rank and number.
        self.lines: list[tuple[str, int, int, int]] = []
        self.text: tuple[list[str], list[str], list[str]] = ([], [], [])
        self.articles = 0

    def _state(self) -> _State:
        return self.elements[-1][1] if self.elements else _State()

    def _end_line(self) -> None:
        for part, text in enumerate(self.text):
            if text:
                line = " ".join("".join(text).split())
                if line:
                    state = self._state()
                    self.lines.append((line, part, state.article, state.number))
                text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_ELEMENTS:
            self._end_line()
        if tag in VOID_ELEMENTS:
            return
        of_site, named, article, number = self._state()
        if tag == "body":
            of_site = named = False
        elif not of_site:
            of_site = tag in SITE_ELEMENTS or (tag == "header" and not article) or (bool(attrs) and _is_of_site(attrs))
            own_name = bool(attrs) and _named_for_site(attrs)
            if tag in ("article", "main") and not of_site and not own_name and not article:
                article, named = (1 if named else 2), False
                self.articles += 1
                number = self.articles
            named = named or own_name
        self.elements.append((tag, _State(of_site, named, article, number)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_ELEMENTS:
            self._end_line()
        for place in range(len(self.elements) - 1, -1, -1):
            if self.elements[place][0] == tag:
                del self.elements[place:]
                return

    def handle_data(self, data: str) -> None:
        state = self._state()
        if not state.of_site:
            self.text[_NAMED if state.named else _OF_PAGE].append(data)
        elif self.elements[-1][0] not in ("script", "style"):
            self.text[_OF_SITE].append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def _is_of_site(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if not value:
            continue
        if name == "role" and value.lower() in SITE_ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def _named_for_site(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a whole class name or id speaks of a part of the site."""
    for name, value in attrs:
        if name in ("class", "id") and value:
            for whole in value.lower().split():
                words = set(re.findall(r"[a-z]+", whole))
                if not SITE_WORDS.isdisjoint(words) and words <= SITE_WORDS | FILLER_WORDS:
                    return True
    return False


def page_lines(html: str | None) -> PageLines:
    """The lines of a page that markup does not give to the site; those of its articles if it has any.

    Articles inside an element that is named for the site count if there are no others, and such
    an element's other lines only if the page has nothing else.
    """
    parser = _LineParser()
    parser.feed(html or "")
    parser.close()
    of_page = {article for _, part, article, _ in parser.lines if part == _OF_PAGE}
    rank = max(of_page, default=0)
    wanted = _OF_PAGE if of_page else _NAMED
    seen = [
        (line, (number if rank else -1) if part == wanted and (not rank or article == rank) else 0)
        for line, part, article, number in parser.lines
    ]
    return PageLines([line for line, number in seen if number], rank > 0, seen)


def shared_lines(lines: list, other: list) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for place in range(len(other) - 1, -1, -1):
        places[other[place]].append(place)
    # The longest rising run of places in ``other``, taking lines in order; each step remembers the one before.
    ends: list[int] = []
    steps: list[tuple[int, tuple | None]] = []
    for position, line in enumerate(lines):
        for place in places.get(line, ()):
            length = bisect_left(ends, place)
            step = (position, steps[length - 1] if length else None)
            if length == len(ends):
                ends.append(place)
                steps.append(step)
            else:
                ends[length], steps[length] = place, step
    shared, step = set(), steps[-1] if steps else None
    while step:
        shared.add(step[0])
        step = step[1]
    return shared


OUTLINE = "page_id long, digest long, host string, path string, marks array<long>, articles array<int>"
#: Lines of a page to delete. Pages at the ends of a task come with their outline; ``shared`` has the places shared so far.
COMPARED = (
    "page_id long, digest long, template array<int>, task int, place int, first boolean, last boolean, host string, "
    "marks array<long>, articles array<int>, shared array<int>"
)


class _Page:
    """A page on its way past its neighbours; ``shared`` names a place once for each neighbour with that line."""

    def __init__(self, page_id: int | None, digest: int, host: str | None, marks: list[int], articles: list[int], shared: list[int]):
        self.page_id, self.digest, self.host, self.marks, self.articles, self.shared = page_id, digest, host, marks, articles, shared

    def template(self) -> list[int]:
        """Which of the lines that markup leaves to the page are the site's."""
        times, own = Counter(self.shared), [place for place, article in enumerate(self.articles) if article]
        single = {self.articles[place] for place in own if times[place] < 2}
        if own and self.articles[own[0]] > 0:
            return [i for i, place in enumerate(own) if single and self.articles[place] not in single]
        return [i for i, place in enumerate(own) if times[place]]


def _compare(before: _Page, after: _Page) -> None:
    """Note the lines that two neighbours share."""
    if before.host == after.host:
        for page, other in ((before, after), (after, before)):
            page.shared += shared_lines(page.marks, other.marks)


def _mark(line: str) -> int:
    return int.from_bytes(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space inside a line is one space,
    and lines are joined in page order by one space. A null, empty or wholly
    deleted page has an empty text. Pages without URL are neighbours of each
    other. A page that is alone on its host keeps its lines.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["lines"] = [page_lines(html).lines for html in batch.pop("html")]
            yield batch.astype({"page_id": "Int64"})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.xxhash64("url", "html").alias("digest"))
    # Equal rows share one deletion, so that none of them is repeated by the join.
    template = _template_lines(rows).groupBy("page_id", "digest").agg(F.array_distinct(F.flatten(F.collect_list("template"))).alias("template"))
    template = template.select(F.col("page_id").alias("template_id"), F.col("digest").alias("template_digest"), "template")
    lines = rows.mapInPandas(parse, "page_id long, url string, digest long, lines array<string>")
    same = F.col("page_id").eqNullSafe(F.col("template_id")) & (F.col("digest") == F.col("template_digest"))
    kept = F.filter("lines", lambda _, place: ~F.array_contains(F.coalesce("template", F.array().cast("array<int>")), place))
    return lines.join(template, same, "left").select("page_id", "url", F.array_join(kept, " ").alias("text"))


def _template_lines(rows: DataFrame) -> DataFrame:
    """``(page_id, digest, template)``: places in a page's lines that comparison with its neighbours gives to the site."""

    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [page_lines(html).seen for html in batch.pop("html")]
            batch["marks"] = [[_mark(line) for line, _ in page] for page in seen]
            batch["articles"] = [[article for _, article in page] for page in seen]
            yield batch.astype({"page_id": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        held, count = None, 0
        for batch in batches:
            found = []
            for page_id, digest, host, marks, articles in batch.itertuples(index=False):
                page = _Page(page_id, digest, host, list(marks), list(articles), [])
                if held is not None:
                    _compare(held, page)
                    found.append(_compared(held, task, count - 1, False))
                held, count = page, count + 1
            yield _frame(found)
        if held is not None:
            yield _frame([_compared(held, task, count - 1, True)])

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = held_last = None
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                page = _Page(row.page_id, row.digest, row.host, list(row.marks), list(row.articles), list(row.shared))
                if held is not None:
                    if held_last and row.first:
                        _compare(held, page)
                    found.append((held.page_id, held.digest, held.template()))
                held, held_last = page, row.last
            yield _frame(found, 3)
        if held is not None:
            yield _frame([(held.page_id, held.digest, held.template())], 3)

    placed = rows.select("page_id", "digest", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ordered = placed.mapInPandas(outline, OUTLINE).repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    # Kept, as sorting again could cut the ranges elsewhere.
    compared = ordered.select("page_id", "digest", "host", "marks", "articles").mapInPandas(run, COMPARED)
    compared = compared.where("first or last or size(template) > 0").checkpoint()
    # Two pages of each task.
    ends = compared.where("first or last").repartition(1).sortWithinPartitions("task", "place")
    inner = compared.where("not first and not last").select("page_id", "digest", "template")
    return inner.union(ends.mapInPandas(meet, "page_id long, digest long, template array<int>")).where(F.size("template") > 0)


def _compared(page: _Page, task: int, place: int, last: bool) -> tuple:
    if place and not last:
        return page.page_id, page.digest, page.template(), task, place, False, False, None, None, None, None
    return page.page_id, page.digest, None, task, place, not place, last, page.host, page.marks, page.articles, page.shared


def _frame(rows: list[tuple], columns: int | None = None) -> pd.DataFrame:
    names = [field.split()[0] for field in COMPARED.split(", ")][:columns]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64"})
