"""Main text of web pages by wrappers inferred for each host.

A page is read as a stream of tags and texts.  The streams of a host are aligned one after the other:
runs that repeat become repeated groups, parts that only some pages have become optional groups, and
places whose text differs between pages become text slots.  The result is a regular expression without
alternatives, the host's wrapper.  Its slots are judged once, by the elements around them and by whether
their text ever changes, and every page of the host then yields the texts of the content slots.

Wrappers are first inferred within each task and then merged, so no task sees all pages of a large host.
How many different pages share a text is counted over all pages of the host.

Results for odd input: null and empty pages, and pages without content, give an empty text; pages without
a host share one wrapper; repeated rows are each reported; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.url_lists import url_host
from layerflow.session import new_work_dir
from layerflow.sources.inputs import read_input

#: Elements whose content is never text of the page.
UNREAD = "script style noscript template iframe svg object select textarea button title"
#: Elements within a line of text.
INLINE = ("a abbr b bdi bdo big cite code data dfn del em font i ins kbd mark q s samp small span strike strong sub sup "
          "time tt u var wbr img")
#: Elements that group blocks; their order and classes make the place of a text in the page.
GROUPS = "html body main article section div nav header footer aside form ul ol dl table fieldset details figure blockquote"
#: Elements, and words in class names and ids, around text that is not the article's.
SIDE_ELEMENTS = "nav footer aside form header"
#: A longer name such as related-posts counts if it is made of these words and the layout words only.
SIDE_WORDS = ("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
              "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
              "popup promo related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
              "teaser toolbar widget")
LAYOUT_WORDS = ("area bar block bottom box button buttons container content fixed form global group inner item items left "
                "links list main outer page panel post posts right row section site sticky top wrap wrapper")
MAIN_ELEMENTS = "article main"
HEADINGS = "h1 h2 h3 h4 h5 h6"
#: Elements that take up the rest of the page when nothing closes them.
RAW_ELEMENTS = "script style"
#: Elements around the whole page or article, whose names tell about its layout and state.
WHOLE_ELEMENTS = "html body main"
#: Blocks that a repeated group of a wrapper may have.
LONGEST_GROUP = 8
#: Different pages that must agree on a text before it counts as part of the host's template.
TEMPLATE_PAGES = 3

_UNREAD, _INLINE, _GROUPS, _SIDE, _SIDE_WORDS, _LAYOUT_WORDS, _MAIN, _WHOLE, _HEADINGS, _RAW = (
    frozenset(x.split()) for x in (UNREAD, INLINE, GROUPS, SIDE_ELEMENTS, SIDE_WORDS, LAYOUT_WORDS, MAIN_ELEMENTS,
                                   WHOLE_ELEMENTS, HEADINGS, RAW_ELEMENTS))
#: A tag that nothing closes ends where the next one begins, so that a broken page is read once and not again and again.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/><]*+)"
                    r"((?:[^>\"'<=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[=\"'])*+)(?:>|(?=<)|\Z)", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME = re.compile("[a-z]+(?:[-_]+[a-z]+)*")


def _clean(parts: list[str]) -> str:
    return " ".join(html.unescape("".join(parts)).split())


def blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """Place and text of each block; the place is the groups around it, with their names, and its element."""
    page = page or ""
    groups: list[str] = []
    parts: list[str] = []
    leaf, at, unclosed = "", 0, set()
    while token := _TOKEN.search(page, at):
        parts.append(page[at:token.start()])
        at = token.end()
        closes, name = bool(token[1]), (token[2] or "").lower()
        if not name or name in _INLINE:
            continue
        if name in _UNREAD:
            if not closes and not token[3].endswith("/"):
                end = None if name in unclosed else re.compile(rf"</{name}\s*+>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif name in _RAW:
                    return (yield from _last_block(parts, groups, leaf))
                else:
                    unclosed.add(name)
            continue
        if name == "br":
            parts.append(" ")
            continue
        if text := _clean(parts):
            yield "/".join([*groups, leaf]), text
        parts, leaf = [], ""
        if name not in _GROUPS:
            leaf = "" if closes else name
        elif not closes:
            names = " ".join(next(filter(None, m.groups()), "") for m in _NAMED.finditer(token[3] or ""))
            groups.append(" ".join([name, *_NAME.findall(names.lower())]))
        elif any(g.split()[0] == name for g in groups):
            while groups.pop().split()[0] != name:
                pass
    parts.append(page[at:])
    yield from _last_block(parts, groups, leaf)


def _last_block(parts: list[str], groups: list[str], leaf: str) -> Iterator[tuple[str, str]]:
    if text := _clean(parts):
        yield "/".join([*groups, leaf]), text


class Part:
    """A group of one or more slots in a wrapper, and the one text that all pages had there, if any.

    ``pages`` are hashes of the different pages that have the group; a stored wrapper leaves them out.
    """

    __slots__ = ("slots", "repeated", "optional", "text", "pages")

    def __init__(self, slots, repeated=False, optional=False, text=None, pages=()):
        self.slots, self.repeated, self.optional, self.text = tuple(slots), repeated, optional, text
        self.pages = set(pages)

    def state(self) -> list:
        return [self.slots, self.repeated, self.optional, self.text]

    def merge(self, other: Part) -> None:
        self.repeated |= other.repeated
        self.optional |= other.optional
        self.text = self.text if self.text == other.text else None
        self.pages |= other.pages


def page_wrapper(found: list[tuple[str, str]]) -> list[Part]:
    """The wrapper of a single page: its blocks, with repeated runs folded into groups."""
    parts: list[Part] = []
    # copies of an article are one page, whatever stands beside it
    article = "\n".join(text for place, text in found if not _is_side(place)).encode("utf-8", "replace")
    page = [int.from_bytes(blake2b(article, digest_size=8).digest(), "big", signed=True)]
    for place, text in found:
        parts.append(Part([place], text=crc32(text.encode("utf-8", "replace")), pages=page))
        for k in range(1, LONGEST_GROUP + 1):
            if len(parts) <= k:
                break
            run, before = tuple(s for p in parts[-k:] for s in p.slots), parts[-k - 1]
            if before.slots == run and (before.repeated or k == 1):
                del parts[-k:]
            elif len(parts) >= 2 * k and tuple(s for p in parts[-2 * k:-k] for s in p.slots) == run:
                del parts[-2 * k + 1:]
                before = parts[-1]
                before.slots = run
            else:
                continue
            before.repeated, before.text = True, None
            break
    return parts


def align(wrapper: list[Part], other: list[Part]) -> list[Part]:
    """One wrapper that covers all pages of both: what only one of them has becomes optional."""
    keys, other_keys = [p.slots for p in wrapper], [p.slots for p in other]
    if keys == other_keys:
        for part, new in zip(wrapper, other):
            part.merge(new)
        return wrapper
    merged: list[Part] = []
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, keys, other_keys, autojunk=False).get_opcodes():
        if kind == "equal":
            for part, new in zip(wrapper[a0:a1], other[b0:b1]):
                part.merge(new)
                merged.append(part)
        else:
            for part in [*wrapper[a0:a1], *other[b0:b1]]:
                part.optional = True
                merged.append(part)
    return merged


def _names_side(name: str, inside: bool) -> bool:
    """Whether a class name or id tells of something beside the article; within it, a header is the title's."""
    words = set(re.split("[-_]+", name))
    side = words & _SIDE_WORDS - ({"header"} if inside else set())
    return bool(side) and words <= _SIDE_WORDS | _LAYOUT_WORDS


def _is_main(place: str) -> bool:
    return any(g.split()[0] in _MAIN for g in place.split("/")[:-1])


@lru_cache(1 << 14)
def _is_side(place: str) -> bool:
    groups = [g.split() for g in place.split("/")[:-1]]
    # an article within another one can be a comment
    outer = next((i for i, g in enumerate(groups) if g[0] == "article"), -1)
    inside = False
    for i, (element, *names) in enumerate(groups):
        if element in _SIDE and not (element == "header" and inside):
            return True
        if element not in _WHOLE and i != outer and any(_names_side(n, inside) for n in names):
            return True
        inside |= element in _MAIN
    return False


def pages_by_place(wrapper: list[Part]) -> dict[str, set[int]]:
    """The different pages that have each changeless place and, under the empty name, all different pages."""
    found = {p.slots[0]: p.pages for p in wrapper if p.text is not None}
    return {**found, "": set().union(*(p.pages for p in wrapper))}


def content_places(wrapper: list[Part], n_pages: dict[str, int] | None = None) -> list[str]:
    """The wrapper's slots that hold the article or, on pages without a main element, whatever is not aside.

    A text that most pages share belongs to the template, unless it is a heading of the article.  ``n_pages``
    counts the pages of ``pages_by_place``, for a wrapper that does not hold them.
    """
    if n_pages is None:
        n_pages = {place: len(pages) for place, pages in pages_by_place(wrapper).items()}
    own = {s for p in wrapper for s in p.slots if not _is_side(s)}
    main = {s for s in own if _is_main(s)}
    uses = [s for p in wrapper for s in p.slots]
    fixed = {p.slots[0] for p in wrapper if p.text is not None and uses.count(p.slots[0]) == 1
             and n_pages[p.slots[0]] >= TEMPLATE_PAGES and 2 * n_pages[p.slots[0]] > n_pages[""]}
    fixed -= {s for s in main if s.rpartition("/")[2] in _HEADINGS}
    # where nothing ever changes, the host's pages are copies of one page, which tells nothing
    return sorted({*(main - fixed or main), *(own - main - fixed or own - main)})


def article_text(page: str | None, places: set[str]) -> str:
    """The texts of a page at its host's content slots: those in its main element, if it has one."""
    found = [(place, text) for place, text in blocks(page) if place in places]
    main = [text for place, text in found if _is_main(place)]
    return "\n".join(main or [text for _, text in found])


def infer_wrappers(pages: DataFrame, folder: str) -> DataFrame:
    """``host, places``: the content slots of every host's wrapper, from ``host, html``.

    Below ``folder``, the tasks leave their wrappers and the pages that each changeless place was found on.
    """
    def load(state: str) -> list[Part]:
        return [Part(*x) for x in json.loads(state)]

    def dump(wrapper: list[Part]) -> str:
        return json.dumps([p.state() for p in wrapper])

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wrappers: dict[str, list[Part]] = {}
            for host, page in zip(batch["host"], batch["html"]):
                if found := page_wrapper(list(blocks(page))):
                    wrappers[host] = align(wrappers[host], found) if host in wrappers else found
            for host, wrapper in wrappers.items():
                rows = [(host, dump(wrapper), None, None)]
                rows += [(host, None, place, list(found)) for place, found in pages_by_place(wrapper).items()]
                yield pd.DataFrame(rows, columns=["host", "wrapper", "place", "pages"], dtype=object)

    def merged(batches: Iterable[pd.DataFrame]) -> list[Part]:
        wrapper: list[Part] = []
        for batch in batches:
            for state in sorted(batch["wrapper"]):
                wrapper = align(wrapper, load(state)) if wrapper else load(state)
        return wrapper

    def merge(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"host": [key[0]], "wrapper": [dump(merged(rows))]})

    def judge(key: tuple, rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        n_pages = dict(zip(counts["place"], counts["n_pages"]))
        return pd.DataFrame({"host": pd.Series([key[0]], dtype=object),
                             "places": [content_places(merged([rows]), n_pages)]})

    schema = "host string, wrapper string"
    (pages.select("host", "html").mapInPandas(infer, f"{schema}, place string, pages array<long>")
          .write.parquet(f"{folder}/parts"))
    parts = pages.sparkSession.read.parquet(f"{folder}/parts")
    some = (parts.filter(F.col("wrapper").isNotNull()).select("host", "wrapper", (F.spark_partition_id() % 32).alias("share"))
                 .groupBy("host", "share").applyInPandas(merge, schema))
    counts = (parts.select("host", "place", F.explode("pages").alias("page")).distinct()
                   .groupBy("host", "place").agg(F.count("*").alias("n_pages")))
    return (some.groupBy("host").cogroup(counts.groupBy("host"))
                .applyInPandas(judge, "host string, places array<string>"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""
    spark = pages.sparkSession
    hosted = pages.select("page_id", "url", "html", F.coalesce(url_host("url"), F.lit("")).alias("host"))
    folder = new_work_dir(spark, "wrappers")
    infer_wrappers(hosted, folder).write.parquet(f"{folder}/hosts")

    @F.pandas_udf("string")
    def extract(html_text: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([article_text(page, set() if wanted is None else set(wanted))
                          for page, wanted in zip(html_text, places)], dtype=object)

    return (hosted.join(spark.read.parquet(f"{folder}/hosts"), "host", "left")
                  .select("page_id", "url", extract("html", "places").alias("text"))
                  .withColumn("n_chars", F.length("text").cast("long")))


def main_text_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return main_text(read_input(spark, source_dir, "pages"))
