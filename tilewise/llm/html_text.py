"""Main text of web pages by consensus of the pages of a host.

Every page votes, with the length of its text, for the path of the element that
encloses its whole article: the tags from the root, with classes in which digits
are generalised.  That is its article or main element if most text is there, else
the lowest element around all text but loose links.  Spark adds up the votes per
host.  The path with most text wins, or one above it that a fair part of the pages
needs, and every page is extracted again from the elements on that path.  A page
without such an element uses its own.

Left out everywhere: menus, headers, footers, sidebars, notices, adverts, forms,
scripts, styles and comments of readers, known by their tag or by class, id or role
(``_is_beside``).  An element around the page's only article is never left out.
Defined results: null and empty pages, and pages without text, give
an empty text; unclosed and stray tags are read as browsers do for paragraphs
and list items; nothing is shortened.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm import tables
from tilewise.llm.url_filter import host_of
from tilewise.session import discard, materialize

# Elements without content, and elements whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg".split())
LEFT_OUT = frozenset("nav header footer aside form button select dialog menu head".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var br wbr img".split())
PROSE = ("p", "h1", "h2", "h3", "h4", "h5", "h6")
# Deeper elements count as part of the one at this depth, as in browsers.
DEEPEST = 512
# Elements that end an open one of the same group when they start.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
# Classes, ids and roles that mark parts beside the article, alone or before a hyphen or underscore.
BESIDE = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent "
                   "disqus footer form header login menu modal nav navbar navigation newsletter notice notices popup "
                   "promo related replies search share sharing sidebar signup social sponsored subscribe widget".split())

# Words that name a part of a page after one of those, as in share-buttons but not in share-price.
PARTS = frozenset("area article articles bar block body bottom box btn button buttons card cell column container content cta "
                  "feed form group head heading icon icons inner item items label left link links list message module nav "
                  "overlay panel post posts prompt right row section slot stories story text thread title toggle tools top "
                  "unit wrap wrapper".split())

# A tag, or (in the group) something that is read like a comment.
_MARKUP = re.compile(r"<(?:([!?]|/(?![a-zA-Z]))|(?=/?[a-zA-Z]))")
# Quotes enclose a value only after an equals sign; elsewhere they belong to a name.
# Nothing is given back, so that a tag without an end is read once.
_VALUE = r"\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>][^\s>]*+))?+"
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=" + re.sub(r"\((?!\?)", "(?:", _VALUE) + ")*+)>")
_ATTRIBUTE = re.compile(r"([^\s/=]++)(?:\s*+=" + _VALUE + ")?+")
_SPACE = re.compile(r"\s+")
# Endings that tell a state of the page, as in comments-open.
_STATE = re.compile(r"[-_](open|opened|closed|enabled|disabled|on|off|none|visible|hidden)$")
# The topmost article or main element of a path.
_ARTICLE = re.compile(r"(?:/[^/]+)*?/(?:article|main)(?![^./])[^/]*")
# A path above the winning one is taken if it has this share of the winner's votes.
FAIR_SHARE = 0.25


def blocks(page: str | None) -> list[tuple[str, str, bool]]:
    """(container path, text, whether it is a loose link) of every text block of the article parts, in page order."""
    found, around = _read(page or "", frozenset())
    if around:
        found, _ = _read(page or "", around)
    return found or _read(page or "", around, True)[0]


def _read(page: str, kept: frozenset[int],
          sure: bool = False) -> tuple[list[tuple[str, str, bool]], frozenset[int]]:
    """The blocks, and where elements start that were left out around the only article or main element.

    Elements that start at a place in ``kept`` are not left out; with ``sure``,
    for pages that would have no text, nor are those with any class of another kind.
    """
    found: list[tuple[str, str, bool]] = []
    stack: list[tuple[str, str, bool]] = []  # tag, path of the element, whether it is left out
    opened: Counter[str] = Counter()  # the tags on the stack
    starts: list[int] = []  # of the elements on the stack
    around: dict[str, set[int]] = {"article": set(), "main": set()}
    seen = set()  # which of the two were met outside of what is left out
    text: list[str] = []
    home, loose = "", False

    def end_block() -> None:
        joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            found.append((home, joined, loose))
        text.clear()

    def close(depth: int) -> None:
        if any(tag not in INLINE for tag, _, _ in stack[depth:]):
            end_block()
        opened.subtract(tag for tag, _, _ in stack[depth:])
        del stack[depth:], starts[depth:]

    def latest(*tags: str) -> int | None:
        """Place on the stack of the innermost open element with one of ``tags``."""
        if any(opened[tag] > 0 for tag in tags):
            return next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in tags)
        return None

    at = 0
    while at <= len(page):
        piece = _MARKUP.search(page, at)
        plain = page[at:piece.start() if piece else len(page)]
        if plain and not (stack and stack[-1][2]):
            if not text:
                home = _container(stack)
                loose = opened["a"] > 0 and not any(opened[t] > 0 for t in PROSE)
            text.append(plain)
        if not piece:
            break
        start = piece.start()
        if piece[1]:
            end = page.find("-->", start + 2) + 2 if page.startswith("<!--", start) else page.find(">", start)
            at = end + 1 if end > start else len(page)
            continue
        whole = _TAG.match(page, start)
        if not whole:  # a tag that never ends takes the rest of the page, as in browsers
            break
        at = whole.end()
        ends, tag, attributes = whole.groups()
        tag = tag.lower()
        if ends:
            depth = latest(tag)
            if depth is not None:
                close(depth)
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            if tag == "hr":
                end_block()
            elif text:
                text.append(" ")
            continue
        if tag not in INLINE:
            depth = latest("p", *CLOSES.get(tag, ()))
            if depth is not None:
                close(depth)
            end_block()
        marks = [(name, next(filter(None, m.groups()[1:]), "")) for m in _ATTRIBUTE.finditer(attributes)
                 if (name := m[1].lower()) in ("class", "id", "role")] if attributes else []
        names = [value for _, value in marks]
        above = stack[-1] if stack else ("", "", False)
        own = start not in kept and _is_beside(tag, marks, opened["article"] + opened["main"] > 0, sure)
        beside = above[2] or own
        if tag in around and not own:
            if beside:
                around[tag].update(place for place, (_, _, out) in zip(starts, stack) if out)
            else:
                seen.add(tag)
        classes = names[0].replace("/", "_").split() if names else ()
        label = tag + "".join("." + re.sub(r"\d+", "0", c) for c in classes)
        stack.append((tag, f"{above[1]}/{label}" if len(stack) < DEEPEST else above[1], beside))
        opened[tag] += 1
        starts.append(start)
    end_block()
    return found, frozenset().union(*(places for tag, places in around.items() if tag not in seen)) - kept


def _is_beside(tag: str, marks: list[tuple[str, str]], inside: bool, sure: bool) -> bool:
    """Whether an element is beside the article, by its tag and its (attribute, value) ``marks``;
    ``inside`` tells whether an article or main element holds it.

    Headings and the page itself never are by their marks, nor sections by their
    id, which names their topic, unless they hold readers' comments below an
    article.  An article is only if a whole class says so or all of its classes do.
    Inside an article a class like share-price is a topic, one like share-buttons is not.
    """
    if tag in LEFT_OUT:
        return not (inside and tag == "header")
    if not marks or re.fullmatch(r"html|body|h[1-6]", tag):
        return False
    topic = [("id", value) for name, value in marks
             if name == "id" and tag == "section" and (inside or value.lower() not in ("comments", "disqus"))]
    words = [w for mark in marks if mark not in topic for w in mark[1].lower().split()]
    if not BESIDE.isdisjoint(words):
        return True
    split = [re.split("[-_]+", w) for w in words]
    begins = [first in BESIDE and not _STATE.search(w)
              and (not inside or all(x in BESIDE or x in PARTS or not x.isalpha() for x in rest))
              for w, (first, *rest) in zip(words, split)]
    return bool(begins) and (all(begins) if sure or tag in ("article", "main") else any(begins))


def _container(stack: list[tuple[str, str, bool]]) -> str:
    """Path of the element that holds the current block."""
    depth = len(stack) - 1
    while depth >= 0 and stack[depth][0] in INLINE:
        depth -= 1
    leaf = depth >= 0 and re.fullmatch(r"p|h[1-6]|li|pre|blockquote|td|th|dt|dd|figcaption", stack[depth][0])
    depth -= bool(leaf)
    while depth >= 0 and stack[depth][0] in ("ul", "ol", "dl", "table", "tbody", "tr", "blockquote", "figure"):
        depth -= 1
    return stack[depth][1] if depth >= 0 else ""


def article_path(found: list[tuple[str, str, bool]]) -> str:
    """Path of the element that encloses all parts of the article."""
    marked = [(m[0], len(text)) for where, text, _ in found if (m := _ARTICLE.match(where))]
    if 2 * sum(size for _, size in marked) > sum(len(text) for _, text, _ in found):
        paths = {where for where, _ in marked}
    else:
        paths = {where for where, _, loose in found if not loose} or {where for where, _, _ in found}
    return "/".join(os.path.commonprefix([path.split("/") for path in paths]))


def main_text(page: str | None, path: str | None) -> str:
    """Text of the elements on ``path`` and below, or of the page's own article."""
    found = blocks(page)
    chosen = _on(found, path) if path is not None else []
    if not chosen and found:
        chosen = _on(found, article_path(found))
    return "\n".join(chosen)


def _on(found: list[tuple[str, str, bool]], path: str) -> list[str]:
    return [text for where, text, _ in found if where == path or where.startswith(path + "/")]


def extract(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with the column ``main_text``."""
    pages = pages.drop("main_text", "_host", "_path")
    hosts = pages.select(host_of(F.col(url)).alias("host"), page)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], int] = defaultdict(int)
            for host, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if found := blocks(value.as_py()):
                    votes[host, article_path(found)] += sum(len(text) for _, text, _ in found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in votes], pa.string()), pa.array([w for _, w in votes], pa.string()),
                 pa.array([*votes.values()], pa.int64())], ["host", "path", "chars"])

    votes = tables.map_batches(hosts, vote, "host string, path string, chars bigint")
    votes = materialize(votes.groupBy("host", "path").agg(F.sum("chars").alias("chars")), "host-votes")
    most = votes.groupBy("host").agg(F.max(F.struct("chars", "path")).alias("most"))
    encloses = F.startswith(F.concat("most.path", F.lit("/")), F.concat("path", F.lit("/")))
    winners = materialize(votes.join(most, "host").where(encloses & (F.col("chars") >= FAIR_SHARE * F.col("most.chars")))
                          .groupBy("host").agg(F.min_by("path", F.length("path")).alias("_path")), "host-paths")
    discard(votes)
    joined = pages.withColumn("_host", host_of(F.col(url))).join(
        winners.withColumnRenamed("host", "_host"), "_host", "left").select(*pages.columns, "_path")
    at, columns = pages.columns.index(page), pages.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py(), path)
                     for value, path in zip(batch.column(at), batch.column(len(columns)).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             [*columns, "main_text"])

    return tables.map_batches(joined, run, tables.extended(pages, "main_text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract(tables.read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("bigint").alias("n_chars"))
