"""Main text of web pages, from templates deduced by comparing a site's pages.

Elements and blocks of text are tokens; a token's occurrence vector says on which
pages of its host it occurs.  The vector is kept as a sum of page hashes, so Spark can
add it up over any number of pages without bringing them together.  Tokens that share a
vector are one class, and classes nest as their elements do.  A text that shares the
vector of the element around it stands there on every page: it is template.  Any other
text fills a slot of that element.

The slots are read from every page in its order, without lists of links and elements
known to be navigation or the like.  A heading that is template stays where it introduces
text of the page, such as "Ingredients" above a recipe's own list.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sinks.tables import stored

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that hold no part of an article, by tag and by their class, id or role.
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog", "head", "object", "canvas"}
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice popup modal "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments replies share sharing social related newsletter subscribe "
    "signup footer masthead".split()
)
# With one of these, a name tells of the whole page or of a topic: "no-sidebar", "comments-open", "category-social".
_STATE_WORDS = set("no not with without has open closed on off enabled disabled category tag topic type format status".split())
# Whatever their classes say, these hold the article, and so does an element with more than this share of the page's text
# if no other is marked as article.
_NEVER_ASIDE = {"html", "body", "main", "article"}
_MOST = 0.75
# Paragraphs and headings belong to the element around them.
_PARAGRAPHS = re.compile(r"(?:>(?:p|h[1-6]|ul|ol|li|blockquote|pre)\b[^>]*)+$")
_HEADING = re.compile(r">h[1-6]\b[^>]*$")
_IN_ARTICLE = re.compile(r">(?:article|main)(?:[.>]|$)")
_ITEMS = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}


def _is_aside(names: str) -> bool:
    """Whether one of an element's names tells that it holds no part of an article."""
    for name in names.lower().split():
        words = set(re.split(r"[-_]+", name))
        if words & _ASIDE_WORDS and not words & _STATE_WORDS:
            return True
    return False


def _walk(page: str, named: list[int]) -> Iterator[tuple[str, str, int, bool, str]]:
    """Elements and texts in page order: ``(path, tag, aside, in a link, text)``; a text has no tag, an end has ``/``.

    ``aside`` is -1 in an aside by tag, and otherwise the number of the innermost
    aside by name, or 0.  ``named`` gets the number of the one around each.
    """
    stack, at = [("", "", 0, False)], 0
    for match in _TAG.finditer(page):
        if match.start() > at:
            yield stack[-1][1], "", stack[-1][2], stack[-1][3], page[at : match.start()]
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if match["close"]:
            depth = next((n for n in range(len(stack) - 1, 0, -1) if stack[n][0] == tag), 0)
            if depth:
                del stack[depth:]
            yield stack[-1][1], f"/{tag}", stack[-1][2], stack[-1][3], ""
            continue
        if tag not in _INLINE and tag != "br":  # a new block ends an open paragraph
            depth = next((n for n in range(len(stack) - 1, 0, -1) if stack[n][0] == "p"), 0)
            if depth:
                del stack[depth:]
        if tag in _ITEMS:
            for n in range(len(stack) - 1, 0, -1):
                if stack[n][0] == tag:
                    del stack[n:]
                    break
                if stack[n][0] in _ITEMS[tag]:
                    break
        names = " ".join("".join(n) for n in _NAMES.findall(match["rest"])) if "=" in match["rest"] else ""
        _, path, aside, link = stack[-1]
        if tag in _ASIDE_TAGS or tag == "header" and not _IN_ARTICLE.search(path):
            aside = -1
        elif aside >= 0 and names and tag not in _NEVER_ASIDE and tag not in _VOID and _is_aside(names):
            named.append(aside)
            aside = len(named) - 1
        link = link or tag == "a"
        if tag not in _INLINE and tag not in _VOID:
            path = f"{path}>{tag}.{names}" if names else f"{path}>{tag}"
        if tag not in _VOID:
            stack.append((tag, path, aside, link))
        yield path, tag, aside, link, ""
    if at < len(page):
        yield stack[-1][1], "", stack[-1][2], stack[-1][3], page[at:]


def _blocks(page: str) -> tuple[set[str], list[tuple[str, str, int]]]:
    """Paths of the page's elements, and its blocks outside asides: ``(path, text, characters in links)``."""
    named = [0]
    parts = list(_walk(page, named))
    sizes = [0] * len(named)
    for _, tag, aside, _, text in parts:
        if not tag and aside >= 0:
            sizes[aside] += len(text.strip())
    total = sum(sizes)
    for n in range(len(named) - 1, 0, -1):
        if named[n]:
            sizes[named[n]] += sizes[n]
    # A name does not tell of an article where none stands elsewhere.
    elsewhere = any(n > _MOST * total for n in sizes[1:]) and any(
        not tag and not aside and text.strip() and _IN_ARTICLE.search(path) for path, tag, aside, _, text in parts
    )
    left_out = [False] * len(named)
    for n in range(1, len(named)):
        left_out[n] = left_out[named[n]] or elsewhere or sizes[n] <= _MOST * total
    paths, blocks, pieces, links, at = set(), [], [], 0, ""

    def end() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((at, text, links))

    for path, tag, aside, link, text in parts:
        if tag == "br":
            pieces.append(" ")
        elif tag:
            if tag.lstrip("/") not in _INLINE:
                end()
                pieces, links = [], 0
                if tag[0] != "/" and tag not in _VOID:
                    paths.add(path)
        elif aside >= 0 and not left_out[aside]:
            text = html.unescape(text)
            pieces.append(text)
            links += len(text) * link
            at = path
    end()
    return paths, blocks


def _token(path: str, text: str = "") -> int:
    """Number of an element or, with ``text``, of a block in it."""
    return int.from_bytes(hashlib.blake2b(f"{path}\0{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _counted(pages: pa.RecordBatch) -> dict[tuple[str, int | None, int], list[int]]:
    """For each host and token its pages, vector, and characters of text and of links in it; a text also has the element around it."""
    found: dict[tuple[str, int | None, int], list[int]] = {}
    for host, mark, page in zip(pages["host"].to_pylist(), pages["mark"].to_pylist(), pages["html"].to_pylist()):
        paths, blocks = _blocks(page)
        here = {path: [0, 0] for path in ("", *paths)}
        for path, text, links in blocks:
            n = here.setdefault(_PARAGRAPHS.sub("", path), [0, 0])
            n[0] += len(text)
            n[1] += links
        tokens = {(host, None, _token(path)): n for path, n in here.items()}
        tokens |= {(host, _token(_PARAGRAPHS.sub("", path)), _token(path, text)): (0, 0) for path, text, _ in blocks}
        for token, (chars, links) in tokens.items():
            total = found.setdefault(token, [0, 0, 0, 0])
            for k, v in enumerate((1, mark, chars, links)):
                total[k] += v
    return found


def host_templates(pages: DataFrame, least_pages: int = 3) -> DataFrame:
    """For each ``host`` the tokens that are no article, as ``template``: texts of its template and elements that are lists of links.

    A class on fewer than ``least_pages`` pages tells nothing: it may be one article at two addresses.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = _counted(batch.slice(at, 500))
                columns = [pa.array([k[n] for k in found], t) for n, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
                columns += [pa.array([v[n] for v in found.values()], pa.int64()) for n in range(4)]
                yield pa.RecordBatch.from_arrays(columns, names=["host", "around", "token", "pages", "vector", "chars", "links"])

    sums = [F.sum(c).alias(c) for c in ("pages", "vector", "chars", "links")]
    tokens = pages.select("host", "mark", "html").mapInArrow(
        count, "host string, around long, token long, pages long, vector long, chars long, links long"
    ).groupBy("host", "around", "token").agg(*sums)
    tokens = stored(tokens.filter(F.col("around").isNull() | (F.col("pages") >= least_pages)), "page-tokens")
    elements = tokens.filter("around IS NULL")
    texts = tokens.filter("around IS NOT NULL").select("host", "token", F.col("around").alias("element"), "pages", "vector").join(
        elements.select("host", F.col("token").alias("element"), "pages", "vector"), ["host", "element", "pages", "vector"], "left_semi"
    )
    hosts = elements.filter(F.col("token") == _token("")).select("host", F.col("pages").alias("all_pages"))
    lists = elements.join(hosts, "host").filter("2 * pages >= all_pages AND 2 * links > chars")
    return texts.select("host", "token").union(lists.select("host", "token")).groupBy("host").agg(F.collect_set("token").alias("template"))


def page_text(page: str, template: set[int]) -> str:
    """Text of the page without that of its host's ``template``, one line a block; if nothing is left, that of all but the page's asides."""
    _, blocks = _blocks(page)
    lines, headings = [], []
    for path, text, _ in blocks if template else ():
        element = _PARAGRAPHS.sub("", path)
        if not _IN_ARTICLE.search(path) and _token(element) in template:
            continue
        if _token(path, text) in template:
            # Headings wait for text of the page in their element; other template text ends the wait.
            headings = [*headings, (element, text)] if _HEADING.search(path) else []
            continue
        lines += [heading for around, heading in headings if element.startswith(around)]
        lines.append(text)
        headings = []
    return "\n".join(lines or [text for _, text, _ in blocks])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages``.

    White space within a block becomes one space and blocks are joined by a
    line end.  Null and empty pages have an empty text.  Pages without a host in
    their url are compared with each other.  Repeated rows stay.
    """
    page = F.coalesce(pages["html"].cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce(pages["url"], F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(
        pages["page_id"].alias("page_id"), pages["url"].alias("url"), host.alias("host"), page.alias("html"),
        F.pmod(F.xxhash64("page_id", page), F.lit(1 << 31)).alias("mark"),
    )
    templates = stored(host_templates(rows), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(p, set(t or ())) for p, t in zip(batch["html"].to_pylist(), batch["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return rows.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    )
