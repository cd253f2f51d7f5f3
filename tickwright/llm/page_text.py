"""Main text of web pages by wrappers inferred from the pages of each host.

A page becomes a stream of containers and text fields. The streams of a host are
aligned one after the other into one wrapper, a regular expression without
unions: what only some pages have becomes an optional group, what recurs becomes
a repeated group, and text that differs becomes a field. The wrapper shows which
container holds the article of that host; the text of its fields is the result.
"""

from __future__ import annotations

import html
import re
from difflib import SequenceMatcher
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.session import materialize
from tickwright.sources.tables import read_table

# Elements that hold other blocks, and elements that start a new block of text.
CONTAINERS = frozenset("""html head body header footer nav aside main article section div form
    ul ol dl table figure details dialog""".split())
BLOCKS = CONTAINERS | frozenset("""p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption
    blockquote pre br hr address figcaption summary option legend fieldset title""".split())
# Elements whose content is never text, and containers that never hold the article.
RAW = "script style noscript template textarea select button svg iframe object canvas"
APART = frozenset("head nav footer aside form dialog".split())
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|"
    r"menu|nav\w*|breadcrumbs?|side-?bar|footer|masthead|comments?|replies|respond|disqus|related|"
    r"recommend\w*|share|sharing|social|newsletter|subscribe|widget)(?:$|[\s_-])", re.I)
# Containers that stay apart however much text they hold.
ALWAYS_APART = APART - {"form"}
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?:$|[\s_-])", re.I)
ARTICLE = ("article", "main")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(" + RAW.replace(" ", "|") + r")\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
    r".*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=])|display\s*:\s*none", re.I)
_HEADER_IN_PAGE = ("html", "body", "div")


def _settle(blocks: list[tuple]) -> list[tuple[str, str, str]]:
    """Decide which doubtful containers ('?') stand apart, and write out the paths.

    A form around the page, or a layout named after its sidebar, holds the article.
    So where no article lies outside such containers, one that holds over half of
    the text does not stand apart.
    """
    sizes: dict[int, int] = {}
    total, plain = 0, False
    for steps, _, text in blocks:
        if any(mark == "!" for mark, _, _ in steps):
            continue
        total += len(text)
        doubtful = [number for mark, _, number in steps if mark]
        for number in doubtful:
            sizes[number] = sizes.get(number, 0) + len(text)
        plain |= not doubtful and any(label.split(".")[0] in ARTICLE for _, label, _ in steps)
    holds = set() if plain else {number for number, size in sizes.items() if 2 * size > total}
    return [("/".join("!" * (mark == "!" or mark == "?" and number not in holds) + label
                      for mark, label, number in steps), element, text) for steps, element, text in blocks]


def text_blocks(page: str) -> list[tuple[str, str, str]]:
    """Every block of text as (path of its containers, its element, text), in page order.

    A path is '/'-joined container names with their classes. Containers that
    stand apart from the article begin with '!'. Character references are
    decoded and white space is one space.
    """
    # Steps of the stack are (mark, label, place in the page).
    blocks, stack, parts = [], [], []
    element, at = "", 0

    def end_block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((tuple(stack), element, text))

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name not in BLOCKS:
            continue
        end_block()
        element = "" if token[2] else name
        if name not in CONTAINERS:
            continue
        if token[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][1].split(".")[0] == name:
                    del stack[i:]
                    break
        else:
            named = " ".join(a or b or c for a, b, c in _NAME.findall(token[4]))
            in_doubt = name not in ("html", "body", *ARTICLE) and bool(APART_NAMES.search(named))
            apart = (name in ALWAYS_APART or bool(_HIDDEN.search(token[4]))
                     or in_doubt and bool(COMMENT_NAMES.search(named))
                     or name == "header" and all(
                         x.split(".")[0] in _HEADER_IN_PAGE for _, x, _ in stack))
            label = re.sub(r"\d+", "", re.sub(r"[\s/!.]+", ".", f"{name} {named}".strip()))
            mark = "!" if apart else "?" if in_doubt or name == "form" else ""
            stack.append((mark, label, token.start()))
    parts.append(page[at:])
    end_block()
    return _settle(blocks)


def _fold(tokens: list[str]) -> list[str]:
    """Turn runs of one token into a repeated group, written with a '+'."""
    out: list[str] = []
    for t in tokens:
        if out and out[-1].rstrip("+") == t:
            out[-1] = t + "+"
        else:
            out.append(t)
    return out


def align(wrapper: list[tuple], page: list[tuple]) -> list[tuple]:
    """Generalise a wrapper so that it covers one more stream.

    Items are (token, optional, text): a token with '+' is a repeated group, and
    text None is a field. Items that only one side has become optional.
    """
    core = lambda items: [i[0].rstrip("+") for i in items]
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, core(wrapper), core(page), False).get_opcodes():
        if kind == "equal":
            for x, y in zip(wrapper[a:b], page[c:d]):
                out.append((max(x[0], y[0], key=len), x[1] or y[1], x[2] if x[2] == y[2] else None))
        else:
            out += [(t, True, text) for t, _, text in (*wrapper[a:b], *page[c:d])]
    # The same optional part on both sides of a match is one repeated group.
    merged: list[tuple] = []
    for item in out:
        if merged and merged[-1][0].rstrip("+") == item[0].rstrip("+"):
            last = merged.pop()
            item = (item[0].rstrip("+") + "+", last[1] and item[1], None)
        merged.append(item)
    return merged


def expression(wrapper: list[tuple]) -> str:
    """The wrapper as text: '#' is a field, '?' optional, '+' repeated."""
    return " ".join(t.rstrip("+") + ("#" if text is None else "") + "+" * t.endswith("+")
                    + "?" * optional for t, optional, text in wrapper)


def _digest(text: str) -> str:
    return blake2b(text.encode(), digest_size=8).hexdigest()


def _streams(batches):
    """Each host's distinct streams, once a batch, with the text that each container holds."""
    for batch in batches:
        seen: dict[tuple, list] = {}
        sizes: dict[tuple, int] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            blocks = text_blocks(page or "")
            tokens = tuple(_fold([f"{path}>{element}" for path, element, _ in blocks]))
            texts = dict.fromkeys(tokens)
            for path, element, text in blocks:
                if f"{path}>{element}" in texts:
                    texts[f"{path}>{element}"] = _digest(text)
                if "!" not in path:
                    sizes[host, path] = sizes.get((host, path), 0) + len(text)
            own = [texts[t] for t in tokens]
            before = seen.get((host, tokens))
            seen[host, tokens] = own if before is None else [
                x if x == y else None for x, y in zip(before, own)]
        rows = [(h, list(t), x, None, None) for (h, t), x in seen.items()]
        rows += [(h, None, None, p, n) for (h, p), n in sizes.items()]
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (
                pa.string(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string(), pa.int64()))],
            ["host", "tokens", "texts", "path", "size"])


def _wrappers(batches):
    """Align the streams of every host; only the wrappers are held."""
    found: dict[str, list] = {}
    for batch in batches:
        for host, tokens, texts in zip(*(c.to_pylist() for c in batch.columns)):
            page = [(t, False, x) for t, x in zip(tokens, texts)]
            found[host] = align(found[host], page) if host in found else page
    yield pa.RecordBatch.from_pydict({
        "host": pa.array(list(found), pa.string()),
        "wrapper": pa.array([expression(w) for w in found.values()], pa.string()),
        "fields": pa.array([sorted({t.split(">")[0] for t, _, text in w if text is None or ">h" in t})
                            for w in found.values()], pa.list_(pa.string()))})


def _article(path: str) -> str | None:
    """The path down to its first article element, if it has one."""
    steps = path.split("/")
    for i, step in enumerate(steps):
        if step.split(".")[0] in ARTICLE:
            return "/".join(steps[:i + 1])
    return None


def _extract(batches):
    for batch in batches:
        texts = []
        for page, root in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            blocks = [b for b in text_blocks(page or "") if "!" not in b[0]]
            inside = [t for path, _, t in blocks if _article(path) is not None]
            if not inside and root is not None:
                inside = [t for path, _, t in blocks if f"{path}/".startswith(f"{root}/")]
            texts.append(" ".join(inside or [t for _, _, t in blocks]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
            ["page_id", "url", "text"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row for each host: its ``wrapper`` and ``root``, the container of its article.

    The root is the container with most text among those that have a field, so a
    text that all pages of a host share is not taken for the article.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]*://([^/?#]*)", 1), F.lit("")))
    streams = materialize(pages.select(host.alias("host"), "html").mapInArrow(
        _streams, "host string, tokens array<string>, texts array<string>, path string, size long"))
    wrappers = materialize(
        streams.where("tokens is not null").select("host", "tokens", "texts").repartition("host")
        .mapInArrow(_wrappers, "host string, wrapper string, fields array<string>"))
    roots = (streams.where("path is not null").groupBy("host", "path").agg(F.sum("size").alias("size"))
             .join(wrappers.select("host", F.explode("fields").alias("path")), ["host", "path"])
             .groupBy("host").agg(F.max(F.struct("size", "path"))["path"].alias("root")))
    return wrappers.join(roots, "host", "left").select("host", "wrapper", "root")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, one row each: ``page_id``, ``url``, ``text``.

    Takes the blocks of the article (an article or main element, or else the
    host's root container) in page order, joined by a space, without menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments. A null or empty page gives an empty text; a null url is a
    host of its own. Other columns are not read.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]*://([^/?#]*)", 1), F.lit("")))
    roots = materialize(infer_wrappers(pages).select("host", "root"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html", host.alias("host")).join(roots, "host", "left")
            .select("page_id", "url", "html", "root")
            .mapInArrow(_extract, f"page_id {kind}, url string, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
