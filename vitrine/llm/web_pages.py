"""The main text of web pages, by wrappers inferred for each host.

Pages of one host come from a few templates.  Their token streams are
aligned one after another: where two disagree, the tokens that only one of
them has become an optional group, alike neighbours become a repeated
group, and texts become slots.  The result is one union-free regular
expression for the host, its wrapper, kept as a tree.  Slots that hold the
article are told from those of menus, adverts and the like once per
wrapper, and every page is then read through its host's wrapper.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import written
from vitrine.llm.words import carried

# Elements that never hold article text, and words in class, id or role
# that mark such an element.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "head", "button", "select", "menu", "dialog", "iframe"}
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|side|footer|header|masthead"
    r"|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social"
    r"|comments?|commentlist|replies|reply|respond|disqus|related|recommended|widget|pagination|pager|copyright|legal)(?:$|[\s_-])")
MAIN_TAGS = {"article", "main"}
# Elements that run along in a line of text; all others start a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a start tag of the same kind (or the ones named) closes.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
TEMPLATE_PAGES = 20      # outside a marked article, a text repeated on so many pages, and never another, is part of the template
HOSTS_HELD = 2_000       # wrappers a task holds before it hands them on
BROADCAST_HOSTS = 5_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SLOT = "#"


def _name(tag: str, attributes: str) -> str:
    """An element's name in paths, starred when it is set apart from the
    article; after the star of one that its label sets apart, the label follows."""
    if tag in ASIDE_TAGS:
        return tag + "*"
    if attributes:
        label = " ".join(a or b or c for a, b, c in _LABEL.findall(attributes))
        if label and tag not in ("html", "body") and tag not in MAIN_TAGS and ASIDE_WORDS.search(label.lower()):
            return tag + "*." + re.sub(r"[\d/*]+", "", label.lower())
        if "main" in label.lower().split():
            return "main"
        if tag not in MAIN_TAGS and label:
            # Numbers in labels often count pages, not kinds of elements.
            return tag + "." + re.sub(r"[\d/*]+", "", label.lower())
    return tag


def read(page: str) -> list[tuple[str, str]]:
    """The token stream of a page, as its blocks of text in order, each with
    the path of elements it stands in.

    A label such as "has-sidebar" may stand on an element around the article,
    which it does not set apart.  The article is the first one with the fewest
    such labels around it, if it has more text than what is marked as main
    text without any: teasers and comments can be articles, too.
    """
    blocks = list(_blocks(page))
    sizes: dict[str, int] = {}
    for path, text in blocks:
        names = path.split("/")
        inner = max((k for k, name in enumerate(names) if name in MAIN_TAGS), default=-1) + 1
        if inner and not any("*" in name for name in names[inner:]) and not any(name[-1] == "*" for name in names[:inner]):
            within = "/".join(names[:inner])
            sizes[within] = sizes.get(within, 0) + len(text)
    marked = [path for path in sizes if path.endswith("article")] or list(sizes)
    article = min(marked, key=lambda path: path.count("*"), default="")
    if "*" not in article or sizes[article] <= sum(size for path, size in sizes.items() if "*" not in path):
        return blocks
    around = article.split("/")

    def freed(path: str) -> str:
        names = path.split("/")
        shared = next((k for k, (a, b) in enumerate(zip(names, around)) if a != b), min(len(names), len(around)))
        return "/".join([name.replace("*", "") for name in names[:shared]] + names[shared:])

    return [(freed(path), text) for path, text in blocks]


def _blocks(page: str) -> Iterator[tuple[str, str]]:
    path: list[str] = []
    tags: list[str] = []
    text: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, str]]:
        found = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if found:
            yield "/".join(path), found

    def close(k: int) -> None:
        del tags[k:], path[k:]

    for token in _TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        yield from block()
        if token[2]:
            if tag in tags:
                close(len(tags) - 1 - tags[::-1].index(tag))
            continue
        if tags and tags[-1] in CLOSED_BY and (CLOSED_BY[tags[-1]] is None or tag in CLOSED_BY[tags[-1]]):
            close(len(tags) - 1)
        if tag not in VOID:
            tags.append(tag)
            # The heading of an article may stand in a header of its own.
            path.append(tag if tag == "header" and "article" in tags else _name(tag, token[4]))
    text.append(page[at:])
    yield from block()


# A wrapper node is [name, mark, children, texts]: mark is "", "?" (optional),
# "+" (repeated) or "*" (both), and texts of a slot are [pages, characters,
# the only text so far or null].

def wrapper(page: str) -> list:
    """The wrapper of one page."""
    root = ["", "", [], None]
    for path, text in read(page):
        node = root
        for name in path.split("/") if path else []:
            if not node[2] or node[2][-1][0] != name:
                node[2].append([name, "", [], None])
            node = node[2][-1]
        slot = [_SLOT, "", [], [1, len(text), text if len(text) < 200 else None]]
        if node[2] and node[2][-1][0] == _SLOT:
            node[2][-1] = _merge(node[2][-1], slot, 0)
            node[2][-1][1] = "+"
        else:
            node[2].append(slot)
    return root


def _merge(a: list, b: list, pages: int = 1) -> list:
    """The wrapper of what two nodes of one name match.  ``pages`` is 0 for
    nodes of the same page."""
    marks = {*a[1], *b[1]}
    mark = "*" if "*" in marks or marks == {"?", "+"} else "".join(marks)
    texts = a[3] and [a[3][0] + pages * b[3][0], a[3][1] + b[3][1], a[3][2] if a[3][2] == b[3][2] else None]
    return [a[0], mark, align(a[2], b[2], pages), texts]


def align(a: list[list], b: list[list], pages: int = 1) -> list[list]:
    """Two streams as one: nodes of the same name are matched in order, the
    others become optional, and alike neighbours one repeated node."""
    out: list[list] = []

    def add(node: list, optional: bool) -> None:
        if optional:
            node = [node[0], {"": "?", "+": "*"}.get(node[1], node[1]), *node[2:]]
        if out and out[-1][0] == node[0]:
            out[-1] = _merge(out[-1], node, 0)
            out[-1][1] = "*" if optional and "?" in out[-1][1] else "+"
        else:
            out.append(node)

    at = 0
    names = [x[0] for x in b]
    for node in a:
        if node[0] in names[at:]:
            k = names.index(node[0], at)
            for other in b[at:k]:
                add(other, True)
            add(_merge(node, b[k], pages), False)
            at = k + 1
        else:
            add(node, True)
    for other in b[at:]:
        add(other, True)
    return out


def article_paths(root: list) -> list[str]:
    """The paths of a wrapper's slots that hold the article."""
    slots: dict[str, list] = {}

    def walk(node: list, path: list[str]) -> None:
        for child in node[2]:
            if child[0] == _SLOT:
                pages, size, only = slots.get("/".join(path), [0, 0, child[3][2]])
                slots["/".join(path)] = [pages + child[3][0], size + child[3][1], only if only == child[3][2] else None]
            else:
                walk(child, [*path, child[0]])

    walk(root, [])
    inside = {p: s for p, s in slots.items() if "*" not in p}
    main = [p for p in inside if MAIN_TAGS & set(p.split("/"))]
    if main:
        return main
    inside = {p: s for p, s in inside.items() if not (s[0] >= TEMPLATE_PAGES and s[2])}
    # Without a marked article, it is in the innermost element that has most of the text.
    top = ""
    while True:
        below: dict[str, int] = {}
        for path, (_, size, _) in inside.items():
            if path.startswith(top) and "/" in path[len(top):]:
                step = top + path[len(top):].split("/")[0] + "/"
                below[step] = below.get(step, 0) + size
        total = sum(s[1] for p, s in inside.items() if p.startswith(top))
        best = max(below, key=below.get, default=None)
        if best is None or below[best] < 0.8 * total:
            return [p for p in inside if (p + "/").startswith(top)]
        top = best


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each ``host`` of the columns ``host`` and ``html``,
    from all its pages.  Tasks align the pages they hold, so a host's
    wrappers that meet are as many as tasks, however many pages it has."""
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        hand_on = lambda: pa.RecordBatch.from_pydict({"host": list(held), "wrapper": list(map(json.dumps, held.values()))},
                                                     pa.schema([("host", pa.string()), ("wrapper", pa.string())]))
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                new = wrapper(page.as_py())
                held[host] = _merge(held[host], new) if host in held else new
            if len(held) > HOSTS_HELD:
                yield hand_on()
                held.clear()
        yield hand_on()

    def finish(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = None
        for batch in batches:
            for part in batch.column("wrapper"):
                part = json.loads(part.as_py())
                whole = _merge(whole, part) if whole else part
        yield pa.RecordBatch.from_pydict({"host": [key[0].as_py()], "wrapper": [json.dumps(whole)]})

    schema = "host string, wrapper string"
    return pages.select("host", "html").mapInArrow(start, schema).groupBy("host").applyInArrow(finish, schema)


def main_texts(pages: DataFrame, url: str = "url", page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The rows of ``pages`` (as the struct ``row``; ``keep`` names fewer
    columns) with ``text``: the blocks of the article joined by empty lines.

    A null or empty page has the text "".  Pages without a URL count as one
    host; repeated rows are read each.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = carried(pages, keep, host=host, html=F.coalesce(F.col(page).cast("string"), F.lit("")))
    wrappers = written(infer_wrappers(rows), "wrappers")
    few = wrappers.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS
    joined = rows.join(F.broadcast(wrappers) if few else wrappers, "host")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths: dict[str, set[str]] = {}
        for batch in batches:
            texts = []
            for host, known, content in zip(*(batch.column(c) for c in ("host", "wrapper", "html"))):
                host = host.as_py()
                if host not in paths:
                    if len(paths) > HOSTS_HELD:
                        paths.clear()
                    paths[host] = set(article_paths(json.loads(known.as_py())))
                texts.append("\n\n".join(text for path, text in read(content.as_py()) if path in paths[host]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return joined.mapInArrow(run, rows.select("row").schema.add("text", "string"))
