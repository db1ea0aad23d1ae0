"""The main text of web pages, by wrapper induction.

Pages of one host come from few templates. Each page becomes a small tree of its
block elements, in which siblings of one kind count as one node, and pages of a
host with the same tree as one structure. Every structure is aligned with the
host's most common one by simple tree matching. A node whose text is the same on
all pages, or mostly links, belongs to the template; a node whose text varies is a
slot and holds content. Elements that name themselves as menu, advert, form and so
on are left out at once, and if a page marks its article, only that counts.

A block's white space becomes single spaces, and blocks are joined by line breaks.
Defined results: null and empty pages, and pages without content, give an empty
text. A page without a host, or on a host of fewer than three pages or without any
varying text, loses nothing to the comparison; where all pages of a host are near
copies, what they share outside a marked article counts as template. Repeated rows
are all returned.
"""

from __future__ import annotations

import html
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.shipping import ship_by_value
from tidelog.llm.tables import written

LEAST_PAGES = 3
RAW = "script|style|title|textarea|iframe|noembed|noframes|xmp"
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?>[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-z][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""",
    re.S | re.I)
NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var".split())
ARTICLE = frozenset(["article", "main"])
# elements that never hold an article's text
FURNITURE = frozenset("head nav footer aside form button select dialog menu svg canvas object video audio noscript template".split())
# words by which other elements name themselves as such in class, id or role
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset(["ul", "ol", "dl", "table", "select"])
# in a marked article these are content in any case
SURE = re.compile(r"(p|h[1-6]|li|dt|dd|td|th|pre|blockquote|figcaption)\b")
BLOCKS = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))
TEXTS = pa.list_(pa.struct([("node", pa.int32()), ("hash", pa.int64()), ("chars", pa.int64()), ("links", pa.int64()), ("sure", pa.bool_())]))


def _names(rest: str) -> tuple[str, bool]:
    """The element's first class without digits, and whether it names itself as furniture."""
    kind, furniture = "", False
    for match in NAMES.finditer(rest):
        name, value = match[1].lower(), (match[2] or "").strip("\"'")
        if name == "hidden" or name == "aria-hidden":
            furniture |= name == "hidden" or value.lower() == "true"
            continue
        for word in value.split():
            if name == "class" and not kind:
                kind = re.sub(r"\d+", "", word)
            parts = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", word).lower())
            furniture |= bool(parts) and parts[0] not in ("has", "no", "with") and not FURNITURE_WORDS.isdisjoint(parts)
    return kind, furniture


def page_blocks(page: str) -> tuple[list[tuple[int, str, bool]], list[tuple[int, str, int]]]:
    """``(nodes, blocks)`` of a page: nodes as (parent, label, in an article), and
    blocks in page order as (node, text, characters in links)."""
    nodes, places, blocks = [(-1, "", False)], {}, []
    # open elements: tag, node, left out, in a link
    stack, text, linked = [("", 0, False, False)], [], 0

    def finish() -> None:
        nonlocal linked
        words = " ".join("".join(text).split())
        if words:
            node = next(node for tag, node, *_ in reversed(stack) if tag not in INLINE)
            blocks.append((node, words, min(linked, len(words))))
        text.clear()
        linked = 0

    def close(last: int) -> None:
        if any(tag not in INLINE for tag, *_ in stack[last:]):
            finish()
        del stack[last:]

    for token in TOKEN.finditer(page):
        if token["text"] is not None:
            _, _, out, link = stack[-1]
            if not out:
                piece = html.unescape(token["text"])
                text.append(piece)
                linked += len(piece) if link else 0
            continue
        if token["tag"] is None:
            continue
        tag, (_, node, out, link) = token["tag"].lower(), stack[-1]
        if token["end"]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if at:
                close(at)
            continue
        if tag in VOID:
            text.append("" if tag == "wbr" or out else " ")
            if tag == "hr":
                finish()
            continue
        if tag in INLINE:
            stack.append((tag, node, out, link or tag == "a"))
            continue
        finish()
        # a new block ends an open paragraph, and a list entry the one before it
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == "p" or stack[i][0] in CLOSES.get(tag, ()):
                close(i)
                break
            if stack[i][0] not in INLINE and (tag not in CLOSES or stack[i][0] in LISTS):
                break
        _, node, out, link = stack[-1]
        kind, furniture = _names(token["rest"])
        inside = nodes[node][2]
        furniture = tag in FURNITURE or (furniture and tag not in ("html", "body", "main", *(() if inside else ("article",))))
        if out or furniture or (tag == "header" and not inside):
            stack.append((tag, node, True, link))
            continue
        label = f"{tag}.{kind}" if kind else tag
        if (node, label) not in places:
            places[node, label] = len(nodes)
            nodes.append((node, label, inside or tag in ARTICLE))
        stack.append((tag, places[node, label], False, link))
    finish()
    if any(nodes[node][2] for node, *_ in blocks):
        blocks = [block for block in blocks if nodes[block[0]][2]]
    return nodes, blocks


def align(tree: list[tuple[int, str]], wrapper: list[tuple[int, str]]) -> dict[int, int]:
    """Simple tree matching: the nodes of ``tree`` with their partners in
    ``wrapper``. Partners have the same tag, partners of their own as parents and
    the same order; among such matchings one with most nodes and equal classes."""
    children = [[[] for _ in nodes] for nodes in (tree, wrapper)]
    for nodes, own in zip((tree, wrapper), children):
        for i, (parent, _) in enumerate(nodes[1:], 1):
            own[parent].append(i)
    known: dict[tuple[int, int], tuple[int, list]] = {}
    # children come after their parents, so going backwards finds them done
    by_tag: dict[str, list[int]] = {}
    for j, (_, label) in enumerate(wrapper):
        by_tag.setdefault(label.split(".")[0], []).append(j)
    for i in range(len(tree) - 1, -1, -1):
        for j in by_tag.get(tree[i][1].split(".")[0], ()):
            left, right = children[0][i], children[1][j]
            best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
            for a, x in enumerate(left, 1):
                for b, y in enumerate(right, 1):
                    best[a][b] = max(best[a - 1][b], best[a][b - 1], best[a - 1][b - 1] + known.get((x, y), (0,))[0])
            pairs, a, b = [], len(left), len(right)
            while a and b:
                if best[a][b] == best[a - 1][b]:
                    a -= 1
                elif best[a][b] == best[a][b - 1]:
                    b -= 1
                else:
                    a, b = a - 1, b - 1
                    pairs.append((left[a], right[b]))
            known[i, j] = (2 + (tree[i][1] == wrapper[j][1]) + best[-1][-1], pairs)
    partners, open_pairs = {}, [(0, 0)]
    while open_pairs:
        pair = open_pairs.pop()
        partners[pair[0]] = pair[1]
        open_pairs += known[pair][1]
    return partners


def _read_tree(structure: str) -> list[tuple[int, str]]:
    return [(int(parent), label) for parent, label in (line.split(" ", 1) for line in structure.split("\n"))]


def _parse(batches):
    for batch in batches:
        structures, blocks, texts = [], [], []
        for page in batch["html"].to_pylist():
            nodes, found = page_blocks(page or "")
            by_node = {}
            for node, text, links in found:
                hash_, chars, linked = by_node.get(node, (0, 0, 0))
                by_node[node] = zlib.crc32(text.encode("utf-8", "replace"), hash_), chars + len(text), linked + links
            structures.append("\n".join(f"{parent} {label}" for parent, label, _ in nodes))
            blocks.append([{"node": node, "text": text} for node, text, _ in found])
            texts.append([{"node": node, "hash": hash_, "chars": chars, "links": links,
                           "sure": nodes[node][2] and SURE.match(nodes[node][1]) is not None}
                          for node, (hash_, chars, links) in by_node.items()])
        kept = [name for name in batch.schema.names if name != "html"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[name] for name in kept), pa.array(structures, pa.string()), pa.array(blocks, BLOCKS), pa.array(texts, TEXTS)],
            [*kept, "structure", "blocks", "texts"])


def _align(batches):
    for batch in batches:
        hosts, structures, nodes, slots = [], [], [], []
        for host, structure, wrapper in zip(*(batch[name].to_pylist() for name in ("host", "structure", "wrapper"))):
            for node, slot in align(_read_tree(structure), _read_tree(wrapper)).items():
                hosts.append(host), structures.append(structure), nodes.append(node), slots.append(slot)
        yield pa.RecordBatch.from_pydict({"host": pa.array(hosts, pa.string()), "structure": pa.array(structures, pa.string()),
                                          "node": pa.array(nodes, pa.int32()), "slot": pa.array(slots, pa.int32())})


def template_nodes(parsed: DataFrame) -> DataFrame:
    """``host, structure, template``: the nodes of each structure that belong to
    the host's template. Structures without such nodes are absent."""
    parsed = parsed.filter("host is not null")
    measures = {"pages": F.sum, "low": F.min, "high": F.max, "chars": F.sum, "links": F.sum, "sure": F.max}
    merged = [merge(name).alias(name) for name, merge in measures.items()]
    each = parsed.select("host", "structure", F.explode("texts").alias("t")).select(
        "host", "structure", "t.*", F.lit(1).alias("pages"), F.col("t.hash").alias("low"), F.col("t.hash").alias("high"))
    nodes = written(each.groupBy("host", "structure", "node").agg(*merged), "page-nodes")

    structures = parsed.groupBy("host", "structure").agg(F.count(F.lit(1)).alias("pages"))
    wrappers = written(structures.groupBy("host").agg(
        F.max_by("structure", F.struct("pages", "structure")).alias("wrapper"), F.sum("pages").alias("host_pages")), "page-wrappers")
    aligned = nodes.select("host", "structure").distinct().join(wrappers.filter(F.col("host_pages") >= LEAST_PAGES), "host").select(
        "host", "structure", "wrapper").mapInArrow(_align, "host string, structure string, node int, slot int")
    placed = written(nodes.join(aligned, ["host", "structure", "node"]), "page-slots")

    same = F.col("low") == F.col("high")
    slots = placed.groupBy("host", "slot").agg(*merged)
    varying = slots.groupBy("host").agg(F.max(~same).alias("varies"))
    template = slots.join(varying, "host").filter(
        ~F.col("sure") & F.col("varies") & ((same & (F.col("pages") >= LEAST_PAGES)) | (2 * F.col("links") > F.col("chars"))))
    return placed.select("host", "structure", "node", "slot").join(template.select("host", "slot"), ["host", "slot"]).groupBy(
        "host", "structure").agg(F.collect_set("node").alias("template"))


def main_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``pages`` (``url``, ``html``) with ``text``."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    source = pages.select(*[F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)], F.nullif(host, F.lit("")).alias("host"), "html")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema if f.name != "html")
    parsed = written(source.mapInArrow(
        _parse, f"{fields}, structure string, blocks array<struct<node int, text string>>, "
                "texts array<struct<node int, hash long, chars long, links long, sure boolean>>"), "page-blocks", "zstd")
    content = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("template", b["node"]), F.lit(False)))
    return parsed.join(template_nodes(parsed), ["host", "structure"], "left").select(
        *[F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep)],
        F.array_join(F.transform(content, lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_text(pages, ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))


ship_by_value(__name__)
