"""Main text of web pages, by wrappers inferred per site.

Pages of a site are filled in from a few templates. Each page is read as a stream
of text slots, named by the elements around them. Streams of the same site are
aligned one after the other: slots that follow each other with the same name
become one repeated slot, and slots that only some pages have become optional.
The result is a union-free regular expression, the site's wrapper, with the
amount of text and links seen in every slot, and the texts that recur there. Text
that a slot repeats on different pages belongs to the template; what remains on
a page is its main text, menus and other asides excepted.

Wrappers are merged within each task first and then across tasks, so a site may
hold any share of all pages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import join_small, new_work_dir, stored, text_batches

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_SIBLING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
CLOSES_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements, and words in class, id and role names, that mark asides. Only the first ones are asides wherever they stand.
NEVER_MAIN = set("nav footer button menu dialog head".split())
ASIDE = NEVER_MAIN | {"aside", "form"}
ASIDE_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus footer login masthead menu modal "
                  "nav navbar navigation newsletter notice notices pagination popup promo related replies reply respond share sharing sidebar social sponsored subscribe widget".split())
MAIN = set("article main".split())
MAIN_NAMES = set("article content entry main post story".split())
#: Names with these words tell how an element is shown, not what it holds ("has-sidebar").
STATE_NAMES = set("has no with without enabled disabled is show hide".split())
#: Text is part of the template if so many different pages have it, and this share of all pages with its slot.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.5
#: Texts counted in a slot. A text that makes up more than this fraction of the slot's blocks is never lost.
SLOT_TEXTS = 512
#: A task hands on its wrappers after so many text blocks.
HELD_BLOCKS = 200_000


def read_blocks(html: str | None) -> list[tuple[str, str, int]]:
    """The text blocks of a page in order: slot name, text, and characters inside links."""
    stack: list[tuple[str, str]] = []
    blocks: list[tuple[str, str, int]] = []
    text: list[str] = []
    linked = depth = at = 0
    html = html or ""

    def flush() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            blocks.append(("/".join(name for _, name in stack), joined, min(linked, len(joined))))
        text.clear()
        linked = 0

    def close(tags: set[str], barrier: set[str]) -> None:
        for place in range(len(stack) - 1, -1, -1):
            if stack[place][0] in tags:
                del stack[place:]
                return
            if stack[place][0] in barrier:
                return

    for match in MARKUP.finditer(html):
        if match.start() > at:
            text.append(html[at : match.start()])
            linked += (match.start() - at) * (depth > 0)
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                depth = 0 if match[2] else 1
            elif tag == "br":
                text.append(" ")
            continue
        flush()
        if match[2]:
            close({tag}, set())
            continue
        if tag in CLOSES_PARAGRAPH:
            close({"p"}, {"td", "th", "button", "object"})
        if tag in CLOSED_BY_SIBLING:
            close(CLOSED_BY_SIBLING[tag], {"ul", "ol", "dl", "table", "select"})
        if tag not in VOID and not match[4].endswith("/"):
            names = {"-".join(re.findall(r"[a-z]+", name)) for m in NAMES.finditer(match[4]) for name in (m[1] or m[2] or m[3] or "").lower().split()}
            stack.append((tag, ".".join([tag, *sorted(names - {""})])))
    text.append(html[at:])
    flush()
    return blocks


def text_key(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def page_wrapper(blocks: list[tuple[str, str, int]]) -> list[list]:
    """A page as a wrapper: ``[slot, pages, characters, linked characters, texts]``, repeated slots merged.

    ``texts`` maps the key of each text to its number of pages and to some of those
    pages. Pages that differ only in their asides are copies and count as one page there.
    """
    wrapper: list[list] = []
    asides = aside_slots(blocks)
    page = text_key("\n".join(text for slot, text, _ in blocks if slot not in asides))
    for slot, text, linked in blocks:
        if not wrapper or wrapper[-1][0] != slot:
            wrapper.append([slot, 1, 0, 0, {}])
        wrapper[-1][2] += len(text)
        wrapper[-1][3] += linked
        if slot not in asides:
            wrapper[-1][4][text_key(text)] = [1, [page]]
    return wrapper


def _add(slot: list, other: list) -> list:
    """``slot`` with the counts of ``other`` added."""
    for k in (1, 2, 3):
        slot[k] += other[k]
    texts = slot[4]
    for key, (count, pages) in other[4].items():
        if key in texts:
            known = texts[key]
            known[0] += count
            if len(known[1]) < TEMPLATE_PAGES:
                known[1] = sorted({*known[1], *pages})[:TEMPLATE_PAGES]
        else:
            texts[key] = [count, pages]
    if len(texts) > 2 * SLOT_TEXTS:
        least = sorted((count for count, _ in texts.values()), reverse=True)[SLOT_TEXTS]
        slot[4] = {key: [count - least, pages] for key, (count, pages) in texts.items() if count > least}
    return slot


def align(first: list[list], second: list[list]) -> list[list]:
    """Merge ``second`` into ``first``: equal slots add up, the others become optional."""
    if [s[0] for s in first] == [s[0] for s in second]:
        return [_add(a, b) for a, b in zip(first, second)]
    merged: list[list] = []
    for step, a, b, c, d in SequenceMatcher(None, [s[0] for s in first], [s[0] for s in second], autojunk=False).get_opcodes():
        if step == "equal":
            merged += align(first[a:b], second[c:d])
        else:
            known = {s[0]: s for s in first[a:b]}
            merged += first[a:b]
            for slot in second[c:d]:
                if slot[0] in known:
                    _add(known[slot[0]], slot)
                else:
                    merged.append(slot)
    return merged


@lru_cache(100_000)
def _marks(slot: str) -> tuple[tuple[str, ...], bool]:
    """The aside elements around a slot, each as the slot name up to it, and whether the slot lies in a main part."""
    asides, main, path = [], False, []
    for element in slot.split("/"):
        path.append(element)
        tag, *names = element.split(".")
        words = [found for found in (set(name.split("-")) for name in names) if not found & STATE_NAMES]
        named = any(found & ASIDE_NAMES for found in words) and tag not in ("html", "body", *MAIN)
        main = main or tag in MAIN or any(found & MAIN_NAMES and not found & ASIDE_NAMES for found in words)
        heading = (tag == "header" or any("header" in found for found in words)) and not main
        if tag in ASIDE or named or heading or (tag == "article" and any(found & ASIDE_NAMES for found in words)):
            asides.append("/".join(path))
    return tuple(asides), main


def aside_slots(blocks: list[tuple[str, str, int]]) -> set[str]:
    """The slots of a page that hold no main text.

    Names can mislead: an element that holds most of the page, with no main part
    outside it, is not an aside, whatever it is called.
    """
    size: dict[str, int] = {}
    for slot, text, _ in blocks:
        size[slot] = size.get(slot, 0) + len(text)
    inside = lambda slot, part: slot == part or slot.startswith(part + "/")

    def misnamed(part: str) -> bool:
        if part.rpartition("/")[2].split(".")[0] in NEVER_MAIN:
            return False
        held = sum(n for slot, n in size.items() if inside(slot, part))
        return 2 * held > sum(size.values()) and not any(_marks(slot)[1] and not _marks(slot)[0] for slot in size if not inside(slot, part))

    known = {part: misnamed(part) for part in {part for slot in size for part in _marks(slot)[0]}}
    return {slot for slot in size if not all(known[part] for part in _marks(slot)[0])}


def site_template(wrapper: list[list]) -> list[list]:
    """What pages need of a wrapper: ``[slot, mostly links, fixed, keys of template texts]``.

    A slot is fixed if few of its pages have a text of their own there.
    """
    slots: dict[str, list] = {}
    for slot, pages, chars, linked, texts in wrapper:
        seen = slots.setdefault(slot, [0, 0, set(), 0, 0])
        repeated = {key for key, (count, on) in texts.items() if len(on) >= TEMPLATE_PAGES and count >= TEMPLATE_SHARE * pages}
        seen[0] += chars
        seen[1] += linked
        seen[2] |= repeated
        seen[3] += len(texts) - len(repeated)
        seen[4] += pages
    return [[slot, 2 * linked > chars, own < TEMPLATE_SHARE * min(pages, SLOT_TEXTS), sorted(keys)] for slot, (chars, linked, keys, own, pages) in slots.items()]


def main_blocks(blocks: list[tuple[str, str, int]], template: dict[str, tuple[bool, bool, set[str]]]) -> list[str]:
    """The main text of one page, given its site's template by slot.

    Asides and template texts are left out; a page that has nothing else keeps the
    latter. A sentence that recurs among the varying texts of a marked main part
    belongs to the text. The part that the page marks as main is taken if it holds at
    least half of the text, otherwise everything that does not lie in slots of links.
    """
    asides = aside_slots(blocks)
    own = [(slot, text) for slot, text, _ in blocks if slot not in asides]
    written = lambda slot, text: text_key(text) not in template[slot][2] or (_marks(slot)[1] and not template[slot][1])
    own = [(slot, text) for slot, text in own if written(slot, text)] or own
    marked = [text for slot, text in own if _marks(slot)[1]]
    plain = [text for slot, text in own if _marks(slot)[1] or not template[slot][0]]
    return marked if 2 * sum(map(len, marked)) >= sum(map(len, plain)) else plain


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` with the main text of every whole page.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by line breaks. Null and empty pages, and pages without
    main text, give an empty text. Pages without a host form one site.
    """
    folder = new_work_dir(pages, "wrappers")
    site = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    texts = text_batches(pages.select("page_id", "url", "html", site.alias("site")))
    partial = texts.select("site", "html").mapInArrow(_learn, "site string, part int, wrapper string")
    for level, parts in enumerate((64, 1)):
        merged = partial.withColumn("part", F.col("part") % parts).groupBy("site", "part").applyInPandas(_merge, "site string, part int, wrapper string")
        partial = stored(merged, folder, f"wrappers-{level}")
    templates = stored(partial.select("site", "wrapper").mapInArrow(_templates, "site string, template string"), folder, "templates")
    rows = join_small(texts, templates, "site", "left").select("page_id", "url", "html", "template")
    return rows.mapInArrow(_extract, "page_id long, url string, text string")


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per site and task, or several where a task's wrappers grow large."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    wrappers: dict[str, list[list]] = {}

    def learned() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array([part] * len(wrappers), pa.int32()),
                                           pa.array([json.dumps(w) for w in wrappers.values()], pa.string())], ["site", "part", "wrapper"])

    added = 0
    for batch in batches:
        for site, html in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist()):
            blocks = read_blocks(html)
            found = page_wrapper(blocks)
            wrappers[site] = align(wrappers[site], found) if site in wrappers else found
            added += len(blocks)
        if added > HELD_BLOCKS:
            yield learned()
            wrappers.clear()
            added = 0
    yield learned()


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    wrapper: list[list] = []
    for text in sorted(rows["wrapper"]):
        wrapper = align(wrapper, json.loads(text))
    return pd.DataFrame({"site": rows["site"].iloc[:1], "part": rows["part"].iloc[:1], "wrapper": [json.dumps(wrapper)]})


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates = [json.dumps(site_template(json.loads(wrapper))) for wrapper in batch.column("wrapper").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("site"), pa.array(templates, pa.string())], ["site", "template"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str, dict[str, tuple[bool, bool, set[str]]]] = {}
        texts = []
        for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
            if template not in known:
                known[template] = {slot: (links, fixed, set(keys)) for slot, links, fixed, keys in json.loads(template)}
            texts.append("\n".join(main_blocks(read_blocks(html), known[template])))
        yield pa.RecordBatch.from_arrays([batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])
