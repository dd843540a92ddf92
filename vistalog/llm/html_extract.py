"""Main text of web pages by wrapper induction.

Pages of one host come from few templates.  A page's tree of block elements has a
slot for each kind of child of an element: all entries of a menu are one slot, and
so are all paragraphs of an article, however many there are.  The tree is aligned
with that of the host's reference page by simple tree matching: two slots match
if their elements do, and their children are matched in order so that as many as
possible find a partner.

Text that stands in the same slot on nearly all pages of the host is template, and
so are slots that are mostly links.  What varies is content.  Some parts vary and
are still not the main text, such as menus, adverts, comments and forms; these are
told by their element or by what their class, id or role says.

Pages with the same text say nothing about what varies and vote once.  How much
text a page shares with others does not matter: a short article may stand above a
long footer.  Only trees and counts are moved to find templates; the pages move
once, to meet that of their host.

Defined results: a null or empty page, and one without main text, gives an
empty text.  Unclosed and misplaced tags are read leniently.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.llm.text_arrays import portions
from vistalog.llm.url_filter import url_host
from vistalog.operators.components import settle

#: Elements that part blocks of text; all others run on within their block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose inside is no text of the page.
HIDDEN = frozenset("script style title textarea noscript template iframe object svg select button head".split())
#: Elements read up to their own end tag, whatever they hold.
RAW = frozenset("script style title textarea iframe noscript".split())
#: No end tag closes an element outside of these.
SEALED = frozenset(["template", "object"])
#: An open one ends where the next of the group begins.
ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("hr br img input meta link area base col embed source track wbr".split())
OUTSIDE = frozenset("nav aside footer form menu dialog".split())
#: Words that name parts beside the main text, if a name holds no others than these and the next.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form "
    "gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion recommended related replies "
    "respond share sharing sidebar signup skip social sponsor sponsored subscribe widget".split()
)
#: Words that may stand beside them and say nothing.
PLAIN_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container content global icons inner item items left links list main "
    "message outer page panel posts region right section site slot stories sub to top unit wrap wrapper".split()
)
SITE_HEADERS = frozenset("header site global top main bar container wrapper".split())
#: Text is template if this share of the pages that fill its slot have it; one page that differs is assumed.
SAME_SHARE = 0.8
#: A slot is a menu if this share of its text lies in links.
LINK_SHARE = 0.6

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")
_ENDS = {tag: re.compile(f"</{tag}", re.I) for tag in RAW}


def names_outside(names: str) -> bool:
    """Whether a class, id or role names a part beside the main text, as ``site-footer`` does but ``social-science`` does not."""
    for name in names.split():
        words = {word.lower() for word in _WORD.findall(name)}
        if words & OUTSIDE_NAMES and words <= OUTSIDE_NAMES | PLAIN_NAMES or "header" in words and words <= SITE_HEADERS:
            return True
    return False


@dataclass
class Page:
    """The slots of a page's tree and its blocks of text, in order."""

    labels: list[str] = field(default_factory=lambda: ["page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    outside: list[bool] = field(default_factory=lambda: [False])
    inside_main: list[bool] = field(default_factory=lambda: [False])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # slot, text, characters in links

    def shape(self) -> str:
        return "\n".join(f"{p} {label}" for p, label in zip(self.parents, self.labels, strict=True))

    def texts(self) -> list[int]:
        """A hash of each block's text."""
        return [xxhash.xxh3_64_intdigest(text) >> 1 for _, text, _ in self.blocks]


class _Reader:
    """Reads a page's tags in order; open elements are on a stack with their slots."""

    def __init__(self):
        self.page = Page()
        self.slots: list[dict[str, int]] = [{}]  # of the children of each slot, by label
        self.stack: list[tuple[str, int]] = [("", 0)]
        self.hidden = self.links = self.linked = 0
        self.parts: list[str] = []

    def flush(self) -> None:
        """Ends the current block of text."""
        text = "".join(self.parts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            self.page.blocks.append((self.stack[-1][1], text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def text(self, text: str) -> None:
        if not self.hidden:
            self.parts.append(text)
            if self.links:
                self.linked += len(text.strip())

    def push(self, tag: str, slot: int) -> None:
        self.stack.append((tag, slot))
        self.links += tag == "a"
        self.hidden += tag in HIDDEN

    def cut(self, size: int) -> None:
        """Closes all elements but the first ``size``."""
        for tag, _ in self.stack[size:]:
            self.links -= tag == "a"
            self.hidden -= tag in HIDDEN
        del self.stack[size:]

    def close(self, tag: str) -> None:
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] == tag:
                after = self.stack[k + 1 :] if tag == "a" else []
                self.cut(k)
                for open_tag, slot in after:
                    self.push(open_tag, slot)
                return
            if self.stack[k][0] in SEALED:
                return

    def open_block(self, tag: str, attributes: str) -> None:
        self.flush()
        if ("head", 0) in self.stack[:4]:
            self.close("head")
        # A link goes on in the next block, unlike a paragraph.
        top = len(self.stack)
        while self.stack[top - 1][0] == "a":
            top -= 1
        last = self.stack[top - 1][0]
        if last == "p" or last in HEADINGS and tag in HEADINGS or last in ENDED_BY_NEXT.get(tag, ()):
            links = len(self.stack) - top
            self.cut(top - 1)
            for _ in range(links):
                self.push("a", self.stack[-1][1])
        parent = self.stack[-1][1]
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""
        linked = "a " if self.links else ""  # a block that is a link is no slot of others
        label = f"{linked}{tag} {' '.join(_NUMBER.sub('#', names).split())}".strip()
        slot = self.slots[parent].get(label)
        if slot is None:
            slot = self.slots[parent][label] = len(self.page.labels)
            self.slots.append({})
            self.page.labels.append(label)
            self.page.parents.append(parent)
            # An article may have a header of its own, with its title.
            main = self.page.inside_main[parent] or tag in ("article", "main")
            beside = tag in OUTSIDE or tag == "header" and not main
            if names and tag not in ("article", "main", "body", "html"):
                beside = beside or names_outside(names)
            self.page.inside_main.append(main)
            self.page.outside.append(self.page.outside[parent] or beside)
        if tag not in VOID:
            self.push(tag, slot)


def parse(source: str) -> Page:
    reader, at = _Reader(), 0
    while found := _TOKEN.search(source, at):
        if found.start() > at:
            reader.text(source[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if found[1]:
            if tag in BLOCKS:
                reader.flush()
            if tag in BLOCKS or tag == "a" or tag in HIDDEN and tag not in RAW:
                reader.close(tag)
        elif tag in RAW:
            end = _ENDS[tag].search(source, at)
            at = end.start() if end else len(source)
        elif tag in HIDDEN or tag == "a":
            if tag == "a":
                reader.close(tag)
            if not found[3].endswith("/"):
                reader.push(tag, reader.stack[-1][1])
        elif tag == "br":
            reader.text(" ")
        elif tag in BLOCKS:
            reader.open_block(tag, found[3])
    reader.text(source[at:])
    reader.flush()
    return reader.page


def heaviest_in_order(places: list[int], weights: list[int]) -> list[int]:
    """Which of the items to keep so that their places rise and their weights add up to most."""
    rank = {place: k for k, place in enumerate(sorted(places), 1)}
    best = [(0, -1)] * (len(places) + 1)  # a Fenwick tree of greatest totals, with their last items
    before = []
    for item, (place, weight) in enumerate(zip(places, weights, strict=True)):
        total, last, k = 0, -1, rank[place] - 1
        while k:
            if best[k][0] > total:
                total, last = best[k]
            k &= k - 1
        before.append(last)
        k = rank[place]
        while k < len(best):
            best[k] = max(best[k], (total + weight, item))
            k += k & -k
    kept, item = [], max(best)[1]
    while item >= 0:
        kept.append(item)
        item = before[item]
    return kept[::-1]


@lru_cache(maxsize=4096)
def align(shape: str, reference: str) -> tuple[int, ...]:
    """For each slot of a tree its partner in the reference, or -1, by simple tree matching."""

    def read(text: str) -> tuple[list[str], list[list[int]]]:
        rows = [line.split(" ", 1) for line in text.split("\n")]
        below: list[list[int]] = [[] for _ in rows]
        for k, (parent, _) in enumerate(rows[1:], 1):
            below[int(parent)].append(k)
        return [label for _, label in rows], below

    (labels, below), (others, their) = read(shape), read(reference)
    # Slots below one parent differ in their labels, so each has one possible partner.
    possible, met = [-1] * len(labels), [0]
    possible[0] = 0
    for i in met:
        known = {others[b]: b for b in their[possible[i]]}
        for a in below[i]:
            if (b := known.get(labels[a], -1)) >= 0:
                possible[a] = b
                met.append(a)
    size, kept = [1] * len(labels), [[] for _ in labels]
    for i in reversed(met):
        both = [a for a in below[i] if possible[a] >= 0]
        kept[i] = [both[k] for k in heaviest_in_order([possible[a] for a in both], [size[a] for a in both])]
        size[i] += sum(size[a] for a in kept[i])
    partner, matched = [-1] * len(labels), [0]
    for i in matched:
        partner[i] = possible[i]
        matched += kept[i]
    return tuple(partner)


def main_text(page: Page, template: set[tuple[int, int]], menus: set[int]) -> str:
    """The blocks that are not template (a slot and a text), not in menus, and not in parts beside the main text."""
    blocks = zip(page.blocks, page.texts(), strict=True)
    kept = [text for (slot, text, _), key in blocks if not page.outside[slot] and slot not in menus and (slot, key) not in template]
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``); blocks are parted by an empty line."""
    pages = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))

    def trees(batches):
        for batch in portions(batches):
            read = [parse(h or "") for h in batch.column("html").to_pylist()]
            lists = [
                [page.texts() for page in read],
                [[slot for slot, _, _ in page.blocks] for page in read],
                [[len(text) for _, text, _ in page.blocks] for page in read],
                [[linked for _, _, linked in page.blocks] for page in read],
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([page.shape() for page in read], pa.string()), *(pa.array(x, pa.list_(pa.int64())) for x in lists)],
                names=["host", "shape", "texts", "slots", "sizes", "links"],
            )

    columns = "host string, shape string, texts array<bigint>, slots array<bigint>, sizes array<bigint>, links array<bigint>"
    trees_of = pages.select("host", "html").mapInArrow(trees, columns)
    # The page with the largest tree shows most of the template.
    # Written down, so that both joins below deal a host's pages out anew and can split those of a large one.
    references = settle(
        trees_of.groupBy("host").agg(F.max(F.struct(F.length("shape"), "shape")).alias("r")).select("host", F.col("r.shape").alias("reference"))
    )

    def votes(batches):
        for batch in portions(batches):
            out = []
            for host, shape, reference, *blocks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                partner = align(shape, reference)
                page: dict[tuple[int, int], list[int]] = {}
                for text, slot, size, linked in zip(*blocks, strict=True):
                    if (j := partner[slot]) >= 0:
                        page[j, text] = [1, 0, 0]
                        filled = page.setdefault((j, -1), [1, 0, 0])
                        filled[1] += size
                        filled[2] += linked
                out += [(host, j, text, *counts) for (j, text), counts in page.items()]
            rows = list(zip(*out, strict=True)) or [()] * 6
            types = [pa.string(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays(
                [pa.array(r, t) for r, t in zip(rows, types, strict=True)], names=["host", "slot", "text", "pages", "size", "linked"]
            )

    # The text -1 stands for the slot as a whole.
    counts = settle(
        trees_of.distinct()
        .join(references, "host")
        .select("host", "shape", "reference", "texts", "slots", "sizes", "links")
        .mapInArrow(votes, "host string, slot bigint, text bigint, pages bigint, size bigint, linked bigint")
        .groupBy("host", "slot", "text")
        .agg(*(F.sum(c).alias(c) for c in ("pages", "size", "linked")))
        .filter("text = -1 OR pages > 1")
    )
    filled = counts.filter("text = -1").select("host", "slot", F.col("pages").alias("filled"))
    constant = counts.filter("text <> -1").join(filled, ["host", "slot"]).filter(F.col("pages") >= SAME_SHARE * (F.col("filled") + 1))
    menus = counts.filter((F.col("text") == -1) & (F.col("linked") >= LINK_SHARE * F.col("size")))
    templates = (
        constant.select("host", "slot", "text").unionByName(menus.select("host", "slot", "text")).groupBy("host").agg(
            F.collect_list(F.struct("slot", "text")).alias("template")
        )
    )
    known = settle(references.select("host", "reference").join(templates, "host"))

    def extract(batches):
        for batch in portions(batches):
            texts = []
            for source, reference, template in zip(*(batch.column(c).to_pylist() for c in ("html", "reference", "template")), strict=True):
                page = parse(source or "")
                constant, menus = set(), set()
                if template:
                    slot_of = {j: k for k, j in enumerate(align(page.shape(), reference)) if j >= 0}
                    found = [(slot_of[part["slot"]], part["text"]) for part in template if part["slot"] in slot_of]
                    constant, menus = set(found), {slot for slot, text in found if text == -1}
                texts.append(main_text(page, constant, menus))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    return pages.join(known, "host", "left").mapInArrow(extract, "page_id bigint, url string, text string")
