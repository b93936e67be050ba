"""Main text of web pages.

The text of all pages of a host is put together. Its suffixes are ordered as deep as the shortest passage
that counts, and passages that repeat on several pages are boilerplate. Unique runs stay.

The markup then checks this. Parts that are named as something else, such as a menu, an advert or comments,
are left out though they may be unique. Text that a page marks as its article (``article``, ``main``) is
kept though it may repeat, since sites print articles and their paragraphs more than once. Text stays in
doubt, and loses its repeated runs, on pages that mark no article or only a teaser, and in parts with a
name like ``related-work``, which may be a list of links or a chapter."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.repeats import whole_keys
from rosterflow.llm.storage import written
from rosterflow.llm.words import SPACED, ngram_hashes, text_bytes, word_hashes

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
                     |<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*'|["'])*?)(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=\s|/|$)""",
                        re.I)

#: Elements without any text of the page, skipped up to their end.
SILENT = frozenset("script style noscript template svg math iframe object select textarea canvas audio video head".split())
#: Elements that hold no part of an article.
ASIDE = frozenset("nav footer aside form button dialog menu".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr
    ul""".split())
#: Blocks of a single text. Their ids are made from it, so that only their class tells what they are.
SINGLE = frozenset("p li dd dt tr h1 h2 h3 h4 h5 h6".split())
#: Block elements that are tracked from start to end; the others may lack an end.
NESTED = BLOCKS - SINGLE - frozenset("hr tbody thead tfoot html body".split())
#: Words in class, id and role that tell menus, notices, adverts, forms and reader comments.
MARKS = frozenset("""ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion
    cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar sidebars widget widgets complementary
    related recommended share sharing social footer contentinfo search comment comments disqus replies respond""".split())
#: Words beside them that only tell the place or shape of a part.
PLACES = frozenset("""area article bar blog block bottom box buttons center column container content entry first form global
    icons inner item items last left link links list main mobile outer page post posts primary right row secondary section
    site slot thread top unit wrap wrapper zone""".split())
#: As above, but only outside an article, where they may stand for its own title.
OUTER = frozenset({"header", "masthead"})
#: Names such as has-sidebar or page-with-comments tell the layout around an element, not what it is.
_LAYOUT = re.compile(r"(?<![a-z0-9])(?:no|has|with|without)[-_]\S*")
#: Text outside a marked article that is this many times as long makes the article a teaser.
TEASER = 2

#: Whether text belongs to an article.
SURE, DOUBTFUL, OTHER = 0, 1, 2

#: What text is in: the main part of a page, or an article.
MAIN, ARTICLE = 1, 2

#: The suffixes of a host with more pages than this are dealt out to several groups, so that each stays small.
HOST_PAGES = 2048
#: Pages and bytes of text that a task handles at once.
PARSED, READ = 512, 4 << 20
#: Suffixes are compared within their group by this part of their hash; the rest of it tells the group.
_COMPARED = np.uint64((1 << 48) - 1)


def main_text(pages: DataFrame, *, least_words: int = 8, least_pages: int = 3) -> DataFrame:
    """Columns page_id, url and blocks (array<string>) for every row of ``pages``.

    ``pages`` needs page_id, url and html. A block has its character references decoded and white
    space made single spaces. A null html has no blocks. A passage of ``least_words`` words or more is
    boilerplate if ``least_pages`` different texts of the host's pages have it; copies of a page count as one."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][^:/]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    site = F.xxhash64(host).alias("host")
    crowded = pages.groupBy(site).agg(F.count("*").alias("n")).filter(F.col("n") > HOST_PAGES).collect()
    groups = {row["host"]: -(-row["n"] // HOST_PAGES) for row in crowded}
    parsed = pages.select("page_id", "url", site, F.arrow_udf(
        _parse, "blocks array<string>, doubtful array<boolean>")(F.coalesce("html", F.lit(""))).alias("found")).select(
        "page_id", "url", "host", "found.*").withColumn("page", F.xxhash64("host", F.array_join("blocks", "\n")))
    suffixes = parsed.select("host", "page", F.array_join("blocks", "\n").alias("text")).mapInArrow(
        lambda b: _suffixes(b, least_words, groups), "key long, page long, suffixes binary")
    repeated = suffixes.repartition("key").sortWithinPartitions("key", "page").mapInArrow(
        lambda b: _repeated(b, least_pages), "page long, repeated array<long>")
    # Written first, so that its size is known and a small table is not joined by shuffling all texts.
    common = written(repeated.groupBy("page").agg(F.flatten(F.collect_list("repeated")).alias("repeated")), "passages")
    cleaned = F.arrow_udf(lambda *columns: _unique(*columns, least_words), "array<string>")
    columns, in_doubt = ["page_id", "url", "blocks"], F.exists("doubtful", lambda d: d)
    # Only pages with text in doubt can lose any, so the others are not shuffled.
    rest = parsed.filter(in_doubt).join(common, "page", "left").withColumn("blocks", cleaned("blocks", "doubtful", "repeated"))
    return parsed.filter(~in_doubt).select(*columns).unionByName(rest.select(*columns))


def _parse(pages: pa.Array) -> pa.Array:
    parts = [_parsed(pages.slice(at, PARSED)) for at in range(0, max(len(pages), 1), PARSED)]
    return pa.concat_arrays(parts)


def _parsed(pages: pa.Array) -> pa.Array:
    found = [page_blocks(page.as_py() or "") for page in pages]
    return pa.StructArray.from_arrays([pa.array([[text for text, _ in page] for page in found], pa.list_(pa.string())),
                                       pa.array([[doubt for _, doubt in page] for page in found], pa.list_(pa.bool_()))],
                                      ["blocks", "doubtful"])


def page_blocks(html: str) -> list[tuple[str, bool]]:
    """The blocks of a page's article, and whether each is in doubt.

    Where no article is marked, or only a teaser beside a longer text, these are all blocks of the body
    that are not named as something else, each in doubt."""
    blocks, pieces = [], []
    #: Open elements: name, whether they belong to an article, and whether they are in MAIN or an ARTICLE.
    stack = [("", SURE, 0)]
    at = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((text, stack[-1][1] == DOUBTFUL, stack[-1][2] > 0))

    while at < len(html):
        tag = _MARKUP.search(html, at)
        if stack[-1][1] != OTHER:
            pieces.append(html[at:tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in SILENT and not tag[1]:
            closing = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = closing.end() if closing else at if name == "head" else len(html)
        elif name in BLOCKS or name in ASIDE:
            end_block()
            if tag[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                del stack[depth or len(stack):]
            elif name in NESTED or name in ASIDE:
                stack.append((name, *_nature(name, tag[3], *stack[-1][1:])))
            elif tag[3] and name in SINGLE and _nature(name, tag[3], SURE, stack[-1][2])[0] == OTHER:
                # A paragraph or list item of its own kind ends where the next tag of its name stands.
                closing = re.compile(rf"</?{name}(?=[\s/>])", re.I).search(html, at)
                at = closing.start() if closing else len(html)
        elif name in ("br", "td", "th"):
            pieces.append(" ")
    end_block()
    inside = sum(len(text) for text, _, marked in blocks if marked)
    outside = sum(len(text) for text, _, marked in blocks if not marked)
    if inside and outside <= TEASER * inside:
        return [(text, doubt) for text, doubt, marked in blocks if marked]
    return [(text, True) for text, *_ in blocks]


def _nature(name: str, attributes: str, around: int, article: int) -> tuple[int, int]:
    """Whether an element belongs to an article, and whether it is in MAIN or an ARTICLE.

    The classes of an article tell the page's layout and the article's topics, so that only its role
    counts. An article within another one is a comment or a teaser and is judged like other elements.
    Ids within an article are mostly made from its headings: they raise doubt at most."""
    found = {a[1].lower(): (a[2] or "").strip("\"'").lower() for a in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    role, body = found.get("role", ""), found.get("itemprop") == "articlebody"
    own = ARTICLE if name == "article" or role == "article" or body else MAIN if name == "main" or role == "main" else 0
    hidden = "hidden" in found or found.get("aria-hidden") == "true"
    nature = max(around, OTHER if hidden or name in ASIDE or name == "header" and not article else SURE, _named(role, article))
    if not (own == MAIN or body or own > article):
        nature = max(nature, _named(found.get("class", ""), article))
        if name not in SINGLE:
            nature = max(nature, min(_named(found.get("id", ""), article), DOUBTFUL if article else OTHER))
    return nature, max(article, own)


def _named(names: str, article: int) -> int:
    """What names say: OTHER if one is that of a known part as a whole, DOUBTFUL if it is so in part."""
    nature = SURE
    for name in _LAYOUT.sub("", names).split():
        words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
        marks = words & MARKS if article else words & (MARKS | OUTER)
        if marks:
            nature = max(nature, OTHER if words <= marks | PLACES else DOUBTFUL)
    return nature


def _suffixes(batches: Iterator[pa.RecordBatch], words: int, groups: Mapping[int, int]) -> Iterator[pa.RecordBatch]:
    """The first ``words`` words of each suffix of a page, each once, as hashes.

    Those of a page travel together, under a key made from its host. Hosts in ``groups`` have so many keys
    instead of one, and equal suffixes have the same."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
        cuts = np.flatnonzero(np.diff(ends // READ)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(ends)], strict=True):
            piece = batch.slice(low, high - low)
            hashes, first = word_hashes(*text_bytes(piece["text"]), SPACED)
            grams, starts = ngram_hashes(hashes, first, words)
            rows = []
            for host, page, start, end in zip(piece["host"].to_pylist(), piece["page"].to_pylist(), starts[:-1], starts[1:], strict=True):
                own = grams[start:end]
                group = (own >> np.uint64(48)) % np.uint64(groups.get(host, 1))
                rows += [((host + int(g)) % (1 << 64), page, _packed(own[group == g])) for g in np.unique(group)]
            key, page, packed = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch({"key": np.array(key, np.uint64).view(np.int64), "page": pa.array(page, pa.int64()),
                                   "suffixes": pa.array(packed, pa.binary())})


def _packed(hashes: np.ndarray) -> bytes:
    """The compared part of hashes, in order and each once. Of ordered numbers the upper digits hardly differ, so that
    their differences take little more than a byte."""
    ordered = np.unique(hashes & _COMPARED)
    upper = np.diff(ordered >> np.uint64(32), prepend=np.uint64(0)).astype(np.uint16)
    return zlib.compress(upper.tobytes(), 1) + ordered.astype(np.uint32).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    upper = zlib.decompressobj()
    steps = np.frombuffer(upper.decompress(packed), np.uint16)
    return (np.cumsum(steps, dtype=np.uint64) << np.uint64(32)) | np.frombuffer(upper.unused_data, np.uint32)


def _repeated(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """For each page, its suffixes that begin alike on ``least`` pages or more. Copies of a page count as one."""
    for table in whole_keys(batches):
        key, page = table["key"].to_numpy(), table["page"].to_numpy()
        new_key = np.diff(key, prepend=key[:1] - 1) != 0
        kept = np.flatnonzero(new_key | (np.diff(page, prepend=page[:1]) != 0))
        pages, found = [], []
        for rows in np.split(kept, np.flatnonzero(new_key[kept])[1:]):
            if len(rows) < least:
                continue
            suffixes = [_unpacked(packed.as_py()) for packed in table["suffixes"].take(pa.array(rows))]
            values, counts = np.unique(np.concatenate(suffixes), return_counts=True)
            common = values[counts >= least]
            for row, own in zip(rows, suffixes, strict=True) if len(common) else ():
                # Both are in order, so that a search per suffix does, however many are common.
                own = own[common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own]
                if len(own):
                    pages.append(page[row])
                    found.append(own.view(np.int64))
        yield pa.record_batch({"page": pa.array(pages, pa.int64()), "repeated": pa.array(found, pa.list_(pa.int64()))})


def _unique(blocks: pa.Array, doubtful: pa.Array, repeated: pa.Array, words: int) -> pa.Array:
    """Blocks without the words in doubt that repeated passages cover."""
    out = []
    for own, doubts, common in zip(blocks.to_pylist(), doubtful.to_pylist(), repeated.to_pylist(), strict=True):
        if not common:
            out.append(own)
            continue
        hashes, first = word_hashes(*text_bytes(pa.array(["\n".join(own)], pa.string())), SPACED)
        grams = ngram_hashes(hashes, first, words)[0] & _COMPARED
        covered = np.zeros(len(hashes) + words, bool)
        for at in np.flatnonzero(np.isin(grams.view(np.int64), np.array(common, np.int64))):
            covered[at:at + words] = True
        rest, at = [], 0
        for block, doubt in zip(own, doubts, strict=True):
            # Words as they were hashed: other white space does not part them.
            parts = block.split(" ")
            if doubt:
                block = " ".join(w for w, gone in zip(parts, covered[at:at + len(parts)], strict=True) if not gone)
            at += len(parts)
            rest += [block] if block else []
        out.append(rest)
    return pa.array(out, pa.list_(pa.string()))
