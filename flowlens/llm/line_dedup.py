"""Removal of boilerplate lines by their frequency within a site.

A line that a large share of a site's pages repeat (menus, notices, banners) is dropped from all of
them but the one with the smallest id, so that no text is lost to the corpus. Pages with the same
whole text count as one page, and so do near-copies: a page is not boilerplate for having been copied.

Near-copies are told by a bounded sample of each page's word shingles. A page is a copy if other
pages of its site hold four fifths of them. Copies belong together if they share shingles of middling
frequency: the most frequent ones may come from a menu, the rarest from an edit.

A long line is a passage that nobody writes twice. It is dropped like the frequent ones as soon as a
few pages hold it, however large the site.

Few lines can be frequent: with a ratio r and pages of L lines there are at most L / r per site. They
travel to the pages, and the pages' text stays where it is. Repeated passages can be many, so each
page gets only its own.

Defined cases: a null text stays null; lines compare without outer white space, and blank ones stay;
a page with hardly any text but its site's boilerplate is a near-copy of others like it; a null site
is a site of its own; repeated rows are treated alike; an empty table gives an empty result. All
input columns are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flowlens.llm.tables import WORD, let, map_texts, stored
from flowlens.operators.common import broadcast_if_small

RATIO = 0.05
LEAST_PAGES = 3
PASSAGE = 50  # words of a line that need not be frequent
SHINGLE = 5  # words
SAMPLE = 64  # shingles of a page that are compared with other pages'

# Weights of a byte as the first and the second of a pair: A-Z like a-z, and white space alike, with no pair of its own.
LIKE = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")), np.uint8)
FIRST, SECOND = (np.random.default_rng(8).integers(0, 2**63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1))[:, LIKE]
FIRST[LIKE == ord(" ")] = 0

UNSEEN = re.compile(r"<(script|style)\b[^>]*>.*?</\1>|<!--.*?-->", re.ASCII | re.DOTALL | re.IGNORECASE)
BLOCK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|div|footer|h[1-6]|header|li|main|nav|ol|p|pre|section|table|title|tr|ul)\b[^>]*>",
    re.ASCII | re.IGNORECASE,
)
TAG = re.compile(r"<[^>]*>")
GAP = re.compile(r"\n[\x20\x09-\x0D]+")
ENTITIES = {"lt": "<", "gt": ">", "quot": '"', "nbsp": " ", "amp": "&"}


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))


def page_sample(text: bytes) -> np.ndarray:
    """The least ``SAMPLE`` hashes of the text's different runs of ``SHINGLE`` words, A-Z in lower case.

    A word's hash adds up its pairs of neighbouring bytes, so that all words of a page are hashed at once.
    """
    codes = np.frombuffer(b" %b " % text, np.uint8)
    first = FIRST.take(codes)
    inside = first != 0
    starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
    if not len(starts):
        return np.empty(0, np.int64)
    words = np.add.reduceat(first[:-1] * SECOND.take(codes[1:]), starts)
    words ^= words >> np.uint64(32)
    width = min(SHINGLE, len(words))
    runs = words[: len(words) - width + 1] * SECOND[0]
    for i in range(1, width):
        runs += words[i : i + len(runs)] * SECOND[i]
    runs ^= runs >> np.uint64(29)
    runs *= SECOND[0]
    runs.sort()
    new = np.concatenate([[True], runs[1:] != runs[:-1]])
    return runs[new][:SAMPLE].view(np.int64)


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        least = [page_sample(t.as_buffer()) for t in batch.column(2)]
        ends = np.cumsum([0, *map(len, least)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *least])))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists], ["site", "page", "sample"])


def copied_pages(pages: DataFrame) -> DataFrame:
    """``page, family`` of the pages (site, page, t) that are near-copies of others in their site."""
    texts = pages.where("t is not null").select(F.xxhash64("site").alias("site"), "page", F.col("t").cast("string"))
    samples = stored(map_texts(texts, _samples, "site long, page long, sample array<long>"), "page-samples")
    samples = samples.groupBy("page").agg(F.first("site").alias("site"), F.first("sample").alias("sample"))
    held = samples.select("page", F.size("sample").alias("size"), F.explode("sample").alias("s"), "site")
    held = held.select("page", "size", F.xxhash64("site", "s").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = held.join(shared, "shingle").groupBy("page").agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "shingle"))).alias("own")
    )
    middle = F.expr("slice(own.shingle, size div 2 + 1, greatest(1, (4 * size + 4) div 5 - size div 2))")
    copies = own.where("5 * size(own) >= 4 * size").select("page", middle.alias("middle"))
    # Copies with different edits differ in a few of these shingles; each takes the least name that any of its own leads to.
    links = stored(copies.select("page", F.array_min("middle").alias("name"), F.explode("middle").alias("shingle")), "copied-pages")
    names = links.groupBy("shingle").agg(F.min("name").alias("family"))
    return links.join(names, "shingle").groupBy("page").agg(F.min("family").alias("family"))


def _page(site: Column, text_col: str) -> Column:
    return F.xxhash64(site, text_col)


def site_boilerplate(
    df: DataFrame, id_col: str, site: Column, text_col: str, ratio: float, least_pages: int
) -> tuple[DataFrame, DataFrame]:
    """``site, line, keeper``: frequent lines of each site and the page that keeps them; ``page, line, keeper``: other passages."""
    pages = df.select(site.alias("site"), F.col(id_col).alias("id"), _page(site, text_col).alias("page"), F.col(text_col).alias("t"))
    families = broadcast_if_small(stored(copied_pages(pages), "page-families"))
    family = F.coalesce("family", "page").alias("family")
    filled = F.filter(F.transform(F.split("t", "\n"), _bare), lambda x: x != "")

    def long(line: Column) -> Column:
        # Words are counted only where there are enough characters and enough white space between them.
        spaced = F.octet_length(F.substring_index(line, " ", PASSAGE - 1)) < F.octet_length(line)
        for space in "\t\x0b\x0c\r":
            spaced |= F.contains(line, F.lit(space))
        return (F.octet_length(line) >= 2 * PASSAGE - 1) & spaced & (F.regexp_count(line, F.lit(WORD)) >= PASSAGE)

    hashed = F.transform(F.array_distinct(filled), lambda x: F.struct(F.xxhash64(x).alias("line"), long(x).alias("long")))
    # The texts are read once for all counts.
    pages = stored(pages.where("t is not null").select("site", "id", "page", hashed.alias("lines")), "page-lines")
    whole = pages.select(F.col("site").alias("of"), "page").distinct()
    whole = whole.join(families, "page", "left").select("of", family).distinct()
    totals = whole.groupBy("of").agg(F.count(F.lit(1)).alias("pages"))
    lines = pages.select("site", "id", "page", F.inline("lines"))
    once = lines.join(families, "page", "left").groupBy("site", "line", "long", family).agg(F.min("id").alias("id"))
    counts = once.groupBy("site", "line", "long").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("keeper"))
    counts = counts.where(F.col("n") >= least_pages).join(totals, F.col("site").eqNullSafe(F.col("of")))
    often = F.col("n") > ratio * F.col("pages")
    found = stored(counts.where(often | F.col("long")).select("site", "line", "keeper", often.alias("often")), "repeated-lines")
    rare = found.where("not often").select(F.col("site").alias("of"), F.col("line").alias("passage"), "keeper")
    held = lines.where("long").select("site", "page", "line").distinct()
    passages = held.join(broadcast_if_small(rare), F.col("site").eqNullSafe(F.col("of")) & (F.col("line") == F.col("passage")))
    return found.where("often").select("site", "line", "keeper"), passages.select("page", "line", "keeper")


def drop_boilerplate(
    df: DataFrame,
    site: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    ratio: float = RATIO,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """The input with frequent lines and repeated passages taken out of ``text_col``, and ``lines_dropped``."""
    frequent, passages = site_boilerplate(df, id_col, site, text_col, ratio, least_pages)
    listed = F.collect_list(F.struct("line", "keeper"))
    per_site = frequent.groupBy("site").agg(listed.alias("_frequent"))
    per_site = broadcast_if_small(per_site.withColumnRenamed("site", "_site"), bound=frequent)
    per_page = stored(passages.groupBy("page").agg(listed.alias("_passages")).withColumnRenamed("page", "_page"), "page-passages")
    rows = df.join(per_site, site.eqNullSafe(F.col("_site")), "left")
    rows = rows.join(broadcast_if_small(per_page), _page(site, text_col) == F.col("_page"), "left")

    def stays(line: Column) -> Column:
        drops = lambda found, h: F.exists(found, lambda f: (f["line"] == h) & ~f["keeper"].eqNullSafe(F.col(id_col)))
        none = lambda found, h: F.col(found).isNull() | ~drops(found, h)
        return let(F.xxhash64(_bare(line)), lambda h: none("_frequent", h) & none("_passages", h))

    lines = F.split(text_col, "\n")
    kept = F.when(F.col("_frequent").isNull() & F.col("_passages").isNull(), lines).otherwise(F.filter(lines, stays))
    rows = rows.withColumn("_kept", kept)
    dropped = F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).alias("lines_dropped")
    text = F.array_join("_kept", "\n").alias(text_col)
    return rows.select(*(text if c == text_col else df[c] for c in df.columns), dropped)


def page_host(url: Column) -> Column:
    """The host of a URL in lower case, without user and port; null where there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


@F.arrow_udf(StringType())
def page_text(html: pa.Array) -> pa.Array:
    """The text of a page, one line per block element."""

    def text(page: str) -> str:
        page = TAG.sub("", BLOCK.sub("\n", UNSEEN.sub(" ", page)))
        for name, sign in ENTITIES.items():
            page = page.replace(f"&{name};", sign)
        return GAP.sub("\n", page)

    pages = (page.as_py() for page in html)
    return pa.array((None if page is None else text(page) for page in pages), pa.string())
