"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of page parts, in which a part's
place is the path of elements above it. A text that most pages show at the same
place carries little information; its importance, an entropy, is low. Such
texts are removed from each page, lists and tables as whole branches, besides
the branches that their own markup names as menus, adverts, comments and the
like: those often read differently on every page.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.config import fits_broadcast, reliable_checkpoint
from epiclime.llm.common import slices, table, text_bytes
from epiclime.llm.dom import Page
from epiclime.llm.hashing import PLAIN_WORDS, shingles, words
from epiclime.llm.urls import url_parts

#: Parts below this importance are template parts.
LEAST_IMPORTANCE = 0.3
#: Fewest different pages that a template part is seen on.
LEAST_PAGES = 4
#: Most template parts (8 bytes each) that are sent to every task; beyond, they are joined to the pages.
BROADCAST_PARTS = 2_000_000


def template_parts(pages: DataFrame) -> DataFrame:
    """``part``, a hash of place and text, for each text of low importance in the style tree of its host.

    ``pages`` has ``host`` and ``html``. Near copies of a page count once: what
    only they share is content, not template. They are told by the smallest
    hash of a run of five words in the rest of the page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "html"):
                found, texts, sizes = [], [], []
                for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                    page = Page(html)
                    own = {part: text for part, (i, text) in zip(page.parts(host), page.blocks) if page.role[i] != "noise"}
                    found += own
                    texts += own.values()
                    sizes.append(len(own))
                hashes, n = shingles(*words(*text_bytes(pa.array(texts, pa.string())), PLAIN_WORDS, True), 5)
                least = np.minimum.reduceat(hashes, np.cumsum(n) - n) if texts else hashes
                page, rest = np.zeros(len(texts), np.uint64), np.zeros(len(texts), np.uint64)
                for start, size in zip(np.cumsum(sizes) - sizes, sizes):
                    if size > 1:
                        of_page = least[start : start + size]
                        first, second = np.partition(of_page, 1)[:2]
                        page[start : start + size] = first
                        rest[start : start + size] = np.where(of_page == first, second, first)
                columns = [pa.array([f[k] for f in found], pa.int64()) for k in range(2)] + [pa.array(x.view(np.int64)) for x in (page, rest)]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "part", "page", "rest"])

    # A place is a hash that includes the host.
    parts = reliable_checkpoint(pages.select("host", "html").filter("html <> ''").mapInArrow(run, "place long, part long, page long, rest long"))
    shown = parts.select("place", "part", "rest").distinct().groupBy("place", "part").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_PAGES)
    places = parts.select("place", "page").distinct().groupBy("place").agg(F.count("*").alias("pages"))
    # One less the entropy of the text over the pages that have the place.
    importance = 1 - F.ln("n") / F.ln(F.greatest("pages", "n"))
    return shown.join(places, "place").filter(importance < LEAST_IMPORTANCE).select("part")


def _template_of_pages(pages: DataFrame, parts: DataFrame) -> DataFrame:
    """``page`` and ``low``, the template parts that each page has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "html"):
                rows = []
                for page, host, html in zip(*(batch.column(c).to_pylist() for c in ("page", "host", "html"))):
                    rows += [(page, part) for _, part in Page(html).parts(host)]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(2)], names=["page", "part"])

    found = pages.select("page", "host", "html").filter("html <> ''").mapInArrow(run, "page long, part long").distinct()
    return found.join(parts, "part").groupBy("page").agg(F.collect_list("part").alias("low"))


def main_text(html: str | None, site: str, template: Callable[[list[int]], set[int]] | None) -> str:
    """Text of a page without the parts that are noise by markup or by the site's template.

    ``template`` picks the template parts from a list; None is for sites without any.
    """
    page = Page(html or "")
    parts = page.parts(site) if template else [(0, 0)] * len(page.blocks)
    return " ".join(page.article(template([part for _, part in parts]) if template else set(), parts))


def extract_text(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """``key``, ``url`` and ``text``, the main text of each page's whole html.

    Character references are decoded, white space within a block becomes one
    space, and one space joins the blocks. Null or empty html gives an empty
    text; pages without a host form a site of their own.
    """
    own = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), url_parts(F.col(url))[0].alias("host"), F.col(html).alias("html"))
    parts = reliable_checkpoint(template_parts(own))
    few = fits_broadcast(parts, BROADCAST_PARTS)
    if few:
        joined = own.withColumn("low", F.lit(None).cast("array<long>"))
        known = pages.sparkSession.sparkContext.broadcast(np.sort(parts.toArrow().column("part").to_numpy()))
    else:
        own = own.withColumn("page", F.xxhash64("host", "html"))
        joined = own.join(_template_of_pages(own, parts), "page", "left")

    def picker(low: list[int] | None) -> Callable[[list[int]], set[int]] | None:
        if few:
            return among_known if len(known.value) else None
        return set(low).intersection if low else None

    def among_known(places: list[int]) -> set[int]:
        at = np.searchsorted(known.value, places)
        return {p for p, i in zip(places, at.tolist()) if i < len(known.value) and known.value[i] == p}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "html"):
                rows = zip(*(batch.column(c).to_pylist() for c in ("host", "html", "low")))
                texts = [main_text(source, site, picker(low)) for site, source, low in rows]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in own.schema}
    found = joined.select("id", "url", "host", "html", "low").mapInArrow(run, f"id {kinds['id']}, url string, text string")
    return found.select(F.col("id").alias(key), "url", "text")


def page_text_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    found = extract_text(table(spark, warehouse, "pages"), "page_id", "url", "html")
    return found.withColumn("n_chars", F.length("text").cast("long"))
