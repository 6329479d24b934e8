"""Main text extraction from web pages by site template removal (Bar-Yossef and Rajagopalan, 2002).

Every element's subtree is hashed, Spark counts the hashes per host, and a second pass removes the subtrees that recur
on that host. Duplicates of an article count as one page. Distinct articles can share sentences, so prose and content
marked up as the article are removed only if they appear on most of the host's pages.

Frequency counts cannot detect boilerplate that varies between pages, such as ads and comments, or any boilerplate on
a single-page host. Elements marked up as boilerplate are therefore dropped too, and the element containing the
article is selected from what remains.
"""

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickerlake.llm.corpus import read_corpus, text_or_empty
from tickerlake.llm.markup import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)
from tickerlake.llm.tasks import configure_session_for_udfs
from tickerlake.operators.lookup import lookup_join
from tickerlake.workspace import stored_copy

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
# No subtree has this digest. Every page emits it, so its count equals the host's page count.
_ALL_PAGES_SENTINEL = 0
_CONTAINER_TAGS = frozenset("center div form section".split())


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and fraction of a host's distinct pages that a subtree must appear on to count as template."""

    pages: int
    share: float


def extract_main_text(
    pages: DataFrame,
    recurring_threshold: RecurrenceThreshold = RecurrenceThreshold(3, 0.01),
    dominant_threshold: RecurrenceThreshold = RecurrenceThreshold(5, 0.6),
) -> DataFrame:
    """Extract the main text of each page, removing the site template and other boilerplate.

    Returns `page_id`, `url`, `text` (blocks separated by a blank line), `n_chars` and `template_chars` (the number of
    template characters removed) for each row.

    Pages are parsed in full regardless of length, nesting depth or malformed HTML. Null or empty `html` yields empty
    text. A page whose `url` is null or has no host has no template. Every row is preserved, including duplicates and
    rows with a null id. Other columns are ignored. Empty input yields an empty result.
    """

    @F.arrow_udf("text string, template_chars long")
    def extract_texts(
        htmls: pa.Array, recurring: pa.Array, dominant: pa.Array
    ) -> pa.Array:
        results = [
            _extract_page_text(
                parse_page(html.as_py()),
                _to_digest_set(recurring_digests),
                _to_digest_set(dominant_digests),
            )
            for html, recurring_digests, dominant_digests in zip(
                htmls, recurring, dominant
            )
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "template_chars": pa.int64()})
        )

    with_templates = lookup_join(
        _with_host(pages),
        detect_site_templates(pages, recurring_threshold, dominant_threshold),
        ["host"],
        ["page_id", "url"],
    )
    extracted = with_templates.select(
        "page_id", "url", extract_texts("html", "recurring", "dominant").alias("main")
    )
    n_chars = F.length("main.text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "main.text", n_chars, "main.template_chars"
    )


def detect_site_templates(
    pages: DataFrame,
    recurring_threshold: RecurrenceThreshold,
    dominant_threshold: RecurrenceThreshold,
) -> DataFrame:
    """Return the `recurring` and `dominant` subtree digests for each `host`.

    Both lists are bounded in size by the average number of subtrees per page divided by their threshold's `share`.
    """
    configure_session_for_udfs(pages.sparkSession)

    @F.arrow_udf("article long, digests array<long>")
    def fingerprint_pages(htmls: pa.Array) -> pa.Array:
        results = [_fingerprint_page(parse_page(html.as_py())) for html in htmls]
        return pa.array(
            results, pa.struct({"article": pa.int64(), "digests": pa.list_(pa.int64())})
        )

    fingerprints = (
        _with_host(pages)
        .filter("host <> ''")
        .select("host", fingerprint_pages("html").alias("page"))
    )
    subtrees = fingerprints.select(
        "host", "page.article", F.explode_outer("page.digests").alias("digest")
    )
    counts = subtrees.groupBy("host", "digest").agg(
        F.count_distinct("article").alias("pages")
    )
    counts = stored_copy(
        counts.filter(
            F.col("pages") >= min(recurring_threshold.pages, dominant_threshold.pages)
        )
    )
    host_totals = counts.filter(F.col("digest") == _ALL_PAGES_SENTINEL).selectExpr(
        "host", "pages AS host_pages"
    )

    is_recurring, is_dominant = (
        F.col("pages")
        >= F.greatest(F.lit(threshold.pages), threshold.share * F.col("host_pages"))
        for threshold in (recurring_threshold, dominant_threshold)
    )
    frequencies = lookup_join(
        counts.filter(F.col("digest") != _ALL_PAGES_SENTINEL),
        host_totals,
        ["host"],
        ["digest"],
    )
    return (
        frequencies.filter(is_recurring | is_dominant)
        .groupBy("host")
        .agg(
            F.collect_list(F.when(is_recurring, F.col("digest"))).alias("recurring"),
            F.collect_list(F.when(is_dominant, F.col("digest"))).alias("dominant"),
        )
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    return pages.select(
        "page_id", "url", text_or_empty("html").alias("html"), host.alias("host")
    )


def _to_digest_set(digests: pa.ListScalar) -> set[int]:
    """Convert digests to a set in bulk; on a large host, per-element conversion costs more than parsing the page."""
    return set(digests.values.to_numpy().tolist()) if digests.is_valid else set()


def _fingerprint_page(page: Page) -> tuple[int, list[int]]:
    """Return a hash of the article text, ignoring surrounding boilerplate, and the page's subtree digests."""
    article_hash = (
        xxh3_64_intdigest(
            "\n".join(
                block.text for block in _select_article_blocks(page, page.blocks)
            ).encode()
        )
        >> 1
    )
    return article_hash, list(
        {_ALL_PAGES_SENTINEL, *(element.digest for element in page.elements[1:])}
    )


def _extract_page_text(
    page: Page, recurring_digests: Collection[int], dominant_digests: Collection[int]
) -> tuple[str, int]:
    article_elements = _with_descendants(
        page, _find_by_tag(page, "article") or _find_by_tag(page, "main")
    )
    non_content_elements = [
        element
        for element in page.elements
        if element not in article_elements and element.tag not in PROSE_TAGS
    ]
    template = {
        element
        for element in non_content_elements
        if element.digest in recurring_digests
    }
    template |= {
        element for element in page.elements if element.digest in dominant_digests
    }
    removed = _with_descendants(page, template)
    article_blocks = _select_article_blocks(
        page, [block for block in page.blocks if block.owner not in removed]
    )
    removed_chars = sum(
        len(block.text) for block in page.blocks if block.owner in removed
    )
    return "\n\n".join(block.text for block in article_blocks), removed_chars


def _select_article_blocks(page: Page, blocks: list[Block]) -> list[Block]:
    """Select the non-boilerplate blocks in `<article>` or `<main>`, falling back to the main text container."""
    boilerplate = _find_boilerplate(page)
    blocks = [block for block in blocks if block.owner not in boilerplate]
    for tag in ("article", "main"):
        article_elements = _with_descendants(page, _find_by_tag(page, tag))
        if article_blocks := [
            block for block in blocks if block.owner in article_elements
        ]:
            return article_blocks
    blocks = [
        block
        for block in blocks
        if 2 * block.link_chars <= len(block.text) or block.owner.tag == "h1"
    ]
    container_elements = _with_descendants(page, {_find_main_container(page, blocks)})
    return [block for block in blocks if block.owner in container_elements]


def _find_boilerplate(page: Page) -> set[Element]:
    """Return elements marked up as boilerplate and their descendants, except `<main>` and an article's own title."""
    boilerplate, in_article = set(), set()
    wrappers = _with_ancestors(
        page, _find_by_tag(page, "article") | _find_by_tag(page, "h1")
    )
    for element in page.elements:
        parent = element.parent
        if element.tag == "article" or parent in in_article:
            in_article.add(element)
        is_title = (
            element.tag in HEADING_TAGS
            and parent.tag == "header"
            and parent in in_article
        )
        if is_title and parent.parent not in boilerplate:
            continue
        is_boilerplate = element.is_furniture and not (
            element.tag == "form" and element in wrappers
        )
        if is_boilerplate or parent in boilerplate and element.tag != "main":
            boilerplate.add(element)
    return boilerplate


def _find_main_container(page: Page, blocks: list[Block]) -> Element:
    """Find the deepest container with over two thirds of its parent's text, without losing the title or paragraphs."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.owner] += len(block.text)
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
    title_ancestors = _with_ancestors(
        page, {block.owner for block in blocks if block.owner.tag == "h1"}
    )
    paragraph_parents = {
        block.owner.parent for block in blocks if block.owner.tag == "p"
    }
    best = page.elements[0]
    for element in page.elements:
        if (
            element.parent is best
            and element.tag in _CONTAINER_TAGS
            and 3 * char_counts[element] > 2 * char_counts[best]
        ):
            if best not in paragraph_parents and (
                element in title_ancestors or not title_ancestors
            ):
                best = element
    return best


def _find_by_tag(page: Page, tag: str) -> set[Element]:
    return {element for element in page.elements if element.tag == tag}


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements if result else ():
        if element.parent in result:
            result.add(element)
    return result


def _with_ancestors(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    for element in reversed(page.elements[1:]):
        if element in result:
            result.add(element.parent)
    return result


def page_texts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
