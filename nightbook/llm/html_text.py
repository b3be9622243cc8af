"""Main text extraction from web pages by removing each site's template.

Every block's subtree is hashed and counted per host (Gibson et al., "The Volume and Evolution of Web Page
Templates", 2005), and subtrees that recur across many of the host's pages are removed. Templates also contain
widgets with changing text, such as adverts, so blocks without paragraphs get a second, structural hash based
only on their position and tags.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nightbook.llm.frames import (
    attach_skewed,
    null_to_empty,
    checkpoint,
    checkpoint_result,
)
from nightbook.llm.html_article import ArticleExtractor, HostTemplate
from nightbook.llm.html_tree import ParsedPage
from nightbook.llm.url_filter import url_host

_OUTLINE_TYPE = pa.struct([("story", pa.int64()), ("digests", pa.list_(pa.int64()))])
_EXTRACTION_TYPE = pa.struct([("text", pa.string()), ("template_chars", pa.int64())])


def find_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.02,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each ``host`` with its ``total`` page count and ``template``, a map of subtree digest to page count.

    A subtree belongs to the template if it appears on at least ``min_pages`` pages and ``min_share`` of the
    host's pages, so a template has at most ``1 / min_share`` times as many digests as an average page. Pages
    with the same story are counted once, and pages without a host are ignored.
    """

    @F.arrow_udf(from_arrow_type(_OUTLINE_TYPE))
    def outline_udf(html_batch: pa.Array) -> pa.Array:
        extractor = ArticleExtractor()
        return pa.array(
            (extractor.outline(ParsedPage(html.as_py())) for html in html_batch),
            _OUTLINE_TYPE,
        )

    def build_templates() -> DataFrame:
        host_pages = pages.select(
            url_host(url_col).alias("host"), _to_valid_utf8(html_col).alias("html")
        )
        outlines = host_pages.where("host <> ''").withColumn(
            "page", outline_udf("html")
        )
        outlines = checkpoint(outlines.select("host", "page.*"))
        host_totals = checkpoint(
            outlines.groupBy("host").agg(F.count_distinct("story").alias("total"))
        )
        blocks = outlines.select("host", "story", F.explode("digests").alias("digest"))
        page_count = F.col("pages")
        digest_counts = blocks.groupBy("host", "digest").agg(
            F.count_distinct("story").alias("pages")
        )
        recurring = digest_counts.where(page_count >= min_pages).join(
            host_totals, "host"
        )
        frequent = recurring.where(page_count >= min_share * F.col("total"))
        template = F.map_from_entries(F.collect_list(F.struct("digest", page_count)))
        return frequent.groupBy("host", "total").agg(template.alias("template"))

    return checkpoint_result(pages.sparkSession, build_templates)


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    pervasive_pages: int = 8,
    pervasive_share: float = 0.9,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` and ``template_chars``, the number of characters removed as site template.

    ``templates`` defaults to ``find_templates`` run on ``pages``. Article content can legitimately repeat, so
    a subtree inside the article is removed only if it appears on at least ``pervasive_pages`` pages and
    ``pervasive_share`` of the host's pages. Character references are decoded, blocks are joined with a single
    space, and whitespace runs are collapsed.

    Null HTML and pages without main text yield an empty string. Pages without a host have no template, and
    duplicate pages get the same result. If blocks tie on prose, the first to close is chosen as the article.
    Each page must fit in a single task's memory, at about 500 bytes per element, and is processed in linear
    time even if malformed.
    """

    @F.arrow_udf(from_arrow_type(_EXTRACTION_TYPE))
    def extract_udf(
        html_batch: pa.Array, template_maps: pa.Array, totals: pa.Array
    ) -> pa.Array:
        extractor = ArticleExtractor()

        def extract_page(
            html: pa.Scalar, template_map: pa.MapScalar, total: int
        ) -> tuple[str, int]:
            entries = template_map.values.flatten() if template_map.is_valid else ()
            page_counts = dict(zip(*(field.to_numpy().tolist() for field in entries)))
            pervasive_threshold = max(pervasive_pages, pervasive_share * total)
            return extractor.main_text(
                ParsedPage(html.as_py()),
                HostTemplate(page_counts, total, pervasive_threshold),
            )

        return pa.array(
            map(extract_page, html_batch, template_maps, totals.to_pylist()),
            _EXTRACTION_TYPE,
        )

    def extract_with_template(host_template: Column) -> Column:
        return extract_udf(
            _to_valid_utf8(html_col),
            host_template["template"],
            F.zeroifnull(host_template["total"]),
        )

    if templates is None:
        templates = find_templates(pages, url_col=url_col, html_col=html_col)
    return attach_skewed(
        pages,
        url_host(url_col),
        templates.select("host", "template", "total"),
        extract_with_template,
    )


def _to_valid_utf8(html_col: str) -> Column:
    return F.make_valid_utf8(null_to_empty(html_col))
