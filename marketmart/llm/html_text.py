"""Extract the visible text from web pages, preserving layout."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketmart.llm.arrays import iter_text_chunks
from marketmart.llm.corpus import map_batches, sanitize_utf8
from marketmart.llm.html_layout import render
from marketmart.llm.html_tree import Element, parse_html

_CHUNK_BYTES = 1 << 21


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Map each page (`page_id`, `url`, `html`) to a row of `page_id`, `url`, `title` and `text`.

    `text` contains all visible text, including menus and footers. Paragraphs are separated by a
    blank line, list items get markers and indentation, and table cells are aligned in columns.
    Scripts, styles, closed dialogs and content hidden by the `hidden` attribute, an inline style or
    an embedded style sheet are excluded; external style sheets are not fetched. Malformed or
    truncated markup is repaired rather than rejected.

    Rows are rendered independently with no shuffle, so duplicate rows and null ids or urls are
    preserved. Null or empty html produces empty text, `title` is null if the page has none, and
    long pages are not truncated. Extra columns are ignored, and empty input produces no rows.
    """
    html_df = pages_df.select(
        col("page_id").cast("long"), "url", sanitize_utf8("html").alias("text")
    )
    return map_batches(
        html_df, _extract_batches, "page_id long, url string, title string, text string"
    )


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        page_ids, urls, html_sources = chunk.to_pydict().values()
        pages = zip(page_ids, urls, map(parse_html, html_sources))
        yield [
            (page_id, url, _extract_title(tree), render(tree))
            for page_id, url, tree in pages
        ]


def _extract_title(tree: Element) -> str | None:
    titles = (
        node
        for node in tree.children
        if isinstance(node, Element) and node.tag == "title"
    )
    return next((" ".join("".join(title.children).split()) for title in titles), None)
