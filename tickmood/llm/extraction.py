"""Extract the main text of web pages by diffing each against the pages at adjacent URLs on the same host.

Pages with neighbouring paths share a template but not an article. Their lines are aligned by longest common
subsequence, and the shared lines are removed. Diffing misses boilerplate that varies between pages, such as adverts
and comments, and would remove a sentence that two articles share. Markup heuristics handle both cases.

Only line hashes are sorted and joined. The sorted URLs are split into even partitions, so large hosts cause no skew.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
)

from tickmood.llm.alignment import lcs_mask
from tickmood.llm.frames import (
    ROW_KEY,
    salted_join,
    row_key,
    scratch_tables,
    with_join_hint,
    materialize,
)
from tickmood.llm.html_lines import extract_text_lines
from tickmood.operators.ordered import OrderedSeries

# A neighbour sharing at least this fraction of a page's text is a near duplicate and cannot identify the template.
NEAR_DUPLICATE_THRESHOLD = 0.9

_OUTLINE_DTYPE = np.dtype(
    [("hash", "<u8"), ("chars", "<u4"), ("is_furniture", "?"), ("is_prose", "?")]
)
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
)
_URL_KEY = ["host", "path"]


def extract_host(url: Column | str) -> Column:
    """Return the lower-case host name of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(""))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Convert (``page_id``, ``url``, ``html``) to (``page_id``, ``url``, ``text``), joining blocks with blank lines.

    A line is removed if it appears in the pages at both the previous and the next path. For a host's first or last
    path, or next to a near duplicate, only one neighbour is used. Pages at the same path are never compared, and the
    one with the smallest outline represents that path. A page with no host or no neighbour is filtered by markup alone.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty HTML produces
    empty text, long pages are never truncated, and other columns are ignored.
    """
    keyed_pages = pages.select(
        "page_id", "url", "html", *row_key("page_id", "url", "html")
    )
    url_columns = extract_host("url").alias("host"), regexp_extract(
        "url", _URL_PATTERN, 2
    ).alias("path")
    with scratch_tables(pages.sparkSession) as store:
        pages_with_host = keyed_pages.select(*ROW_KEY, *url_columns, "html").filter(
            col("host").isNotNull()
        )
        outlines = store(
            pages_with_host.withColumn(
                "outline", arrow_udf(_build_outlines, "binary")("html")
            ).drop("html")
        )
        with_neighbours = salted_join(
            outlines, store(_get_neighbour_outlines(outlines)), _URL_KEY, by="row_hash"
        )
        template_lines = arrow_udf(_find_template_lines_batch, "array<int>")(
            "outline", "neighbours"
        )
        deletions = materialize(
            with_neighbours.select(*ROW_KEY, template_lines.alias("deleted"))
        ).filter(size("deleted") > 0)
    with_deletions = keyed_pages.join(
        with_join_hint(deletions.dropDuplicates(ROW_KEY), 4 * size("deleted")),
        ROW_KEY,
        "left",
    )
    return with_deletions.select(
        "page_id",
        "url",
        arrow_udf(_extract_remaining_texts, "string")("html", "deleted").alias("text"),
    )


def find_template_lines(
    page: np.ndarray, neighbours: Sequence[np.ndarray]
) -> list[int]:
    """Return the indices of the lines that the page shares with every neighbour that is not a near duplicate.

    Lines that the markup already classifies as boilerplate or prose are excluded.
    """
    content_chars = page["chars"] * ~page["is_furniture"]
    alignments = (lcs_mask(page["hash"], neighbour["hash"]) for neighbour in neighbours)
    template_masks = [
        mask
        for mask in alignments
        if content_chars[mask].sum() < NEAR_DUPLICATE_THRESHOLD * content_chars.sum()
    ]
    if not template_masks:
        return []
    return np.flatnonzero(
        np.all(template_masks, axis=0) & ~page["is_furniture"] & ~page["is_prose"]
    ).tolist()


def _get_neighbour_outlines(outlines: DataFrame) -> DataFrame:
    """For each host and path, collect the outlines of the previous and next paths as ``neighbours``."""
    paths = outlines.groupBy(*_URL_KEY).agg(F.min("outline").alias("outline"))
    numbered_paths = OrderedSeries(paths, order=_URL_KEY).numbered("position")
    adjacent_position = explode(array(col("position") - 1, col("position") + 1)).alias(
        "position"
    )
    by_position = numbered_paths.select("host", adjacent_position, "outline").groupBy(
        "host", "position"
    )
    neighbours = by_position.agg(collect_list("outline").alias("neighbours"))
    return numbered_paths.join(neighbours, ["host", "position"]).select(
        *_URL_KEY, "neighbours"
    )


def _build_outlines(pages: pa.Array) -> pa.Array:
    def build_outline(html: str | None) -> bytes:
        lines = [
            (xxhash.xxh3_64_intdigest(text.encode()), len(text), *flags)
            for text, *flags in extract_text_lines(html)
        ]
        return np.array(lines, _OUTLINE_DTYPE).tobytes()

    return pa.array([build_outline(html.as_py()) for html in pages], pa.binary())


def _find_template_lines_batch(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
    line_indices = [
        find_template_lines(
            np.frombuffer(page, _OUTLINE_DTYPE),
            [np.frombuffer(neighbour, _OUTLINE_DTYPE) for neighbour in page_neighbours],
        )
        for page, page_neighbours in zip(pages.to_pylist(), neighbours.to_pylist())
    ]
    return pa.array(line_indices, pa.list_(pa.int32()))


def _extract_remaining_texts(pages: pa.Array, deletions: pa.Array) -> pa.Array:
    def extract_remaining_text(html: str | None, deleted: set[int]) -> str:
        lines = enumerate(extract_text_lines(html))
        return "\n\n".join(
            line.text
            for index, line in lines
            if not line.is_furniture and index not in deleted
        )

    texts = [
        extract_remaining_text(html.as_py(), set(deleted or ()))
        for html, deleted in zip(pages, deletions.to_pylist())
    ]
    return pa.array(texts, pa.string())
