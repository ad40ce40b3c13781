"""Removal of boilerplate lines that repeat across many pages of a site, such as menus, bylines and notices."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    length,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickmood.llm.frames import fits_broadcast, salted_join, scratch_tables, materialize

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 5


def strip_boilerplate(
    docs_df: DataFrame,
    host: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove from each ``text`` the lines that appear on more than ``ratio`` of its host's pages.

    Returns the input ``row`` as a struct, the cleaned ``text``, ``n_lines`` before cleaning and ``n_removed``.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all their content. Lines
    are split on line feeds and trimmed before comparison. Blank lines and lines at exactly the ratio are always kept.

    Each input row, including duplicates, counts as one page and produces one output row; ids are ignored. A null text
    stays null and has no lines. Pages with a null host keep all lines. Other columns are preserved inside ``row``.
    """
    host = col(host) if isinstance(host, str) else host
    pages_df = docs_df.select(
        struct("*").alias("row"),
        when(host.isNotNull(), xxhash64(host)).alias("site"),
        split("text", "\n").alias("lines"),
    ).withColumn("marks", transform("lines", _line_hash))

    boilerplate_df = _find_boilerplate_lines(
        pages_df.filter(col("site").isNotNull()), ratio, min_pages
    )
    joined_df = _join_sites(pages_df, boilerplate_df, "left", 8 * size("boilerplate"))
    flagged_df = joined_df.withColumn(
        "found", coalesce(array_intersect("marks", "boilerplate"), array())
    )
    clean_lines = F.filter(
        "lines",
        lambda _, index: ~array_contains("found", get("marks", index)).eqNullSafe(True),
    )
    # The explode is an optimizer barrier: it prevents inlining ``found`` into the per-line loop, or that loop into a filter.
    return flagged_df.withColumn("kept", explode(array(clean_lines))).select(
        "row",
        array_join("kept", "\n").alias("text"),
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        coalesce(array_size("lines") - array_size("kept"), lit(0)).alias("n_removed"),
    )


def without_boilerplate(
    docs_df: DataFrame,
    host: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``docs_df`` with ``text`` cleaned by ``strip_boilerplate`` and ``n_chars`` recomputed if present.

    Pages that contained only boilerplate are dropped. Pages that were already null or blank are kept.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs_df.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs_df.schema["n_chars"].dataType)
        )
    should_keep = (col("n_removed") == 0) | col("text").rlike(r"\S")
    return (
        strip_boilerplate(docs_df, host, ratio, min_pages)
        .filter(should_keep)
        .select(row.alias("row"))
        .select("row.*")
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = btrim(line, lit(" \t\r\f\v"))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate_lines(
    pages_df: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return each site's ``boilerplate`` line hashes.

    Regardless of site size, the array length is bounded by the average lines per page divided by ``ratio``.
    """
    with scratch_tables(pages_df.sparkSession) as materialize_temp:
        page_counts_df = materialize_temp(
            pages_df.groupBy("site").agg(count("*").alias("site_pages"))
        )
        frequent_lines_df = materialize_temp(
            pages_df.select(
                "site", explode_outer(array_distinct("marks")).alias("mark")
            )
            .filter(col("mark").isNotNull())
            .groupBy("site", "mark")
            .agg(count("*").alias("pages"))
            .filter(col("pages") >= min_pages)
        )
        exceeds_ratio = col("pages") > col("site_pages") * lit(Decimal(str(ratio)))
        boilerplate_df = _join_sites(frequent_lines_df, page_counts_df, "inner").filter(
            exceeds_ratio
        )
        return materialize(
            boilerplate_df.groupBy("site").agg(
                collect_list("mark").alias("boilerplate")
            )
        )


def _join_sites(
    df: DataFrame, sites_df: DataFrame, how: str, variable_bytes: Column | int = 0
) -> DataFrame:
    if fits_broadcast(sites_df, variable_bytes):
        return df.join(broadcast(sites_df), "site", how)
    content_hash = xxhash64(struct("*").cast("string"))
    return salted_join(
        df.withColumn("content", content_hash),
        sites_df,
        ["site"],
        by="content",
        how=how,
    ).drop("content")
