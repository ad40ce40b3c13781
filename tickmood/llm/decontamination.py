"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each benchmark item is split into sliding windows, each represented as a set of word shingles with their offsets. A
document span can only meet the containment threshold if it has one of the window's rarest shingles, so only those are
used to generate candidates. The text is scanned once, keeping only the positions of shingles found in the benchmark.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickmood.llm.frames import (
    ROW_KEY,
    fits_broadcast,
    salted_join,
    row_key,
    scratch_tables,
    with_join_hint,
    materialize,
    tokenize_words,
)

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Find the windows of ``benchmark`` (``item_id``, ``text``) that occur in ``docs`` (``doc_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a document
    span of the same length that has at least the fraction ``containment`` of its shingles at the same offsets; 1.0
    requires an exact word-for-word match.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based word positions covered by any match) and ``item_ids``.

    Each input row produces one output row, including duplicates and rows with a null id. Null and empty texts in either
    input have no words, and long texts are never truncated. Duplicate item ids are listed once; an item with a null id
    contributes to ``hit_words`` but is not listed. An empty benchmark matches nothing, and other columns are ignored.
    """
    word_counts, hits = _find_benchmark_hits(
        docs, benchmark, window_words, shingle_words, containment
    )
    array_columns = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return word_counts.join(hits, ROW_KEY, "left").select(
        "doc_id", "n_words", *array_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_contamination`` finds no match, with all columns unchanged."""
    _, hits = _find_benchmark_hits(
        docs, benchmark, window_words, shingle_words, containment
    )
    keyed_docs = docs.select(struct("*").alias("row"), *row_key("doc_id", "text"))
    return keyed_docs.join(
        with_join_hint(hits.select(*ROW_KEY)), ROW_KEY, "left_anti"
    ).select("row.*")


def _find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the word counts of all rows and the benchmark hits of the contaminated rows."""
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "expected windows and shingles of at least one word, and a containment above 0 and at most 1"
        )
    with scratch_tables(docs.sparkSession) as store:
        items = benchmark.select(
            "item_id", tokenize_words("text").alias("words")
        ).filter(size("words") > 0)
        windows = store(
            items.select(
                "item_id", explode(_word_ngrams("words", window_words)).alias("window")
            ).distinct()
        )
        window_shingles = store(
            _build_window_shingle_sets(windows, shingle_words, containment)
        )
        widths = sorted(
            window_shingles.agg(
                collect_set(least("length", lit(shingle_words)))
            ).first()[0]
        ) or [shingle_words]
        window_bytes = 2 * octet_length("window")
        can_broadcast = fits_broadcast(
            window_shingles.select("window").union(windows.select("window")),
            window_bytes,
        )

        def join_lookup(
            df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
        ) -> DataFrame:
            if can_broadcast:
                return df.join(broadcast(lookup), key, how)
            return salted_join(df, lookup, [key], by="row_hash", how=how)

        vocabulary = window_shingles.select(
            "shingle", lit(True).alias("known")
        ).distinct()
        doc_shingles = materialize(
            join_lookup(
                _explode_shingles(docs, widths), vocabulary, "shingle", "left"
            ).filter("opens_row OR known")
        )
        occurrences = _find_window_occurrences(
            doc_shingles.filter("known"), window_shingles, join_lookup
        )
        spans = collect_set(struct("start", "length"))
        hit_positions = transform(
            spans,
            lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
        )
        hits = (
            join_lookup(occurrences, windows, "window")
            .groupBy(*ROW_KEY)
            .agg(
                sort_array(array_distinct(flatten(hit_positions))).alias("hit_words"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
        return doc_shingles.filter("opens_row"), materialize(hits)


def _word_ngrams(words: Column | str, width: int) -> Column:
    """Return all n-grams of ``width`` words as strings, or a single string of all words if there are fewer."""
    starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, width), " ")
    )


def _build_window_shingle_sets(
    windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Explode each distinct window into shingles, with its ``length`` and the shingle count ``needed`` to match."""
    tokenized = (
        windows.select("window").distinct().withColumn("words", split("window", " "))
    )
    shingled = tokenized.select(
        "window",
        size("words").alias("length"),
        _word_ngrams("words", shingle_words).alias("shingles"),
    )
    min_overlap = ceil(size("shingles") * lit(Decimal(str(containment)))).cast("int")
    return shingled.select(
        "window",
        "length",
        min_overlap.alias("needed"),
        (size("shingles") - min_overlap + 1).alias("prefix_size"),
        posexplode("shingles").alias("offset", "shingle"),
    )


def _explode_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one shingle row per ``position`` and width. ``opens_row`` is true for exactly one row per document."""

    def build_shingle(width: int) -> Column:
        words = [get("words", col("position") + offset) for offset in range(width)]
        return when(col("position") + width <= size("words"), concat_ws(" ", *words))

    return (
        docs.select(
            "doc_id", *row_key("doc_id", "text"), tokenize_words("text").alias("words")
        )
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select(
            "*",
            posexplode(array(*map(build_shingle, widths))).alias("variant", "shingle"),
        )
        .select(
            "doc_id",
            *ROW_KEY,
            size("words").alias("n_words"),
            "position",
            "shingle",
            expr("coalesce(position, 0) = 0 AND variant = 0").alias("opens_row"),
        )
    )


def _find_window_occurrences(
    doc_shingles: DataFrame,
    window_shingles: DataFrame,
    join_lookup: Callable[..., DataFrame],
) -> DataFrame:
    """Find the ``start`` of each ``window`` occurrence, given the benchmark shingle positions in ``doc_shingles``."""
    shingle_counts = doc_shingles.groupBy("shingle").count()
    with_counts = join_lookup(
        window_shingles.withColumn("row_hash", xxhash64("window")),
        shingle_counts,
        "shingle",
        "left",
    )
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy(asc_nulls_first("count"), "offset")
    )
    prefixes = with_counts.withColumn("rarity", rarity_rank).filter(
        "rarity <= prefix_size AND count IS NOT NULL"
    )

    start = col("position") - col("offset")
    candidates = (
        join_lookup(
            doc_shingles,
            prefixes.select("shingle", "window", "length", "offset"),
            "shingle",
        )
        .filter(col("n_words") >= col("length"))
        .filter(start.between(0, col("n_words") - col("length")))
        .select(*ROW_KEY, "window", start.alias("start"))
        .distinct()
    )
    return (
        join_lookup(candidates, window_shingles, "window")
        .withColumn("position", col("start") + col("offset"))
        .join(doc_shingles, [*ROW_KEY, "position", "shingle"], "left_semi")
        .groupBy(*ROW_KEY, "window", "start", "length", "needed")
        .count()
        .filter("count >= needed")
        .drop("count", "needed")
    )
