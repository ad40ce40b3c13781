"""Cluster near duplicates with an exact, size-aware similarity join on word-shingle sets (Deng, Tao and Li, 2018).

Two sets that meet the threshold share at least one token in their *prefixes* (their rarest shingles), and at least two
if each prefix is extended by one. *Light* sets, below a size boundary, therefore enumerate the two-token subsets of the
extended prefix and are joined on those. *Heavy* sets would generate too many subsets, so they scan the posting lists of
their prefix tokens instead. The boundary is chosen to minimize the total estimated cost.

A cluster of near duplicates fills the same posting lists, but its pairs are never fully enumerated. Each list's members
are first compared with a pivot, its most central member. The lists are then scanned only for pairs not yet connected.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    floor,
    inline_outer,
    least,
    lit,
    log2,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tickmood.llm.batches import use_small_batches
from tickmood.llm.components import connected_components, relabel_by_component
from tickmood.llm.frames import (
    Materializer,
    salted_join,
    scratch_tables,
    with_join_hint,
    materialize,
)
from tickmood.llm.shingles import (
    summarize_shingle_sets,
    pack_shingle_set,
    select_prefix_tokens,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Costs, measured in comparisons: shuffling one posting, and the worst-case scan of a list once its pivot is linked.
_ENTRY_COST = 128
_MAX_SCAN_COST = 1024
# Maximum comparisons per posting at which the lists are scanned directly, without further pivot rounds.
_SCAN_WITHOUT_PIVOTS = 64
_PARTNERS_PER_GROUP = 128
_SET_KEY = ["id", "row_hash"]


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    boundary: int | None = None,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``, which must exceed 0.5.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component). Sets with at
    least ``boundary`` shingles are heavy. The boundary defaults to a cost-based choice and never affects the result.

    Shingles are compared by 64-bit hash, and the threshold is inclusive. Null or blank texts have no shingles and match
    nothing, and long texts are never truncated. Rows with the same id are deduplicated to one output row, using the
    text with the smallest hash. A null id gets a null component. Other columns are ignored.
    """
    return _compute_classes(docs, shingle_words, threshold, boundary).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_classes`` cluster, with all columns unchanged.

    Rows with a null id cannot represent a cluster and are dropped.
    """
    representative_keys = (
        _compute_classes(docs, shingle_words, threshold, None)
        .filter("id = component")
        .select(*_SET_KEY)
    )
    keyed_docs = docs.select(struct("*").alias("row"), *_set_key())
    row_number = F.row_number().over(Window.partitionBy(*_SET_KEY).orderBy("id"))
    representatives = keyed_docs.join(
        representative_keys.hint("merge"), _SET_KEY, "left_semi"
    ).withColumn("repeat", row_number)
    return representatives.filter("repeat = 1").select("row.*")


def _set_key() -> list[Column]:
    return [col("doc_id").cast("long").alias("id"), xxhash64("text").alias("row_hash")]


def _compute_classes(
    docs: DataFrame, width: int, min_similarity: float, boundary: int | None
) -> DataFrame:
    if width < 1 or not 0.5 < min_similarity <= 1:
        raise ValueError(
            "expected shingles of at least one word, and a threshold above 0.5 and at most 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    texts = docs.select(*_set_key(), "text")
    use_small_batches(docs.sparkSession)

    with scratch_tables(docs.sparkSession) as store:
        summaries = store(summarize_shingle_sets(texts, width))
        members = store(_label_exact_duplicates(summaries, store))
        representatives = members.filter("id = component")
        texts = _deduplicate_by_shingle_set(texts, summaries, representatives, store)

        min_overlap = _ceil_divide(
            col("size") * threshold.numerator, threshold.denominator
        )
        prefix_length = (col("shared") - min_overlap + 1).cast("int")
        prefix_tokens = select_prefix_tokens(texts, summaries, width, threshold)
        prefixes = store(
            prefix_tokens.join(representatives, "id")
            .filter(prefix_length > 0)
            .withColumn("prefix_length", prefix_length)
        )
        candidate_texts = texts.join(
            with_join_hint(prefixes.select("id")), "id", "left_semi"
        )
        sets = store(
            candidate_texts.select(
                "id", pack_shingle_set("text", width).alias("shingles")
            )
        )
        if boundary is None:
            boundary = choose_size_boundary(prefixes)

        def build_postings() -> DataFrame:
            return _build_inverted_index(prefixes, boundary, threshold)

        for pairs in map(
            store, _iter_candidate_batches(build_postings, threshold, store)
        ):
            if not pairs.isEmpty():
                components = connected_components(
                    _verified(pairs, sets, threshold), store
                )
                members = store(
                    relabel_by_component(members, "component", components, by="id")
                )
                prefixes = prefixes.drop("component").join(
                    members.select("id", "component"), "id"
                )
        return materialize(members)


def _label_exact_duplicates(summaries: DataFrame, store: Materializer) -> DataFrame:
    """Return one row per id, with its ``rows`` count and the smallest id with the same shingle set as ``component``."""
    min_hash_summary = F.min(struct("row_hash", "size", "fingerprint")).alias("chosen")
    by_id = store(
        summaries.groupBy("id")
        .agg(min_hash_summary, count("*").alias("rows"))
        .select("id", "chosen.*", "rows")
    )
    duplicates = (
        by_id.groupBy("fingerprint")
        .agg(expr("min(id) first"), expr("count(*) count"))
        .filter("count > 1")
    )
    representative_id = when(col("id").isNotNull() & (col("size") > 0), col("first"))
    joined = salted_join(
        by_id, duplicates, ["fingerprint"], by="id", how="left", uses=duplicates
    )
    return joined.select(
        *_SET_KEY, "size", "rows", coalesce(representative_id, "id").alias("component")
    )


def _deduplicate_by_shingle_set(
    texts: DataFrame,
    summaries: DataFrame,
    representatives: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Drop texts with duplicate shingle sets. Repeated ids are also dropped, then their chosen text is added once."""
    excluded_ids = store(
        summaries.select("id")
        .join(representatives.filter("rows = 1"), "id", "left_anti")
        .distinct()
    )
    unique_texts = texts.filter("id IS NOT NULL").join(
        with_join_hint(excluded_ids), "id", "left_anti"
    )
    repeated_keys = representatives.filter("rows > 1").select(*_SET_KEY)
    return (
        unique_texts
        if repeated_keys.isEmpty()
        else unique_texts.union(
            texts.join(with_join_hint(repeated_keys), _SET_KEY, "left_semi").distinct()
        )
    )


def _ceil_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value + (divisor - 1), lit(divisor))


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the power-of-two minimum size for heavy sets that gives the lowest estimated cost across size buckets."""
    prefix_length = col("prefix_length").cast("double")
    list_lengths = F.slice("counts", 1, col("prefix_length"))
    comparisons = aggregate(
        list_lengths, lit(0.0), lambda acc, n: acc + least(n, lit(_MAX_SCAN_COST))
    )
    scan_cost = _ENTRY_COST * prefix_length + comparisons
    enumeration_cost = _ENTRY_COST * prefix_length * (prefix_length + 1) / 2
    savings = (
        prefixes.groupBy(floor(log2("size")))
        .agg(F.sum(scan_cost - enumeration_cost))
        .collect()
    )
    best_boundary = 1
    best_saving = 0.0
    cumulative_saving = 0.0
    for size_bucket, bucket_saving in sorted(savings):
        cumulative_saving += bucket_saving
        if cumulative_saving > best_saving:
            best_boundary = 2 << size_bucket
            best_saving = cumulative_saving
    return best_boundary


def _build_inverted_index(
    prefixes: DataFrame, boundary: int, threshold: Fraction
) -> DataFrame:
    """Build the inverted index, with one row per set and posting ``list`` that contains it.

    ``reach`` is an upper bound on the set's overlap with another set, assuming this is the first list they share.
    A light set that could match a heavy set is also added to the single-token lists, but only the heavy set ``scans``.
    """
    size = col("size")
    prefix_length = col("prefix_length")
    shared_count = col("shared")

    def build_posting(key: Column, max_overlap: Column, scans: Column) -> Column:
        return struct(
            key.alias("list"), max_overlap.alias("reach"), scans.alias("scans")
        )

    def build_subset_postings(second: Column, index: Column) -> Column:
        preceding_tokens = F.slice("tokens", 1, index)
        return transform(
            preceding_tokens,
            lambda first: build_posting(
                xxhash64(first, second), shared_count - index + 1, lit(True)
            ),
        )

    subset_postings = flatten(
        transform(F.slice("tokens", 1, prefix_length + 1), build_subset_postings)
    )
    prefix = F.slice("tokens", 1, prefix_length)
    token_postings = transform(
        prefix,
        lambda token, index: build_posting(
            token, shared_count - index, size >= boundary
        ),
    )
    postings = concat(
        when(size < boundary, subset_postings).otherwise(array()),
        when(
            size * threshold.denominator >= boundary * threshold.numerator,
            token_postings,
        ).otherwise(array()),
    )
    return prefixes.select("id", "size", "component", inline_outer(postings))


def _meets_threshold(
    overlap: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether ``overlap`` between a posting's set and a set of ``other_size`` meets the Jaccard threshold."""
    return (
        overlap * threshold.denominator
        >= (col("size") + other_size - overlap) * threshold.numerator
    )


def _passes_pair_filters(threshold: Fraction) -> Column:
    """Check that a posting and ``other`` in the same list are unconnected and pass length and positional filtering."""
    can_match = _meets_threshold(
        least("reach", "other.reach"), col("other.size"), threshold
    )
    return (col("component") != col("other.component")) & can_match


def _other_entry_struct() -> Column:
    return struct("id", "size", "component", "reach", "scans").alias("other")


def _iter_candidate_batches(
    build_postings: Callable[[], DataFrame], threshold: Fraction, store: Materializer
) -> Iterator[DataFrame]:
    """Yield batches of candidate pairs to verify, cheapest first.

    ``build_postings`` must reflect the components merged by one batch before the next batch is requested.
    """
    yield _pairs_with_pivots(
        build_postings(), -col("reach") / col("size"), threshold, store
    )

    # A cluster stays unconnected if its lists' pivots lie outside it. Try random pivots while they halve the cost.
    previous_cost = math.inf
    while True:
        postings = _filter_multi_component_lists(build_postings(), threshold, store)
        posting_count, scan_cost = postings.agg(
            count("*"), F.sum(when(col("is_open"), col("count").cast("double")))
        ).first()
        if (
            not _SCAN_WITHOUT_PIVOTS * posting_count
            < (scan_cost or 0)
            < previous_cost / 2
        ):
            break
        random_order = struct(~col("is_open"), xxhash64("id", lit(scan_cost)))
        yield _pairs_with_pivots(postings.drop("count"), random_order, threshold, store)
        previous_cost = scan_cost

    candidates = salted_join(
        postings,
        postings.filter("is_open").select("list", _other_entry_struct()),
        ["list"],
        by="id",
    )
    is_canonical_pair = expr(
        "(NOT is_open OR component < other.component) AND (scans OR other.scans)"
    )
    yield _distinct_pairs(
        candidates.filter(is_canonical_pair & _passes_pair_filters(threshold))
    )


def _pairs_with_pivots(
    postings: DataFrame, order: Column, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Generate candidates by pairing each posting with its list's pivot, the posting that sorts first by ``order``."""
    pivot = F.min(struct(order.alias("order"), _other_entry_struct()))["other"].alias(
        "other"
    )
    pivots = store(
        postings.groupBy("list")
        .agg(pivot, count("*").alias("count"))
        .filter("count > 1")
    )
    return _distinct_pairs(
        salted_join(postings, pivots, ["list"], by="id", uses=pivots).filter(
            _passes_pair_filters(threshold)
        )
    )


def _filter_multi_component_lists(
    postings: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Keep the postings of lists that span multiple components.

    ``is_open`` flags at least one side of every pair that could still match. Only postings outside the list's largest
    (main) component are flagged. The smaller set of a match must be *strong*, meaning able to match a set of its own
    size, so any other posting is flagged only if it could match a strong posting in the main component.
    """
    is_strong = _meets_threshold(col("reach"), col("size"), threshold)
    component_stats = postings.groupBy("list", "component").agg(
        count("*").alias("members"),
        F.min(when(is_strong, col("size"))).alias("smallest_strong"),
    )
    main_component = F.max(struct("members", "component", "smallest_strong")).alias(
        "main"
    )
    mixed_lists = store(
        component_stats.groupBy("list")
        .agg(main_component, F.sum("members").alias("count"))
        .filter("count > main.members")
    )
    can_match_main = _meets_threshold(
        col("reach"), col("main.smallest_strong"), threshold
    ).eqNullSafe(True)
    is_open = (col("component") != col("main.component")) & (is_strong | can_match_main)
    return store(
        salted_join(postings, mixed_lists, ["list"], by="id", uses=mixed_lists)
        .withColumn("is_open", is_open)
        .drop("main")
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    """Deduplicate (``pivot``, ``partner``) pairs and hash each pivot's partners into bounded buckets (``part``)."""
    pairs = candidates.groupBy(
        col("other.id").alias("pivot"),
        col("id").alias("partner"),
        col("other.component").alias("a"),
        col("component").alias("b"),
    ).agg(_ceil_divide(F.max("count"), _PARTNERS_PER_GROUP).alias("parts"))
    return pairs.withColumn("part", pmod(xxhash64("partner"), "parts")).drop("parts")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the component edges (``a``, ``b``) of the pairs whose Jaccard similarity meets the threshold.

    Each pivot is sorted ahead of its partners, so the pairs are verified in a single streaming pass.
    """
    pivots = pairs.select(
        "pivot", "part", col("pivot").alias("id"), col("a").alias("component")
    ).distinct()
    pair_members = pivots.union(pairs.select("pivot", "part", "partner", "b"))
    with_shingles = salted_join(pair_members, sets, ["id"], by="pivot").withColumn(
        "is_partner", expr("id <> pivot")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for is_partner, component, packed in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                shingles = np.frombuffer(packed, np.uint64)
                if not is_partner:
                    pivot_shingles = shingles
                    pivot_component = component
                    continue
                overlap = np.count_nonzero(
                    pivot_shingles.take(
                        np.searchsorted(pivot_shingles, shingles), mode="clip"
                    )
                    == shingles
                )
                if (
                    overlap * threshold.denominator
                    >= (len(pivot_shingles) + len(shingles) - overlap)
                    * threshold.numerator
                ):
                    edges.append((pivot_component, component))
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
            )

    sorted_members = with_shingles.repartition("pivot", "part").sortWithinPartitions(
        "pivot", "part", "is_partner"
    )
    return sorted_members.select("is_partner", "component", "shingles").mapInArrow(
        verify, "a long, b long"
    )
