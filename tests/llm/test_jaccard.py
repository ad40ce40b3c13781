import random
from fractions import Fraction

import pytest

from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import sort_rows, prose, table
from tickmood.llm import jaccard
from tickmood.llm.components import connected_components
from tickmood.llm.frames import scratch_tables
from tickmood.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_classes,
)


def generate_near_duplicates(seed: int, n_docs: int) -> list[tuple[int, str]]:
    """Generate texts by making small edits to earlier ones, so that many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        prose(seed + n_words, n_words, vocabulary=40).split()
        for n_words in (1, 4, 7, 12, 16, 20, 45)
    ]
    while len(texts) < n_docs:
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(1, 4)):
            pos = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
            variant[pos : pos + rng.randrange(2)] = [
                f"w{rng.randrange(40)}" for _ in range(rng.randrange(3))
            ]
        texts.append(variant)
    return list(
        zip(rng.sample(range(-(2**62), 2**62, 2**30), n_docs), map(" ".join, texts))
    )


@pytest.mark.parametrize(
    "boundary, width, threshold",
    [(1, 2, 0.8), (16, 2, 0.8), (1000, 2, 0.8), (12, 1, 0.85), (8, 3, 0.6)],
)
def test_clusters_match_brute_force_for_any_size_boundary(
    spark, boundary, width, threshold
):
    docs = generate_near_duplicates(boundary, 400)
    clusters_df = near_duplicate_classes(
        table(spark, "documents", docs), width, threshold, boundary
    )
    assert collect_sorted_tuples(clusters_df) == sort_rows(
        brute_force.jaccard_classes(docs, width, Fraction(str(threshold)))
    )


def test_clusters_match_brute_force_with_salted_joins(spark, nothing_fits):
    docs = generate_near_duplicates(7, 200)
    clusters_df = near_duplicate_classes(
        table(spark, "documents", docs), shingle_words=2
    )
    assert collect_sorted_tuples(clusters_df) == sort_rows(
        brute_force.jaccard_classes(docs, width=2)
    )


@pytest.mark.parametrize("foreign_centres", [False, True])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, foreign_centres
):
    candidate_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    body, footer = prose(1, 100), prose(2, 100)
    docs = [(n, f"{body} own{n}") for n in range(800)]
    if foreign_centres:
        docs += [
            (900, f"{body} {footer}"),
            *((n, f"{footer} {prose(n, 60, 10**9)}") for n in range(1000, 2000)),
        ]
    clusters_df = near_duplicate_classes(
        table(spark, "documents", docs), shingle_words=1
    )
    assert collect_sorted_tuples(clusters_df, "doc_id", "component_id") == [
        (n, 0 if n < 800 else n) for n, _ in docs
    ]
    assert sum(candidate_counts) < 2 * 800


def test_similarity_threshold_is_inclusive(spark):
    words = prose(1, 30).split()
    docs = [
        (1, " ".join(words[:14])),
        (2, " ".join(words[:12])),
        (3, " ".join(words[:10])),
    ]
    assert collect_sorted_tuples(
        near_duplicate_classes(table(spark, "documents", docs))
    ) == [(1, 10, 1), (2, 8, 1), (3, 6, 3)]


def test_handles_null_and_duplicate_ids(spark):
    text = prose(1, 50)
    docs = table(
        spark,
        "documents",
        [(None, text), (5, text), (5, text), (9, text + " more"), (6, None), (7, None)],
    )
    assert collect_sorted_tuples(near_duplicate_classes(docs)) == [
        (None, 46, None),
        (5, 46, 5),
        (6, 0, 6),
        (7, 0, 7),
        (9, 47, 5),
    ]
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        table(spark, "documents", [(5, text), (6, None), (7, None)])
    )


def test_size_boundary_increases_when_small_sets_have_long_posting_lists(spark):
    def compute_boundary(*rows):
        return choose_size_boundary(
            spark.createDataFrame(
                rows, "size long, prefix_length int, counts array<long>"
            )
        )

    assert compute_boundary((10, 3, [900] * 4), (1000, 200, [900] * 201)) == 16
    assert compute_boundary((10, 3, [2] * 4), (1000, 200, [2] * 201)) == 1


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((700, leaf) for leaf in range(200, 900)), (5, 5)]
    with scratch_tables(spark) as checkpoint:
        components = collect_sorted_tuples(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), checkpoint
            )
        )
    assert components == [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in range(201, 900)
    ]
