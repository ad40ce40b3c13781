import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import sort_rows, prose, table
from tickmood.llm.anchors import find_anchor_runs
from tickmood.llm.batches import lengths_to_offsets
from tickmood.llm.repeats import remove_repeats
from tickmood.llm.suffix_sort import DIFFERENCE_COVERS, sort_suffixes


def generate_repetitive_bytes(rng: random.Random, size: int) -> bytes:
    """Repeat a short byte pattern with a few random mutations, so that suffixes share long common prefixes."""
    data = bytearray(
        (bytes(rng.choices(b"\x00a\xff", k=rng.randrange(1, 90))) * size)[:size]
    )
    for _ in range(rng.randrange(size // 100 + 1)):
        data[rng.randrange(size)] = rng.randrange(256)
    return bytes(data)


def assert_matches_brute_force(spark, docs, length, **kwargs):
    texts = [(text or "").encode() for _, text in docs]
    expected_bytes = map(
        brute_force.kept_bytes, texts, brute_force.compute_removal_masks(texts, length)
    )
    actual_df = remove_repeats(table(spark, "documents", docs), length, **kwargs)
    assert collect_sorted_tuples(actual_df, "doc_id", "kept") == sort_rows(
        zip([doc_id for doc_id, _ in docs], expected_bytes)
    )


def test_difference_covers_generate_all_residues():
    assert all(
        len({(a - b) % period for a in cover for b in cover}) == period
        for period, cover in DIFFERENCE_COVERS.items()
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from([16, 23, 40, 100, 127, 128, 200, 256, 450]),
)
def test_sorts_suffixes_to_given_depth(rng, depth):
    data = generate_repetitive_bytes(rng, depth + rng.randrange(900))
    starts = np.array(
        [start for start in range(len(data) - depth + 1) if rng.random() < 0.9],
        np.int64,
    )
    order, ties = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    prefixes = [data[start : start + depth] for start in starts[order]]
    prefix_counts = Counter(prefixes)
    assert sorted(order) == list(range(len(starts))) and prefixes == sorted(prefixes)
    assert ties.tolist() == [prefix_counts[prefix] > 1 for prefix in prefixes]


@pytest.mark.parametrize("gram", [8, 21, 40])
def test_duplicate_windows_share_anchor_but_not_run(gram):
    rng = random.Random(gram)
    texts = [
        generate_repetitive_bytes(rng, size)
        for size in (0, 39, 40, 41, 70_000, 0, 5, 500)
    ]
    runs = find_anchor_runs(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
        40,
        gram,
    )
    anchor_by_window, positions = {}, []
    for text_index, run_start, count, anchor in zip(
        *(column.tolist() for column in runs)
    ):
        windows = [
            texts[text_index][start : start + 40]
            for start in range(run_start, run_start + count)
        ]
        assert len(set(windows)) == count and all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        positions += [
            (text_index, start) for start in range(run_start, run_start + count)
        ]
    assert positions == [
        (index, start)
        for index, text in enumerate(texts)
        for start in range(len(text) - 39)
    ]


def test_repartitioning_skewed_anchors_preserves_result(spark, nothing_fits):
    line = "the same line on every page"
    docs = [
        (n, f"{prose(n % 150, 5, 3)} {line} {prose(n, 6, 3)}") for n in range(200)
    ] + [(999, "é" * 60)] * 3
    assert_matches_brute_force(spark, docs, 48, bucket_bytes=1500)


def test_repeat_must_reach_min_length_within_document_boundaries(spark):
    shared = prose(1, 100)[:200]
    docs = [
        (1, f"a{shared}b"),
        (2, f"c{shared}d"),
        (3, f"e{shared[:199]}!"),
        (4, shared[:100]),
        (5, shared[100:]),
    ]
    docs += [
        (None, prose(2, 50)),
        (None, prose(3, 50)),
        (6, prose(4, 50)),
        (6, prose(4, 50)),
        (6, None),
    ]
    assert_matches_brute_force(spark, docs, 200)
