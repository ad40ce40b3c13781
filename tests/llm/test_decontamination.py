import random

from pyspark.sql.functions import size

from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, sort_rows, prose, table
from tickmood.llm.decontamination import drop_contaminated, find_contamination


def test_matches_brute_force_when_benchmark_is_too_large_to_broadcast(
    spark, nothing_fits
):
    rng = random.Random(3)
    docs = [
        (rng.choice([None, n, 7]), " ".join(rng.choices("ab", k=rng.randrange(40))))
        for n in range(60)
    ]
    docs += docs[:5] + [(99, "c"), (98, "a c d")]
    items = [
        (rng.choice([None, n, n]), " ".join(rng.choices("ab", k=n)))
        for n in range(6, 14)
    ]
    items += [(1, "c"), (2, "c d")]
    contamination_df = find_contamination(
        table(spark, "documents", docs), table(spark, "benchmark", items)
    )
    expected = [row[:4] for row in brute_force.benchmark_overlap(docs, items)]
    assert collect_sorted_tuples(
        contamination_df.select(
            "doc_id", "n_words", size("hit_words"), size("item_ids")
        )
    ) == sort_rows(expected)


def test_lower_containment_threshold_tolerates_changed_word(spark):
    item_words = prose(1, 10).split()
    docs = make_documents_df(spark, ["start " + " ".join([*item_words[:9], "other"])])
    items = [(4, " ".join(item_words))]
    for containment, expected in [(1.0, ([], [])), (0.8, (list(range(1, 11)), [4]))]:
        contamination_df = find_contamination(
            docs, table(spark, "benchmark", items), containment=containment
        )
        assert collect_sorted_tuples(contamination_df, "hit_words", "item_ids") == [
            expected
        ]


def test_drops_only_contaminated_rows(spark):
    docs = table(
        spark,
        "documents",
        [(1, prose(1, 30)), (1, prose(2, 30)), (None, prose(1, 10)), (2, None)],
    )
    clean_df = drop_contaminated(docs, table(spark, "benchmark", [(0, prose(1, 12))]))
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        table(spark, "documents", [(1, prose(2, 30)), (2, None)])
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs, table(spark, "benchmark", []))
    ) == collect_sorted_tuples(docs)
