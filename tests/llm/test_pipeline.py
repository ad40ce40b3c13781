import pytest

import corpus_pipeline
from tests.compare import collect_records, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import sort_rows, prose, read_rows, table
from tickmood.llm.frames import materialize
from tickmood.llm.queries import read_table


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus_dir):
    source_df = read_table(spark, corpus_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else source_df, corpus_dir))
        )
    assert all(df.dtypes == source_df.dtypes for df in results[:-1])
    identified, cleaned, deduplicated, decontaminated, encoded = (
        collect_sorted_tuples(df, *source_df.columns[:4]) for df in results
    )

    rows_with_letters = [
        row
        for row in read_rows(corpus_dir, "documents", 4)
        if any(map(str.isalpha, row[1] or ""))
    ]
    assert set(identified) <= set(rows_with_letters) and len(identified) >= 0.99 * len(
        rows_with_letters
    )
    stripped = [
        (n, text)
        for n, _, text, _, removed in brute_force.line_dedup(identified)
        if not removed or text.strip()
    ]
    assert [row[:2] for row in cleaned] == sort_rows(stripped)
    representative_ids = {
        component for *_, component in brute_force.jaccard_classes(stripped)
    }
    assert deduplicated == [row for row in cleaned if row[0] in representative_ids]
    overlaps = brute_force.benchmark_overlap(
        [row[:2] for row in deduplicated], read_rows(corpus_dir, "benchmark")
    )
    assert (
        decontaminated
        == encoded
        == [row for row, overlap in zip(deduplicated, overlaps) if not overlap[-1]]
    )
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"])
        for row in collect_records(results[-1])
    )


def test_run_returns_tokens_for_retained_documents(spark, sample):
    result = corpus_pipeline.run(spark, sample)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
        "lossless",
    ]
    assert 0.7 < result.count() / len(read_rows(sample, "documents")) < 0.95


@pytest.mark.parametrize(
    "name, rows_left", list(zip(dict(corpus_pipeline.STAGES), [3, 5, 2, 5, 5]))
)
def test_each_stage_handles_nulls_and_duplicate_rows(
    spark, odd_corpus, name, rows_left
):
    docs = table(
        spark,
        "documents",
        [(None,), (None, "word"), *[(1, prose(8, 20), "en")] * 2, (2, "")],
    )
    assert (
        len(
            collect_records(dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus))
        )
        == rows_left
    )
