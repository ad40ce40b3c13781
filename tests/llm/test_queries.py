"""Compare each query with its brute-force reference on sample, edge-case (with conflicting columns) and empty data."""

import html
import os
import re

import duckdb
import pytest
from tokenizers import Tokenizer

from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import SCHEMAS, sort_rows, read_rows
from tickmood.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.exact_top_k: queries_sql.TOP_INNER_PRODUCTS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_HITS,
    queries.line_dedup: queries_sql.TEXTS_WITHOUT_BOILERPLATE,
}


def assert_matches_expected_and_sql(spark, corpus_dir, query, expected):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        spark_result = query(spark, corpus_dir)
        sql_result = connection.sql(SQL_BY_QUERY[query])
        assert spark_result.columns == sql_result.columns
        assert (
            collect_sorted_tuples(spark_result)
            == sort_rows(expected)
            == sort_rows(sql_result.fetchall())
        )


def test_license_scan(spark, corpus_dir):
    rows = collect_sorted_tuples(queries.license_scan(spark, corpus_dir))
    assert [row[:6] for row in rows] == sort_rows(
        brute_force.find_key_phrase_positions(read_rows(corpus_dir, "documents"))
    )
    for *_, exact_labels, labels, score in rows:
        assert set(exact_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.8 <= score <= 1 if labels else score == 0


def test_exact_top_k(spark, corpus_dir):
    expected = brute_force.top_k(read_rows(corpus_dir, "embeddings"))
    assert_matches_expected_and_sql(spark, corpus_dir, queries.exact_top_k, expected)


def test_bpe_round_trip(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digests = map(
            brute_force.sha256,
            [",".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)],
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, corpus_dir)
    ) == sort_rows(expected)


def test_benchmark_overlap(spark, corpus_dir):
    expected = brute_force.benchmark_overlap(
        read_rows(corpus_dir, "documents"), read_rows(corpus_dir, "benchmark")
    )
    assert_matches_expected_and_sql(
        spark, corpus_dir, queries.benchmark_overlap, expected
    )


def test_jaccard_classes(spark, corpus_dir):
    expected = brute_force.jaccard_classes(read_rows(corpus_dir, "documents"))
    assert collect_sorted_tuples(
        queries.jaccard_classes(spark, corpus_dir)
    ) == sort_rows(expected)


def test_main_text(spark, corpus_dir):
    expected = []
    for page_id, url, page in read_rows(corpus_dir, "pages", 3):
        article = (
            (page or "")
            .split("<article>")[-1]
            .split("</article>")[0]
            .replace("<b>", "")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(queries.main_text(spark, corpus_dir)) == sort_rows(
        expected
    )


def test_secret_scan(spark, corpus_dir):
    rows = collect_sorted_tuples(queries.secret_scan(spark, corpus_dir))
    assert [row[:5] for row in rows] == sort_rows(
        brute_force.find_pattern_secrets(read_rows(corpus_dir, "documents"))
    )
    for *_, digest, spans in rows:
        assert (
            brute_force.sha256(
                ",".join(re.findall(r"\b(?:assign|access|hex):\d+:\d+", spans))
            )
            == digest
        )


def test_repeated_strings(spark, corpus_dir):
    expected = brute_force.repeated_strings(read_rows(corpus_dir, "documents"))
    assert collect_sorted_tuples(
        queries.repeated_strings(spark, corpus_dir)
    ) == sort_rows(expected)


def test_line_dedup(spark, corpus_dir):
    expected = brute_force.line_dedup(read_rows(corpus_dir, "documents", 4))
    assert_matches_expected_and_sql(spark, corpus_dir, queries.line_dedup, expected)


@pytest.mark.parametrize(
    "query", [queries.license_scan, queries.benchmark_overlap, queries.line_dedup]
)
def test_plans_avoid_python_udfs_rdds_and_cross_joins(
    spark, odd_corpus, monkeypatch, query
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def write_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    query(spark, odd_corpus).write.format("noop").mode("overwrite").save()
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
