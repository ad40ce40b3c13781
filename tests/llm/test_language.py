import zlib
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.compare import collect_sorted_tuples
from tests.llm.corpus import make_documents_df, read_rows, table
from tickmood.llm.byte_network import ByteNetwork, split_into_windows, compute_gradients
from tickmood.llm.language import (
    fit_language_model,
    is_held_out,
    filter_by_language_score,
)
from tickmood.llm.queries import language_id

# Sample phrases for three synthetic languages.
PHRASES = {"ka": "kala kiki koko ", "mu": "mumu mimu mamu ", "zh": "比特 币比 特币 "}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, phrase * (n % 9 + 1), lang)
        for n in range(30)
        for lang, phrase in PHRASES.items()
    ]
    return fit_language_model(
        table(spark, "documents", [*rows, (None, None, "xx"), (1, "word", None)]),
        steps=100,
    )


def test_identifies_language_of_held_out_documents(spark, sample):
    labels = {doc_id: lang for doc_id, _, lang in read_rows(sample, "documents", 3)}
    rows = collect_sorted_tuples(language_id(spark, sample))
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        fmean(lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out)
        > 0.98
    )


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, sample, tmp_path
):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    mislabeled_df = docs.withColumn(
        "lang", when(is_held_out(), "xx").otherwise(col("lang"))
    )
    mislabeled_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    baseline = collect_sorted_tuples(language_id(spark, sample))
    actual = collect_sorted_tuples(language_id(spark, str(tmp_path)))
    assert actual == [(*row[:3], pytest.approx(row[3], abs=1e-5)) for row in baseline]


@pytest.mark.parametrize("corpus_dir", ["odd_corpus", "empty_corpus"], indirect=True)
def test_only_texts_without_letters_are_undetermined(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents")
    expected = [
        (doc_id, "en" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in docs
    ]
    rows = collect_sorted_tuples(
        language_id(spark, corpus_dir), "doc_id", "lang_pred", "score"
    )
    assert [row[:2] for row in rows] == sorted(expected)
    assert all(0 <= score <= 1 for *_, score in rows)


def test_prediction_uses_full_text(spark, model):
    docs = make_documents_df(spark, [PHRASES["ka"] * 1000 + PHRASES["mu"] * 3000])
    assert docs.select(model.predict("text")).first()[0] == (
        "mu",
        pytest.approx(0.75, abs=0.02),
    )


def test_filter_drops_undetermined_and_evenly_mixed_documents(spark, model):
    mixed_text = PHRASES["ka"] * 300 + PHRASES["mu"] * 300 + PHRASES["zh"] * 200
    docs = make_documents_df(spark, [PHRASES["zh"], None, "", "12 !", mixed_text])
    assert collect_sorted_tuples(
        filter_by_language_score(docs, model)
    ) == collect_sorted_tuples(docs.filter("doc_id = 0"))
    assert collect_sorted_tuples(
        filter_by_language_score(docs, fit_language_model(docs)), "doc_id"
    ) == [(0,), (4,)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    network = ByteNetwork(
        *(
            rng.normal(0, 0.3, shape).astype(np.float32)
            for shape in [(4, 256, 6), 6, (6, 3), 3]
        )
    )
    windows = split_into_windows([b"one text", b"another text", b"a third"])[0]
    labels = np.arange(3)

    def loss(perturbed: ByteNetwork) -> float:
        return -np.log(perturbed.scorer()(windows)[labels, labels]).mean()

    for (name, values), gradient in zip(
        vars(network).items(), compute_gradients(network, windows, labels)
    ):
        step = (2e-3 * gradient / np.linalg.norm(gradient)).astype(np.float32)
        loss_delta = loss(replace(network, **{name: values + step})) - loss(
            replace(network, **{name: values - step})
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=0.02)
