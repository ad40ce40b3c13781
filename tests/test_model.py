import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import avg
from pyspark.sql.types import ArrayType

from tests.builders import utc_time
from tests.compare import (
    assert_same_rows,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)
from tickmood.functions.times import DAY, MINUTE
from tickmood.ml import skip_gram, validation
from tickmood.ml.cleaner import TextCleaner
from tickmood.ml.embedding import Embedding, fit_embedding, fit_embeddings
from tickmood.ml.model import Classifier, DirectionModel, fit_classifier
from tickmood.ml.promotion import promote_if_better
from tickmood.ml.registry import (
    ModelSource,
    load_model,
    load_word_vectors,
    read_model,
    save_model,
)
from tickmood.ml.training import UntrainableError, train
from tickmood.ml.validation import tune, validate_walk_forward
from tickmood.operators.evaluation import compute_exact_auc, build_roc_table
from tickmood.operators.labels import split_name, training_rows
from tickmood.plans import learning, text, text_sql
from tickmood.schemas import DOUBLE, INT, columns
from tickmood.session import create_local_df
from tickmood.sources.archive import Archive

EXAMPLES_SCHEMA = columns(features=ArrayType(DOUBLE), label=INT)
SCORES_SCHEMA = columns(label=INT, probability=DOUBLE)


def make_synthetic_posts(spark, days=1, swapped_on=None, label=None, posts_per_day=600):
    """Build synthetic posts whose words predict the label, inverting that relationship on day ``swapped_on``."""
    rng, rows = random.Random(2), []
    for post_id in range(days * posts_per_day):
        day = post_id // posts_per_day
        post_label = rng.randrange(2) if label is None else label
        sentiment = "bull" if post_label != (day == swapped_on) else "bear"
        words = [f"{sentiment}{rng.randrange(8)}" for _ in range(6)] + [
            "bitcoin",
            f"link{post_id}",
        ]
        rows.append(
            (
                post_id,
                utc_time("00:00") + day * DAY + post_id % posts_per_day * MINUTE,
                words if post_id % 50 else [],
                post_label,
            )
        )
    return create_local_df(spark, rows, text.TRAINING_ROWS.schema)


def minimize_log_loss(features, labels):
    """Compute the minimum log loss with Newton's method, as a reference independent of MLlib."""
    design = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.lstsq(
            design.T * (probs * (1 - probs)) @ design,
            design.T @ (labels - probs),
            rcond=None,
        )[0]
    return np.logaddexp(0, design @ weights * (1 - 2 * labels)).mean()


@pytest.fixture
def model(spark, empty):
    return read_model(Archive(spark, empty))


def test_join_embedding_matches_broadcast_embedding(spark, archive_dir, as_if_large):
    archive = Archive(spark, archive_dir)
    cleaned_df = TextCleaner().transform(archive.posts())
    broadcast_embedding = Embedding(archive.word_vectors())
    join_embedding = Embedding(
        archive.word_vectors(), max_broadcast_bytes=100 * broadcast_embedding.vocabulary
    )
    assert_same_rows(
        collect_records(join_embedding.embed(cleaned_df)),
        collect_records(broadcast_embedding.embed(cleaned_df)),
    )


def test_empty_vocabulary_produces_zero_vectors(spark):
    empty_posts_df = make_synthetic_posts(spark).filter("size(words) = 0")
    embedded_df = fit_embedding(empty_posts_df).embed(make_synthetic_posts(spark))
    assert {
        (known_count, *features)
        for known_count, features in collect_sorted_tuples(
            embedded_df, "known_count", "features"
        )
    } == {(0, 0, 0, 0)}


def test_training_updates_vectors_of_single_occurrence_words(spark):
    vectors_df = fit_embedding(make_synthetic_posts(spark), seed=5).vectors
    initial = dict(
        collect_sorted_tuples(skip_gram.initialize_vectors(vectors_df, size=3, seed=5))
    )
    trained = dict(collect_sorted_tuples(vectors_df))
    assert trained.keys() == {
        word
        for row in collect_records(make_synthetic_posts(spark))
        for word in row["words"]
    }
    assert all(
        np.abs(np.subtract(trained[word], initial[word])).max() > 1e-4
        for word in trained
    )


def test_vectors_are_independent_of_partitioning_and_sharding(
    spark, monkeypatch, as_if_large
):
    single_shard_vectors = collect_sorted_tuples(
        fit_embedding(make_synthetic_posts(spark)).vectors
    )
    monkeypatch.setattr(skip_gram, "WORDS_PER_SHARD", 100)
    multi_shard_vectors = collect_sorted_tuples(
        fit_embedding(make_synthetic_posts(spark).repartition(7)).vectors
    )
    assert multi_shard_vectors == [
        (word, pytest.approx(vector, abs=1e-6)) for word, vector in single_shard_vectors
    ]


def test_fitting_vector_sizes_jointly_matches_separate_fits(spark):
    small_vectors, large_vectors = (
        dict(
            collect_sorted_tuples(
                fit_embedding(make_synthetic_posts(spark), size).vectors
            )
        )
        for size in (2, 5)
    )
    joint_vectors = dict(
        collect_sorted_tuples(
            fit_embeddings(make_synthetic_posts(spark), (2, 5)).vectors
        )
    )
    assert joint_vectors == {
        word: pytest.approx(small_vectors[word] + large_vectors[word], abs=1e-6)
        for word in small_vectors
    }


def test_stored_posts_are_joined_without_materializing(spark, monkeypatch, as_if_large):
    monkeypatch.setattr("tickmood.ml.embedding.WORDS_PER_SHARD", 300)
    monkeypatch.setattr(
        "tickmood.ml.embedding.materialize",
        lambda df: pytest.fail("the posts were copied"),
    )
    schema = "word string, vector array<float>"
    vectors_df = spark.createDataFrame(
        [("bitcoin", [1.0, 2.0]), ("link7", [4.0, -8.0]), ("unused", [9.0, 9.0])],
        schema,
    )
    joined_df = Embedding(vectors_df, size=2, max_broadcast_bytes=0).embed(
        make_synthetic_posts(spark), stored=True
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        Embedding(vectors_df, size=2).embed(make_synthetic_posts(spark))
    )
    assert collect_sorted_tuples(
        joined_df.filter("id = 7"), "word_count", "known_count", "features"
    ) == [(8, 2, [0.625, -0.75])]


def test_gradients_include_all_context_pairs_in_long_post():
    rng = np.random.default_rng(3)
    vocabulary = list("abcdef")
    vectors = rng.normal(size=(6, 3))
    noise_counts = np.array([3, 0, 1, 0, 0, 0])
    posts = [rng.integers(5, size=1300).tolist(), [], [2], [1, 4]]
    expected = np.zeros_like(vectors)
    for post in posts:
        for position, word in enumerate(post):
            odds = np.exp(vectors @ vectors[word])
            for context in (
                post[max(position - 5, 0) : position]
                + post[position + 1 : position + 6]
            ):
                expected[word] += (
                    vectors[context] / (1 + odds[context])
                    - (noise_counts / 4 * odds / (1 + odds)) @ vectors
                )
    vocabulary_table = pa.table(
        {"word": vocabulary, "vector": vectors.tolist(), "noise": noise_counts}
    )
    chunks = [
        [[vocabulary[word] for word in post] for post in chunk]
        for chunk in (posts[:3], posts[3:])
    ]
    gradients = skip_gram.compute_shard_gradients(
        pa.table({"words": pa.chunked_array(chunks)}), vocabulary_table
    )
    assert np.allclose(gradients["slope"].to_pylist(), expected)


def test_min_count_excludes_rare_words(spark):
    assert (
        fit_embedding(make_synthetic_posts(spark), size=5, min_count=2).vocabulary == 17
    )


@pytest.mark.parametrize("shape", ["correlated", "repeated", "constant"])
def test_classifier_minimizes_log_loss(spark, shape):
    rng = np.random.default_rng(1)
    common_factor, signal = rng.normal(size=(2, 2000))
    labels = (rng.random(2000) < 1 / (1 + np.exp(-0.5 - signal))).astype(int)
    features = {
        "correlated": np.column_stack(
            [
                common_factor,
                common_factor + 1e-4 * signal,
                5 - common_factor + 1e-3 * rng.normal(size=2000),
            ]
        ),
        "repeated": np.column_stack([signal, signal, 3 * signal]),
        "constant": np.full((2000, 3), 0.1),
    }[shape]
    examples_df = create_local_df(
        spark, zip(features.tolist(), labels.tolist()), EXAMPLES_SCHEMA
    )
    log_loss = examples_df.agg(avg(fit_classifier(examples_df).log_loss())).first()[0]
    assert log_loss == pytest.approx(minimize_log_loss(features, labels), abs=1e-7)


def test_separable_classes_give_near_zero_loss(spark):
    examples_df = create_local_df(
        spark,
        [([x, 1.0, x * x], int(x > 0)) for x in (-2.0, -1.0, -0.1, 0.1, 3.0)],
        EXAMPLES_SCHEMA,
    )
    assert (
        examples_df.agg(avg(fit_classifier(examples_df).log_loss())).first()[0] < 0.001
    )


@pytest.mark.parametrize("archive_dir", ["sample", "awkward"], indirect=True)
def test_refitted_classifier_is_optimal_and_saved(spark, archive_dir, tmp_path):
    (report,) = collect_records(
        learning.fit_classifier(spark, archive_dir, str(tmp_path))
    )
    examples_df = text.embed_posts(spark, archive_dir).join(
        text.label_posts(spark, archive_dir), "id"
    )
    examples = np.array(collect_sorted_tuples(examples_df, "f1", "f2", "f3", "label"))
    assert report["posts"] == len(examples)
    assert report["log_loss"] == pytest.approx(
        minimize_log_loss(examples[:, :3], examples[:, 3]), abs=1e-9
    )
    saved_classifier = load_model(spark, str(tmp_path)).classifier
    assert saved_classifier == Classifier(
        report["intercept"], (report["w1"], report["w2"], report["w3"])
    )


def test_reports_are_null_or_empty_without_labels(spark, empty):
    assert collect_sorted_tuples(learning.fit_classifier(spark, empty)) == [
        (0, None, None, None, None, None)
    ]
    assert learning.fit_word_vectors(spark, empty).isEmpty()
    assert learning.walk_forward_validation(spark, empty).isEmpty()
    assert (
        collect_sorted_tuples(
            learning.tune_direction_model(spark, empty), "posts", "auc", "best"
        )
        == [(0, None, False)] * 6
    )


def test_model_learns_synthetic_signal_and_scores_identically_after_reload(
    spark, tmp_path
):
    posts_df = make_synthetic_posts(spark)
    result = train(posts_df)
    assert (
        dict(collect_sorted_tuples(result.metrics, "split_name", "auc"))["test"] > 0.9
    )
    save_model(result.model, str(tmp_path))
    assert collect_sorted_tuples(
        load_model(spark, str(tmp_path)).score_words(posts_df)
    ) == collect_sorted_tuples(result.model.score_words(posts_df))


def test_training_rejects_empty_or_single_class_input(spark):
    with pytest.raises(UntrainableError, match="no post"):
        train(make_synthetic_posts(spark, days=0))
    with pytest.raises(UntrainableError, match="needs both"):
        train(make_synthetic_posts(spark, label=1))


def test_training_accepts_single_row_split_and_rejects_empty_split(spark):
    rows = [(1, utc_time("10:00"), ["bull"], 1), (2, utc_time("10:01"), [], 0)]
    posts_df = create_local_df(spark, rows, text.TRAINING_ROWS.schema)
    splits_by_seed = list(
        zip(
            *collect_sorted_tuples(
                posts_df.select(
                    "id",
                    *(
                        split_name("id", seed=seed).alias(f"s{seed}")
                        for seed in range(99)
                    ),
                )
            )
        )
    )[1:]

    result = train(posts_df, seed=splits_by_seed.index(("train", "test")))
    assert collect_sorted_tuples(result.metrics, "split_name", "tp", "fp") == [
        ("all", 1, 1),
        ("test", 0, 1),
        ("train", 1, 0),
    ]
    assert collect_sorted_tuples(
        result.model.score_words(posts_df), "id", "prediction"
    ) == [(1, True), (2, False)]
    with pytest.raises(UntrainableError, match="none for training"):
        train(posts_df, seed=splits_by_seed.index(("test", "test")))


@pytest.mark.parametrize(
    "archive_dir, least_auc",
    [("sample", 0.6), ("awkward", 0.0)],
    indirect=["archive_dir"],
)
def test_training_report_covers_all_labelled_posts(spark, archive_dir, least_auc):
    report = {
        row.pop("split_name"): row
        for row in collect_records(learning.train_direction_model(spark, archive_dir))
    }
    split_sizes = {
        name: row["tp"] + row["fp"] + row["tn"] + row["fn"]
        for name, row in report.items()
    }
    assert (
        split_sizes["all"]
        == split_sizes["train"] + split_sizes["test"]
        == len(run_sql(archive_dir, text_sql.LABELLED_POSTS))
    )
    assert (
        split_sizes["all"] < 1000
        or 0.25 < split_sizes["test"] / split_sizes["all"] < 0.35
    )
    assert report["test"]["auc"] > least_auc
    assert {row["vocabulary"] for row in report.values()} == {
        len(run_sql(archive_dir, text_sql.WORD_STATISTICS))
    }


def test_every_word_gets_a_finite_vector(spark, archive_dir):
    rows = collect_sorted_tuples(learning.fit_word_vectors(spark, archive_dir))
    expected = sorted(
        (row["word"], row["occurrences"])
        for row in run_sql(archive_dir, text_sql.WORD_STATISTICS)
    )
    assert [row[:2] for row in rows] == expected
    assert np.isfinite([row[2:] for row in rows]).all()


def test_refitting_overwrites_saved_word_vectors(spark, awkward, tmp_path):
    for size in (2, 4):
        learning.fit_word_vectors(
            spark, awkward, size=size, model_location=str(tmp_path)
        )
    assert {
        len(vector)
        for _, vector in collect_sorted_tuples(load_word_vectors(spark, str(tmp_path)))
    } == {4}


def test_holdout_is_independent_of_partitioning_and_near_thirty_percent(spark, sample):
    assignments = collect_sorted_tuples(text.holdout_split(spark, sample))
    archive = Archive(spark, sample)
    repartitioned_df = training_rows(
        archive.posts().repartition(5), archive.trend()
    ).select("id", "label", split_name("id"))
    assert collect_sorted_tuples(repartitioned_df) == assignments
    date_by_post_id = {
        post_id: timestamp.date()
        for post_id, timestamp in collect_sorted_tuples(
            archive.posts(), "id", "timestamp"
        )
    }
    for group in (0, 1, *set(date_by_post_id.values())):
        split_counts = Counter(
            split
            for post_id, label, split in assignments
            if group in (label, date_by_post_id[post_id])
        )
        assert (
            abs(split_counts["test"] - 0.3 * split_counts.total())
            <= 2.5 * split_counts.total() ** 0.5
        )


def test_walk_forward_does_not_leak_test_day_into_training(spark):
    daily_metrics = collect_sorted_tuples(
        validate_walk_forward(make_synthetic_posts(spark, days=3, swapped_on=2))
    )
    assert [row[1:3] for row in daily_metrics] == [(600, 600), (1200, 600)]
    assert daily_metrics[0][3] > 0.9 and daily_metrics[1][3] < 0.1


def test_walk_forward_prunes_day_partitions_for_each_split(spark, monkeypatch):
    plans = []

    def record_plans(train_df, test_df, size):
        plans.extend(
            split_df._jdf.queryExecution().executedPlan().toString()
            for split_df in (train_df, test_df)
        )
        return [None]

    monkeypatch.setattr(validation, "held_out_auc", record_plans)
    validate_walk_forward(make_synthetic_posts(spark, days=3))
    assert len(plans) == 4 and all(
        "PartitionFilters: [isnotnull(utc_day" in plan for plan in plans
    )


@pytest.mark.parametrize(
    "swapped_on, winner, version", [(None, "candidate", 2), (1, "saved", 1)]
)
def test_candidate_is_promoted_only_if_it_outperforms_saved_model(
    spark, model, tmp_path, swapped_on, winner, version
):
    save_model(model, str(tmp_path))
    posts_df = make_synthetic_posts(spark, days=2, swapped_on=swapped_on)
    (row,) = collect_records(
        promote_if_better(posts_df, str(tmp_path)).filter("installed")
    )
    current_model = load_model(spark, str(tmp_path))
    assert (row["model"], row["train_posts"], current_model.version) == (
        winner,
        600,
        version,
    )
    confusion_counts = Counter(
        collect_sorted_tuples(
            current_model.score_words(posts_df.filter("id >= 600")),
            "prediction",
            "label",
        )
    )
    assert confusion_counts == Counter(
        {
            (True, 1): row["tp"],
            (True, 0): row["fp"],
            (False, 0): row["tn"],
            (False, 1): row["fn"],
        }
    )


def test_promotion_keeps_saved_model_without_training_days(spark, empty):
    expected = [
        ("candidate", 0, None, None, None, None, None, False),
        ("saved", 0, 0, 0, 0, 0, None, True),
    ]
    assert (
        collect_sorted_tuples(learning.promote_model_if_better(spark, empty))
        == expected
    )


def test_walk_forward_detects_signal_in_sample_archive(spark, sample):
    assert (
        np.mean(
            collect_sorted_tuples(
                learning.walk_forward_validation(spark, sample), "auc"
            )
        )
        > 0.6
    )


def test_tuning_saves_model_with_best_hyperparameters(spark, sample, tmp_path):
    scores = collect_records(
        learning.tune_direction_model(spark, sample, str(tmp_path))
    )
    best = max(
        scores, key=lambda row: (row["auc"], -row["vector_size"], -row["l2_penalty"])
    )
    assert len(scores) == 6 and [row for row in scores if row["best"]] == [best]
    assert best["auc"] > 0.6
    assert load_model(spark, str(tmp_path)).embedding.size == best["vector_size"]


def test_tuning_trains_all_vector_sizes_in_one_pass_per_fold(spark, monkeypatch):
    sizes_per_call = []

    def spy_train_vectors(posts_df, size, *args):
        sizes_per_call.append(size)
        return skip_gram.train_vectors(posts_df, size, *args)

    monkeypatch.setattr("tickmood.ml.embedding.train_vectors", spy_train_vectors)
    result = tune(
        make_synthetic_posts(spark), sizes=(3, 4), l2_penalties=(0.1,), folds=2
    )
    assert sizes_per_call == [[3, 4], [3, 4], result.model.embedding.size]
    assert all(auc > 0.9 for (auc,) in collect_sorted_tuples(result.scores, "auc"))


def test_tuning_returns_null_scores_when_a_fold_is_missing_a_class(spark):
    result = tune(make_synthetic_posts(spark).filter("label = 1 OR id % 3 > 0"))
    assert result.model is None and set(
        collect_sorted_tuples(result.scores, "auc", "best")
    ) == {(None, False)}


def test_auc_matches_mllib_with_tied_scores(spark, as_if_large):
    rng = random.Random(8)
    scored_df = create_local_df(
        spark,
        [(rng.randrange(2), rng.randrange(200) / 200) for _ in range(3000)],
        SCORES_SCHEMA,
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(scored_df)
    assert compute_exact_auc(scored_df).first().auc == pytest.approx(
        expected, rel=1e-12
    )


def test_probability_equal_to_threshold_is_classified_negative(spark):
    scored_df = create_local_df(
        spark, [(1, percent / 100) for percent in range(101)], SCORES_SCHEMA
    )
    assert collect_sorted_tuples(
        build_roc_table(scored_df), "threshold_percent", "tp"
    ) == [(t, 100 - t) for t in range(1, 100)]


def test_model_source_loads_new_versions_only_when_follow_is_enabled(
    spark, model, tmp_path
):
    location = str(tmp_path / "models")
    pinned_source = ModelSource(spark, location)
    reloading_source = ModelSource(spark, location, follow=True)
    assert reloading_source() is None
    for version in (1, 2):
        save_model(
            DirectionModel(
                model.embedding, Classifier(float(version), (0.0, 0.0, 0.0))
            ),
            location,
        )
        assert (
            reloading_source().version
            == reloading_source().classifier.intercept
            == version
        )
    assert pinned_source() is None


def test_incomplete_and_corrupt_models_do_not_stop_scoring(
    spark, model, tmp_path, caplog
):
    save_model(model, str(tmp_path))
    source = ModelSource(spark, str(tmp_path), follow=True)
    Path(tmp_path, "version-000002").mkdir()
    assert load_model(spark, str(tmp_path)).version == 1

    Path(tmp_path, "version-000002", "_complete").touch()
    assert source().version == 1
    assert ModelSource(spark, str(tmp_path))() is None
    assert "cannot load the model" in caplog.text
