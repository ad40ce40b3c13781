"""Tests for physical plan properties that determine performance at scale."""

import pytest

from tickmood.operators.messages import (
    filter_valid_messages,
    decode_posts,
    decode_quotes,
)
from tickmood.plans import monitoring, predictions, storage, text, trend
from tickmood.sources.archive import Archive


@pytest.fixture
def plan(capsys, settings):
    """Provide a function that returns a DataFrame's physical plan as text."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        predictions.roc_by_threshold,
        predictions.signal_price_correlation,
        storage.audit_stored_tables,
        text.label_coverage,
        text.training_vocabulary,
        trend.price_move_after_post,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_avoid_nested_loop_and_cartesian_joins(spark, sample, plan, job):
    physical_plan = plan(job(spark, sample))
    assert "NestedLoop" not in physical_plan and "Cartesian" not in physical_plan


@pytest.mark.parametrize("decode", [decode_quotes, decode_posts])
def test_messages_are_parsed_and_converted_once(spark, sample, plan, decode):
    physical_plan = plan(
        filter_valid_messages(decode(Archive(spark, sample).quote_messages())).filter(
            "timestamp < appendedat"
        )
    )
    # The second from_json parses the error column, which is only populated for malformed messages.
    assert physical_plan.count("from_json(") == 2
    assert (
        physical_plan.count('concat({"_') == physical_plan.count("regexp_extract(") == 1
    )
    assert "Exchange" not in physical_plan


def test_scoring_uses_single_arrow_eval_without_shuffle(spark, sample, plan):
    physical_plan = plan(predictions.score_posts(spark, sample))
    assert physical_plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan and "BatchEvalPython" not in physical_plan


@pytest.mark.parametrize(
    "job",
    [text.training_vocabulary, text.unknown_word_share, predictions.roc_by_threshold],
)
def test_posts_are_stemmed_once(spark, sample, plan, job):
    assert plan(job(spark, sample)).count("stem_batches(") == 1


def test_labelling_does_not_shuffle_posts(spark, sample, plan, as_if_large):
    assert "hashpartitioning" not in plan(text.label_posts(spark, sample))


def test_quote_rate_pushes_down_time_filter_and_prunes_columns(spark, sample, plan):
    physical_plan = plan(monitoring.dashboard_quote_rate(spark, sample))
    assert (
        "GreaterThanOrEqual(timestamp" in physical_plan
        and "LessThanOrEqual(timestamp" in physical_plan
    )
    assert "ReadSchema: struct<timestamp:timestamp>" in physical_plan


def test_trend_by_bucket_width_uses_single_scan_without_window(spark, sample, plan):
    physical_plan = plan(trend.trend_by_bucket_width(spark, sample))
    assert physical_plan.count("FileScan") == 1 and "Window" not in physical_plan


def test_moving_delay_is_sorted_without_extra_shuffle(spark, sample, plan):
    assert (
        plan(monitoring.dashboard_quote_delay(spark, sample)).count(
            "Exchange rangepartitioning"
        )
        == 1
    )
