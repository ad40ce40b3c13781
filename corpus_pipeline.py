"""Training data pipeline: filter documents by language, clean, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir), where sf_dir is the corpus directory. Stage output is materialized to the
shared directory and read back, so losing an executor never forces more than one stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, size

from tickmood.llm.bpe import Tokenizer
from tickmood.llm.decontamination import drop_contaminated
from tickmood.llm.frames import scratch_tables, materialize
from tickmood.llm.jaccard import drop_near_duplicates
from tickmood.llm.language import (
    fit_language_model,
    is_held_out,
    filter_by_language_score,
)
from tickmood.llm.lines import without_boilerplate
from tickmood.llm.queries import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters or are not mainly in one of the corpus languages."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that contain only boilerplate."""
    return without_boilerplate(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the original text)."""
    round_trip = Tokenizer(spark).round_trip("text")
    lossless = round_trip["decoded"] == coalesce("text", lit(""))
    n_tokens = size(round_trip["ids"]).cast("long")
    return docs.withColumns(
        {"token_ids": round_trip["ids"], "n_tokens": n_tokens, "lossless": lossless}
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table. Return the final output and delete intermediate tables."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
