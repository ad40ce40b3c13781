"""Reports that each apply one corpus operator to a folder of tables and summarize its output per input row.

The folder contains ``documents``, ``benchmark``, ``embeddings`` and ``pages``, each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tickmood.llm import credentials
from tickmood.llm.bpe import Tokenizer
from tickmood.llm.decontamination import find_contamination
from tickmood.llm.extraction import extract_main_text
from tickmood.llm.jaccard import near_duplicate_classes
from tickmood.llm.language import fit_language_model, is_held_out
from tickmood.llm.licenses import KEY_PHRASES, scan_licenses
from tickmood.llm.lines import strip_boilerplate
from tickmood.llm.repeats import remove_repeats
from tickmood.llm.search import PivotIndex, quantize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's detected licenses, highest containment score and exact key phrase positions."""
    key_phrases = [phrase.text for phrase in KEY_PHRASES]
    exact_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(key_phrases)
        & (size(match["verbatim"]) > 0),
    )
    positions = flatten("exact.verbatim")
    return (
        scan_licenses(read_table(spark, folder, "documents"))
        .withColumn("exact", exact_matches)
        .select(
            "doc_id",
            *_cast_to_longs(n_words=col("n_words"), n_base=size(positions)),
            *_cast_to_longs(
                first_word=array_min(positions), last_word=array_max(positions)
            ),
            _to_distinct_csv(col("exact.label")).alias("base_labels"),
            _to_distinct_csv(col("matches.label")).alias("labels"),
            coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
        )
    )


def exact_top_k(
    spark: SparkSession, folder: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``query_every``."""
    vectors_df = quantize(read_table(spark, folder, "embeddings"))
    return PivotIndex(vectors_df).top_k(
        vectors_df.filter(col("vec_id") % query_every == 0), k
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Report each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    round_trip = Tokenizer(spark, vocabulary).round_trip("text")
    encoded_df = (
        read_table(spark, folder, "documents")
        .select("doc_id", round_trip.alias("trip"))
        .select("doc_id", "trip.*")
    )
    return encoded_df.select(
        "doc_id",
        *_cast_to_longs(n_tokens=size("ids")),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and a hash of those items' ids."""
    overlap_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        *_cast_to_longs(
            n_words=col("n_words"), n_hit=size("hit_words"), n_items=size("item_ids")
        ),
        sha2(_to_distinct_csv(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (size("hit_words") > 0).alias("contaminated"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% marked ``held_out``."""
    docs_df = read_table(spark, folder, "documents")
    model = fit_language_model(docs_df.filter(~is_held_out()))
    predictions_df = docs_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.predict("text").alias("prediction"),
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shingle count and the smallest id in its near-duplicate cluster."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page, without markup or boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "*", *_cast_to_longs(n_chars=length("text"))
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of all secrets in each document, plus counts and a hash of the pattern-based matches.

    A span covers the full match, so for an assignment it runs from the keyword to the end of the value.
    """
    docs_df = read_table(spark, folder, "documents")
    formats = credentials.infer_formats(
        credentials.generate_synthetic_credentials()
        + credentials.sample_labelled_credentials(docs_df)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.match_start, span.end)
        )
        return array_join(span_strings, ",")

    return docs_df.select(
        "doc_id", credentials.find_secrets("text", formats).alias("found")
    ).select(
        "doc_id",
        *_cast_to_longs(
            **{
                f"n_{kind}": size(filter_by_kind(kind))
                for kind in credentials.PATTERN_KINDS
            }
        ),
        sha2(format_spans(filter_by_kind(*credentials.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("found").alias("spans"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by long duplicate substrings, and a hash of the remaining bytes."""
    n_removed = col("n_bytes") - octet_length("kept")
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        *_cast_to_longs(
            n_bytes=col("n_bytes"), n_removed=n_removed, n_spans=size("spans")
        ),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without its source's boilerplate lines, and the number of lines removed."""
    cleaned_df = strip_boilerplate(read_table(spark, folder, "documents"))
    counts = _cast_to_longs(n_lines=col("n_lines"), n_removed=col("n_removed"))
    return cleaned_df.select("row.doc_id", "row.source", "text", *counts)


def _cast_to_longs(**counts: Column) -> list[Column]:
    return [count.cast("long").alias(name) for name, count in counts.items()]


def _to_distinct_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
