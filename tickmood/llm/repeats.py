"""Exact substring deduplication across a corpus, using a suffix array that is built one bucket at a time.

Suffixes are partitioned by the anchor of their first ``length`` bytes, so equal substrings always share a bucket. They
are shuffled as *segments*: the text covered by one run of suffixes. A suffix with a unique anchor cannot be a duplicate
and needs no sorting, so most of the text is never bucketed. Each bucket is sorted with a difference cover, and suffixes
whose first ``length`` bytes are equal are the duplicates. Hashes only assign buckets; equality is checked on the bytes.

Bucket size is bounded in two ways. Identical segments are aggregated before the shuffle and sorted once. Skewed anchors
with too many distinct segments, such as a common short line, are repartitioned using longer anchors.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tickmood.llm.anchors import find_anchor_runs
from tickmood.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slices_by_bytes,
)
from tickmood.llm.frames import (
    ROW_KEY,
    Materializer,
    salted_join,
    row_key,
    scratch_tables,
    with_join_hint,
    materialize,
)
from tickmood.llm.suffix_sort import MIN_DEPTH, sort_suffixes
from tickmood.session import get_shuffle_partitions

REPEAT_BYTES = 200
BUCKET_BYTES = 2 << 20

_SEGMENT_KEY = ["anchor", "segment_hash"]
_SLICE_BYTES = 4 << 20


def remove_repeats(
    docs_df: DataFrame, length: int = REPEAT_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte of the UTF-8 texts that is part of a ``length``-byte substring occurring more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive ``end``) and the ``kept``
    bytes, which may contain partial multi-byte characters.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Each input row produces one output row, even with a null id, and duplicate rows count as
    separate occurrences. Null texts are treated as empty, long texts are never truncated, and other columns are ignored.
    """
    if length < MIN_DEPTH:
        raise ValueError(
            f"expected a length of at least {MIN_DEPTH} bytes, got {length}"
        )
    text_bytes = coalesce("text", lit("")).cast("binary").alias("data")
    texts = docs_df.select("doc_id", *row_key("doc_id", "text"), text_bytes)
    with scratch_tables(docs_df.sparkSession) as materialize_temp:
        duplicates_df = _find_repeated_spans(
            texts.drop("doc_id"),
            length,
            max(length // 3 // 8 * 8, 8),
            bucket_bytes,
            materialize_temp,
        )
        spans_df = materialize(_merge_overlapping_spans(duplicates_df))
    joined_df = texts.join(
        with_join_hint(spans_df, 32 * size("spans")), ROW_KEY, "left"
    )
    joined_df = joined_df.withColumn("spans", coalesce("spans", array()))
    remaining_bytes = arrow_udf(_remove_spans, "binary")("data", "spans")
    return joined_df.select(
        "doc_id",
        octet_length("data").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    gram: int,
    bucket_bytes: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return the ``start`` and ``end`` of the spans of ``texts`` covered by duplicate substrings. Spans may overlap."""
    segments_df = _find_shared_segments(texts, length, gram, materialize_temp)
    positions_df = segments_df.drop("segment")
    segment_counts_df = materialize_temp(
        positions_df.groupBy(*_SEGMENT_KEY).agg(
            count("*").alias("count"), F.max("size").alias("size")
        )
    )
    anchor_sizes_df = segment_counts_df.groupBy("anchor").agg(
        F.sum("size").alias("load")
    )
    skewed_anchors_df = materialize_temp(
        anchor_sizes_df.filter(
            (col("load") > bucket_bytes) & lit(gram < length)
        ).select("anchor")
    )

    def count_by_segment(df: DataFrame) -> DataFrame:
        return df.groupBy(*_SEGMENT_KEY, "segment").count()

    n_buckets = math.ceil(
        (segment_counts_df.agg(F.sum("size")).first()[0] or 0) / bucket_bytes
    )
    if skewed_anchors_df.isEmpty():
        ranges_df = _find_repeated_ranges(
            count_by_segment(segments_df), length, n_buckets
        )
    else:
        skewed_anchors_df = with_join_hint(skewed_anchors_df)
        skewed_df, non_skewed_df = (
            count_by_segment(segments_df.join(skewed_anchors_df, "anchor", how))
            for how in ("left_semi", "left_anti")
        )
        # Equal substrings share an anchor, so skewed segments can be searched separately, each treated as a text.
        copies = explode(array_repeat("segment", least("count", lit(2)).cast("int")))
        skewed_texts_df = materialize_temp(
            skewed_df.select(*_SEGMENT_KEY, copies).toDF(*texts.columns)
        )
        skewed_spans_df = _find_repeated_spans(
            skewed_texts_df,
            length,
            length - (length - gram) // 4,
            bucket_bytes,
            materialize_temp,
        )
        ranges_df = _find_repeated_ranges(non_skewed_df, length, n_buckets).union(
            skewed_spans_df.groupBy(*ROW_KEY).agg(F.min("start"), F.max("end"))
        )
    joined_df = salted_join(
        positions_df,
        materialize_temp(ranges_df),
        _SEGMENT_KEY,
        by="row_hash",
        uses=segment_counts_df,
    )
    return joined_df.select(
        *ROW_KEY,
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _find_shared_segments(
    texts: DataFrame, length: int, gram: int, materialize_result: Materializer
) -> DataFrame:
    """Return the ``segment``, ``offset`` and ``size`` of every run that shares its anchor with another run."""
    with scratch_tables(texts.sparkSession) as materialize_temp:
        schema = "id_hash long, row_hash long, offset int, size int, anchor long"
        runs_df = materialize_temp(
            texts.mapInArrow(
                partial(_generate_anchor_runs, length=length, gram=gram), schema
            )
        )
        shared_anchors_df = materialize_temp(
            runs_df.groupBy("anchor").count().filter("count > 1")
        )
        candidate_runs_df = materialize_temp(
            salted_join(
                runs_df,
                shared_anchors_df,
                ["anchor"],
                by="row_hash",
                how="left_semi",
                uses=shared_anchors_df,
            )
            .groupBy(*ROW_KEY)
            .agg(collect_set(struct("offset", "size", "anchor")).alias("runs"))
        )
        texts_with_runs_df = texts.join(
            with_join_hint(candidate_runs_df, 40 * size("runs")), ROW_KEY
        )
        exploded_df = texts_with_runs_df.select(
            *ROW_KEY, "data", inline(sort_array("runs"))
        )
        segments_df = exploded_df.withColumn(
            "segment", substring("data", col("offset") + 1, col("size"))
        ).drop("data")
        return materialize_result(
            segments_df.withColumn("segment_hash", xxhash64("segment"))
        )


def _generate_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices_by_bytes(batch["data"], _SLICE_BYTES):
            row_indices, starts, counts, anchors = find_anchor_runs(
                *flatten_bytes(batch["data"][chunk]), length, gram
            )
            keys = [batch[name][chunk].take(row_indices) for name in ROW_KEY]
            columns = [
                *keys,
                starts.astype(np.int32),
                (counts + length - 1).astype(np.int32),
                anchors,
            ]
            yield pa.record_batch(columns, [*ROW_KEY, "offset", "size", "anchor"])


def _find_repeated_ranges(
    segments_df: DataFrame, length: int, n_buckets: int
) -> DataFrame:
    """For each distinct segment with duplicate substrings, return the first one's ``start`` and the last one's ``end``.

    A run is shorter than ``length``, so the duplicate substrings cover every byte in that range.
    """

    def find_ranges_in_bucket(bucket: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(bucket["segment"].combine_chunks())
        suffix_counts = np.diff(offsets) - length + 1
        starts = concat_ranges(offsets[:-1], suffix_counts)
        order, ties = sort_suffixes(data, starts, length)
        is_duplicate = np.repeat(bucket["count"].to_numpy() > 1, suffix_counts)
        is_duplicate[order[ties]] = True

        first_suffix_indices = lengths_to_offsets(suffix_counts)[:-1]
        start = (
            np.minimum.reduceat(
                np.where(is_duplicate, starts, len(data)), first_suffix_indices
            )
            - offsets[:-1]
        )
        end = (
            np.maximum.reduceat(
                np.where(is_duplicate, starts + length, 0), first_suffix_indices
            )
            - offsets[:-1]
        )
        columns = [
            *bucket.select(_SEGMENT_KEY).columns,
            start.astype(np.int32),
            end.astype(np.int32),
        ]
        return pa.table(columns, [*_SEGMENT_KEY, "start", "end"]).filter(start < end)

    bucket_id = pmod(
        xxhash64("anchor"),
        lit(max(n_buckets, get_shuffle_partitions(segments_df.sparkSession))),
    )
    grouped = segments_df.withColumn("bucket", bucket_id).groupBy("bucket")
    return grouped.applyInArrow(
        find_ranges_in_bucket, "anchor long, segment_hash long, start int, end int"
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each row's spans into maximal ``spans`` that start after all earlier ends and end before all later starts."""
    bounds_df = spans_df.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("found")
    )
    bounds_df = bounds_df.select(
        *ROW_KEY,
        sort_array("found.start").alias("starts"),
        sort_array("found.end").alias("ends"),
    )
    merged_starts = F.filter(
        "starts",
        lambda start, index: coalesce(start > get("ends", index - 1), lit(True)),
    )
    merged_ends = F.filter(
        "ends", lambda end, index: coalesce(end < get("starts", index + 1), lit(True))
    )
    return bounds_df.select(
        *ROW_KEY,
        arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
            "spans"
        ),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in text_spans for bound in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        map(remove_from_text, texts.to_pylist(), spans.to_pylist()), pa.binary()
    )
