"""Word shingling and prefix filtering, which selects each set's rarest shingles among those shared with other sets.

A corpus has about as many shingles as words, so they are shuffled as packed binary records instead of individual rows.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline

from tickmood.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    find_run_boundaries,
    slices_by_bytes,
)

MAX_COMMON_SHINGLES = 1_000_000

_SLICE_BYTES = 4 << 20
_RECORDS_PER_GROUP = 1_000_000
_COMMON_SHINGLE_THRESHOLD = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PACKED_SCHEMA = "group long, records binary"
_OCCURRENCE_DTYPE = np.dtype([("id", "<i8"), ("token", "<u4")])
_SHARED_OCCURRENCE_DTYPE = np.dtype([("id", "<i8"), ("token", "<i8"), ("count", "<i8")])


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    Texts are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``width`` words produces
    one shingle, and a text with no words produces none.
    """
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokenized.flatten().cast(pa.binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    word_counts = np.diff(lengths_to_offsets(is_word)[tokenized.offsets.to_numpy()])

    # Zero padding after each text stops shingles from spanning texts and completes the single shingle of a short text.
    starts = lengths_to_offsets(word_counts + width)
    word_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_hashes[concat_ranges(starts[:-1], word_counts)] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64
    )[codes[is_word]]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    ends = starts[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def pack_shingle_set(text: Column | str, width: int) -> Column:
    """Return each text's shingle set from ``compute_shingle_sets``, serialized as a binary column."""

    def pack(texts: pa.Array) -> pa.Array:
        sets_by_chunk = (
            compute_shingle_sets(texts[chunk], width)
            for chunk in slices_by_bytes(texts, _SLICE_BYTES)
        )
        return pa.array(
            [
                shingles.tobytes()
                for shingle_sets in sets_by_chunk
                for shingles in shingle_sets
            ],
            pa.binary(),
        )

    return arrow_udf(pack, "binary")(text)


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's ``id`` and ``row_hash`` with the ``size`` and 128-bit ``fingerprint`` of its ``text`` shingles.

    ``common`` lists the shingles that occur in several sets within one slice of the input. It is populated only on
    the first row of each slice.
    """

    @releasing_memory
    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _iter_shingle_sets(batches, width):
            fingerprints = [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ]
            hashes = np.sort(
                np.concatenate(list(dict(zip(fingerprints, shingle_sets)).values()))
            ).view(np.int64)
            bounds = find_run_boundaries(hashes)
            common_runs = np.flatnonzero(np.diff(bounds) >= _COMMON_SHINGLE_THRESHOLD)
            counts = pa.StructArray.from_arrays(
                [hashes[bounds[common_runs]], np.diff(bounds)[common_runs]],
                ["shingle", "count"],
            )
            common = list_array(
                counts,
                np.minimum(np.arange(len(shingle_sets) + 1), 1) * len(common_runs),
            )
            sizes = pa.array(map(len, shingle_sets), pa.int64())
            columns = [
                batch["id"],
                batch["row_hash"],
                sizes,
                pa.array(fingerprints, pa.binary()),
                common,
            ]
            yield pa.record_batch(
                columns, ["id", "row_hash", "size", "fingerprint", "common"]
            )

    schema = "id long, row_hash long, size long, fingerprint binary, common array<struct<shingle long, count long>>"
    return texts.mapInArrow(summarize_batches, schema)


def select_prefix_tokens(
    texts: DataFrame, summaries: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``shared`` shingle count, rarest ``tokens`` and their ``counts`` for each text that shares shingles.

    All sets use the same global token order, and each keeps the prefix required by ``threshold`` plus one token.
    Tokens are short hashes; a collision only makes shingles falsely appear to be shared.

    The most frequent shingles in ``summaries`` (at most ``MAX_COMMON_SHINGLES``) are not recounted. Their
    occurrences are partitioned by set ID instead of by shingle to avoid data skew.
    """
    sc = texts.sparkSession.sparkContext
    total_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    num_groups = max(
        math.ceil(total_shingles / _RECORDS_PER_GROUP), sc.defaultParallelism
    )
    shingle_counts = (
        summaries.select(inline("common"))
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    common_table = (
        shingle_counts.filter(col("count") * MAX_COMMON_SHINGLES >= total_shingles)
        .toArrow()
        .sort_by("shingle")
    )
    common_broadcast = sc.broadcast(
        (common_table["shingle"].to_numpy(), common_table["count"].to_numpy())
    )

    def hash_ids_to_groups(ids: np.ndarray) -> np.ndarray:
        return ((ids.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(32)).astype(
            np.int64
        ) % num_groups

    @releasing_memory
    def partition_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_shingles = pa.array(common_broadcast.value[0])
        for batch, shingle_sets in _iter_shingle_sets(batches, width):
            hashes = np.concatenate(shingle_sets).view(np.int64)
            ids = np.repeat(batch["id"].to_numpy(), list(map(len, shingle_sets)))
            common_indices = (
                pc.index_in(hashes, value_set=common_shingles).fill_null(-1).to_numpy()
            )
            groups = (hashes >> 32) % num_groups
            is_common = common_indices >= 0
            groups[is_common] = ~hash_ids_to_groups(ids[is_common])
            yield _pack_records(
                groups,
                _OCCURRENCE_DTYPE,
                ids,
                np.where(is_common, common_indices, hashes),
            )

    def count_shared_tokens(key: tuple[pa.Scalar, ...], packed: pa.Table) -> pa.Table:
        group = key[0].as_py()
        occurrences = _unpack_records(packed, _OCCURRENCE_DTYPE)
        ids = occurrences["id"].copy()
        tokens = occurrences["token"].astype(np.int64)
        if group < 0:
            tokens, counts = ~tokens, common_broadcast.value[1][tokens]
        else:
            sorted_keys = np.sort(tokens << 31 | np.arange(len(occurrences)))
            run_lengths = np.diff(find_run_boundaries(sorted_keys >> 31))
            counts = np.empty(len(occurrences), np.int64)
            counts[sorted_keys & (1 << 31) - 1] = np.repeat(run_lengths, run_lengths)
            ids = ids[counts > 1]
            tokens = tokens[counts > 1] | group << 32
            counts = counts[counts > 1]
        return pa.Table.from_batches(
            [
                _pack_records(
                    hash_ids_to_groups(ids),
                    _SHARED_OCCURRENCE_DTYPE,
                    ids,
                    tokens,
                    counts,
                )
            ]
        )

    def select_rarest_tokens(packed: pa.Table) -> pa.Table:
        occurrences = _unpack_records(packed, _SHARED_OCCURRENCE_DTYPE)
        occurrences = occurrences[
            np.lexsort((occurrences["token"], occurrences["count"], occurrences["id"]))
        ]
        bounds = find_run_boundaries(occurrences["id"])
        num_shared = np.diff(bounds)
        prefix_lengths = np.minimum(
            num_shared - num_shared * threshold.numerator // threshold.denominator + 2,
            num_shared,
        )
        prefixes = occurrences[concat_ranges(bounds[:-1], prefix_lengths)]
        list_columns = [
            list_array(prefixes[name].copy(), lengths_to_offsets(prefix_lengths))
            for name in ("token", "count")
        ]
        return pa.table(
            [occurrences["id"][bounds[:-1]], num_shared, *list_columns],
            ["id", "shared", "tokens", "counts"],
        )

    shared_occurrences = (
        texts.mapInArrow(partition_occurrences, _PACKED_SCHEMA)
        .groupBy("group")
        .applyInArrow(count_shared_tokens, _PACKED_SCHEMA)
    )
    schema = "id long, shared long, tokens array<long>, counts array<long>"
    return shared_occurrences.groupBy("group").applyInArrow(
        select_rarest_tokens, schema
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_duplicate = sorted_values[1:] == sorted_values[:-1]
    return (
        sorted_values[np.append(True, ~is_duplicate)]
        if is_duplicate.any()
        else sorted_values
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for chunk in slices_by_bytes(batch["text"], _SLICE_BYTES):
            yield batch[chunk], compute_shingle_sets(batch["text"][chunk], width)


def _pack_records(
    groups: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one row per group, as byte planes (all first bytes, then all second, ...) to compress well."""
    sorted_keys = np.sort(groups << 32 | np.arange(len(groups)))
    order = sorted_keys & 0xFFFFFFFF
    groups = sorted_keys >> 32
    records = np.empty(len(order), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values[order]
    record_bytes = records.view(np.uint8).reshape(-1, dtype.itemsize)
    bounds = find_run_boundaries(groups)
    blobs = pa.array(
        [
            record_bytes[start:end].T.tobytes()
            for start, end in pairwise(bounds.tolist())
        ],
        pa.binary(),
    )
    return pa.record_batch([groups[bounds[:-1]], blobs], ["group", "records"])


def _unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(blob, np.uint8).reshape(dtype.itemsize, -1)
        for blob in packed["records"].to_pylist()
    ]
    return np.ascontiguousarray(np.hstack(byte_planes).T).view(dtype).ravel()
