"""Byte-level BPE encoding and decoding as column functions. Neither needs a shuffle."""

import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tickmood.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    releasing_memory,
    slices_by_bytes,
    use_small_batches,
)
from tickmood.llm.bpe_automaton import TokenAutomaton, load_automaton

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern: splits text into contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_SLICE_BYTES = 4 << 20
_DECODE_BATCH_SIZE = 256
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 32


class Tokenizer:
    """BPE tokenizer that broadcasts its compiled vocabulary once. The broadcast size depends only on the file."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Load the tokenizers JSON file at ``path``, by default the 50k byte vocabulary in ``$TOKENIZER_DIR``."""
        automaton = load_automaton(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._tables = spark.sparkContext.broadcast(vars(automaton))
        use_small_batches(spark)

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as token ids without adding special tokens, truncating or padding.

        Null or empty text yields an empty array.
        """
        tables = self._tables

        @releasing_memory
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(batches, TokenAutomaton(**tables.value))

        return arrow_udf(encode_batches, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ``ids`` into text.

        Null and unknown ids are skipped, and a null array yields an empty string. Invalid UTF-8 becomes U+FFFD.
        """
        tables = self._tables

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            labels = _label_array(tables.value["labels"])
            for id_lists in batches:
                for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                    yield _decode(id_lists[start : start + _DECODE_BATCH_SIZE], labels)

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode ``text`` in a single UDF, returning a struct of the ``ids`` and ``decoded`` text."""
        tables = self._tables

        @releasing_memory
        def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            labels = _label_array(tables.value["labels"])
            for ids in _encode_batches(batches, TokenAutomaton(**tables.value)):
                yield pa.StructArray.from_arrays(
                    [ids, _decode(ids, labels)], ["ids", "decoded"]
                )

        return arrow_udf(round_trip_batches, "ids array<int>, decoded string")(text)


def _encode_batches(
    batches: Iterator[pa.Array], automaton: TokenAutomaton
) -> Iterator[pa.Array]:
    encode_piece = _make_piece_encoder(automaton)
    safe_split_mask = _safe_split_byte_mask(automaton)
    for texts in batches:
        for row_slice in slices_by_bytes(texts, _SLICE_BYTES):
            yield _encode(texts[row_slice], encode_piece, safe_split_mask)


def _make_piece_encoder(automaton: TokenAutomaton) -> Callable[[bytes], bytes]:
    """Return a function that encodes a piece of text as packed token ids, with a bounded cache for short pieces."""
    find_words = regex.compile(SPLIT_PATTERN).findall
    added_tokens = automaton.added
    encode_word = automaton.encode
    added_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    added_first_chars = {token[0] for token in added_tokens}
    cache: dict[bytes, bytes] = {}

    def encode_piece(piece: bytes) -> bytes:
        if (packed := cache.get(piece)) is not None:
            return packed
        text, ids = piece.decode(errors="replace"), []
        for part in (
            (text,) if added_first_chars.isdisjoint(text) else added_pattern.split(text)
        ):
            if part in added_tokens:
                ids.append(added_tokens[part])
            else:
                for word in (
                    find_words(part)
                    if part.isascii() or _is_assigned(part)
                    else _pre_tokenize_with_library(part)
                ):
                    ids += encode_word(word.encode())
        packed = array("i", ids).tobytes()
        if len(cache) < _MAX_CACHED_PIECES and len(piece) <= _MAX_CACHED_PIECE_BYTES:
            cache[piece] = packed
        return packed

    return encode_piece


def _is_assigned(text: str) -> bool:
    return text.isprintable() or "Cn" not in map(unicodedata.category, text)


def _pre_tokenize_with_library(text: str) -> list[str]:
    """Pre-tokenize with ``tokenizers``, since regex engines disagree on which new Unicode characters are letters."""
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _safe_split_byte_mask(automaton: TokenAutomaton) -> np.ndarray:
    """Return a mask of the byte values for which a preceding space always starts a word, regardless of context."""
    mask = np.full(256, not any(" " in token for token in automaton.added))
    mask[
        [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in automaton.added)]
    ] = False
    return mask


def _encode(
    texts: pa.Array, encode_piece: Callable[[bytes], bytes], safe_split_mask: np.ndarray
) -> pa.Array:
    """Encode texts by splitting at safe word boundaries and deduplicating, so Python encodes each piece only once."""
    data, offsets = flatten_bytes(texts)
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split[spaces] = safe_split_mask[data[spaces + 1]]
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)

    pieces = binary_array(data, splits).dictionary_encode()
    encoded = pa.array(
        list(map(encode_piece, pieces.dictionary.to_numpy(zero_copy_only=False))),
        pa.large_binary(),
    )
    packed, piece_offsets = flatten_bytes(encoded.take(pieces.indices))
    return list_array(
        packed.view(np.int32), piece_offsets[np.searchsorted(splits, offsets)] // 4
    )


def _label_array(labels: list[bytes]) -> pa.Array:
    """Return the labels indexed by token id, with a trailing empty label for unknown ids."""
    return pa.array([*labels, b""], pa.large_binary())


def _decode(id_lists: pa.Array, labels: pa.Array) -> pa.Array:
    unknown_id = len(labels) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    data, label_offsets = flatten_bytes(
        labels.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    texts = binary_array(
        data,
        label_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ],
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
