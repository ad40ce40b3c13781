"""License notice detection using an exact set-similarity join between text blocks and templates.

A token is a word bigram. A block matches a template if it contains enough of the template's tokens. Blocks are twice
as long as the longest template and overlap by half, so a notice is fully contained in one of them regardless of line
wrapping. The text is scanned once, and only tokens that appear in a template are kept.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    forall,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from tickmood.llm.frames import (
    MAX_BROADCAST_BYTES,
    ROW_KEY,
    WORD_PATTERN,
    salted_join,
    create_literal_df,
    row_key,
    materialize,
    tokenize_words,
)


class LicenseTemplate(NamedTuple):
    """A phrase or notice that identifies the license ``label``."""

    label: str
    text: str

    def tokens(self) -> list[str]:
        return [
            " ".join(bigram)
            for bigram in pairwise(
                re.findall(WORD_PATTERN, self.text.encode().lower().decode())
            )
        ]


# The shortest phrases that unambiguously identify a license.
KEY_PHRASES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)

# The names of common licenses and the opening words of their standard notices.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    LicenseTemplate("gpl", "under the GNU General Public License"),
    LicenseTemplate("gpl", "under the terms of the GNU General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

_INDEX_SCHEMA = """
    token int, template_left int, needed int, label string, template string, wanted array<int>, wording array<int>
"""


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = KEY_PHRASES + NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find every block in ``docs_df`` that contains at least a ``threshold`` fraction of a template's tokens.

    Returns ``doc_id``, ``n_words`` and ``matches``. A match has the template's ``label`` and text (``template``), the
    ``block_start``, the ``containment``, and the word offsets of exact occurrences of the template (``verbatim``).
    Offsets are zero-based, and each exact occurrence belongs to exactly one match.

    Returns one row per input row, including duplicate rows and rows with a null id. Null and empty texts have no words
    and no matches, long texts are never truncated, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"expected a threshold above 0 and at most 1, got {threshold}")
    template_tokens = [template.tokens() for template in templates]
    if not template_tokens or not all(template_tokens):
        raise ValueError("expected one or more templates, each of at least two words")
    vocabulary = sorted({token for tokens in template_tokens for token in tokens})
    stride = max(map(len, template_tokens)) + 1

    tokenized_df = docs_df.select(
        "doc_id", *row_key("doc_id", "text"), tokenize_words("text").alias("words")
    )
    hits_df = materialize(
        tokenized_df.select(
            "doc_id",
            *ROW_KEY,
            size("words").alias("n_words"),
            _find_token_hits(vocabulary),
        )
    )

    # Safe to collect: at most one row per template token, regardless of corpus size.
    token_counts = dict(
        hits_df.select(explode("hits.token").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    ids_by_frequency = sorted(
        range(len(vocabulary)),
        key=lambda token_id: (token_counts.get(token_id, 0), token_id),
    )
    token_ranks = {
        vocabulary[token_id]: rank for rank, token_id in enumerate(ids_by_frequency)
    }

    prefix_index = [
        entry
        for template in templates
        for entry in _build_prefix_entries(template, token_ranks, threshold)
    ]
    matches_df = _match_blocks_to_templates(
        _split_into_blocks(
            hits_df, [token_ranks[token] for token in vocabulary], stride
        ),
        prefix_index,
        stride,
    )
    doc_matches_df = matches_df.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("match")).alias("matches")
    )
    return hits_df.join(doc_matches_df, ROW_KEY, "left").select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _find_token_hits(vocabulary: list[str]) -> Column:
    """Return the position and token id of each vocabulary token found in ``words``, ordered by position."""
    first_words = sorted({token.split(" ")[0] for token in vocabulary})

    def get_token_at(pos: Column) -> Column:
        return concat(get("words", pos), lit(" "), get("words", pos + 1))

    positions = F.filter(
        sequence(lit(0), size("words")),
        lambda pos: get("words", pos).isin(first_words)
        & get_token_at(pos).isin(vocabulary),
    )

    def build_hit(pos: Column) -> Column:
        token_id = array_position(lit(vocabulary), get_token_at(pos)).cast("int") - 1
        return struct(pos.alias("place"), token_id.alias("token"))

    return transform(positions, build_hit).alias("hits")


def _split_into_blocks(hits_df: DataFrame, ranks: list[int], stride: int) -> DataFrame:
    """Return each block's ``hits`` and distinct ``tokens``, rarest first. Frequency ranks replace the token ids."""
    hits = col("hits")

    def get_block_start(index: Column) -> Column:
        pos = get(hits, index)["place"]
        return pos - pos % stride

    def map_token_to_rank(hit: Column) -> Column:
        return hit.withField("token", get(lit(ranks), hit["token"]))

    def build_block(index: Column) -> Column:
        start = get_block_start(index)
        block_hits = F.filter(
            F.slice(hits, index + 1, 2 * stride),
            lambda hit: hit["place"] < start + 2 * stride,
        )
        return struct(
            start.alias("block_start"),
            transform(block_hits, map_token_to_rank).alias("hits"),
        )

    # Skip blocks with no hit in their first half, since the next block contains all of their hits.
    first_hit_indices = F.filter(
        transform(hits, lambda _, index: index),
        lambda index: ~get_block_start(index).eqNullSafe(get_block_start(index - 1)),
    )
    blocks_df = hits_df.select(
        *ROW_KEY, inline(transform(first_hit_indices, build_block))
    )
    return blocks_df.withColumn("tokens", sort_array(array_distinct("hits.token")))


def _build_prefix_entries(
    template: LicenseTemplate, token_ranks: dict[str, int], threshold: float
) -> list[dict]:
    """Index a template by its rarest tokens for prefix filtering: a block with none of them cannot match."""
    token_sequence = [token_ranks[token] for token in template.tokens()]
    distinct_tokens = sorted(set(token_sequence))
    min_overlap = math.ceil(Fraction(str(threshold)) * len(distinct_tokens))
    shared_fields = dict(
        needed=min_overlap,
        label=template.label,
        template=template.text,
        wanted=distinct_tokens,
        wording=token_sequence,
    )
    prefix = distinct_tokens[: len(distinct_tokens) - min_overlap + 1]
    return [
        {"token": token, "template_left": len(distinct_tokens) - pos, **shared_fields}
        for pos, token in enumerate(prefix)
    ]


def _match_blocks_to_templates(
    blocks_df: DataFrame, prefix_index: list[dict], stride: int
) -> DataFrame:
    """Return one ``match`` per block-template pair that passes the prefix, length, positional and overlap filters."""
    index_df = create_literal_df(blocks_df.sparkSession, prefix_index, _INDEX_SCHEMA)
    eligible_df = blocks_df.filter(
        size("hits") >= min(entry["needed"] for entry in prefix_index)
    )
    probes_df = eligible_df.select("*", posexplode("tokens").alias("position", "token"))
    if (
        sum(
            len(entry["template"].encode()) + 8 * len(entry["wording"]) + 128
            for entry in prefix_index
        )
        <= MAX_BROADCAST_BYTES
    ):
        prefix_matches_df = probes_df.join(broadcast(index_df), "token")
    else:
        prefix_matches_df = salted_join(probes_df, index_df, ["token"], by="row_hash")

    min_overlap = col("needed")
    common_tokens = array_intersect("tokens", "wanted")
    candidates_df = prefix_matches_df.filter(size("tokens") >= min_overlap).filter(
        least(size("tokens") - col("position"), "template_left") >= min_overlap
    )
    # Verify each pair only on its rarest common token, which avoids a shuffle to deduplicate pairs.
    verified_df = candidates_df.filter(
        (array_min(common_tokens) == col("token"))
        & (size(common_tokens) >= min_overlap)
    )

    def is_exact_match_start(pos: Column) -> Column:
        expected = transform(
            "wording",
            lambda token, i: struct((pos + i).alias("place"), token.alias("token")),
        )
        return (pos < col("block_start") + stride) & forall(
            expected, lambda hit: array_contains("hits", hit)
        )

    containment = (size(common_tokens) / size("wanted")).alias("containment")
    verbatim = F.filter("hits.place", is_exact_match_start).alias("verbatim")
    return verified_df.select(
        *ROW_KEY,
        struct("block_start", "label", "template", containment, verbatim).alias(
            "match"
        ),
    )
