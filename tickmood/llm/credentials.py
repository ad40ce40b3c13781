"""Secret detection using regex patterns and formats inferred from labelled credentials.

Patterns detect secrets that have a keyword or fixed prefix. Those matches, along with synthetic examples of published
token formats, are the training data for one probabilistic automaton per format. The automata then score every candidate
token, which detects the same formats where no pattern matches.
"""

import math
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    xxhash64,
)

from tickmood.llm.grammar import Automaton, infer_automaton

# Each entry is (kind, regex whose capture group is the secret, minimum secret length).
PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in PATTERNS)

_ALPHANUMERIC = string.ascii_letters + string.digits

# Token formats published by their issuers, as (fixed prefix, random suffix alphabet, random suffix length).
PUBLISHED_FORMATS = {
    "aws-session": ("ASIA", string.ascii_uppercase + string.digits, 16),
    "github": ("ghp_", _ALPHANUMERIC, 36),
    "gitlab": ("glpat-", _ALPHANUMERIC + "_-", 20),
    "google": ("AIza", _ALPHANUMERIC + "_-", 35),
    "npm": ("npm_", _ALPHANUMERIC, 36),
    "stripe": ("sk_live_", _ALPHANUMERIC, 24),
}

# A candidate is a long run of these characters that mixes digits with letters, or has uppercase after lowercase.
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_MIXED_CHARS_PATTERN = r"[0-9][+/_-]*[A-Za-z]|[A-Za-z][+/_-]*[0-9]|[a-z][+/_-]*[A-Z]"
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "+/_-",
)

MIN_BITS = 12.0

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "bits": pa.float64(),
            "match_start": pa.int32(),
        }
    )
)
_SPANS_DDL = (
    "array<struct<kind string, start int, end int, bits double, match_start int>>"
)


@dataclass(frozen=True)
class CredentialFormat:
    """The inferred grammar for one ``kind`` of credential and the range of ``lengths`` seen in its examples."""

    kind: str
    automaton: Automaton
    lengths: range

    def bits(self, candidate: str) -> float:
        """Return the log2 odds of this format versus a random string of the same length and character classes."""
        if len(candidate) not in self.lengths:
            return -math.inf
        chars = set(candidate)
        alphabet_size = sum(
            len(char_class)
            for char_class in _CHARACTER_CLASSES
            if not chars.isdisjoint(char_class)
        )
        # The automaton's likelihood includes a stop probability, so add a geometric term with this length as its mean.
        baseline_log_likelihood = -len(candidate) * math.log2(
            alphabet_size
        ) - math.log2(math.e * len(candidate))
        return self.automaton.log_likelihood(candidate) - baseline_log_likelihood


def generate_synthetic_credentials(
    samples_per_format: int = 200, seed: int = 1
) -> list[tuple[str, str]]:
    """Generate random (kind, value) examples for each of the ``PUBLISHED_FORMATS``."""
    random_choices = random.Random(seed).choices
    return [
        (kind, prefix + "".join(random_choices(alphabet, k=length)))
        for kind, (prefix, alphabet, length) in PUBLISHED_FORMATS.items()
        for _ in range(samples_per_format)
    ]


def sample_labelled_credentials(
    docs_df: DataFrame, sample_rows: int = 1000, max_length: int = 256
) -> list[tuple[str, str]]:
    """Sample (kind, value) examples from the values assigned to keywords such as "token" in ``docs_df``.

    Returns up to ``sample_rows`` distinct values of at most ``max_length`` characters, selected by hash.
    """
    prefiltered_df = docs_df.select("text").filter(
        col("text").contains("=") | col("text").contains(":")
    )
    assignments_df = prefiltered_df.select(
        explode_outer(regexp_extract_all("text", lit(PATTERNS[0][1]), 1)).alias("value")
    )
    candidates_df = assignments_df.select(
        regexp_extract("value", _CANDIDATE_PATTERN, 0).alias("value")
    )
    valid_df = candidates_df.filter(
        col("value").rlike(_MIXED_CHARS_PATTERN)
        & col("value").rlike("[0-9]")
        & (F.length("value") <= max_length)
    )
    sample = (
        valid_df.distinct()
        .orderBy(xxhash64("value"), "value")
        .limit(sample_rows)
        .collect()
    )
    return [("inferred", row.value) for row in sample]


def infer_formats(examples: Iterable[tuple[str, str]]) -> list[CredentialFormat]:
    """Group the (kind, value) ``examples`` by kind and letter case, and infer one format per group."""
    groups = defaultdict(list)
    for kind, value in sorted(set(examples)):
        groups[kind, value.islower(), value.isupper()].append(value)
    return [
        CredentialFormat(
            kind,
            infer_automaton(values),
            range(min(map(len, values)), max(map(len, values)) + 1),
        )
        for (kind, *_), values in groups.items()
    ]


def find_secrets(
    text: Column | str, formats: Sequence[CredentialFormat], min_bits: float = MIN_BITS
) -> Column:
    """Return all secrets in ``text`` as structs of ``kind``, ``start``, ``end``, ``bits`` and ``match_start``.

    ``start`` is the offset of the secret itself. ``match_start`` is the offset of the full match, which is the keyword
    for an assignment and equals ``start`` otherwise.

    Offsets are in code points and ``end`` is exclusive. Each pattern yields leftmost, non-overlapping matches with null
    ``bits``. A candidate not contained in any match is included if its best format scores at least ``min_bits``. Spans
    are sorted by start, then in ``PATTERNS`` order, with format matches last. Null or empty text yields an empty array.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            spans = [[] for _ in range(len(texts))]
            for kind, pattern, min_length in PATTERNS:
                for row, match in _iter_matches(texts, pattern, pattern):
                    if len(match[1]) >= min_length:
                        spans[row].append((kind, *match.span(1), None, match.start()))
            checkers = [_SpanContainmentChecker(row_spans) for row_spans in spans]
            for row, match in _iter_matches(
                texts, _CANDIDATE_PATTERN, _MIXED_CHARS_PATTERN
            ):
                if (
                    formats
                    and re.search(_MIXED_CHARS_PATTERN, match[0])
                    and not checkers[row].covers(*match.span())
                ):
                    bits, kind = max((fmt.bits(match[0]), fmt.kind) for fmt in formats)
                    if bits >= min_bits:
                        spans[row].append((kind, *match.span(), bits, match.start()))
            yield pa.array(
                [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans],
                _SPANS_ARROW_TYPE,
            )

    return arrow_udf(scan_batches, _SPANS_DDL)(text)


class _SpanContainmentChecker:
    """Checks whether a span is contained in any of the given ``spans``. Queries must be in ascending start order."""

    def __init__(self, spans: list[tuple]):
        self._ahead = sorted(
            ((start, end) for _, start, end, *_ in spans), reverse=True
        )
        self._farthest = 0

    def covers(self, start: int, end: int) -> bool:
        while self._ahead and self._ahead[-1][0] <= start:
            self._farthest = max(self._farthest, self._ahead.pop()[1])
        return end <= self._farthest


def _iter_matches(
    texts: pa.Array, pattern: str, prefilter_pattern: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, first applying ``prefilter_pattern`` with Arrow's much faster regex engine."""
    find_all = re.compile(pattern, re.ASCII).finditer
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_pattern)
    ).to_pylist():
        for match in find_all(texts[row].as_py()):
            yield row, match
