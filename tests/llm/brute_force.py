"""Brute-force reference implementations of the corpus operator reports."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

Rows = list[tuple]


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def tokenize_words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> tuple[str, ...]:
    return tuple(
        re.findall(pattern, re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    )


def sliding_windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width]
        for start in range(max(len(sequence) - width + 1, bool(sequence)))
    ]


def find_key_phrase_positions(docs: Rows) -> Rows:
    phrases = {
        tokenize_words("under the mit license"): "mit",
        tokenize_words("apache license version 2"): "apache-2",
    }
    phrases[tokenize_words("cc by nc")] = "cc-by-nc"
    rows = []
    for doc_id, text in docs:
        words = tokenize_words(text)
        matches = [
            (i, phrases[key])
            for key in phrases
            for i in range(len(words))
            if words[i : i + len(key)] == key
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        rows.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(positions, default=None),
                max(positions, default=None),
                labels,
            )
        )
    return rows


def benchmark_overlap(docs: Rows, items: Rows) -> Rows:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in sliding_windows(tokenize_words(text), 10):
            item_ids_by_ngram[ngram].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    rows = []
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[words[start : start + width]] - {None}
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                sha256(",".join(sorted(map(str, item_ids)))),
                bool(hit_positions),
            )
        )
    return rows


def top_k(embeddings: Rows, k: int = 20, query_every: int = 20) -> Rows:
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in embeddings
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_every == 0):
        query = vectors[query_id]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, v)), i)
            for i, v in vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def jaccard_classes(
    docs: Rows, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> Rows:
    shingle_sets = {
        doc_id: set(sliding_windows(tokenize_words(text, r"[^\x20\x09-\x0D]+"), width))
        for doc_id, text in docs
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    component_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                overlaps = Counter(
                    other
                    for shingle in shingle_sets[doc_id]
                    for other in inverted_index[shingle]
                )
                stack += [
                    other
                    for other, n in overlaps.items()
                    if n
                    >= threshold
                    * (len(shingle_sets[doc_id]) + len(shingle_sets[other]) - n)
                ]
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def find_pattern_secrets(docs: Rows) -> Rows:
    rules = [
        (
            "assign",
            "(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    rows = []
    for doc_id, text in docs:
        spans_by_rule = [
            [
                (kind, *m.span())
                for m in re.finditer(pattern, text or "", re.ASCII)
                if len(m[group]) >= min_length
            ]
            for kind, pattern, group, min_length in rules
        ]
        spans = sorted(sum(spans_by_rule, []), key=lambda span: span[1])
        rows.append(
            (
                doc_id,
                *map(len, spans_by_rule),
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    return rows


def compute_removal_masks(texts: list[bytes], length: int) -> list[bytearray]:
    hash_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - length + 1):
            if hash_counts[hash(text[start : start + length])] > 1:
                mask[start : start + length] = b"\1" * length
    return masks


def kept_bytes(text: bytes, mask: bytearray) -> bytes:
    return bytes(byte for byte, removed in zip(text, mask) if not removed)


def repeated_strings(docs: Rows) -> Rows:
    texts = [(text or "").encode() for _, text in docs]
    return [
        (
            doc_id,
            len(text),
            sum(mask),
            sum(removed for removed, _ in groupby(mask)),
            sha256(kept_bytes(text, mask)),
        )
        for (doc_id, _), text, mask in zip(
            docs, texts, compute_removal_masks(texts, 200)
        )
    ]


def line_dedup(docs: Rows) -> Rows:
    def split_lines(text: str | None) -> list[str]:
        return [] if text is None else text.split("\n")

    def strip_line(line: str) -> str:
        return line.strip(" \t\r\f\v")

    docs_per_source = Counter(source for *_, source in docs)
    doc_freq = Counter(
        (source, line)
        for _, text, _, source in docs
        for line in set(map(strip_line, split_lines(text)))
    )
    frequent_lines = (
        key
        for key, count in doc_freq.items()
        if count >= 5 and 50 * count > docs_per_source[key[0]]
    )
    boilerplate = {
        (source, line) for source, line in frequent_lines if source is not None and line
    }
    rows = []
    for doc_id, text, _, source in docs:
        content_lines = [
            line
            for line in split_lines(text)
            if (source, strip_line(line)) not in boilerplate
        ]
        rows.append(
            (
                doc_id,
                source,
                text and "\n".join(content_lines),
                len(split_lines(text)),
                len(split_lines(text)) - len(content_lines),
            )
        )
    return rows
