"""All credentials in these tests are fake, randomly generated strings."""

import math
import random
import string
from itertools import product
from statistics import fmean

import pytest

from tests.compare import collect_sorted_tuples
from tests.llm.brute_force import sha256
from tests.llm.corpus import make_documents_df
from tickmood.llm.credentials import (
    MIN_BITS,
    find_secrets,
    infer_formats,
    sample_labelled_credentials,
    generate_synthetic_credentials,
)
from tickmood.llm.grammar import infer_automaton
from tickmood.llm.queries import secret_scan


def test_state_merging_recovers_two_state_automaton():
    rng = random.Random(1)
    automaton = infer_automaton(
        "ab" * int(rng.expovariate(math.log(2))) for _ in range(3000)
    )
    assert len(automaton.arcs) == 2
    assert automaton.log_likelihood("ab" * 30) == pytest.approx(-31, rel=0.1)
    assert automaton.log_likelihood("aa") == automaton.log_likelihood("a") == -math.inf
    strings = (
        "".join(letters)
        for length in range(15)
        for letters in product("ab", repeat=length)
    )
    assert sum(
        2 ** automaton.log_likelihood(text) for text in strings
    ) == pytest.approx(1, abs=0.01)


def test_classifies_held_out_credentials_without_false_positives():
    formats = infer_formats(generate_synthetic_credentials())
    rng = random.Random(2)

    def classify(candidate: str) -> str | None:
        bits, kind = max((fmt.bits(candidate), fmt.kind) for fmt in formats)
        return kind if bits >= MIN_BITS else None

    assert (
        fmean(
            classify(value) == kind
            for kind, value in generate_synthetic_credentials(seed=99)
        )
        > 0.98
    )
    alphanumeric = string.ascii_letters + string.digits
    negatives = [
        "".join(rng.choices(alphanumeric, k=rng.randrange(20, 45))) for _ in range(2000)
    ]
    negatives += [
        "".join(rng.choices(string.ascii_uppercase + string.digits, k=20))
        for _ in range(500)
    ]
    assert not any(
        map(
            classify,
            [
                *negatives,
                "AbstractSingletonProxyFactoryBean2",
                "2024-03-07T10-00-00Z_backup",
            ],
        )
    )


def test_format_inferred_from_assignments_is_detected_without_keyword(spark):
    rng = random.Random(3)
    keys = [
        "acme_" + "".join(rng.choices("0123456789ABCDEFGHJK", k=24)) for _ in range(101)
    ]
    texts = [
        f"🚀 {keys[0]}. Donaudampfschifffahrtsgesellschaft",
        *(f"api_key = '{key}'" for key in keys[1:]),
    ]
    docs = make_documents_df(spark, texts)
    secrets_df = docs.select(
        "doc_id",
        find_secrets("text", infer_formats(sample_labelled_credentials(docs))).alias(
            "spans"
        ),
    )
    spans = collect_sorted_tuples(
        secrets_df, "doc_id", "spans.kind", "spans.start", "spans.end"
    )
    assert spans == [
        (0, ["inferred"], [2], [31]),
        *((n, ["assign"], [11], [40]) for n in range(1, 101)),
    ]
    assert len(sample_labelled_credentials(docs, sample_rows=7)) == 7


def test_secret_scan_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f'🚀 "Token" : "{"0a" * 12}"', f"apikey=AKIA{'Z' * 16} passwd=short", None]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (0, 1, 0, 1, "assign:3:37,hex:13:37"),
        (1, 1, 1, 0, "assign:0:27,access:7:27"),
        (2, 0, 0, 0, ""),
    ]
    assert collect_sorted_tuples(secret_scan(spark, str(tmp_path))) == [
        (*row, sha256(spans), spans) for *row, spans in expected
    ]
