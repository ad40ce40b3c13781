import os
import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as LibraryTokenizer

from tests.compare import collect_sorted_tuples
from tests.llm.corpus import make_documents_df
from tickmood.llm.bpe import Tokenizer
from tickmood.llm.bpe_automaton import compile_merges, load_automaton


def vocabulary(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def apply_merges_sequentially(
    word: bytes, merges: list[tuple[int, int, int]]
) -> list[int]:
    merge_table = {(left, right): merged for left, right, merged in merges}
    tokens = list(word)
    while candidates := [
        (merge_table[pair], pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merge_table
    ]:
        merged, pos = min(candidates)
        tokens[pos : pos + 2] = [merged]
    return tokens


@settings(max_examples=300, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_automaton_matches_sequential_merges_for_any_merge_list(rng):
    token_bytes = [bytes([byte]) for byte in range(256)]
    tokens = list(b"ab")
    merges = []
    for _ in range(rng.randrange(40)):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if (
            merged_bytes := token_bytes[left] + token_bytes[right]
        ) not in token_bytes and len(merged_bytes) < 9:
            merges.append((left, right, len(token_bytes)))
            tokens.append(len(token_bytes))
            token_bytes.append(merged_bytes)
    automaton = compile_merges(token_bytes, merges, {})
    for _ in range(20):
        word = bytes(rng.choices(b"aab", k=rng.randrange(25)))
        assert automaton.encode(word) == apply_merges_sequentially(word, merges)


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(spark):
    rng = random.Random(5)
    parts = [
        *" \n\t\r\x1c\x85\xa0 　'sé比🚀1²<|>!",
        "  ",
        "'ll",
        " the",
        "<|endoftext|>",
        "́",
        "S",
        "’",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        "a" * 100_001,
        " " * 5000,
        "=" * 3001,
        "".join(rng.choices("acgt", k=50_000)),
    ]
    texts.append(
        " ".join(
            f"a{character}'s1{character}'t" for character in map(chr, range(0x3400))
        )
    )
    tokenizer = Tokenizer(spark)
    reference = LibraryTokenizer.from_file(vocabulary())
    encoded_df = make_documents_df(spark, texts).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    expected = [
        (n, reference.encode(text, add_special_tokens=False).ids, text)
        for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(encoded_df.withColumn("text", tokenizer.decode("ids")))
        == expected
    )


def test_decode_handles_invalid_token_ids(spark):
    reference = LibraryTokenizer.from_file(vocabulary())
    truncated_emoji_ids = reference.encode("🚀").ids[:1]
    rows = [(0, None), (1, [64, None, -1, 10**6, 65]), (2, truncated_emoji_ids)]
    ids_df = spark.createDataFrame(rows, "n int, ids array<int>")
    assert collect_sorted_tuples(
        ids_df.select("n", Tokenizer(spark).decode("ids"))
    ) == [(0, ""), (1, "ab"), (2, "�")]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_automaton(vocabulary("word_bpe_49k.json"))
