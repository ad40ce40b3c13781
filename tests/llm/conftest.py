import math
import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """A synthetic corpus that exercises every operator, with nulls, duplicates, very long texts and fake secrets."""
    item = prose(1, 30)
    passage = prose(2, 80)
    long_text = prose(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Under the MIT license; under THE\nmit LICENSE, cc-by-nc cc by nc by nc. Apache License, Version 2.0",
        "under the the mit license, mit license under the, ÜNDER the mit license, apache license version 22",
        f"{long_text} Released under the MIT License. {item.upper()} token=Zx81abcdef",
        f"{passage} {' '.join(item.split()[:9])} <|endoftext|>  <|endoftext|>",
        f"{prose(4, 10)} {passage} {' '.join(item.split()[5:17])}, Short ITEM! lonely",
        *(f"{passage} {prose(seed, seed % 25)}" for seed in range(10, 40)),
        *[prose(5, 70)] * 30,
        "ab" * 400,
        "a" * 5000,
        "🚀 PassWord : 'abc' secret=\"hunter22\" API_KEY='"
        + "0123456789abcdef" * 2
        + "' AKIA"
        + "Q7" * 8
        + " AKIAQ7",
        "toKen=abcdefgh token=x=token=abcdefgh apikey:AKIA" + "0" * 24,
    ]
    docs = [
        (n * 7 - 20, text, "en" if n % 5 else None, [None, "a", "b"][n % 3])
        for n, text in enumerate(texts)
    ]
    items = [(3, item), (3, item), (10, item), (9, "short item"), (4, "lonely")]
    items += [(5, None), (6, "?!"), (7, prose(6, 12))]

    rng = random.Random(1)
    vectors = [[rng.choice([-0.5, 0.0, 0.26]) for _ in range(4)] for _ in range(90)]
    vectors[1:9] = [
        None,
        [],
        [1.0],
        [None] * 4,
        [math.nan] * 4,
        [math.inf, 0, 0, 0],
        [1e7, -1e7, 3, 1],
        [0.0] * 4,
    ]
    vectors[20], vectors[40] = None, [2e7, 1e7, -1, 0.3]
    article = "<nav>Menu</nav><article><h1>A &amp; B</h1><p>One\n two</p></article>"
    pages = [
        (1, None, article),
        (2, "http://a.test/x", None),
        (3, "::", ""),
        (4, "http://a.test/y", f"<p>{long_text}"),
    ]
    output_dir = tmp_path_factory.mktemp("odd_corpus")
    return write_corpus(
        output_dir,
        documents=docs,
        benchmark=items,
        embeddings=list(enumerate(vectors)),
        pages=pages,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_fits(monkeypatch, as_if_large):
    """Force the non-broadcast query plans, and salt join keys even when they have only a few rows."""
    for module in ("frames", "licenses"):
        monkeypatch.setattr(f"tickmood.llm.{module}.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("tickmood.llm.frames._ROWS_PER_SALT", 2)
