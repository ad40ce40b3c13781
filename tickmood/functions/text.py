"""Tokenization and stemming of post text, shared by training and scoring."""

import functools
import operator
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    collate,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from tickmood.functions import porter

# Serialize the stemmer with the task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(porter)

# The 181 default English stop words of Spark's StopWordsRemover.
STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
    herself it its itself they them their theirs themselves what which who whom this that these those am is are
    was were be been being have has had having do does did doing a an the and but if or because as until while
    of at by for with about against between into through during before after above below to from up down in out
    on off over under again further then once here there when where why how all any both each few more most
    other some such no nor not only own same so than too very s t can will just don should now i'll you'll he'll
    she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've
    you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
    shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's what's when's where's
    who's why's would
    """.split())

# Matches a word with an optional hashtag, cashtag or mention prefix.
_PREFIXED_WORD_PATTERN = r"[#$@]?[\p{L}\p{N}_]+"


def lower_case(text: Column | str) -> Column:
    """Lowercase ``text`` using Unicode rules; plain ``lower`` depends on the executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def tokenize(text: Column | str) -> Column:
    """Lowercase ``text`` and split it on each ASCII whitespace character, preserving punctuation."""
    return split(regexp_replace(lower_case(text), r"[\t-\r]", " "), " ")


def remove_stop_words(tokens: Column) -> Column:
    """Drop empty tokens and stop words, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin("", *STOP_WORDS))


def clean_tokens(text: Column | str) -> Column:
    """Tokenize ``text`` and remove stop words, without stemming. Return an empty array if no tokens remain."""
    return remove_stop_words(tokenize(text))


def stemmed_words(text: Column | str) -> Column:
    """Return the Porter stem of each token in ``clean_tokens(text)``.

    Spark has no built-in stemmer, so this uses an Arrow UDF. It takes whole strings, which transfer to Python three
    times as fast as token arrays. Arrow kernels do the tokenization, and Python stems each distinct token only once.
    """

    def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        excluded_tokens = {"", *STOP_WORDS}
        cached_stem = functools.lru_cache(maxsize=1 << 16)(
            lambda token: None if token in excluded_tokens else porter.stem(token)
        )
        for texts in batches:
            tokens = pc.ascii_split_whitespace(texts.fill_null(""))
            encoded = tokens.flatten().dictionary_encode()
            stems = pa.array(
                map(cached_stem, encoded.dictionary.to_pylist()), pa.string()
            ).take(encoded.indices)
            valid_mask = pa.concat_arrays(
                [pa.array([0], pa.int32()), stems.is_valid().cast(pa.int32())]
            )
            yield pa.ListArray.from_arrays(
                pc.cumulative_sum(valid_mask).take(tokens.offsets), stems.drop_null()
            )

    return arrow_udf(stem_batches, ArrayType(StringType()))(lower_case(text))


def matched_terms(text: Column | str, terms: Iterable[str]) -> Column:
    """Return the ``terms`` that match ``text``, lowercased and sorted in ascending order.

    A term matches if all its space-separated parts occur as words in the text, in any order. A word is a maximal run of
    Unicode letters, numbers and underscores, so "bitcoin" matches "#Bitcoin" but not "bitcoins". A part that starts
    with #, $ or @ only matches a word with the same prefix.
    """
    if isinstance(terms, str):
        terms = [terms]
    normalized_terms = sorted({" ".join(term.lower().split()) for term in terms})
    if not normalized_terms or not all(
        re.fullmatch(r"[#$@]?\w+", part)
        for term in normalized_terms
        for part in term.split(" ")
    ):
        raise ValueError(
            f"expected one or more words, tags or phrases to track, got {normalized_terms}"
        )

    def find_matches(words: Column) -> Column:
        def contains_part(part: str) -> Column:
            prefixes = [""] if part[0] in "#$@" else ["", *"#$@"]
            return functools.reduce(
                operator.or_,
                (words.contains(f" {prefix}{part} ") for prefix in prefixes),
            )

        match_exprs = (
            when(
                functools.reduce(operator.and_, map(contains_part, term.split())), term
            )
            for term in normalized_terms
        )
        return array_compact(array(*match_exprs))

    # Extract words first, because lowercasing can insert a combining mark that would split a word.
    normalized_text = lower_case(
        concat_ws(
            " ",
            lit(""),
            regexp_extract_all(text, lit(_PREFIXED_WORD_PATTERN), 0),
            lit(""),
        )
    )
    # Bind the text to a lambda variable so that it is evaluated once instead of once per part.
    return transform(array(normalized_text), find_matches)[0]
