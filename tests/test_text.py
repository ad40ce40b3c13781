import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StopWordsRemover, Tokenizer

from tests.builders import post, posts
from tests.compare import collect_records, collect_sorted_tuples
from tickmood.functions.porter import stem
from tickmood.functions.text import (
    STOP_WORDS,
    clean_tokens,
    matched_terms,
    stemmed_words,
)
from tickmood.ml.cleaner import TextCleaner
from tickmood.sources.archive import Archive

# Examples from Porter's paper, at least one per rule, with the expected stem after all five steps.
PAPER_EXAMPLES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall
    hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit
    rational:ration valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic
    differentli:differ vileli:vile analogousli:analog vietnamization:vietnam predication:predic operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit
    sensibiliti:sensibl triplicate:triplic formative:form formalize:formal electriciti:electr electrical:electr
    hopeful:hope goodness:good revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop
    adjustable:adjust defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend
    adoption:adopt homologou:homolog communism:commun activate:activ angulariti:angular homologous:homolog
    effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control roll:roll
    generalizations:gener oscillators:oscil
"""
# Edge cases: short words, punctuation, the letter y, and words that later versions of the algorithm stem differently.
EDGE_EXAMPLES = """
    as:as 🚀s:🚀s ies:i rising!:rising! #prices:#price 100s:100 toying:toi yes:ye syzygy:syzygi opinion:opinion
    element:element possibly:possibli archaeology:archaeologi
"""

EXPECTED_TOKENS_BY_TEXT = {
    "The  Bitcoin is RISING!\n#BTC ": ["bitcoin", "rising!", "#btc"],
    "it's the, THE": ["the,"],
    "": [],
    " \t\r\n\x0b\x0c a": [],
    "buy\x0bbuy\x0csell": ["buy", "buy", "sell"],
    "a\u00a0b c\u3000d e\x1cf": ["a\u00a0b", "c\u3000d", "e\x1cf"],
    "ÉTÉ İSTANBUL ΟΔΟΣ": ["été", "i̇stanbul", "οδος"],
    "doings": ["doings"],
}


def make_posts_from_texts(spark, texts):
    return posts(spark, *(post("10:00", text) for text in texts))


def test_stems_match_porter_paper():
    expected = dict(
        pair.split(":") for pair in (PAPER_EXAMPLES + EDGE_EXAMPLES).split()
    )
    assert {word: stem(word) for word in expected} == expected


def test_stop_words_match_spark_defaults(spark):
    assert list(STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_stemmed_words_are_stems_of_clean_tokens(spark):
    cleaned_df = make_posts_from_texts(spark, EXPECTED_TOKENS_BY_TEXT).select(
        clean_tokens("text").alias("tokens"), stemmed_words("text").alias("words")
    )
    assert collect_records(cleaned_df) == [
        {"tokens": tokens, "words": list(map(stem, tokens))}
        for tokens in EXPECTED_TOKENS_BY_TEXT.values()
    ]


def test_clean_tokens_match_mllib(spark, sample):
    tokenized_df = Tokenizer(inputCol="text", outputCol="raw").transform(
        Archive(spark, sample).posts()
    )
    filtered_df = StopWordsRemover(inputCol="raw", outputCol="kept").transform(
        tokenized_df
    )
    for row in collect_records(
        filtered_df.select("kept", clean_tokens("text").alias("tokens"))
    ):
        assert row["tokens"] == [token for token in row["kept"] if token]


def test_lowercasing_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert make_posts_from_texts(spark, ["BITCOIN É"]).select(
            clean_tokens("text")
        ).first()[0] == ["bitcoin", "é"]
    finally:
        locale_class.setDefault(original_locale)


def test_long_text_is_cleaned_without_truncation(spark):
    words = (
        make_posts_from_texts(spark, ["the prices " * 100_000 + "falling"])
        .select(stemmed_words("text"))
        .first()[0]
    )
    assert words == ["price"] * 100_000 + ["fall"]


def test_keywords_match_whole_words(spark):
    expected = {
        "#Bitcoin, $BTC and bitcoin's": ["bitcoin", "btc"],
        "bitcoins bitcoin2x bitcoin_zuvo ébitcoin İbitcoin bitcoin比": [],
        "🚀BTC up": ["btc"],
    }
    matches_df = make_posts_from_texts(spark, expected).select(
        "text", matched_terms("text", ["BTC", "bitcoin"])
    )
    assert dict(matches_df.collect()) == expected


def test_phrases_require_all_words_and_tags_require_prefix(spark):
    expected = {
        "CASH is king, not #bitcoin": ["bitcoin cash"],
        "bitcoin cashes # btc btc $btc2 @Ann_2": [],
        "up#BTC,$$btc @ann": ["#btc", "$btc", "@ann"],
        "rising @bitcoin": [],
        "#rising #Bitcoin": ["#bitcoin rising"],
        "": [],
    }
    terms = ["bitcoin  cash", "#btc", "$BTC", "@Ann", "#bitcoin rising", "#BTC"]
    assert (
        dict(
            make_posts_from_texts(spark, expected)
            .select("text", matched_terms("text", terms))
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("terms", [[], [" "], ["btc/usd"], ["#"]])
def test_rejects_unmatchable_keywords(spark, terms):
    with pytest.raises(ValueError, match="words, tags or phrases"):
        matched_terms("text", terms)


def test_cleaner_round_trips_through_pipeline_save_and_load(spark, tmp_path):
    posts_df = make_posts_from_texts(spark, ["The prices are rising"])
    Pipeline(stages=[TextCleaner(outputCol="stems")]).fit(posts_df).save(
        str(tmp_path / "pipeline")
    )
    assert collect_sorted_tuples(
        PipelineModel.load(str(tmp_path / "pipeline")).transform(posts_df), "stems"
    ) == [(["price", "rise"],)]
