"""Document-level language identification with a byte-level convolutional network trained on labelled documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tickmood.llm.batches import (
    lengths_to_offsets,
    releasing_memory,
    slices_by_bytes,
    use_small_batches,
)
from tickmood.llm.byte_network import (
    PADDING,
    ByteNetwork,
    split_into_windows,
    train_network,
)
from tickmood.llm.frames import create_literal_df

UNDETERMINED = "und"

# Low enough to keep a short text that quotes another language or contains foreign-language boilerplate.
MIN_SCORE = 0.4

_MAX_LANGUAGES = 2000
_SLICE_BYTES = 2 << 20
_IS_LETTER_BYTE = np.array(
    [bytes([byte]).isalpha() or 0x80 <= byte < PADDING for byte in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one class per entry in ``languages``. ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted language ``lang_pred`` and its ``score`` from 0 to 1.

        Every window of the text is classified. The score is the language's mean probability, with windows weighted by
        their number of letter bytes, so a multilingual text scores roughly the proportion of its main language. Ties
        are broken by language name. Null texts and texts without letters return ``und`` with score 0, as do all texts
        if the model is untrained.
        """
        if self.network is None:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        network = self.network
        class_names = np.array([*self.languages, UNDETERMINED], object)

        @releasing_memory
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict_proba = network.scorer()

            def score_texts(texts: pa.Array) -> np.ndarray:
                windows, window_counts = _to_byte_windows(texts)
                weighted_probs = predict_proba(windows) * _IS_LETTER_BYTE[windows].sum(
                    axis=1, keepdims=True
                )
                totals = np.add.reduceat(
                    weighted_probs, lengths_to_offsets(window_counts)[:-1]
                )
                return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

            for texts in batches:
                scores = np.vstack(
                    [
                        score_texts(texts[chunk])
                        for chunk in slices_by_bytes(texts, _SLICE_BYTES)
                    ]
                )
                letter_mask = (
                    pc.match_substring_regex(texts, r"\pL")
                    .fill_null(False)
                    .to_numpy(zero_copy_only=False)
                )
                predictions = pa.array(
                    class_names[np.where(letter_mask, scores.argmax(axis=1), -1)],
                    pa.string(),
                )
                yield pa.StructArray.from_arrays(
                    [predictions, scores.max(axis=1) * letter_mask],
                    ["lang_pred", "score"],
                )

        return arrow_udf(predict_batches, "lang_pred string, score double")(text)


def fit_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 20_000,
    excerpt_chars: int = 512,
    filters_per_width: int = 16,
    steps: int = 500,
    seed: int = 1,
) -> LanguageModel:
    """Train on the rows of ``labelled_df`` (``doc_id``, ``text``, ``lang``) that have a label and contain a letter.

    The network is fitted on at most ``sample_rows`` rows, stratified equally by language, using ``excerpt_chars``
    characters from a random offset in each. The sample depends on ids, texts and ``seed``, not on the partitioning.
    More languages need more filters and steps.
    """
    use_small_batches(labelled_df.sparkSession)
    valid_df = labelled_df.select("doc_id", "text", "lang").filter(
        col("lang").isNotNull()
    )
    counts_by_lang = dict(
        valid_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(counts_by_lang) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, so it cannot be a column of languages"
        )
    if not counts_by_lang:
        return LanguageModel((), None)

    rates = [
        {"lang": lang, "rate": sample_rows / len(counts_by_lang) / count}
        for lang, count in counts_by_lang.items()
    ]
    sample_hash = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(1 << 52))
    start = (
        pmod(sample_hash, greatest(length("text") - excerpt_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    sample = sorted(
        valid_df.join(
            broadcast(
                create_literal_df(
                    labelled_df.sparkSession, rates, "lang string, rate double"
                )
            ),
            "lang",
        )
        .filter((sample_hash / (1 << 52) < col("rate")) & has_letter("text"))
        .select(
            sample_hash.alias("draw"),
            "lang",
            substring("text", start, excerpt_chars).alias("excerpt"),
        )
        .orderBy("draw", "lang")
        .limit(sample_rows)
        .collect()
    )
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    windows, window_counts = _to_byte_windows(pa.array([row.excerpt for row in sample]))
    network = train_network(
        windows,
        np.repeat(labels, window_counts),
        len(languages),
        filters_per_width,
        steps,
        seed,
    )
    return LanguageModel(tuple(languages), network)


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score`` for its predicted language, with all columns unchanged.

    Null texts and texts without letters are dropped. If the model is untrained, all other rows are kept.
    """
    valid_df = docs_df.filter(has_letter("text"))
    return (
        valid_df
        if model.network is None
        else valid_df.filter(model.predict("text")["score"] >= min_score)
    )


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a letter in any script."""
    return col(text_col).rlike(r"\p{L}")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag a deterministic 25% of documents as the holdout set for measuring accuracy. Null ids are not held out."""
    return (crc32(col(id_col).cast("string")) % 4).eqNullSafe(2)


def _to_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return split_into_windows(
        pc.utf8_lower(texts.fill_null("")).cast(pa.binary()).to_pylist()
    )
