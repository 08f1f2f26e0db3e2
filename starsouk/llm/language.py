"""Language identification using rank-order n-gram profiles.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most
frequent letter n-grams. A document's distance to a language is the sum, over the n-grams in the
document's profile, of their rank differences between the two profiles, with a fixed penalty for
n-grams missing from the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from starsouk.llm.batches import (
    limit_arrow_batch_size,
    map_texts,
    struct_array,
    text_slices,
)
from starsouk.llm.characters import WORD_BOUNDARY, letter_code_points
from starsouk.llm.corpus import repartition_if_small
from starsouk.operators.ranking import top_n_per_key

UNDETERMINED = "und"
DOCUMENT_PROFILE_SIZE = 300
LANGUAGE_PROFILE_SIZE = 1000
MAX_LANGUAGES = 1000
MIN_FIT = 0.1

# Three 21-bit code points pack into one integer, which sorts n-grams by length, then alphabetically.
_MAX_NGRAM_LENGTH = 3
_CODE_POINT_BITS = 21
_NO_NGRAM = 0

PREDICTION_SCHEMA = "lang string, score double, fit double"


def _extract_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the within-word n-grams starting at each position of :func:`letter_code_points`."""
    padded = np.append(code_points, [WORD_BOUNDARY, WORD_BOUNDARY]).astype(np.int64)
    first = padded[:-2]
    second = padded[1:-1]
    third = padded[2:]
    bigrams = first << _CODE_POINT_BITS | second
    ngrams = np.empty((len(code_points), _MAX_NGRAM_LENGTH), np.int64)
    ngrams[:, 0] = first * (first != WORD_BOUNDARY)
    ngrams[:, 1] = bigrams * ((first != WORD_BOUNDARY) | (second != WORD_BOUNDARY))
    ngrams[:, 2] = (bigrams << _CODE_POINT_BITS | third) * (second != WORD_BOUNDARY)
    return ngrams


def _count_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, counts = np.unique(ngrams, return_counts=True)
    first_valid = np.searchsorted(distinct, _NO_NGRAM, "right")
    return distinct[first_valid:], counts[first_valid:]


def _count_ngrams_per_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded_langs = batch["lang"].dictionary_encode()
        for lang_index, lang in enumerate(encoded_langs.dictionary):
            texts = batch["text"].filter(encoded_langs.indices.to_numpy() == lang_index)
            for chunk in text_slices(texts):
                ngrams, counts = _count_ngrams(
                    _extract_ngrams(letter_code_points(chunk.to_pylist())[0])
                )
                columns = {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams,
                    "n": counts,
                }
                yield pa.record_batch(columns)


def build_language_profiles(
    docs: DataFrame, profile_size: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Return each language's most frequent n-grams across its documents as ``(lang, gram, rank)``.

    Rows with a null ``lang`` or ``text`` are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by length, shortest first, then alphabetically.
    """
    limit_arrow_batch_size()
    labelled = repartition_if_small(docs).select("lang", "text").dropna()
    counts = labelled.mapInArrow(
        _count_ngrams_per_language, "lang string, gram bigint, n bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return top_n_per_key(
        totals, ["lang"], [desc("n"), "gram"], profile_size, "rank"
    ).drop("n")


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier based on n-gram profiles.

    ``ranks[g, n]`` is the rank of ``grams[g]`` in ``languages[n]``, or -1 if it is absent.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    penalty: int

    def _distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance to each language, normalised to the range 0 to 1."""
        rows = np.minimum(np.searchsorted(self.grams, profile), len(self.grams) - 1)
        ranks = self.ranks[rows]
        is_present = (ranks >= 0) & (self.grams[rows] == profile)[:, None]
        rank_diffs = np.minimum(
            np.abs(ranks - np.arange(len(profile))[:, None]), self.penalty
        )
        return np.where(is_present, rank_diffs, self.penalty).sum(axis=0) / (
            len(profile) * self.penalty
        )

    def _classify(self, ngrams: np.ndarray) -> tuple[str, float, float]:
        distinct, counts = _count_ngrams(ngrams)
        if not len(distinct) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        distances = self._distances(
            distinct[np.argsort(-counts, kind="stable")[:DOCUMENT_PROFILE_SIZE]]
        )
        nearest, second_nearest = sorted([*distances.tolist(), 1.0])[:2]
        margin = 1 - nearest / second_nearest if second_nearest else 0.0
        return self.languages[distances.argmin()], margin, 1 - nearest

    def _classify_batch(self, texts: pa.Array) -> pa.Array:
        code_points, offsets = letter_code_points(texts.to_pylist())
        lang, score, fit = zip(
            *map(self._classify, np.split(_extract_ngrams(code_points), offsets[1:-1]))
        )
        return struct_array(
            lang=pa.array(lang), score=np.array(score), fit=np.array(fit)
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang``, plus a ``score`` and ``fit`` from 0 to 1.

        ``score`` is the relative margin over the second-nearest language. A tie scores 0 and is
        broken by language name. ``fit`` is 1 if the profiles are equal and 0 if they share no
        n-gram. A null text, a text without letters or an empty model gives ``und`` with both values
        set to 0. Texts are never truncated.
        """
        return map_texts(text, PREDICTION_SCHEMA, lambda: self._classify_batch)


def load_profiles(
    profiles: DataFrame, profile_size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageModel:
    """Collect the output of :func:`build_language_profiles` into a model.

    The table may hold at most :data:`MAX_LANGUAGES` full profiles.
    """
    table = profiles.limit(MAX_LANGUAGES * profile_size + 1).toArrow()
    if len(table) > MAX_LANGUAGES * profile_size:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    languages, columns = np.unique(table["lang"].to_numpy(), return_inverse=True)
    ngrams, rows = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[rows, columns] = table["rank"].to_numpy() - 1
    return LanguageModel(tuple(languages), ngrams, ranks, profile_size)


def train_language_model(
    docs: DataFrame, profile_size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of all documents."""
    return load_profiles(build_language_profiles(docs, profile_size), profile_size)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: Iterable[str] | None = None,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Keep rows whose text matches one of ``allowed_languages``, by default any in the model.

    Null texts, texts without letters and texts in an unknown script are dropped. Rows are not
    modified or deduplicated, only ``text`` is read, and empty input gives empty output.
    """
    prediction = model.predict("text")
    languages = list(
        model.languages if allowed_languages is None else allowed_languages
    )
    return docs.filter(
        prediction["lang"].isin(languages) & (prediction["fit"] >= min_fit)
    )
