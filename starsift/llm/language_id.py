"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a language or document by descending frequency.
N-grams of one to three characters are extracted from each lower-cased, space-padded word, where a
word is a sequence of letters. Frequency ties are broken by code point order.
"""

from collections.abc import Collection, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from starsift.execution import spread
from starsift.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    concat_ranges,
    segment_sums,
    iter_text_slices,
)
from starsift.llm.frames import apply_text_udf, sanitize_text
from starsift.llm.words import code_points, letters

UNDETERMINED = "und"
MAX_PROFILE_ENTRIES = 1_000_000

Profiles = Mapping[str, Sequence[str]]

# Each n-gram is packed into one integer as three 21-bit code points, padded with zeros.
_SHIFTS = (42, 21, 0)


def learn_profiles(
    docs: DataFrame,
    profile_size: int = 400,
    text_col: str = "text",
    lang_col: str = "lang",
) -> Profiles:
    """Return each language's ``profile_size`` most frequent n-grams across all its documents.

    Rows with a null language or no letters are ignored, and repeated rows are counted each time.
    Profiles are sent to every task, so exceeding ``MAX_PROFILE_ENTRIES`` in total raises
    ``ValueError``.
    """
    labelled = spread(
        docs.select(col(lang_col).alias("lang"), col(text_col).alias("text"))
    )
    texts = labelled.dropna().select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    partial_counts = map_batches(
        texts, _count_by_language, "gram long, count long", passed=["lang"]
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    ranked = totals.select("lang", rank.alias("rank"), "gram").filter(
        col("rank") <= profile_size
    )
    entries = ranked.limit(MAX_PROFILE_ENTRIES + 1).collect()
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"Too many languages in {lang_col} for profiles of {profile_size} n-grams"
        )
    profiles: dict[str, list[str]] = {}
    for language, _, gram in sorted(entries):
        profiles.setdefault(language, []).append(_decode_ngram(gram))
    return profiles


def identify_languages(
    docs: DataFrame, profiles: Profiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile best matches the full text, and ``score``.

    The distance is the sum of the rank differences between the document's n-grams and the language
    profile. An n-gram missing from the profile costs the length of the longest profile. ``score``
    is one minus the distance divided by its maximum. Ties are broken by language name.

    The result is ``und`` with score 0 if the text is null or has no letters, or if there are no
    profiles. Rows are scored independently, without a shuffle. Existing columns with the output
    names are overwritten.
    """
    matcher = _ProfileMatcher(profiles)
    return apply_text_udf(
        spread(docs), text_col, matcher, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows whose predicted language is in ``languages``.

    By default, any language with a profile is allowed. Texts that have no letters or score below
    ``min_score`` are dropped.
    """
    allowed_languages = list(profiles if languages is None else languages)
    nested_docs = docs.select(struct("*").alias("row"))
    predictions = identify_languages(nested_docs, profiles, f"row.{text_col}")
    is_accepted = col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    return predictions.filter(is_accepted).select("row.*")


class _ProfileMatcher:
    """Matches each text to the closest language profile by out-of-place distance."""

    def __init__(self, profiles: Profiles):
        self.languages = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=1)
        self.grams = [
            np.fromiter(map(_encode_ngram, profiles[lang]), int)
            for lang in self.languages
        ]

    def __call__(self, texts: Sequence[str]) -> pa.StructArray:
        grams, doc_ranks, offsets = self._document_profiles(texts)
        encoded_grams = pa.array(grams).dictionary_encode()
        gram_ids = encoded_grams.indices.to_numpy()
        max_distances = np.diff(offsets) * self.size
        distances = np.full((len(self.languages) + 1, len(texts)), max_distances)
        for lang_distances, profile in zip(distances, self.grams):
            lang_ranks = pc.index_in(encoded_grams.dictionary, pa.array(profile))
            penalties = np.abs(
                lang_ranks.fill_null(2 * self.size).to_numpy()[gram_ids] - doc_ranks
            )
            lang_distances[:] = segment_sums(np.minimum(penalties, self.size), offsets)
        best_indices = np.where(
            max_distances > 0, distances.argmin(axis=0), len(self.languages)
        )
        scores = (max_distances - distances.min(axis=0)) / np.maximum(max_distances, 1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    def _document_profiles(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        doc_indices, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort(
            doc_indices * (counts.max(initial=0) + 1) - counts, kind="stable"
        )
        distinct_counts = np.bincount(doc_indices, minlength=len(texts))
        sizes = np.minimum(distinct_counts, self.size)
        top_idx = order[concat_ranges(lengths_to_offsets(distinct_counts)[:-1], sizes)]
        return (
            grams[top_idx],
            concat_ranges(np.zeros_like(sizes), sizes),
            lengths_to_offsets(sizes),
        )


def _count_by_language(batches: Batches) -> Batches:
    for batch in iter_text_slices(batches):
        labels = batch["lang"].dictionary_encode()
        lang_ids, grams, counts = _count_ngrams(
            batch["text"].to_pylist(), labels.indices.to_numpy()
        )
        languages = labels.dictionary.take(lang_ids)
        yield pa.record_batch({"lang": languages, "gram": grams, "count": counts})


def _count_ngrams(
    texts: Sequence[str], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group, returning group ids, codes and counts sorted by group and code."""
    codepoints, offsets = code_points([text.lower() for text in texts])
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    alphabet = np.concatenate(
        ([0, ord(" ")], unique_codepoints[letters()[unique_codepoints]])
    )
    # Encoding only the letters in use keeps the sort keys small, which halves the sort time.
    base = len(alphabet)
    key_dtype = np.int32 if (int(group_ids.max()) + 1) * base**3 < 1 << 31 else np.int64
    digit_lookup = np.ones(max(unique_codepoints[-1], ord(" ")) + 1, key_dtype)
    digit_lookup[alphabet[2:]] = np.arange(2, base)
    digits = digit_lookup.take(codepoints)

    group_prefixes = np.repeat(group_ids.astype(key_dtype) * base**3, np.diff(offsets))
    is_letter = digits > 1
    unigrams = group_prefixes + digits[:-1] * base**2
    bigrams = unigrams + digits[1:] * base
    trigrams = bigrams[:-1] + digits[2:]
    valid_keys = (
        unigrams[is_letter[:-1]],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    )
    keys, counts = np.unique(np.concatenate(valid_keys), return_counts=True)
    grams = sum(
        alphabet[keys // base**power % base] << _SHIFTS[2 - power] for power in range(3)
    )
    return (keys // base**3).astype(np.int64), grams, counts


def _encode_ngram(gram: str) -> int:
    return sum(ord(character) << shift for character, shift in zip(gram, _SHIFTS))


def _decode_ngram(code: int) -> str:
    return "".join(chr(code >> shift & 0x1FFFFF) for shift in _SHIFTS).rstrip("\0")
