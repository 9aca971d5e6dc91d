"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent n-grams of one to three characters in descending order of frequency. N-grams are
extracted from runs of letters, lowercased and padded with a space on each side. Frequency ties are broken by length
and then by code points, both ascending.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from sheetwright.llm import batches
from sheetwright.llm.documents import string_column

UNDETERMINED = "und"

Profiles = Mapping[str, Sequence[str]]

# An n-gram is stored as its code points bit-packed into a single integer.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")

_PREDICTION_SCHEMA = (
    StructType().add("lang_pred", StringType()).add("score", DoubleType())
)


def learn_language_profiles(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    profile_size: int = 1000,
    max_languages: int = 1000,
) -> Profiles:
    """Build a profile for each language from the n-gram counts of all its texts. The result is JSON-serializable.

    Rows with a null label, a null text or no letters are ignored, and duplicate rows are each counted. Empty input
    yields no profiles. To bound the result size, more than ``max_languages`` distinct labels raise ``ValueError``.
    """
    labelled = docs.select(
        string_column(label).alias("lang"), batches.sanitize_utf8(text).alias("text")
    )
    get_letter_table = batches.cache_per_worker(docs.sparkSession, _build_letter_table)

    def count_by_language(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            labels, texts = batch["lang"], batch["text"]
            slices = batches.iter_slices(batches.byte_lengths(texts))
            partial_counts = pa.concat_tables(
                _count_ngrams_by_label(labels[rows], texts[rows], get_letter_table())
                for rows in slices
            )
            yield from partial_counts.group_by(
                ["lang", "gram"], use_threads=False
            ).aggregate([("n", "sum")]).to_batches()

    counts = labelled.dropna(subset="lang").mapInArrow(
        count_by_language, "lang string, gram long, n_sum long"
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives all n-grams of a language.
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n_sum").alias("n"))
    ranked = totals.withColumn("rank", row_number().over(frequency_window)).filter(
        col("rank") <= profile_size
    )
    sorted_grams = sort_array(collect_list(struct("rank", "gram")))["gram"]
    profiles = (
        ranked.groupBy("lang").agg(sorted_grams).orderBy("lang").take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"{label!r} holds more than {max_languages} languages")
    return {
        language: [_unpack_ngram(gram) for gram in grams]
        for language, grams in profiles
    }


def identify_languages(
    docs: DataFrame, profiles: Profiles, text: str = "text", document_size: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the language closest to the full text's top ``document_size`` n-grams, and ``score``.

    The distance sums each n-gram's rank difference from the language profile, or the length of a full profile if the
    n-gram is missing. The score ranges from 1 for identical profiles to 0 for no overlap. Ties go to the language that
    sorts first. Null texts, texts without letters, and all texts when there are no profiles get ``und`` and 0. Rows
    are scored independently, without a shuffle; existing columns with these two names are replaced. Duplicate rows
    are preserved, and empty input yields empty output.
    """
    profile_lists = {language: list(grams) for language, grams in profiles.items()}
    get_matcher = batches.cache_per_worker(
        docs.sparkSession, _ProfileMatcher, profile_lists, document_size
    )
    predict_udf = batches.text_udf(
        lambda texts: get_matcher().predict(texts), _PREDICTION_SCHEMA
    )
    return batches.with_struct_fields(
        docs, predict_udf(batches.sanitize_utf8(text)), _PREDICTION_SCHEMA
    )


class _ProfileMatcher:
    def __init__(self, profiles: Profiles, document_size: int):
        self._letters = _build_letter_table()
        self._languages = sorted(profiles)
        self._document_size = document_size
        self._penalty = max([document_size, *map(len, profiles.values())])
        self._profiles = [
            pa.array(map(_pack_ngram, profiles[language]), pa.int64())
            for language in self._languages
        ]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        n_texts = len(texts)
        text_ids, grams, ranks = self._document_profiles(texts)
        encoded_grams = pa.array(grams).dictionary_encode()
        max_distance = np.bincount(text_ids, minlength=n_texts) * self._penalty
        best_language = np.full(n_texts, UNDETERMINED, object)
        min_distance = np.full(n_texts, np.inf)
        for language, profile in zip(self._languages, self._profiles):
            profile_ranks = (
                pc.index_in(encoded_grams.dictionary, profile)
                .fill_null(-1)
                .take(encoded_grams.indices)
                .to_numpy()
            )
            distance = np.bincount(
                text_ids,
                np.where(
                    profile_ranks < 0, self._penalty, np.abs(profile_ranks - ranks)
                ),
                n_texts,
            )
            is_closer = (distance < min_distance) & (max_distance > 0)
            best_language[is_closer], min_distance[is_closer] = (
                language,
                distance[is_closer],
            )
        score = np.clip(1 - min_distance / np.maximum(max_distance, 1), 0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(best_language, pa.string()), score], _PREDICTION_SCHEMA.names
        )

    def _document_profiles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, n-gram, rank) arrays for the most frequent n-grams of each text."""
        text_ids, grams, counts = _count_ngrams(
            texts, np.arange(len(texts)), self._letters
        )
        order = np.argsort((text_ids << 32) - counts, kind="stable")
        sizes = np.bincount(text_ids)
        ranks = np.arange(len(order)) - batches.lengths_to_offsets(sizes)[:-1].repeat(
            sizes
        )
        in_top_k = ranks < self._document_size
        return text_ids[order[in_top_k]], grams[order[in_top_k]], ranks[in_top_k]


def _count_ngrams_by_label(
    labels: pa.Array, texts: pa.Array, letter_table: np.ndarray
) -> pa.Table:
    encoded_labels = labels.dictionary_encode()
    group_ids, grams, counts = _count_ngrams(
        texts, encoded_labels.indices.to_numpy(), letter_table
    )
    return pa.table(
        {"lang": encoded_labels.dictionary.take(group_ids), "gram": grams, "n": counts}
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, letter_table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (group id, n-gram, count) arrays, ordered within each group by n-gram length and code points.

    Only the trigram at each position is counted, encoded as an integer whose digits are the group id and three letters
    of the slice's own alphabet. Shorter n-grams are trigram prefixes, so their counts are sums over adjacent keys.
    """
    lengths = batches.char_lengths(texts)
    offsets = batches.lengths_to_offsets(lengths)
    code_points = np.insert(
        letter_table.take(batches.code_points(texts)),
        np.append(offsets, offsets[-1]),
        _SPACE,
    )
    is_present = np.bincount(code_points) > 0
    alphabet = np.flatnonzero(is_present)
    base = int(is_present.sum())
    key_type = np.int32 if len(texts) * base**3 < 2**31 else np.int64
    digits = (
        (np.cumsum(is_present) - 1).astype(key_type).take(code_points)
    )  # Digit 0 encodes a space
    trigrams = (digits[:-2] * base + digits[1:-1]) * base + digits[2:]
    keys, counts = np.unique(
        (group_ids.astype(key_type) * base**3).repeat(lengths + 1) + trigrams,
        return_counts=True,
    )

    results_by_length = []
    for length in (3, 2, 1):
        key_groups, *key_digits = np.unravel_index(keys, (len(texts), *[base] * length))
        in_word = (
            key_digits[0] + key_digits[1] if length == 2 else key_digits[length // 2]
        ) > 0
        grams = reduce(
            lambda acc, code_point: acc << _CODE_POINT_BITS | code_point,
            (alphabet[digit] for digit in key_digits),
        )
        results_by_length.insert(
            0, (key_groups[in_word], grams[in_word], counts[in_word])
        )
        prefix_starts = np.flatnonzero(np.diff(keys // base, prepend=-1))
        keys = keys[prefix_starts] // base
        counts = np.add.reduceat(counts, prefix_starts)
    return tuple(map(np.concatenate, zip(*results_by_length)))


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps each letter to its lowercase form and every other code point to a space."""
    characters = batches.all_characters()
    return batches.code_points(
        pc.if_else(pc.utf8_is_alpha(characters), pc.utf8_lower(characters), " ")
    )


def _pack_ngram(gram: str) -> int:
    return reduce(lambda acc, char: acc << _CODE_POINT_BITS | ord(char), gram, 0)


def _unpack_ngram(packed: int) -> str:
    prefix, code_point = divmod(packed, 1 << _CODE_POINT_BITS)
    return (_unpack_ngram(prefix) if prefix else "") + chr(code_point)
