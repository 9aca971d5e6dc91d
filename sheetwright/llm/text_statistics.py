"""Language-agnostic, document-level text statistics for quality filtering."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetwright.llm import batches

_CHARACTER_KINDS = (
    "spaces",
    "capitals",
    "other_letters",
    "digits",
    "full_stops",
    "commas",
    "exclamations",
    "symbols",
)

STATISTIC_NAMES = (
    "n_chars",
    "n_words",
    "n_lines",
    *(f"share_{kind}" for kind in _CHARACTER_KINDS),
    "chars_per_word",
    "words_per_line",
    "share_short_words",
    "share_long_words",
    "share_distinct_words",
    "share_commonest_word",
    "share_doubled_words",
    "share_distinct_word_pairs",
    "share_distinct_lines",
)

_SHORT_WORD, _LONG_WORD = 3, 20


def character_kinds() -> np.ndarray:
    """Build a lookup table from code point to the index of its first matching category in ``_CHARACTER_KINDS``."""
    characters = batches.all_characters()
    masks = [
        predicate(characters)
        for predicate in (
            pc.utf8_is_space,
            pc.utf8_is_upper,
            pc.utf8_is_alpha,
            pc.utf8_is_numeric,
        )
    ]
    masks += [
        pc.is_in(characters, pa.array(punctuation, characters.type))
        for punctuation in (".。", ",;:，、", "!?！？")
    ]
    return np.select(
        list(map(batches.as_mask, masks)), range(len(masks)), len(masks)
    ).astype(np.uint8)


def compute_text_statistics(texts: pa.Array, kind_lookup: np.ndarray) -> np.ndarray:
    """Return one row per text, with columns in ``STATISTIC_NAMES`` order. Ratios with a zero denominator are 0."""
    n_texts = len(texts)
    n_kinds = len(_CHARACTER_KINDS)

    def sum_per_text(
        text_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, values, n_texts)

    n_chars = batches.char_lengths(texts)
    bin_indices = (np.arange(n_texts) * n_kinds).repeat(n_chars) + kind_lookup.take(
        batches.code_points(texts)
    )
    kind_counts = np.bincount(bin_indices, minlength=n_texts * n_kinds).reshape(
        n_texts, n_kinds
    )

    word_text_ids, word_codes, word_lengths = _dictionary_encode_parts(
        pc.ascii_split_whitespace(texts)
    )
    line_text_ids, line_codes, _ = _dictionary_encode_parts(
        pc.split_pattern(texts, "\n")
    )
    n_words = sum_per_text(word_text_ids)
    n_lines = sum_per_text(line_text_ids)

    distinct_word_text_ids, word_counts = _count_values_per_group(
        word_text_ids, word_codes
    )
    max_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_counts, distinct_word_text_ids, word_counts)
    bigram_ends = np.flatnonzero(word_text_ids[1:] == word_text_ids[:-1]) + 1
    bigram_codes = (
        pa.array(word_codes[bigram_ends - 1] << 32 | word_codes[bigram_ends])
        .dictionary_encode()
        .indices.to_numpy()
    )

    ratios = [
        *((kind_counts[:, kind], n_chars) for kind in range(n_kinds)),
        (sum_per_text(word_text_ids, word_lengths), n_words),
        (n_words, n_lines),
        (sum_per_text(word_text_ids, word_lengths <= _SHORT_WORD), n_words),
        (sum_per_text(word_text_ids, word_lengths >= _LONG_WORD), n_words),
        (sum_per_text(distinct_word_text_ids), n_words),
        (max_word_counts, n_words),
        (
            sum_per_text(
                word_text_ids[bigram_ends],
                word_codes[bigram_ends - 1] == word_codes[bigram_ends],
            ),
            n_words - 1,
        ),
        (
            sum_per_text(
                _count_values_per_group(word_text_ids[bigram_ends], bigram_codes)[0]
            ),
            n_words - 1,
        ),
        (sum_per_text(_count_values_per_group(line_text_ids, line_codes)[0]), n_lines),
    ]
    columns = [
        n_chars,
        n_words,
        n_lines,
        *(numerator / np.maximum(denominator, 1) for numerator, denominator in ratios),
    ]
    return np.column_stack(columns).astype(np.float32)


def _dictionary_encode_parts(
    parts: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent text index, dictionary code and length of each non-empty part."""
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    lengths = batches.char_lengths(encoded.dictionary).take(codes)
    return (
        pc.list_parent_indices(parts).to_numpy()[lengths > 0],
        codes[lengths > 0],
        lengths[lengths > 0],
    )


def _count_values_per_group(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id and occurrence count of each distinct (group, value) pair."""
    keys, counts = np.unique(group_ids << 32 | values, return_counts=True)
    return keys >> 32, counts
