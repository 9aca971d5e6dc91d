"""Tests for language profiles and rank distances against a pure-Python n-gram reference."""

import zlib
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sheetwright.llm import identify_languages, learn_language_profiles, queries
from tests.helpers import create_df, read_table_records, collect_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
)

ALPHABETS = {
    "aa": "aeioutns",
    "bb": "aeiouéèñ",
    "cc": "абвгдеж",
    "dd": "".join(map(chr, range(0x4E00, 0x5800))),
}


def build_ngram_profile(texts, size: int) -> list[str]:
    counts = Counter()
    for text in filter(None, texts):
        for word in "".join(c.lower()[0] if c.isalpha() else " " for c in text).split():
            counts.update(
                f" {word} "[i : i + n]
                for n in (1, 2, 3)
                for i in range(len(word) + 3 - n)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def find_nearest_language(text, profiles, size: int) -> tuple[str, float]:
    doc_profile = build_ngram_profile([text], size)
    penalty = max(size, *map(len, profiles.values()))
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else penalty
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, pytest.approx(1 - distance / (len(doc_profile) * penalty))


def test_profiles_and_predictions_match_reference(spark):
    labelled = [
        (prose(i, 300, letters), lang)
        for lang, letters in ALPHABETS.items()
        for i in range(3)
    ]
    labelled += [(text, "odd") for text in EDGE_CASE_TEXTS] + [
        (prose(9), None),
        ("123", "letterless"),
    ]
    docs = create_df(
        spark,
        [(i, text, lang, None) for i, (text, lang) in enumerate(labelled)],
        DOCUMENTS_SCHEMA,
    ).repartition(3)
    profiles = learn_language_profiles(docs, profile_size=80)
    assert profiles == {
        lang: build_ngram_profile(
            [text for text, label in labelled if label == lang], 80
        )
        for lang in [*ALPHABETS, "odd"]
    }
    predictions = collect_tuples(
        identify_languages(docs, profiles, document_size=50).orderBy("doc_id"),
        "lang_pred",
        "score",
    )
    assert predictions == [
        find_nearest_language(text, profiles, 50) for text, _ in labelled
    ]


def test_long_text_is_not_truncated(spark):
    profiles = {
        lang: build_ngram_profile([prose(0, 500, ALPHABETS[lang])], 300)
        for lang in ("aa", "cc")
    }
    text = prose(1, 20_000, ALPHABETS["aa"]) + " " + prose(2, 100_000, ALPHABETS["cc"])
    assert collect_tuples(
        identify_languages(create_documents_df(spark, [text]), profiles), "lang_pred"
    ) == [("cc",)]


def test_breaks_ties_alphabetically_and_returns_und_without_profiles(spark):
    docs = create_documents_df(spark, ["abc"])
    profile = build_ngram_profile(["abc"], 300)
    assert collect_tuples(
        identify_languages(docs, {"z": profile, "y": profile}), "lang_pred", "score"
    ) == [("y", 1.0)]
    assert collect_tuples(identify_languages(docs, {}), "lang_pred", "score") == [
        ("und", 0.0)
    ]


def test_rejects_label_column_exceeding_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_language_profiles(
            create_documents_df(spark, ["a", "b", "c"]), label="doc_id", max_languages=2
        )


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_table_records(medium_dir, "documents")
    }
    rows = collect_tuples(queries.document_languages(spark, medium_dir))
    assert len(rows) == len(true_labels)
    assert (
        fmean(
            true_labels[doc_id] == lang
            for doc_id, held_out, lang, _ in rows
            if held_out
        )
        >= 0.98
    )


def test_holds_out_a_quarter_by_crc32_without_label_leakage(spark, small_dir, tmp_path):
    docs = read_table_records(small_dir, "documents")
    rows = sorted(collect_tuples(queries.document_languages(spark, small_dir)))
    held_out = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs
    }
    assert [row[:2] for row in rows] == sorted(held_out.items())
    relabelled = [
        doc | {"lang": "aa"} if held_out[doc["doc_id"]] else doc for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert (
        sorted(collect_tuples(queries.document_languages(spark, str(tmp_path)))) == rows
    )
