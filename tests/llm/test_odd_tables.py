"""Tests for every document operator and pipeline stage on empty and edge-case tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, create_map, lit

import corpus_pipeline
from sheetwright import llm, storage
from sheetwright.llm import exact_dedup, host_rules, queries
from sheetwright.llm.documents import join_decisions, row_key
from sheetwright.sources.tables import read_table
from sheetwright.storage import materialize, scratch_folder
from tests.helpers import create_df, collect_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    get_tokenizer_path,
    split_on_whitespace,
)

# Names that collide with the operators' output and intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "Score predicted lang_pred n_tokens token_ids decoded kept size taken row row_key _key _salt part content spans "
    "word bits a.b c`d"
).split()


def round_trip(docs):
    ranks = llm.load_ranks(get_tokenizer_path(queries.BYTE_BPE_RANKS_FILE))
    return llm.decode_tokens(llm.encode_texts(docs, ranks), ranks)


def classify(docs):
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    return llm.score_quality(docs, llm.train_quality_classifier(docs, labels_df))


OPERATORS = {
    "languages": lambda docs: llm.identify_languages(
        docs, llm.learn_language_profiles(docs)
    ),
    "token counts": lambda docs: llm.count_tokens(
        docs, get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    ),
    "mixing": lambda docs: llm.plan_mixture(docs, queries.SOURCE_WEIGHTS),
    "byte-level BPE": round_trip,
    "exact copies": llm.find_exact_copies,
    "host rules": llm.apply_host_rules,
    "classifier": classify,
    "near copies": llm.find_near_copies,
    "filter flags": llm.flag_documents,
    "repeated passages": llm.remove_repeated_passages,
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (i, text, "en", "web")
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 200_000)])
    ]
    rows += [
        (None, None, None, None),
        (None, prose(1), None, None),
        *[(-(2**63), prose(2), "", "")] * 2,
    ]
    # Synthetic row whose text is invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 99L, string(X'636166E9206F6B'), 'en', 'web'")
    docs = (
        create_df(spark, rows, DOCUMENTS_SCHEMA)
        .union(invalid_utf8_df)
        .withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
    )
    return materialize(
        docs.withColumn("tags", create_map(lit("a"), lit(1))), "odd-documents"
    )


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return materialize(odd_docs.limit(0), "no-documents")


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, name):
    result_df = OPERATORS[name](odd_docs)
    n_duplicates_merged = name == "mixing"
    assert (
        len(result_df.drop("text").collect()) == odd_docs.count() - n_duplicates_merged
    )
    assert max(Counter(map(str.lower, result_df.columns)).values()) == 1
    assert OPERATORS[name](no_docs).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns(
    spark, small_dir, odd_docs, no_docs, name, stage
):
    result_df = materialize(stage(spark, odd_docs, small_dir), name)
    assert result_df.dtypes == odd_docs.dtypes
    assert set(
        collect_tuples(result_df.drop("doc_id", "text", "lang", "source", "tags"))
    ) == {("mine",) * len(CONFLICTING_COLUMNS)}
    assert stage(spark, no_docs, small_dir).collect() == []


def test_final_stage_encodes_every_row_and_flags_invalid_utf8(
    spark, small_dir, odd_docs, no_docs
):
    encoded_rows = collect_tuples(
        corpus_pipeline.encode_tokens(spark, odd_docs, small_dir),
        "doc_id",
        "round_trips",
    )
    assert len(encoded_rows) == odd_docs.count()
    assert [doc_id for doc_id, round_trips in encoded_rows if not round_trips] == [99]
    assert corpus_pipeline.encode_tokens(spark, no_docs, small_dir).collect() == []


def test_each_stage_consumes_previous_stage_output(
    spark, small_dir, tmp_path, monkeypatch
):
    def collect_ids(df) -> set[int]:
        return {doc_id for (doc_id,) in collect_tuples(df, "doc_id")}

    source_df = read_table(spark, small_dir, "documents")
    data_dir = str(tmp_path)
    near_duplicates_df = source_df.withColumns(
        {"doc_id": col("doc_id") + 10**6, "text": concat("text", lit(" again"))}
    )
    source_df.union(near_duplicates_df).write.parquet(f"{data_dir}/documents.parquet")
    read_table(spark, small_dir, "labels").write.parquet(f"{data_dir}/labels.parquet")

    docs = read_table(spark, data_dir, "documents")
    high_quality_df = docs.where(
        col("doc_id").isin(
            collect_ids(queries.quality_scores(spark, data_dir).where("predicted = 1"))
        )
    )
    exact_deduped_df = high_quality_df.where(
        col("doc_id").isin(
            collect_ids(
                high_quality_df.groupBy("text").agg(F.max("doc_id").alias("doc_id"))
            )
        )
    )
    near_deduped_df = exact_deduped_df.where(
        col("doc_id").isin(
            collect_ids(
                llm.find_near_copies(exact_deduped_df).where("doc_id = component_id")
            )
        )
    )
    planned_word_counts = Counter(
        dict(
            collect_tuples(
                llm.plan_mixture(near_deduped_df, queries.SOURCE_WEIGHTS),
                "doc_id",
                "taken",
            )
        )
    )
    assert (
        docs.count()
        > high_quality_df.count()
        > exact_deduped_df.count()
        > near_deduped_df.count()
    )

    labels_by_folder = {}

    def record_scratch_folder(session, label: str) -> str:
        labels_by_folder[folder := scratch_folder(session, label)] = label
        return folder

    monkeypatch.setattr(storage, "scratch_folder", record_scratch_folder)
    encoded_df = corpus_pipeline.run(spark, data_dir)
    word_counts = Counter()
    assert [
        label for folder, label in labels_by_folder.items() if storage.exists(folder)
    ] == ["byte_bpe"]
    decoded_df = llm.decode_tokens(
        encoded_df, llm.load_ranks(get_tokenizer_path(queries.BYTE_BPE_RANKS_FILE))
    )
    for doc_id, text in collect_tuples(decoded_df, "doc_id", "decoded"):
        word_counts[doc_id] += len(split_on_whitespace(text.decode()))
    assert word_counts == planned_word_counts


def test_native_operators_do_not_use_python_workers(spark, small_dir, capsys):
    docs = read_table(spark, small_dir, "documents")
    turns_df = read_table(spark, small_dir, "conversations")
    for df in (
        exact_dedup.build_chunk_store(docs),
        host_rules.compute_document_metrics(docs),
        llm.format_conversations(turns_df),
    ):
        df.explain()
        assert not re.search(
            "Python|Arrow|Pandas|RDD|SinglePartition|Cartesian|NestedLoop",
            capsys.readouterr().out,
        )


def test_join_decisions_shuffles_documents_once(spark, small_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = read_table(session, small_dir, "documents")
    key = row_key("doc_id", "text")
    join_decisions(
        docs, key, materialize(docs.select(key.alias("row_key")), "decisions")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


@pytest.mark.parametrize("name", ["languages", "token counts", "classifier"])
def test_scoring_uses_one_arrow_udf_step_and_no_shuffle(odd_docs, capsys, name):
    OPERATORS[name](odd_docs).explain()
    assert re.findall("ArrowEvalPython|Exchange", capsys.readouterr().out) == [
        "ArrowEvalPython"
    ]
