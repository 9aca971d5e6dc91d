"""Queries that run each corpus operator with its production parameters on a directory of the standard tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from sheetwright.llm import (
    byte_bpe,
    chat,
    exact_dedup,
    host_rules,
    language,
    mixing,
    page_diff,
    quality,
    simhash,
)
from sheetwright.llm.boosting import Forest
from sheetwright.llm.filter_audit import audit_filters, flag_documents
from sheetwright.llm.search import rank_documents
from sheetwright.llm.suffix_dedup import remove_repeated_passages
from sheetwright.llm.token_counts import count_tokens
from sheetwright.sources.tables import read_table

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = mixing.cycling_weights((5, 2, 1))
AUDITED_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouted",
    "D": "has_symbols",
    "E": "is_copy",
}

# Equivalent DuckDB queries, run against the same tables registered as views.
CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id,
           count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS all_turns,
           coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS replies
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(all_turns) AS turns_sha256,
       length(replies) AS loss_chars, sha256(replies) AS loss_sha256
FROM joined
"""

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), flagged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')
    ) AS failed
    FROM texts
), kinds AS (
    SELECT part, failed, quality = 1 AS is_good, toxic = 1 AS is_toxic, count(*) AS n
    FROM flagged LEFT JOIN labels USING (doc_id)
    GROUP BY ALL
), steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, filter_order[:step - 1], '') != failed AS is_gone
    FROM kinds, (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5)
)
SELECT part, filter_order, step,
       sum(if(NOT fails AND NOT is_gone, n, 0))::BIGINT AS kept,
       sum(if(fails AND NOT is_gone, n, 0))::BIGINT AS removed,
       sum(if(fails AND is_gone, n, 0))::BIGINT AS redundant,
       sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(fails AND NOT is_gone AND is_good, n, 0))::BIGINT AS good_lost,
       sum(if(fails AND NOT is_gone AND is_toxic, n, 0))::BIGINT AS toxic_lost,
       (sum(sum(if(fails AND NOT is_gone, n, 0))) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps
GROUP BY part, filter_order, step, letter
"""

REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS content, octet_length(content) AS n_bytes FROM documents
), repeats AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, content, unnest(range(n_bytes - 99)) AS start FROM texts)
    QUALIFY row_number() OVER (PARTITION BY content[start + 1:start + 100] ORDER BY doc_id, start) > 1
), gaps AS (
    SELECT doc_id, coalesce(lag(start) OVER (PARTITION BY doc_id ORDER BY start) + 100, 0) AS opens, start AS closes,
           is_repeat AND (opens = 0 OR opens < closes) AS precedes_span
    FROM (SELECT *, true AS is_repeat FROM repeats UNION ALL SELECT doc_id, n_bytes, false FROM texts)
)
SELECT doc_id, n_bytes, (n_bytes - sum(closes - opens))::BIGINT AS n_removed,
       count_if(precedes_span)::BIGINT AS n_spans,
       sha256(unhex(string_agg(hex(content[opens + 1:closes]), '' ORDER BY opens))) AS kept_sha256
FROM gaps JOIN texts USING (doc_id)
WHERE opens <= closes
GROUP BY doc_id, n_bytes
"""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms
    WHERE NOT is_item
    GROUP BY id, term
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
                         * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_docs // n_terms))) AS impact
    FROM postings, (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings)
), scores AS (
    SELECT id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    profiles = language.learn_language_profiles(docs.filter(~col("held_out")))
    return language.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def digest_conversations(turns_df: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and loss text parsed back from the formatted output."""
    formatted_df = chat.format_conversations(turns_df)
    parsed_cols = {
        "turns": chat.parse_turns(col("formatted")),
        "loss_text": chat.extract_loss_text(col("segments")),
    }
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return formatted_df.withColumns(parsed_cols).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "first_bad_turn",
        "complete",
        "valid",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words a corpus-sized mixture takes from each document, using at most three epochs."""
    plan_df = mixing.plan_mixture(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return plan_df.drop(*mixing.METADATA_COLUMNS)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the bytes decoded from them."""
    ranks = byte_bpe.load_ranks(
        resolve_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.encode_texts(
        read_table(spark, data_dir, "documents"), ranks, decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "aligned",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_copies(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and verdict. Documents have no URL, so the source is used as the host."""
    return host_rules.apply_host_rules(read_table(spark, data_dir, "documents"))


def train_quality_classifier(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier on the labels of 80% of the documents."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return quality.train_quality_classifier(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Labels of ``held_out`` documents are excluded from training."""
    scored_df = quality.score_quality(
        read_table(spark, data_dir, "documents"),
        train_quality_classifier(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return page_diff.extract_main_text(read_table(spark, data_dir, "pages"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_copies(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic documents that five filters remove from each source, for every filter order."""
    labels_by_doc = read_table(spark, data_dir, "labels").groupBy("doc_id")
    label_flags_df = labels_by_doc.agg(
        expr("any(quality = 1) AS is_good"), expr("any(toxic = 1) AS is_toxic")
    )
    flagged_df = flag_documents(read_table(spark, data_dir, "documents")).join(
        label_flags_df, "doc_id", "left"
    )
    fail_conditions = {name: col(flag) for name, flag in AUDITED_FILTERS.items()}
    return audit_filters(
        flagged_df,
        fail_conditions,
        {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")},
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans that duplicate at least 100 bytes of earlier text, and hash the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        expr(
            "aggregate(spans, 0L, (n, span) -> n + span.stop - span.start) AS n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _assign_fold(n_folds: int) -> Column:
    return (
        crc32(coalesce(col("doc_id").cast("string"), lit("")).cast("binary")) % n_folds
    )
