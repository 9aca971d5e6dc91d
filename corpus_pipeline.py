"""Build a tokenised training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard tables, and processes
the full output of the previous stage. All stages but the last preserve their input columns, whatever their names.
Every stage treats null text as empty, never truncates text on read, and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///tables hdfs:///out/tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from sheetwright import llm
from sheetwright.llm import queries
from sheetwright.session import session_builder
from sheetwright.sources.tables import read_table
from sheetwright.storage import materialize_step, scratch_scope

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless the session already sets a limit. Does not affect results.

    Texts are processed in chunks anyway, and each task holds several off-heap copies of its batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the documents and labels in ``sf_dir``.

    Rows are scored independently, so duplicates are all kept or all dropped. A score equal to the threshold passes.
    """
    _set_default_arrow_batch_size(spark)
    return llm.drop_low_quality(docs, queries.train_quality_classifier(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping a single row with the largest id."""
    return llm.drop_exact_copies(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping a single row with the smallest id in each cluster."""
    _set_default_arrow_batch_size(spark)
    return llm.drop_near_copies(docs, by_file=True)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row per document per epoch that samples it. One row per source may be truncated to fit the budget.

    Duplicate rows are merged into one document, and documents with no words are never sampled.
    """
    mixed_df = llm.apply_mixture(docs, llm.plan_mixture(docs, queries.SOURCE_WEIGHTS))
    return (
        mixed_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the ids decode back to the text. Duplicate rows, such as the epochs of one document,
    are each encoded. Other columns are dropped.
    """
    _set_default_arrow_batch_size(spark)
    ranks = llm.load_ranks(queries.resolve_tokenizer_path(queries.BYTE_BPE_RANKS_FILE))
    encoded_df = llm.encode_texts(docs, ranks, decode=True)
    round_trips = col("aligned") & (
        col("decoded") == coalesce("text", lit("")).cast("binary")
    )
    n_tokens = size("token_ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "source",
        "token_ids",
        n_tokens.alias("n_tokens"),
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is stored under ``spark.checkpoint.dir`` and reread.

    Once a stage's result is written, its scratch tables and the result of the stage before it are removed.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[n_stages - 1]
        return materialize_step(
            spark, name, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    with scratch_scope():
        run(
            session_builder("corpus-pipeline").getOrCreate(), args.tables
        ).write.parquet(args.output)


if __name__ == "__main__":
    main()
