"""Mix data sources according to target weights, with exact word counts.

Each document gets a sampling hash. Each source is range-sorted by that hash, a distributed prefix sum counts the words
preceding each document, and the source is cut off where its budget is exhausted. A budget larger than the source takes
full epochs first. No step collects a whole source, or the list of sources, in one place.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from sheetwright.functions.fragments import identifier
from sheetwright.llm.documents import (
    WORD_PATTERN,
    join_decisions,
    row_key,
    string_column,
    text_or_empty,
)
from sheetwright.llm.key_filter import KeyFilter
from sheetwright.operators.joins import lookup_join, salted_lookup
from sheetwright.operators.ordering import (
    RunningAggregate,
    add_row_id,
    with_running_aggregates,
)
from sheetwright.storage import materialize, materialize_with_count

# Plan columns that only ``apply_mixture`` needs.
METADATA_COLUMNS = ("row_key", "n_rows", "seed")

# Takes one row per source, with ``source`` and ``source_size``, and adds ``weight``.
WeightingFn = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightingFn:
    """Return a function that assigns weights by source name. Unlisted sources are excluded from the mixture."""

    def add_weights(sources: DataFrame) -> DataFrame:
        pairs = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            pairs, "source string, weight double"
        )
        return lookup_join(sources, weights_df, ["source"], "left")

    return add_weights


def cycling_weights(weights: Sequence[float]) -> WeightingFn:
    """Return a function that assigns weights round-robin to the sources in code point order, with null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_id(
            sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
        )
        weight = lit(list(map(float, weights)))[(col("row_id") - 1) % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mixture(
    docs: DataFrame,
    weighting_fn: WeightingFn,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each document's id, ``size`` in words, ``source_size``, source ``target``, and number of words ``taken``.

    A budget of ``share`` times the total word count is split across sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed. Targets are rounded to whole words, so at
    most one document per source is truncated. The remaining columns are ``source`` and ``METADATA_COLUMNS``. The
    result is deterministic for a given seed, regardless of partitioning.

    A null text has size 0, and null is a valid source. Sources with a null or non-positive weight are excluded. Rows
    are deduplicated on id, text and source. Other columns are ignored, and empty input yields empty output.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError(
            "The share must not be negative, and max_epochs must be positive"
        )
    doc_sizes = docs.select(
        row_key(doc_id, text, source).alias("row_key"),
        string_column(source).alias("source"),
        regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows")), "sizes"
    )
    doc_sizes = doc_sizes.withColumn("seed", lit(seed)).withColumn(
        "draw", _sampling_hash()
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    targets = compute_source_targets(
        materialize(weighting_fn(sources), "weights"), share, max_epochs
    )
    with_offsets = with_running_aggregates(
        doc_sizes,
        ["draw", "row_key"],
        ["source"],
        {"ahead": RunningAggregate("sum", "size")},
    )

    budget = least(F.round("target"), floor(col("source_size") * max_epochs)).cast(
        "long"
    )
    remaining_budget = expr("budget % nullif(source_size, 0) - coalesce(ahead, 0)")
    full_epochs = expr("coalesce(budget div nullif(source_size, 0), 0)")
    sampled_words = full_epochs * col("size") + least(
        "size", greatest(remaining_budget, lit(0))
    )
    plan = salted_lookup(
        with_offsets, targets.withColumn("budget", budget), ["source"], salt_by="draw"
    )
    id_col = col("row_key.id").alias(doc_id)
    return plan.select(
        id_col,
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        *METADATA_COLUMNS,
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    Each iteration caps the sources that reach their limit at the current words per unit of weight, which raises that
    rate for the remaining sources. The loop ends when no further source is capped.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_rate = (
            (total_words * share - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_rate <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_rate


def apply_mixture(
    docs: DataFrame,
    plan: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Apply a ``plan_mixture`` plan to its documents, returning one row per sampled copy with the input columns.

    If a budget ends mid-document, that copy's text is truncated after the last sampled word. Documents without words
    are never sampled. Most rows avoid a shuffle: each source's plan reduces to a number of full epochs and a cutoff
    hash, and a row's hash can be recomputed. Only rows at a cutoff and duplicate rows are joined to the plan.
    """
    plan = materialize(
        plan.filter("size > 0").select("source", "size", "taken", *METADATA_COLUMNS),
        "mixture",
    )
    cutoff_rule = F.min(
        struct(expr("taken div size AS epochs"), _sampling_hash().alias("cut"), "seed")
    )
    cutoffs = materialize(
        plan.groupBy("source")
        .agg(cutoff_rule.alias("rule"))
        .select("source", "rule.*"),
        "cuts",
    )
    plan_with_cutoffs = salted_lookup(
        plan, cutoffs.drop("seed"), ["source"], salt_by="row_key"
    )
    join_keys = plan_with_cutoffs.filter(
        (_sampling_hash() == col("cut")) | (col("n_rows") > 1)
    ).select("row_key")
    join_keys, n_join_keys = materialize_with_count(join_keys, "exceptions")
    key_filter = KeyFilter(join_keys, col("row_key"), n_join_keys)
    key = row_key(doc_id, text, source)

    keyed_docs = docs.select(
        key.alias("row_key"),
        string_column(source).alias("source"),
        struct("*").alias("row"),
    )
    fast_path_docs = key_filter.cleared(
        salted_lookup(keyed_docs, cutoffs, ["source"], salt_by="row_key"),
        col("row_key"),
    )
    has_word = col(f"row.{identifier(text)}").cast("string").rlike(WORD_PATTERN)
    n_copies = when(
        has_word, col("epochs") + (_sampling_hash() < col("cut")).cast("int")
    ).cast("int")
    fast_path_copies = fast_path_docs.select(
        "row", explode(array_repeat(lit(0), n_copies))
    ).select("row.*")
    joined_docs = join_decisions(
        key_filter.suspects(docs, key), key, plan.filter("taken > 0")
    )
    return fast_path_copies.union(_apply_sampling_plan(joined_docs, text))


def _sampling_hash() -> Column:
    return xxhash64("seed", "row_key")


def _apply_sampling_plan(joined_docs: DataFrame, text: str) -> DataFrame:
    copies = joined_docs.select(
        "row", "size", explode(expr("sequence(taken, 1, -size)")).alias("words_left")
    )
    full_text = col(f"row.{identifier(text)}")
    sampled_text = when(
        col("words_left") < col("size"),
        _truncate_to_words(full_text, col("words_left")),
    ).otherwise(full_text)
    return copies.select(
        col("row").withField(identifier(text), sampled_text).alias("row")
    ).select("row.*")


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    words_with_leading_space = regexp_extract_all(
        text, lit(rf"\G\s*+{WORD_PATTERN}"), 0
    )
    return array_join(F.slice(words_with_leading_space, 1, n_words.cast("int")), "")
