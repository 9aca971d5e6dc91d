"""A count-based decision list classifier for categorical features.

For each *context*, a chosen combination of feature values, the model stores the most frequent label and its
confidence. Each row is assigned the label of its highest-confidence context. The model is a DataFrame, so there is no
limit on label or feature cardinality, and each prediction can be traced to a single rule.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.operators.joins import lookup_join

# Pseudo-count of negative examples added to each rule, so that low-support rules do not outrank well-supported ones.
_SMOOTHING = 2

Contexts = Sequence[Sequence[str]]


@dataclass(frozen=True)
class DecisionList:
    """A fitted decision list. ``rules`` has one row per ``context``, with its ``prediction`` and ``confidence``."""

    contexts: Contexts
    rules: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, contexts: Contexts
    ) -> "DecisionList":
        """Fit the model on labelled rows. The empty context is always added as the fallback rule."""
        contexts = [*contexts, ()]
        feature_counts_df = train_df.groupBy(
            *_distinct_features(contexts), label_col
        ).count()
        exploded_df = feature_counts_df.select(
            _explode_contexts(contexts), label_col, "count"
        )
        label_counts_df = exploded_df.groupBy("context", label_col).agg(
            F.sum("count").alias("n")
        )
        rules_df = label_counts_df.groupBy("context").agg(
            F.expr(f"max(struct(n, {label_col})).{label_col} AS prediction"),
            F.expr(f"max(n) / (sum(n) + {_SMOOTHING}) AS confidence"),
        )
        return cls(contexts, rules_df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``confidence`` columns, which are null only if the training set was empty."""
        feature_cols = _distinct_features(self.contexts)
        contexts_df = (
            df.select(*feature_cols)
            .distinct()
            .select("*", _explode_contexts(self.contexts))
        )
        matched_rules_df = lookup_join(contexts_df, self.rules, ["context"])
        best_rule_df = matched_rules_df.groupBy(*feature_cols).agg(
            F.expr("max(struct(confidence, prediction)) AS best")
        )
        return lookup_join(
            df,
            best_rule_df.select(*feature_cols, "best.prediction", "best.confidence"),
            feature_cols,
            "left",
        )


def _distinct_features(contexts: Contexts) -> list[str]:
    return list(dict.fromkeys(name for context in contexts for name in context))


def _explode_contexts(contexts: Contexts) -> Column:
    context_exprs = (
        ", ".join([f"'{'+'.join(context)}'", *(f"string({name})" for name in context)])
        for context in contexts
    )
    return F.expr(
        f"explode(array({', '.join(f'array({expr})' for expr in context_exprs)})) AS context"
    )
