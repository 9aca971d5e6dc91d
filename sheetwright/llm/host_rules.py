"""Quality rules for documents, and verdicts on the hosts they come from. Built-in functions only.

A host whose documents mostly fail the rules is likely to be a poor source even where a document passes. A few
documents prove little, so each host's failure rate is shrunk towards a beta prior that is fitted to all hosts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from sheetwright.functions.fragments import identifier
from sheetwright.llm.documents import (
    WORD_PATTERN,
    extract_url_host,
    bind_once,
    string_column,
    text_or_empty,
    split_words,
)
from sheetwright.operators.joins import salted_lookup
from sheetwright.storage import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# The prior counts as at least and at most this many documents, so that a large host always speaks for itself.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class Rules:
    """A host is rejected if its shrunk pass rate is below ``min_relative_pass_rate`` times that of all hosts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_relative_pass_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta(mean * strength, (1 - mean) * strength): as if each host had ``strength`` more documents of that rate."""

    mean: float
    strength: float


def apply_host_rules(
    docs: DataFrame,
    rules: Rules = Rules(),
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """``measure_documents`` with ``kept``, ``host_failure_rate`` (shrunk) and ``host_kept``. Texts are not shuffled.

    A document is kept if it passes the base rules and its host is not rejected. The ``host`` column holds URLs or
    plain names; where it is null or empty, the base rules alone decide. A rate exactly on a limit passes. Repeated
    rows each count and each get a row. Other columns are ignored; no rows give no rows.
    """
    measured = materialize(
        compute_document_metrics(docs, rules, doc_id, text, host), "rule-results"
    )
    verdicts = evaluate_hosts(measured, rules).select(
        "host", "host_failure_rate", "host_kept"
    )
    judged = salted_lookup(measured, verdicts, ["host"], salt_by=doc_id, how="left")
    kept = ~col("base_failed") & coalesce("host_kept", lit(True))
    base = [identifier(name) for name in measured.columns if name != "host"]
    return judged.select(*base, kept.alias("kept"), *verdicts.columns)


def compute_document_metrics(
    docs: DataFrame,
    rules: Rules = Rules(),
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """For each row: its id, these counts over its whole text, ``base_failed`` and ``host``. A null text has no words.

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_symbols``, the characters in ``SYMBOLS``;
    - ``n_dup_lines``, the lines with a word that equal an earlier line;
    - ``n_repeat_words``, the words in any window of three that occurs more than once.
    """
    texts = docs.select(
        col(identifier(doc_id)).alias("id"),
        extract_url_host(string_column(host)).alias("host"),
        text_or_empty(text).alias("text"),
        split_words(text_or_empty(text)).alias("words"),
    ).withColumn("windows", _sorted_window_hashes(col("words")))
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": bind_once(
            lines, lambda found: size(found) - size(array_distinct(found))
        ),
        "n_repeat_words": _count_repeated_words(col("words"), col("windows")),
    }
    counted = texts.select(
        "id",
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    failed = (col("n_words") < rules.min_words) | repetitive
    return counted.select(
        col("id").alias(doc_id), *counts, failed.alias("base_failed"), "host"
    )


def evaluate_hosts(measured: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """For each host: ``n_docs``, ``n_failed``, the shrunk ``host_failure_rate`` and ``host_kept``."""
    by_host = measured.dropna(subset="host").groupBy("host")
    hosts = materialize(
        by_host.agg(
            F.count("*").alias("n_docs"), count_if("base_failed").alias("n_failed")
        ),
        "hosts",
    )
    prior = fit_beta_prior(hosts)
    rate = (col("n_failed") + prior.mean * prior.strength) / (
        col("n_docs") + prior.strength
    )
    accepted = 1 - rate >= rules.min_relative_pass_rate * (1 - prior.mean)
    return hosts.withColumns({"host_failure_rate": rate, "host_kept": accepted})


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit by moments (Kleinman, "Proportions with Extraneous Variance", 1973).

    The more the hosts' rates differ beyond what chance explains, the weaker the prior.
    """
    n = col("n_docs").cast("double")
    failed = col("n_failed").cast("double")
    sums = hosts.agg(
        F.count("*"), F.sum(n), F.sum(n * n), F.sum(failed), F.sum(failed * failed / n)
    ).first()
    n_hosts, n_docs, squared_sizes, n_failed, weighted_squared_rates = sums
    weakest, strongest = _PRIOR_STRENGTH_BOUNDS
    if not n_hosts:
        return BetaPrior(0.0, strongest)
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    beyond_chance = weighted_squared_rates - n_failed * mean - variance * (n_hosts - 1)
    at_most = variance * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    strength = (
        at_most / beyond_chance - 1 if min(beyond_chance, at_most) > 0 else strongest
    )
    return BetaPrior(mean, min(max(strength, weakest), strongest))


def _sorted_window_hashes(words: Column) -> Column:
    """One integer per window, its hash in the high half and its start in the low one, so that they sort quickly."""
    n_windows = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))

    def packed(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*_window_at(words, start)), 32) + start

    return sort_array(transform(F.slice(words, 1, n_windows), packed))


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Only the windows that share a hash are compared by their words. The time is near linear in the text."""

    def spelled(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *_window_at(words, start)).alias("words"),
            start.alias("start"),
        )

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    suspects = sort_array(
        transform(
            _filter_adjacent_duplicates(windows, lambda packed: shiftright(packed, 32)),
            spelled,
        )
    )
    repeated = bind_once(
        suspects,
        lambda bound: _filter_adjacent_duplicates(
            bound, lambda window: window["words"]
        ),
    )
    return bind_once(sort_array(repeated["start"]), covered)


def _window_at(words: Column, start: Column) -> list[Column]:
    return [get(words, start + shift) for shift in range(WINDOW_WORDS)]


def _filter_adjacent_duplicates(
    in_order: Column, key: Callable[[Column], Column]
) -> Column:
    """The elements whose key equals that of a neighbour."""

    def has_twin(one: Column, i: Column) -> Column:
        return (key(one) == key(get(in_order, i - 1))) | (
            key(one) == key(get(in_order, i + 1))
        )

    return F.filter(in_order, has_twin)
