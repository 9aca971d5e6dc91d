"""Column expressions and joins shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    xxhash64,
)

from sheetwright.functions.fragments import identifier
from sheetwright.llm.file_filter import file_split_hash, split_by_file
from sheetwright.llm.key_filter import KeyFilter
from sheetwright.storage import materialize_with_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_AUTHORITY_PREFIX_PATTERN = r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"


def string_column(name: str) -> Column:
    return col(identifier(name)).cast("string")


def text_or_empty(name: str) -> Column:
    return coalesce(string_column(name), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside an array function, Spark would recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]


def extract_url_host(url: Column) -> Column:
    """Return a URL's lowercase host, or null if it is empty. The scheme is optional, so bare hostnames are accepted."""
    host = regexp_extract(
        regexp_replace(url, _AUTHORITY_PREFIX_PATTERN, ""),
        r"\A(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def extract_url_path(url: Column) -> Column:
    """Return a URL's path without the query or fragment, or an empty string if the URL is null."""
    return coalesce(
        regexp_extract(
            regexp_replace(url, _AUTHORITY_PREFIX_PATTERN, ""), r"\A[^/?#]*([^?#]*)", 1
        ),
        lit(""),
    )


def row_key(id_column: str, *content: str) -> Column:
    """Build the join key for decisions: the row's ``id`` plus a content hash to disambiguate null or duplicate IDs."""
    hashes = [xxhash64(string_column(name)) for name in content]
    return struct(
        col(identifier(id_column)).alias("id"), xxhash64(*hashes).alias("content")
    )


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate ``docs`` and join them to ``decisions`` on ``row_key``, with all their columns in a ``row`` struct.

    Duplicates are dropped before the shuffle, which the join reuses, so each text is shuffled only once.
    """
    # Cast up front, or the join would cast the key to make its fields nullable and trigger a second shuffle.
    key_type = decisions.schema["row_key"].dataType.toNullable()
    keyed_docs = docs.select(
        key.cast(key_type).alias("row_key"), struct("*").alias("row")
    )
    return keyed_docs.dropDuplicates(["row_key"]).join(decisions, "row_key", how)


def filter_and_deduplicate(
    docs: DataFrame, key: Column, decisions: DataFrame, by_file: bool = False
) -> DataFrame:
    """Return the deduplicated rows whose decision, matched on ``row_key``, is ``kept``.

    Only rows that may be rejected or duplicated are joined to their decisions. All other rows skip the shuffle.
    A broadcast filter identifies up to a few million such rows. Beyond that, all rows are shuffled, unless they are
    read directly from Parquet files and ``by_file`` enables ``split_by_file``, which has no size limit.
    """
    row_decisions = decisions.groupBy("row_key").agg(
        expr("any(kept) AS kept"), expr("count(*) AS n_rows")
    )
    flagged_keys, n_flagged = materialize_with_count(
        row_decisions.filter("NOT kept OR n_rows > 1"), "exceptions"
    )
    key_filter = KeyFilter(flagged_keys, col("row_key"), n_flagged)
    if by_file and key_filter.is_crowded and file_split_hash(docs) is not None:
        candidates, passthrough = split_by_file(
            docs, key["id"], flagged_keys.select("row_key.id"), n_flagged
        )
    else:
        candidates = key_filter.suspects(docs, key)
        passthrough = key_filter.cleared(docs, key)
    return passthrough.union(
        join_decisions(
            candidates, key, flagged_keys.filter("NOT kept"), "left_anti"
        ).select("row.*")
    )
