"""Exact de-duplication by recipes of content-defined chunks. Built-in functions only.

Texts are cut where their content says so, so a passage gives the same chunks wherever it stands. A text is stood for
by its recipe, the ordered list of its chunks' identifiers. Only the chunks whose identifier is used more than once
cross the network, to verify that it always stands for the same content. Equal recipes then prove equal texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    is_valid_utf8,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from sheetwright.llm.documents import (
    filter_and_deduplicate,
    bind_once,
    row_key,
    text_or_empty,
)
from sheetwright.llm.key_filter import KeyFilter
from sheetwright.operators.joins import salted_lookup
from sheetwright.storage import materialize, materialize_with_count

SENTENCES_PER_CHUNK = 16
MAX_SENTENCES_PER_CHUNK = 128

# Up to a full stop or line end, or 1,024 characters if there is none. The matches cover a text without gaps.
_SENTENCE_PATTERN = r"[^.\n]{1,1024}+[.\n]?|[.\n]"

_SHA256_BYTES = 32


def find_exact_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", id_bytes: int = 12
) -> DataFrame:
    """For each row: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key``.

    Texts are compared whole and by bytes, null counting as empty. Of equal texts the largest id is kept, and a null
    id only if there is no other. Repeated rows each count in ``group_size`` and share one verdict. Other columns are
    ignored; no rows give no rows. ``id_bytes`` is the first width tried for identifiers, and never affects the result.
    """
    recipes, _ = build_verified_recipes(docs, doc_id, text, id_bytes)
    groups = recipes.groupBy("recipe").agg(
        F.max("row_key.id").alias("keep_id"), count("*").alias("group_size")
    )
    return salted_lookup(recipes, groups, ["recipe"], salt_by="row_key").select(
        col("row_key.id").alias(doc_id),
        "keep_id",
        "group_size",
        col("row_key.id").eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns; a repeated row stays once."""
    return filter_and_deduplicate(
        docs, row_key(doc_id, text), find_exact_copies(docs, doc_id, text)
    )


def split_into_chunks(text: Column) -> Column:
    """Cut a text into chunks that join up to it again.

    A chunk starts at a sentence whose hash is a multiple of ``SENTENCES_PER_CHUNK``, or when the one before is full.
    A text that is not valid UTF-8 is one chunk, since a pattern would read all its stray bytes as the same character.
    """

    def chunks(sentences: Column) -> Column:
        def is_anchor(i: Column) -> Column:
            return (
                (i == 0)
                | (i == size(sentences))
                | (F.hash(get(sentences, i)) % SENTENCES_PER_CHUNK == 0)
            )

        def between(start: Column, stop: Column) -> Column:
            def chunk(first: Column) -> Column:
                n_sentences = least(stop - first, lit(MAX_SENTENCES_PER_CHUNK))
                return array_join(F.slice(sentences, first + 1, n_sentences), "")

            return transform(
                sequence(start, stop - 1, lit(MAX_SENTENCES_PER_CHUNK)), chunk
            )

        def cut_at(anchors: Column) -> Column:
            n_spans = size(anchors) - 1
            return flatten(
                zip_with(
                    F.slice(anchors, 1, n_spans), F.slice(anchors, 2, n_spans), between
                )
            )

        return bind_once(F.filter(sequence(lit(0), size(sentences)), is_anchor), cut_at)

    found = regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)
    return bind_once(when(is_valid_utf8(text), found).otherwise(array(text)), chunks)


def build_verified_recipes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", id_bytes: int = 12
) -> tuple[DataFrame, int]:
    """Each row's ``row_key``, ``recipe`` and ``text_sha256``; and the width of the identifiers in those recipes.

    That is widened until, by comparison of contents, no two chunks of these documents share an identifier.
    """
    whole, key, id_bytes = (
        text_or_empty(text),
        row_key(doc_id, text),
        min(max(id_bytes, 1), _SHA256_BYTES),
    )
    while True:
        recipe = unhex(
            array_join(
                transform(
                    split_into_chunks(whole),
                    lambda chunk: _hex_chunk_id(chunk, id_bytes),
                ),
                "",
            )
        )
        recipes = docs.select(
            key.alias("row_key"),
            recipe.alias("recipe"),
            sha2(whole, 256).alias("text_sha256"),
        )
        recipes = materialize(recipes, "recipes")
        reused, reusing = _build_duplicate_filters(recipes, id_bytes)
        store = build_chunk_store(
            reusing.suspects(docs, key), text, id_bytes, only_ids=reused
        )
        if not store.filter(size("contents") > 1).count():
            return recipes, id_bytes
        if id_bytes == _SHA256_BYTES:
            raise RuntimeError("Two different chunks have the same SHA-256")
        id_bytes = min(2 * id_bytes + 1, _SHA256_BYTES)


def build_chunk_store(
    docs: DataFrame,
    text: str = "text",
    id_bytes: int = 12,
    only_ids: KeyFilter | None = None,
) -> DataFrame:
    """Each ``chunk_id`` with its ``n_uses`` and the distinct ``contents`` it stands for: one, unless ids collide."""
    chunks = docs.select(explode(split_into_chunks(text_or_empty(text))).alias("chunk"))
    chunks = chunks.withColumn("chunk_id", unhex(_hex_chunk_id(col("chunk"), id_bytes)))
    if only_ids:
        chunks = only_ids.suspects(chunks, col("chunk_id"))
    return chunks.groupBy("chunk_id").agg(
        count("*").alias("n_uses"), collect_set("chunk").alias("contents")
    )


def _build_duplicate_filters(
    recipes: DataFrame, id_bytes: int
) -> tuple[KeyFilter, KeyFilter]:
    """Filters of the identifiers that are used more than once, and of the keys of the rows that use those."""
    starts = explode(sequence(lit(1), length("recipe"), lit(id_bytes))).alias("start")
    uses = recipes.filter(length("recipe") > 0).select("row_key", "recipe", starts)
    uses = uses.select(
        "row_key", substring("recipe", "start", id_bytes).alias("chunk_id")
    )
    ids, n_ids = materialize_with_count(
        uses.groupBy("chunk_id").count().filter("count > 1"), "reused-chunks"
    )
    reused = KeyFilter(ids, col("chunk_id"), n_ids)
    rows, n_rows = materialize_with_count(
        reused.suspects(uses, col("chunk_id")).select("row_key").distinct(), "reusers"
    )
    return reused, KeyFilter(rows, col("row_key"), n_rows)


def _hex_chunk_id(chunk: Column, id_bytes: int) -> Column:
    return substring(sha2(chunk, 256), 1, 2 * id_bytes)
