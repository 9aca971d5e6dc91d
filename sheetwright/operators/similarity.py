"""An exact set similarity join that avoids comparing all pairs.

Three optimizations reduce the work before any sets are compared:

1. Identical sets are deduplicated to one representative.
2. Elements that occur in exactly the same sets are merged into one weighted *block*. Near-duplicate sets then
   share one block rather than thousands of elements.
3. Only sets that share one of their rarest blocks become candidates (the prefix filter of Bayardo et al.,
   "Scaling Up All Pairs Similarity Search", 2007), so an element found in nearly every set generates no candidates.

Elements, sets and blocks are identified by 128-bit hashes.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from sheetwright.operators.joins import lookup_join, tiled_join
from sheetwright.operators.ordering import add_row_id
from sheetwright.storage import materialize

_ELEMENT_HASH_COLUMNS = ("element_a", "element_b")
_CONTENT_HASH_COLUMNS = ("content_a", "content_b")
_BLOCK_HASH_COLUMNS = ("block_a", "block_b")


def find_similar_sets(
    members: DataFrame, set_id_column: str, element_column: str, threshold: float
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` has a row for each element of each set; duplicates are allowed. Returns ``id``, ``other_id`` and
    ``similarity``, with ``id`` < ``other_id``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    hashed = members.select(
        col(set_id_column).alias("id"),
        *_hash_columns(col(element_column), _ELEMENT_HASH_COLUMNS),
    )
    elements = materialize(hashed.distinct(), "set-elements")
    sets = materialize(_group_identical_sets(elements), "sets")
    representatives = sets.filter("id = original").select("id", "size", "n_equal")
    blocks = materialize(
        _find_shared_blocks(
            lookup_join(elements, representatives.drop("n_equal"), ["id"])
        ),
        "set-blocks",
    )

    similar_pairs = _find_similar_pairs(
        blocks, Fraction(threshold).limit_denominator(1_000_000)
    )
    identical_pairs = representatives.filter("n_equal > 1").selectExpr(
        "id", "id AS other_id", "1D AS similarity"
    )
    return _expand_to_duplicates(similar_pairs.unionByName(identical_pairs), sets)


def _hash_columns(value: Column, names: tuple[str, str]) -> list[Column]:
    return [xxhash64(lit(seed), value).alias(name) for seed, name in enumerate(names)]


def _group_identical_sets(elements: DataFrame) -> DataFrame:
    """Group sets by content. Return each set's ``size`` with its group's lowest id (``original``) and count (``n_equal``)."""
    fingerprints = elements.groupBy("id").agg(
        count("*").alias("size"),
        *(
            bit_xor(hash_column).alias(name)
            for hash_column, name in zip(_ELEMENT_HASH_COLUMNS, _CONTENT_HASH_COLUMNS)
        ),
    )
    groups = fingerprints.groupBy("size", *_CONTENT_HASH_COLUMNS).agg(
        F.min("id").alias("original"), count("*").alias("n_equal")
    )
    return lookup_join(fingerprints, groups, ["size", *_CONTENT_HASH_COLUMNS]).drop(
        *_CONTENT_HASH_COLUMNS
    )


def _find_shared_blocks(elements: DataFrame) -> DataFrame:
    """Return each set's shared blocks, with their element count (``weight``) and set count (``n_holders``)."""
    element_blocks = (
        elements.select(
            *_ELEMENT_HASH_COLUMNS, *_hash_columns(col("id"), _BLOCK_HASH_COLUMNS)
        )
        .groupBy(*_ELEMENT_HASH_COLUMNS)
        .agg(
            count("*").alias("n_holders"),
            *(bit_xor(name).alias(name) for name in _BLOCK_HASH_COLUMNS),
        )
        .filter("n_holders > 1")
    )
    shared_elements = lookup_join(elements, element_blocks, _ELEMENT_HASH_COLUMNS)
    return shared_elements.groupBy("id", "size", *_BLOCK_HASH_COLUMNS, "n_holders").agg(
        count("*").alias("weight")
    )


def _find_similar_pairs(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    def meets_threshold(numerator: str, denominator: str) -> str:
        return f"({numerator}) * {threshold.denominator} >= ({denominator}) * {threshold.numerator}"

    # Prefix filter: with a set's blocks sorted by descending frequency, the rarest block it shares with a similar
    # set lies at or after the point where the cumulative weight reaches the minimum required overlap.
    with_rarity = blocks.withColumn("rarity", -col("n_holders"))
    ranked = add_row_id(
        with_rarity,
        ["rarity", *_BLOCK_HASH_COLUMNS],
        ["id"],
        name="first_element",
        weight="weight",
    )
    prefixes = ranked.filter(
        meets_threshold("first_element + weight - 1", "size")
    ).select(*_BLOCK_HASH_COLUMNS, "n_holders", "id", "size")
    other_prefixes = prefixes.withColumnsRenamed(
        {"id": "other_id", "size": "other_size"}
    )
    candidates = (
        tiled_join(prefixes, other_prefixes, _BLOCK_HASH_COLUMNS, "n_holders")
        .filter(
            f"id < other_id AND {meets_threshold('least(size, other_size)', 'greatest(size, other_size)')}"
        )
        .selectExpr("id", "other_id", "size + other_size AS both_sizes")
        .distinct()
    )
    candidate_blocks = lookup_join(
        blocks.select("id", *_BLOCK_HASH_COLUMNS, "weight"), candidates, ["id"]
    )
    shared_blocks = candidate_blocks.join(
        blocks.selectExpr("id AS other_id", *_BLOCK_HASH_COLUMNS),
        ["other_id", *_BLOCK_HASH_COLUMNS],
        "left_semi",
    )
    return (
        shared_blocks.groupBy("id", "other_id", "both_sizes")
        .agg(F.sum("weight").alias("overlap"))
        .filter(meets_threshold("overlap", "both_sizes - overlap"))
        .selectExpr("id", "other_id", "overlap / (both_sizes - overlap) AS similarity")
    )


def _expand_to_duplicates(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives to all the sets they represent. Every row produced is part of the final result."""
    representative_pairs = pairs.selectExpr(
        "id AS original", "other_id AS other_original", "similarity"
    )
    other_sets = sets.selectExpr(
        "id AS other_id", "original AS other_original", "n_equal"
    )
    pairs_with_counts = lookup_join(
        representative_pairs,
        other_sets.filter("other_id = other_original").drop("other_id"),
        ["other_original"],
    )
    left_expanded = lookup_join(
        sets.select("id", "original"), pairs_with_counts, ["original"]
    )
    return (
        tiled_join(left_expanded, other_sets, ["other_original"], "n_equal")
        .filter("original != other_original OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            "similarity",
        )
    )
