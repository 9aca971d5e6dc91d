"""Removing repeated passages (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).

A *window* is a string of the minimum length. One suffix array of a whole corpus fits no machine, so Spark deals the
text into small *shards* in such a way that equal windows always meet, and each shard gets its own Burrows-Wheeler
transform, from which a bounded backward search tells the windows that are equal.

1. Every window chooses an anchor. If that occurs only once in the corpus, so does the window, and it stays behind.
2. The *home* of any other anchor is one of the pieces of text that hold it. A copied passage finds the same home all
   along its length, so it travels there in one stretch. Hashes only route text; bytes decide what is equal.
3. A home that draws too much text is dealt over several shards. Each passes on only its first copy of every window,
   and those go through the same steps with longer anchors, until no home is too large.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    pmod,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sheetwright.llm import batches
from sheetwright.llm.anchors import find_anchor_runs
from sheetwright.llm.bwt import common_prefix_lengths, sort_rotations
from sheetwright.llm.documents import bind_once, row_key, text_or_empty
from sheetwright.llm.groups import with_group_aggregates
from sheetwright.llm.key_filter import KeyFilter
from sheetwright.operators.joins import lookup_join, salted_lookup
from sheetwright.storage import (
    materialize_with_count,
    materialize_step,
    new_scratch_table_path,
    write_table,
)

_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class PassageSettings:
    """Deduplication settings. Only ``min_bytes`` affects the result. Memory per task is about 100x ``shard_bytes``."""

    min_bytes: int = 100
    shard_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if self.min_bytes < 1 or self.windows_per_piece < 1:
            raise ValueError(
                "min_bytes must be positive, and shard_bytes at least four times as large"
            )

    @property
    def windows_per_piece(self) -> int:
        """Number of windows that fit in a quarter of a shard even if stored separately, so splitting a home shrinks it."""
        return self.shard_bytes // (4 * self.min_bytes)


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes``, removed (start, stop) ``spans``, remaining bytes (``kept``) and ``kept_text``.

    A byte is removed if it lies in a window of ``min_bytes`` that also occurs earlier: in a document with a smaller id,
    or at a lower offset in the same document. Windows never cross documents and are matched against the original input.
    Spans are maximal and use 0-based byte offsets. They may split a multi-byte character, so ``kept`` is binary.
    ``kept_text`` is the same content without those partial characters or any other U+FFFD adjacent to a removed span.

    Texts are not truncated, and null is treated as empty. Null ids sort last, and rows with the same id are ordered by
    text hash. Duplicate rows count as one document and all get the same result. Other columns are ignored. Empty input
    gives an empty result.
    """
    texts = docs.select(
        row_key(doc_id, text).alias("row_key"),
        text_or_empty(text).cast("binary").alias("content"),
    )
    repeated_spans = (
        find_repeated_spans(texts, settings)
        .groupBy("row_key")
        .agg(_merge_overlapping_spans().alias("spans"))
    )
    repeated_spans, n_affected = materialize_with_count(
        repeated_spans, "repeated-passages"
    )

    key_filter = KeyFilter(repeated_spans, col("row_key"), n_affected)
    key = col("row_key")
    with_spans = lookup_join(
        key_filter.suspects(texts, key), repeated_spans, ["row_key"], "left"
    )
    with_spans = with_spans.unionByName(
        key_filter.cleared(texts, key), allowMissingColumns=True
    )
    gaps = _extract_gaps(col("content"), col("spans"))
    return with_spans.withColumn("spans", coalesce("spans", array())).select(
        col("row_key.id").alias(doc_id),
        length("content").cast("long").alias("n_bytes"),
        "spans",
        array_join(gaps, "").cast("binary").alias("kept"),
        array_join(
            transform(gaps, partial(_trim_partial_characters, size("spans"))), ""
        ).alias("kept_text"),
    )


def find_repeated_spans(
    texts: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return the unmerged spans of repeated windows, given rows of ``row_key`` and binary ``content``."""
    spark = texts.sparkSession
    window = settings.min_bytes
    n_windows = settings.windows_per_piece
    starts = explode(
        sequence(lit(0), length("content") - window, lit(n_windows))
    ).alias("start")
    pieces = texts.filter(length("content") >= window).select("*", starts)
    pieces = pieces.withColumn(
        "content", substring("content", col("start") + 1, n_windows + window - 1)
    )

    span_dfs, anchor_bytes = [], -(-window // 3)
    while True:
        pieces = pieces.select(
            xxhash64("row_key", "start").alias("piece"), "row_key", "start", "content"
        )
        routes = materialize_step(
            spark,
            "routes",
            partial(_route_candidate_spans, pieces, window, anchor_bytes),
        )
        results = _search(_build_shards(pieces, routes, settings), window)
        results, metrics = write_table(
            results,
            new_scratch_table_path(spark, "windows"),
            n_passed_on=count("content"),
        )
        span_dfs.append(results.filter(isnull("content")).drop("content"))
        if not metrics.get("n_passed_on"):
            return reduce(DataFrame.union, span_dfs)
        pieces = results.dropna(subset="content")
        anchor_bytes = min(2 * anchor_bytes, window)


def _route_candidate_spans(
    pieces: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return segments that may contain duplicates: ``piece``, byte range ``start`` to ``stop``, and target ``home``."""
    runs, n_runs = materialize_with_count(
        find_anchor_runs(pieces, window, anchor_bytes), "anchors"
    )
    routed_runs = with_group_aggregates(
        runs, "anchor", n_runs, home=F.min("piece"), n_in_corpus=F.sum("n_places")
    )
    segments = (
        routed_runs.filter("n_in_corpus > 1")
        .groupBy("piece", "home")
        .agg(_merge_overlapping_spans().alias("spans"))
    )
    return segments.select("piece", "home", inline("spans")).withColumn(
        "stop", col("stop") + window - 1
    )


def _build_shards(
    pieces: DataFrame, routes: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return one row per shard, with its (row_key, start, content, is_divided) segments in ``stretches``."""
    n_shards = ceil(F.sum(col("stop") - col("start")) / settings.shard_bytes).alias(
        "n_shards"
    )
    oversized_homes = routes.groupBy("home").agg(n_shards).filter("n_shards > 1")
    shard = pmod(xxhash64("piece", "start", "n_shards"), "n_shards").alias("shard")
    with_shard_counts = salted_lookup(
        routes, oversized_homes, ["home"], salt_by="piece", how="left"
    )
    piece_routes = with_shard_counts.groupBy("piece").agg(
        collect_list(struct("home", shard, "start", "stop")).alias("routes")
    )
    piece_routes, n_pieces = materialize_with_count(piece_routes, "wanted-pieces")

    # collect_set deduplicates rows before the shuffle while preserving distinct pieces whose hashes collide.
    candidates = KeyFilter(piece_routes, col("piece"), n_pieces).suspects(
        pieces, col("piece")
    )
    distinct = candidates.groupBy("piece").agg(
        collect_set(struct("row_key", "start", "content")).alias("sources")
    )
    routed = distinct.join(piece_routes, "piece").select(
        explode("sources").alias("source"), "routes"
    )
    segment = struct(
        "source.row_key",
        (col("source.start") + col("start")).alias("start"),
        _slice_bytes(col("source.content"), col("start"), col("stop")).alias("content"),
        isnotnull("shard").alias("is_divided"),
    )
    shards = routed.select("source", inline("routes")).groupBy("home", "shard")
    return shards.agg(collect_list(segment).alias("stretches")).select("stretches")


def _search(shards: DataFrame, window: int) -> DataFrame:
    """Return repeated spans (null ``content``) and spans from split homes that need another pass (with ``content``)."""

    def search_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            segment_lists = batch["stretches"]
            byte_offsets = batches.lengths_to_offsets(
                batches.byte_lengths(segment_lists.flatten().field("content"))
            )
            shard_bytes = np.diff(
                byte_offsets[
                    batches.lengths_to_offsets(segment_lists.value_lengths().to_numpy())
                ]
            )
            # Batch small shards into one transform. Matches across shards are also true duplicates.
            for shard_slice in batches.iter_slices(shard_bytes, _BLOCK_BYTES):
                yield _find_block_repeats(segment_lists[shard_slice].flatten(), window)

    output_template = shards.select(inline("stretches")).selectExpr(
        "row_key", "start", "start AS stop", "content"
    )
    return shards.mapInArrow(search_batches, output_template.schema.toNullable())


def _find_block_repeats(segments: pa.StructArray, window: int) -> pa.RecordBatch:
    keys, text_starts, contents, is_divided = segments.flatten()
    data = batches.concatenated_bytes(contents)
    sizes = batches.byte_lengths(contents)
    offsets = batches.lengths_to_offsets(sizes)
    positions = np.arange(len(data))
    shifts = text_starts.to_numpy() - offsets[:-1]
    # Segments are concatenated without separators, so a window crossing a boundary must not count as an occurrence.
    is_window_start = positions + window <= offsets[1:].repeat(sizes)
    sort_keys = np.where(
        is_window_start,
        positions + ((_ranks(keys) << 32) + shifts).repeat(sizes),
        np.iinfo(np.int64).max,
    )
    is_duplicate = is_window_start & (
        sort_keys > _find_first_occurrences(data, sort_keys, window)
    )

    bounds = np.union1d(
        offsets, np.flatnonzero(np.diff(is_duplicate) | np.diff(is_window_start)) + 1
    )
    starts, stops = bounds[:-1], bounds[1:] + window - 1
    segment_indices = np.searchsorted(offsets, starts, side="right") - 1
    should_emit = (
        is_duplicate[starts]
        | is_window_start[starts] & batches.as_mask(is_divided)[segment_indices]
    )
    segment_indices, starts, stops = (
        segment_indices[should_emit],
        starts[should_emit],
        stops[should_emit],
    )
    forwarded_content = (
        None if is_duplicate[start] else data[start:stop].tobytes()
        for start, stop in zip(starts, stops)
    )
    return pa.record_batch(
        {
            "row_key": keys.take(segment_indices),
            "start": (starts + shifts[segment_indices]).astype(np.int32),
            "stop": (stops + shifts[segment_indices]).astype(np.int32),
            "content": pa.array(forwarded_content, pa.binary()),
        }
    )


def _find_first_occurrences(
    data: np.ndarray, sort_keys: np.ndarray, window: int
) -> np.ndarray:
    """For each position, return the minimum sort key among all positions that start with the same ``window`` bytes."""
    rotations = sort_rotations(data, window)
    group_starts = np.flatnonzero(
        common_prefix_lengths(data[rotations - 1], window) < window
    )
    min_keys = np.empty_like(sort_keys)
    min_keys[rotations] = np.minimum.reduceat(
        sort_keys[rotations], group_starts
    ).repeat(np.diff(group_starts, append=len(data)))
    return min_keys


def _ranks(keys: pa.StructArray) -> np.ndarray:
    """Return the dense rank of each row key in document order, with null ids last."""
    id_ranks, hash_ranks = (
        pc.rank(field, tiebreaker="dense").to_numpy() for field in keys.flatten()
    )
    return np.unique(id_ranks << 32 | hash_ranks, return_inverse=True)[1]


def _merge_overlapping_spans() -> Column:
    """Return an aggregate expression that merges overlapping or adjacent (``start``, ``stop``) spans in sorted order."""

    def merge(endpoints: Column) -> Column:
        starts, stops = endpoints[0], endpoints[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: coalesce(get(starts, i + 1) > stop, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    spans = collect_set(struct("start", "stop"))
    return bind_once(
        array(sort_array(spans["start"]), sort_array(spans["stop"])), merge
    )


def _slice_bytes(content: Column, start: Column, stop: Column) -> Column:
    return substring(content, start + 1, stop - start)


def _extract_gaps(content: Column, spans: Column) -> Column:
    """Return the bytes before, between and after the spans. ``content`` is bound once because each access copies it."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], length(content))
    return bind_once(
        content,
        lambda bound_content: zip_with(
            starts, stops, partial(_slice_bytes, bound_content)
        ),
    ).cast("array<string>")


def _trim_partial_characters(n_spans: Column, gap: Column, position: Column) -> Column:
    text = make_valid_utf8(gap)
    replacement_char = lit("\N{REPLACEMENT CHARACTER}")
    text = when(position > 0, ltrim(text, replacement_char)).otherwise(text)
    return when(position < n_spans, rtrim(text, replacement_char)).otherwise(text)
