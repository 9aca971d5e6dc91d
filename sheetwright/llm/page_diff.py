"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same host.

Neighbouring URLs tend to share a template. The lines of both pages are aligned by their longest common subsequence,
and the shared lines are removed. Pages with the same story share their main content too, so a run of such pages of any
length is treated as one page: each is paired with the nearest page outside the run, its reference page.

Markup covers the cases that a single diff cannot detect. Boilerplate that varies between pages is removed based on its
label, or on a hint that the reference page also has. Prose inside ``<article>`` may be a quotation, so it is removed
only if it is common across the host. A heading inside ``<article>`` is removed only along with the line below it.

Pairing and alignment use line hashes. Only the indices of the lines to delete are joined back to the texts.
"""

from collections.abc import Iterator
from itertools import islice, pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    isnotnull,
    length,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from sheetwright.functions.fragments import identifier
from sheetwright.llm import batches
from sheetwright.llm.alignment import longest_common_subsequence
from sheetwright.llm.documents import (
    extract_url_host,
    bind_once,
    extract_url_path,
    row_key,
    string_column,
)
from sheetwright.llm.html_lines import Line, read_page
from sheetwright.llm.same_story import (
    Outline,
    tell_one_story,
    find_common_lines,
    with_subject_and_template,
)
from sheetwright.operators.dedup import first_per_key
from sheetwright.operators.joins import salted_lookup
from sheetwright.operators.ordering import (
    RunningAggregate,
    add_row_id,
    with_running_aggregates,
)
from sheetwright.storage import (
    materialize,
    materialize_with_count,
    materialize_step,
    new_scratch_table_path,
)

# Minimum number of stories that must share a line of article prose for it to count as host boilerplate.
MIN_TEMPLATE_STORIES = 5

_LINE_TYPE = pa.struct(
    zip(Line._fields, (pa.string(), pa.bool_(), pa.bool_(), pa.string(), pa.bool_()))
)
_PAGE_TYPE = pa.struct({"lines": pa.list_(_LINE_TYPE), "headline": pa.string()})

# Pages on one host with identical lines, such as one article under several URLs, are deduplicated before diffing.
_PAGE_DEDUP_KEY = ("host", "digest")
_POSITION_KEY = ("host", "place")


class _ComparedPage(NamedTuple):
    """The diff inputs for one page: its path, outline and per-line hints."""

    path: bytes
    outline: Outline
    hints: list[str | None]


def extract_main_text(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Return each row's id, URL, main ``text`` (one block per line) and ``n_chars``.

    Null or empty HTML yields empty text. A page with no URL, or with no other story on its host, is cleaned using its
    markup only. Pages are never truncated. Duplicate rows are compared as one page and each receives the result; see
    ``find_deleted_lines`` for tie-breaking between reference pages. Other columns are ignored. Empty input yields
    empty output.
    """
    lines_df = _materialize_lines(extract_page_lines(pages, page_id, url, html))
    deletions_df = materialize_step(
        pages.sparkSession, "deleted-lines", lambda: find_deleted_lines(lines_df)
    )

    fallback_lines = F.filter("lines", lambda line: ~line["is_presumed_furniture"])
    retained_indices = array_except(transform("lines", lambda _, i: i), col("deleted"))
    text = array_join(
        coalesce(
            transform(retained_indices, lambda i: col("lines")[i]), fallback_lines
        )["text"],
        "\n",
    )
    cleaned_df = lines_df.join(deletions_df, "row_key", "left").select(
        "row_key", "url", text.alias("text")
    )
    id_col = col("row_key.id").alias(page_id)
    return cleaned_df.select(
        id_col,
        col("url").alias(url),
        "text",
        length("text").cast("long").alias("n_chars"),
    )


def extract_page_lines(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Parse each page and return its ``row_key``, ``url``, ``lines`` and ``headline``."""
    parse = batches.text_udf(
        lambda batch: pa.array(map(read_page, batch.to_pylist()), _PAGE_TYPE),
        from_arrow_type(_PAGE_TYPE),
    )
    key = row_key(page_id, url, html).alias("row_key")
    page = parse(batches.sanitize_utf8(html)).alias("page")
    return pages.select(key, col(identifier(url)).alias("url"), page).select(
        "row_key", "url", "page.*"
    )


def find_deleted_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``row_key`` and the ``deleted`` line indices for pages where the diff changes the markup-only result.

    Each host's pages are sorted by path and URL. Of the two pages adjacent to a page's run, the reference page is the
    one with the longest common path prefix; ties go to the closer page, then the earlier one. The sort is
    range-partitioned and the joins are salted, so a very large host or run is spread across many tasks.
    """
    hashed_df = materialize(_hash_pages(lines_df).dropna(subset="host"), "line-hashes")
    non_empty_df = hashed_df.where(size("hashes") > 0).drop("row_key", "presumed")
    deduped_df, n_pages = materialize_with_count(
        first_per_key(non_empty_df, _PAGE_DEDUP_KEY, ["path", "url"]), "distinct-pages"
    )
    indexed_df = add_row_id(
        deduped_df, ["path", "url", "digest"], ["host"], "place", n_rows=n_pages
    ).drop("url")
    indexed_df = materialize_step(
        lines_df.sparkSession,
        "outlines",
        lambda: with_subject_and_template(materialize(indexed_df, "places")),
    )

    runs_df = materialize(_find_same_story_runs(indexed_df, n_pages), "runs")
    diffs_df = materialize(
        _diff_against_neighbours(indexed_df, runs_df), "differences"
    ).dropna()
    compared_df = salted_lookup(hashed_df, diffs_df, _PAGE_DEDUP_KEY, salt_by="row_key")
    enriched_df = salted_lookup(
        compared_df,
        _find_common_host_prose(indexed_df, runs_df),
        ["host"],
        salt_by="row_key",
        how="left",
    )
    presumed_boilerplate = expr(
        "filter(sequence(0, size(presumed) - 1), i -> presumed[i]) AS presumed"
    )
    deletions_df = enriched_df.select(
        "row_key",
        _filter_unprotected_lines(col("shared")).alias("deleted"),
        presumed_boilerplate,
    )
    return deletions_df.where("deleted != presumed").drop("presumed").distinct()


def _materialize_lines(lines_df: DataFrame) -> DataFrame:
    """Materialize the lines so HTML parsing, the most expensive step, runs once. Zstandard makes the copy 25% smaller."""
    path = new_scratch_table_path(lines_df.sparkSession, "page-lines")
    lines_df.write.parquet(path, compression="zstd")
    return lines_df.sparkSession.read.schema(lines_df.schema).parquet(path)


def _hash_pages(lines_df: DataFrame) -> DataFrame:
    """Hash each page's lines and headline. Headline numbers are normalized, as they are often counters or page numbers."""
    url = string_column("url")
    headline_hash = when(
        isnotnull("headline"), xxhash64(regexp_replace("headline", "[0-9]+", "0"))
    )

    def hash_lines(lines: Column) -> Column:
        return transform(lines["text"], lambda text: xxhash64(text))

    return lines_df.select(
        "row_key",
        extract_url_host(url).alias("host"),
        xxhash64("lines").alias("digest"),
        url.alias("url"),
        extract_url_path(url).alias("path"),
        headline_hash.alias("headline"),
        hash_lines(col("lines")).alias("hashes"),
        transform("lines.text", lambda text: length(text)).alias("lengths"),
        hash_lines(F.filter("lines", lambda line: line["is_heading"])).alias(
            "headings"
        ),
        col("lines.is_article_prose").alias("protected"),
        col("lines.hint").alias("hints"),
        col("lines.is_presumed_furniture").alias("presumed"),
    )


def _find_same_story_runs(indexed_df: DataFrame, n_pages: int) -> DataFrame:
    """Return the positions just ``before`` and ``after`` each page's run of consecutive same-story pages."""
    pages = indexed_df.select(*_POSITION_KEY, struct(*Outline._fields).alias("page"))
    pairs_df = pages.join(
        pages.selectExpr("host", "place + 1 AS place", "page AS previous"),
        list(_POSITION_KEY),
        "left",
    )
    continues_run = arrow_udf(_is_same_story_batch, "boolean")("page", "previous")
    starts_df = materialize(
        pairs_df.select(
            *_POSITION_KEY, when(~continues_run, col("place")).alias("start")
        ),
        "run-starts",
    )
    aggregates = {
        "last_start": RunningAggregate("max", "start"),
        "after": RunningAggregate("min", "start", following=True),
    }
    bounds_df = with_running_aggregates(
        starts_df, ["place"], ["host"], aggregates, n_pages
    )
    return bounds_df.selectExpr(
        *_POSITION_KEY, "coalesce(start, last_start) - 1 AS before", "after"
    )


def _diff_against_neighbours(indexed_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the indices of the lines ``shared`` with each page's reference page, or null if it has no reference."""
    lookup_keys_df = runs_df.selectExpr(
        "host", "place AS own_place", "explode(array(place, before, after)) AS place"
    )
    joined_df = salted_lookup(
        lookup_keys_df.where("place > 0"),
        indexed_df,
        _POSITION_KEY,
        salt_by="own_place",
    )
    page = struct(
        col("path").cast("binary").alias("path"),
        struct(*Outline._fields).alias("outline"),
        "hints",
    )
    sortable_page = struct(
        F.abs(col("place") - col("own_place")), "place", page.alias("page")
    )
    page_groups_df = joined_df.groupBy("host", "own_place").agg(
        F.max(when(col("place") == col("own_place"), col("digest"))).alias("digest"),
        sort_array(collect_list(sortable_page))["page"].alias("pages"),
    )
    return page_groups_df.select(
        *_PAGE_DEDUP_KEY,
        arrow_udf(_diff_page_batch, "array<int>")("pages").alias("shared")
    )


def _find_common_host_prose(indexed_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the hashes of the prose lines common across each host's articles, in the ``usual`` column."""
    stories_df = runs_df.where("place = before + 1")
    prose_hashes = array_distinct(F.filter("hashes", lambda _, i: col("protected")[i]))
    occurrences_df = indexed_df.join(
        stories_df, list(_POSITION_KEY), "left_semi"
    ).select("host", explode(prose_hashes).alias("hash"))
    hosts_df = stories_df.groupBy("host").agg(count("*").alias("n_stories"))
    return materialize(
        find_common_lines(occurrences_df, hosts_df, MIN_TEMPLATE_STORIES), "habits"
    )


def _filter_unprotected_lines(shared_indices: Column) -> Column:
    """Return the shared lines that are safe to delete. Headings of retained content, such as "Ingredients", are kept."""
    hashes = col("hashes")
    protected = col("protected")

    def is_line_in(col_name: str, i: Column) -> Column:
        return array_contains(col_name, hashes[i]).eqNullSafe(True)

    def exclude_content_headings(candidates: Column) -> Column:
        def is_next_deleted(i: Column, position: Column) -> Column:
            return coalesce(get(candidates, position + 1), size(hashes)) == i + 1

        return F.filter(
            candidates,
            lambda i, position: ~(protected[i] & is_line_in("headings", i))
            | is_next_deleted(i, position),
        )

    candidates = F.filter(
        shared_indices,
        lambda i: ~protected[i] | is_line_in("usual", i) | is_line_in("headings", i),
    )
    return bind_once(candidates, exclude_content_headings)


def _is_same_story_batch(pages: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(_iter_outlines(pages), _iter_outlines(others))
    return pa.array(
        [bool(other.hashes) and tell_one_story(page, other) for page, other in pairs],
        "bool",
    )


def _diff_page_batch(meetings: pa.Array) -> pa.Array:
    paths, outlines, hints = meetings.flatten().flatten()
    pages = map(
        _ComparedPage, paths.to_pylist(), _iter_outlines(outlines), _iter_lists(hints)
    )
    shared_indices = (
        _diff_page(*islice(pages, n_pages))
        for n_pages in meetings.value_lengths().to_pylist()
    )
    return pa.array(shared_indices, pa.list_(pa.int32()))


def _iter_outlines(structs: pa.StructArray) -> Iterator[Outline]:
    subjects, *lists = structs.flatten()
    return map(Outline, subjects.to_pylist(), *map(_iter_lists, lists))


def _iter_lists(lists: pa.ListArray) -> Iterator[list]:
    """Yield each element as a list, with nulls as empty lists. Using NumPy is many times faster than ``to_pylist``."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    offsets = batches.lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    return (values[start:stop].tolist() for start, stop in pairwise(offsets))


def _diff_page(page: _ComparedPage, *neighbours: _ComparedPage) -> list[int] | None:
    """Return the indices of lines that match the reference page by content or hint, or None if there is no reference."""
    # Content can drift along a long run, so a page outside the run may still have the same story as this one.
    others = [
        other for other in neighbours if not tell_one_story(page.outline, other.outline)
    ]
    if not others:
        return None
    reference, *other_neighbours = sorted(
        others, key=lambda other: -len(_common_path_prefix(page, other))
    )
    hashes = page.outline.hashes
    ref_hashes = reference.outline.hashes
    ref_hints = set(reference.hints) - {None}
    shared = {i for i, hint in enumerate(page.hints) if hint in ref_hints}
    if not set(hashes).isdisjoint(ref_hashes):
        quoted = _find_quoted_lines(page, reference, other_neighbours)
        shared |= {
            i
            for i in longest_common_subsequence(
                np.array(hashes), np.array(ref_hashes)
            ).tolist()
            if hashes[i] not in quoted
        }
    return sorted(shared)


def _find_quoted_lines(
    page: _ComparedPage, reference: _ComparedPage, other_neighbours: list[_ComparedPage]
) -> set[int]:
    """Return the hashes of lines to keep even if the reference page has them.

    For example, an index may quote the page's lead, or a follow-up its title. The result includes the page's headings
    if both pages have the same subject. It also includes headings and prose missing from the other neighbour, provided
    that neighbour matches the path to the same directory depth and shares at least one line with the page.
    """
    outline = page.outline
    depth = _common_path_prefix(page, reference).count(b"/")
    quoted = set(outline.headings if outline.has_subject_of(reference.outline) else ())
    for neighbour in other_neighbours:
        neighbour_hashes = set(neighbour.outline.hashes)
        if _common_path_prefix(page, neighbour).count(
            b"/"
        ) == depth and not neighbour_hashes.isdisjoint(outline.hashes):
            quoted |= {*outline.headings, *outline.prose()} - neighbour_hashes
    return quoted


def _common_path_prefix(page: _ComparedPage, other: _ComparedPage) -> bytes:
    return commonprefix([page.path, other.path])
