"""Detect whether two pages on a host contain the same story, so that they are not diffed against each other.

Shared lines alone can be misleading. One story next to a long, changing ad looks like two stories in one template, and
two short stories above a long disclaimer look like one. Statistics from the host's other pages are therefore used too.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, xxhash64

from sheetwright.operators.joins import salted_lookup
from sheetwright.storage import materialize

# A page is contained in another if their shared lines make up more than this fraction of its weight.
NEAR_DUPLICATE_THRESHOLD = 0.75

# Pages with the same subject count as the same story if they share at least this fraction of their prose.
SHARED_PROSE_THRESHOLD = 0.1

# Minimum number of characters for a non-heading line to count as prose.
MIN_PROSE_CHARS = 40

# A line is common on a host if it appears in at least this fraction of the host's stories.
COMMON_LINE_THRESHOLD = 0.8

# Minimum number of distinct headlines a line must appear under to count as part of the template.
MIN_TEMPLATE_HEADLINES = 3

# Maps line hash to line length.
_LineLengths = dict[int, int]


class Outline(NamedTuple):
    """A page's line ``hashes`` and ``lengths``, plus the hashes of its ``headings`` and ``template`` lines."""

    subject: int | None
    hashes: list[int]
    lengths: list[int]
    headings: list[int]
    template: list[int]

    def lines(self, with_template: bool = True) -> _LineLengths:
        excluded = () if with_template else set(self.template)
        return {
            line_hash: length
            for line_hash, length in zip(self.hashes, self.lengths)
            if line_hash not in excluded
        }

    def prose(self, with_template: bool = True) -> _LineLengths:
        headings = set(self.headings)
        return {
            line_hash: n
            for line_hash, n in self.lines(with_template).items()
            if n >= MIN_PROSE_CHARS and line_hash not in headings
        }

    def has_subject_of(self, other: "Outline") -> bool:
        return self.subject is not None and self.subject == other.subject


def with_subject_and_template(pages: DataFrame) -> DataFrame:
    """Add the ``subject`` and ``template`` columns of an ``Outline`` to deduplicated pages.

    The subject is the headline if the host has other headlines too; a lone headline may just be the site name.
    Otherwise it falls back to the path, unless the host has only one path and the page has no headline. The template
    consists of the lines that appear under most of the host's headlines, excluding lines ``protected`` by the markup.
    """
    path_hash = xxhash64("path")
    headlines_df = pages.groupBy("host", "headline").agg(
        F.min(path_hash).alias("least"), F.max(path_hash).alias("greatest")
    )
    aggregates = expr("count(*) AS n_stories"), expr(
        "min(least) < max(greatest) AS has_other_paths"
    )
    hosts_df = headlines_df.groupBy("host").agg(*aggregates)
    unprotected = explode(F.filter("hashes", lambda _, i: ~col("protected")[i])).alias(
        "hash"
    )
    templates_df = find_common_lines(
        pages.select("host", "headline", unprotected).distinct(),
        hosts_df,
        MIN_TEMPLATE_HEADLINES,
    )
    host_stats_df = materialize(hosts_df.join(templates_df, "host", "left"), "hosts")

    subject_expr = """CASE WHEN headline IS NOT NULL AND n_stories > 1 THEN headline
                      WHEN headline IS NOT NULL OR has_other_paths THEN xxhash64(path) END AS subject"""
    template_expr = "array_intersect(hashes, coalesce(usual, array())) AS template"
    return salted_lookup(pages, host_stats_df, ["host"], salt_by="hashes").selectExpr(
        *pages.columns, subject_expr, template_expr
    )


def find_common_lines(
    occurrences_df: DataFrame, hosts_df: DataFrame, min_stories: int
) -> DataFrame:
    """Return each host's common line hashes in the ``usual`` column.

    Each hash appears in most stories, so the array stays about as small as a single story's list of lines.
    ``occurrences_df`` has a ``host`` and ``hash`` row for each story containing that line, and ``hosts_df`` has each
    host's ``n_stories``.
    """
    frequent_df = (
        occurrences_df.groupBy("host", "hash")
        .count()
        .filter(col("count") >= min_stories)
    )
    common_df = frequent_df.join(hosts_df, "host").filter(
        col("count") / col("n_stories") >= COMMON_LINE_THRESHOLD
    )
    return common_df.groupBy("host").agg(collect_list("hash").alias("usual"))


def tell_one_story(left: Outline, right: Outline) -> bool:
    """Return whether the pages share a subject and some prose, or are near duplicates.

    If both pages have non-template prose, template lines are excluded from the near-duplicate check.
    """
    if set(left.hashes).isdisjoint(right.hashes):
        return False
    if (
        left.has_subject_of(right)
        and max(_containment_scores(left.prose(), right.prose()))
        >= SHARED_PROSE_THRESHOLD
    ):
        return True
    with_template = not (
        left.prose(with_template=False) and right.prose(with_template=False)
    )
    return _are_near_duplicates(left.lines(with_template), right.lines(with_template))


def _are_near_duplicates(left: _LineLengths, right: _LineLengths) -> bool:
    """Return whether each page is contained in the other.

    One-way containment is enough if both have the same longest line, such as a story with and without its comments. An
    empty template is also contained in every page, but lacks their longest lines.
    """
    has_same_longest_line = max(left, key=left.get) == max(right, key=right.get)
    return (max if has_same_longest_line else min)(
        _containment_scores(left, right)
    ) > NEAR_DUPLICATE_THRESHOLD


def _containment_scores(left: _LineLengths, right: _LineLengths) -> list[float]:
    """Return the fraction of each side's weight that is shared with the other.

    Lines are weighted by squared length, since a template has many short lines and a story has a few long ones.
    """
    shared_weight = sum(
        left[line_hash] ** 2 for line_hash in left.keys() & right.keys()
    )
    return [
        shared_weight and shared_weight / sum(length**2 for length in lines.values())
        for lines in (left, right)
    ]
