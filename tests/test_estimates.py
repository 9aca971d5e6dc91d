"""Compare approximate aggregates with exact results and evaluate models on holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from sheetwright.learning.column_roles import learn_column_roles
from sheetwright.learning.sheet_rejection import learn_sheet_rejection
from sheetwright.learning.tariff_group import learn_tariff_group
from sheetwright.queries import models, worksheets
from sheetwright.queries.duckdb_sql import with_shared_relations
from sheetwright.schema import COLUMNS
from sheetwright.sources.tables import read_table
from tests.helpers import duckdb_over, make_sheet_row, sheet_rows, collect_tuples


def compute_exact_results(data_dir: str, sql: str) -> dict:
    return {
        key: metrics
        for key, *metrics in duckdb_over(data_dir)
        .sql(with_shared_relations(sql))
        .fetchall()
    }


def held_out_auc(predictions: list[tuple]) -> float:
    rejected_scores, approved_scores = (
        [
            risk
            for _, label, is_holdout, risk in predictions
            if is_holdout and label is target
        ]
        for target in (True, False)
    )
    return fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in rejected_scores
        for neg in approved_scores
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = compute_exact_results(
        data_dir,
        """SELECT chapter99, count(*), count(DISTINCT (htsnum, countryoforigin, tarifftype)), count(DISTINCT htsnum)
           FROM clean_rows WHERE htsnum <> '' GROUP BY chapter99""",
    )
    for heading, n_rows, *estimates in collect_tuples(
        worksheets.approx_distinct_rules(spark, data_dir)
    ):
        exact_row_count, *exact_counts = exact.pop(heading)
        assert n_rows == exact_row_count
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=3)
    assert not exact


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_percentiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = compute_exact_results(
        data_dir,
        "SELECT tarifftype, list_sort(list(strlen(row_tuple))) FROM clean_rows GROUP BY tarifftype",
    )
    for tariff_type, n_rows, *estimates, max_size in collect_tuples(
        worksheets.approx_tuple_sizes(spark, data_dir)
    ):
        [sizes] = exact.pop(tariff_type)
        assert (n_rows, max_size) == (len(sizes), sizes[-1])
        for quantile, size in zip([0.5, 0.99, 0.999], estimates):
            assert size in sizes
            assert bisect_right(sizes, size) >= (quantile - 0.0005) * n_rows - 1
            assert bisect_left(sizes, size) <= (quantile + 0.0005) * n_rows + 1
    assert not exact


def test_column_role_model_is_accurate_on_holdout(spark, medium_dir):
    predictions = collect_tuples(models.learn_column_roles(spark, medium_dir))
    assert all(
        role in COLUMNS and 0 <= confidence <= 1 for *_, role, confidence in predictions
    )
    assert (
        fmean(
            label == role
            for _, _, label, is_holdout, role, _ in predictions
            if is_holdout and label
        )
        >= 0.9
    )


def test_tariff_group_model_halves_majority_class_baseline_error(spark, medium_dir):
    rows = collect_tuples(
        models.learn_tariff_group(spark, medium_dir).filter("known_group IS NOT NULL")
    )
    [(majority_class, _)] = Counter(
        label for _, _, label, is_holdout, _ in rows if not is_holdout
    ).most_common(1)
    holdout = [
        (label, prediction)
        for _, _, label, is_holdout, prediction in rows
        if is_holdout
    ]
    assert (
        sum(label != prediction for label, prediction in holdout)
        <= sum(label != majority_class for label, _ in holdout) / 2
    )


def test_rejected_sheets_rank_above_approved_sheets(spark, medium_dir):
    predictions = collect_tuples(models.learn_sheet_rejection(spark, medium_dir))
    assert all(0 <= risk <= 1 for *_, risk in predictions)
    assert held_out_auc(predictions) >= 0.7


def test_reported_auc_matches_holdout_auc(spark, medium_dir, output):
    rows_df, sheets_df = (
        read_table(spark, medium_dir, name) for name in ("sheet_rows", "sheets")
    )
    result = learn_sheet_rejection(rows_df, sheets_df, col("sheet_id") % 2 == 0, output)
    assert result.report["held_out_auc"] == pytest.approx(
        held_out_auc(collect_tuples(result.rows))
    )


def test_holdout_labels_do_not_leak_into_training(spark, output):
    df = sheet_rows(
        spark,
        [
            make_sheet_row(1, 1),
            *(
                make_sheet_row(2, i, tariffgroup="Quota", tarifftype=i)
                for i in range(9)
            ),
        ],
    )
    result = learn_tariff_group(df, col("sheet_id") == 2, output)
    assert set(collect_tuples(result.rows, "suggested_group")) == {("Relief",)}
    assert result.report == {"n_held_out": 9, "held_out_accuracy": 0}


def test_empty_training_set_returns_default_predictions(spark, awkward_dir, output):
    rows_df, sheets_df, grid_cells_df = (
        read_table(spark, awkward_dir, name)
        for name in ("sheet_rows", "sheets", "grid_cells")
    )
    hold_out_all = lit(True)
    assert set(
        collect_tuples(
            learn_tariff_group(rows_df, hold_out_all, output).rows, "suggested_group"
        )
    ) == {(None,)}
    assert set(
        collect_tuples(
            learn_sheet_rejection(rows_df, sheets_df, hold_out_all, output).rows, "risk"
        )
    ) == {(0.5,)}
    assert set(
        collect_tuples(
            learn_column_roles(grid_cells_df, hold_out_all, output).rows, "confidence"
        )
    ) == {(0.0,)}
