from datetime import timedelta
from math import nan

import pytest

from sheetwright.functions.cells import ColumnError
from sheetwright.operators.cleaning import clean_text
from sheetwright.operators.dedup import dedup_keep_first, unify_missing
from sheetwright.operators.headers import normalize_headers, select_contract
from sheetwright.operators.literals import values_tuples
from sheetwright.plans.worksheets import combine_grids
from sheetwright.schema import CELL_SCHEMA, COLUMNS, FIELDS, SHEET_ORDER
from tests.helpers import (
    START,
    cell,
    create_df,
    make_sheet_row,
    sheet_rows,
    collect_tuples,
)


def test_padded_and_reordered_headers_are_matched_and_extra_columns_dropped(spark):
    df = create_df(spark, [(1, 2, 3, 4)], "w int, x int, y int, z int").toDF(
        "\xa0B ", "a", "position", " A"
    )
    selected_df = select_contract(normalize_headers(df), ["A", "B"], keep=["position"])
    assert (selected_df.columns, collect_tuples(selected_df)) == (
        ["position", "A", "B"],
        [(3, 4, 1)],
    )


@pytest.mark.parametrize(
    ("headers", "message"),
    [(["a", "B", "C"], "Missing column: A"), (["A", "A ", "B"], "Repeated column: A")],
)
def test_error_names_missing_or_duplicate_column(spark, headers, message):
    df = normalize_headers(create_df(spark, [], "x int, y int, z int").toDF(*headers))
    with pytest.raises(ColumnError, match=message):
        select_contract(df, ["A", "B"])


def test_combine_grids_keeps_interior_empty_rows_and_quarantines_invalid_headers(
    spark, output
):
    grid_headers = {1: COLUMNS, 2: COLUMNS[1:], 3: (*COLUMNS, "Chapter99")}
    cells = [
        (grid_id, 0, col_no, cell(name))
        for grid_id, names in grid_headers.items()
        for col_no, name in enumerate(names)
    ]
    cells += [(1, 70_000, 0, cell(7)), (1, 70_001, 0, cell(nan)), (2, 1, 0, cell(7))]
    result = combine_grids(
        create_df(
            spark,
            cells,
            f"grid_id long, row_no long, col_no int, cell {CELL_SCHEMA.simpleString()}",
        ),
        output,
    )
    assert sorted(collect_tuples(result.rows, "grid_id", "row_no")) == [
        (1, row_no) for row_no in range(1, 70_001)
    ]
    quarantine_df = spark.read.parquet(f"{result.folder}/quarantine")
    assert sorted(collect_tuples(quarantine_df)) == [
        (2, "HTSNum", "", 0),
        (3, "", "Chapter99", 0),
    ]


@pytest.mark.parametrize("render", [unify_missing, clean_text, values_tuples])
def test_dedup_compares_raw_cell_values(spark, render):
    groups = [
        [None, {}, nan],
        [0.0, -0.0],
        ["TW", "TW"],
        ["TW "],
        [""],
        [232],
        ["232"],
        [True],
        [1],
        ["True"],
    ]
    groups += [[START], [START + timedelta(microseconds=1)]]
    rows = [
        make_sheet_row(
            9 - duplicate_idx, row_no, notes=str(duplicate_idx), tariffgroup=value
        )
        for row_no, group in enumerate(groups)
        for duplicate_idx, value in enumerate(group)
    ]
    deduped_df = dedup_keep_first(
        sheet_rows(spark, rows), FIELDS, SHEET_ORDER, render=render
    )
    expected = [
        (row_no, 10 - len(group), str(len(group) - 1), len(group))
        for row_no, group in enumerate(groups)
    ]
    assert (
        sorted(collect_tuples(deduped_df, "row_no", "sheet_id", "notes", "n_copies"))
        == expected
    )


def test_dedup_distinguishes_swapped_null_and_empty_string(spark):
    df = create_df(
        spark,
        [(1, "", None), (2, None, ""), (3, "", None)],
        "position int, a string, b string",
    )
    deduped_df = dedup_keep_first(df, ["a", "b"], ["position"], render=values_tuples)
    assert sorted(collect_tuples(deduped_df)) == [
        (1, "(N'', N'')", 2),
        (2, "(N'', N'')", 1),
    ]
