"""Tests for the streaming jobs, including recovery from failures before and after a micro-batch is published."""

import hashlib
import os
import time
from datetime import date, datetime

import pytest

from sheetwright.plans.rule_table import RuleTable, rollback_withdrawn_items
from sheetwright.sinks.output import OutputVersion
from sheetwright.streaming.batches import BatchExport
from sheetwright.streaming.job import read_sheet_rows_stream
from sheetwright.streaming.rows import (
    DailyQuality,
    DistinctTuples,
    LatestRules,
    RuleInserter,
)
from sheetwright.streaming.workbooks import WorkbookExport
from tests.helpers import (
    read_output_files,
    create_df,
    rules,
    make_sheet_row,
    sheet_rows,
    statement,
    stop_once,
    make_stored_rule,
    collect_tuples,
    valid_tuple,
    write_files,
)
from tests.xlsx_builder import build_rule_workbook

OLD_TIMESTAMP = datetime(2020, 1, 1, 23, 59)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    def run_micro_batch(job, rows, inject_failures=False):
        input_dir = str(tmp_path / "inbox")
        sheet_rows(spark, rows).coalesce(1).write.parquet(input_dir, mode="append")
        for after_publish in (False, True) if inject_failures else ():
            with stop_once(monkeypatch, OutputVersion, "publish", after_publish):
                job.catch_up(read_sheet_rows_stream(spark, input_dir))
        job.catch_up(read_sheet_rows_stream(spark, input_dir))

    return run_micro_batch


def test_late_rows_are_counted_once_by_event_date(spark, output, deliver):
    job = DailyQuality(spark, output)
    deliver(
        job,
        [
            make_sheet_row(1, 1),
            make_sheet_row(1, 2, saved_at=OLD_TIMESTAMP, htsnum="1.5"),
        ],
    )
    deliver(
        job,
        [make_sheet_row(2, 1, saved_at=OLD_TIMESTAMP, endeffdate="12/31/9999")],
        inject_failures=True,
    )
    assert sorted(collect_tuples(job.read())) == [
        (date(2020, 1, 1), 2, 0, 1, 1),
        (date(2026, 5, 1), 1, 0, 0, 0),
    ]


def test_running_query_processes_new_files_and_preserves_session_conf(
    spark, tmp_path, output
):
    input_dir = write_files(tmp_path / "inbox", {})
    job = DistinctTuples(spark, output)
    original_conf = spark.conf.getAll
    query = job.start(
        read_sheet_rows_stream(spark, input_dir, files_per_delivery=1),
        every="100 milliseconds",
    )
    try:
        for row_no, code in enumerate([1, 2, 1]):
            sheet_rows(spark, [make_sheet_row(1, row_no, htsnum=code)]).coalesce(
                1
            ).write.parquet(input_dir, mode="append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_tuples(job.read(), "row_no")) == [(0,), (1,)]
    assert spark.conf.getAll == original_conf


def test_tuples_are_deduplicated_after_normalization(spark, output, deliver):
    job = DistinctTuples(spark, output)
    deliver(job, [make_sheet_row(1, 1, htsnum=1)])
    deliver(
        job,
        [
            make_sheet_row(2, 1, htsnum=" 1"),
            make_sheet_row(2, 2, saved_at=OLD_TIMESTAMP, htsnum=2),
        ],
        inject_failures=True,
    )
    deliver(job, [make_sheet_row(3, 1, htsnum=2)])
    assert sorted(collect_tuples(job.read())) == [
        (valid_tuple(1), 1, 1),
        (valid_tuple(2), 2, 2),
    ]


@pytest.mark.parametrize("max_parts", [1, 16])
def test_older_rule_version_does_not_overwrite_newer(spark, output, deliver, max_parts):
    job = LatestRules(spark, output, max_parts)
    deliver(
        job,
        [
            make_sheet_row(1, 1, htsnum=1),
            make_sheet_row(1, 2, htsnum=2),
            make_sheet_row(1, 3, htsnum=" "),
        ],
    )
    deliver(
        job,
        [
            make_sheet_row(2, 1, saved_at=OLD_TIMESTAMP, htsnum="1"),
            make_sheet_row(2, 2, htsnum=2),
        ],
        inject_failures=True,
    )
    assert sorted(collect_tuples(job.read(), "htsnum", "sheet_id")) == [
        ("1", 1),
        ("2", 2),
    ]
    assert len(job.output.parts()) == min(max_parts, 2)


def test_rule_key_is_inserted_exactly_once(spark, output, deliver):
    table = RuleTable(output, rules(spark, [make_stored_rule()]))
    job = RuleInserter(
        table,
        create_df(spark, [(1, "approved"), (2, None)], "sheet_id long, review string"),
    )
    first_batch = [
        make_sheet_row(1, 1),
        make_sheet_row(1, 2, htsnum=2),
        make_sheet_row(1, 3, htsnum="x"),
        make_sheet_row(2, 1, htsnum=9),
    ]
    deliver(job, first_batch)
    deliver(job, [*first_batch, make_sheet_row(1, 4, htsnum=4)], inject_failures=True)
    assert sorted(collect_tuples(job.read(), "row_no", "htsnum")) == [
        (2, "2"),
        (4, "4"),
    ]
    assert sorted(collect_tuples(table.read(), "htsnum")) == [
        ("2",),
        ("4",),
        ("441710",),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{table.current().path}/checked/status=quarantined"),
        "row_no",
    ) == [(3,)]


def test_full_table_scan_runs_only_on_first_batch_and_after_external_change(
    spark, output, deliver, monkeypatch
):
    table = RuleTable(output, rules(spark, [make_stored_rule(5)]))
    job = RuleInserter(
        table, create_df(spark, [(1, "approved")], "sheet_id long, review string")
    )
    read_calls = []
    monkeypatch.setattr(
        table, "read", lambda: read_calls.append(True) or RuleTable.read(table)
    )
    for row_no in (1, 2):
        deliver(job, [make_sheet_row(1, row_no)])
    assert (len(read_calls), job.read().count()) == (1, 0)
    rollback_withdrawn_items(
        table,
        create_df(spark, [(5, "withdrawn")], "work_item_id long, item_state string"),
    )
    deliver(job, [make_sheet_row(1, 3)])
    assert collect_tuples(job.read(), "row_no") == [(3,)]


def test_partial_batches_are_buffered_across_micro_batches_and_restarts(
    spark, output, deliver
):
    def collect_batches() -> list[tuple]:
        return sorted(
            collect_tuples(job.read(), "work_item_id", "batch_id", "statement")
        )

    job = BatchExport(spark, output, batch_size=2)
    deliver(
        job,
        [
            *(make_sheet_row(1, code, 1, htsnum=code) for code in (1, 2, 3)),
            make_sheet_row(2, 1, 2, htsnum=9),
        ],
    )
    assert collect_batches() == [(1, 0, statement([1, 2]))]
    deliver(
        job,
        [make_sheet_row(0, code, 1, htsnum=code) for code in (4, 5, 6)],
        inject_failures=True,
    )
    job.finish()
    job.finish()
    assert collect_batches() == [
        *((1, i, statement([2 * i + 1, 2 * i + 2])) for i in range(3)),
        (2, 0, statement([9])),
    ]
    with pytest.raises(ValueError, match="batches of 2"):
        BatchExport(spark, output, batch_size=3)


def test_each_new_workbook_is_converted_exactly_once(
    spark, tmp_path, output, monkeypatch
):
    input_dir = tmp_path / "in box"
    job = WorkbookExport(
        spark,
        write_files(
            input_dir, {"a 1%+.xlsx": build_rule_workbook([1, 1, 2]), "empty.xlsx": b""}
        ),
        output,
    )
    job.catch_up(job.arrivals())
    write_files(
        input_dir,
        {"7/old.xlsx": build_rule_workbook([]), "_c.xlsx": build_rule_workbook([3])},
    )
    os.utime(input_dir / "7/old.xlsx", (1000, 1000))
    for after_publish in (False, True):
        with stop_once(monkeypatch, OutputVersion, "publish", after_publish):
            job.catch_up(job.arrivals())
    job.catch_up(job.arrivals())
    write_files(input_dir, {"alone.xlsx": b""})
    job.catch_up(job.arrivals())

    second, first = filter(
        None,
        (
            read_output_files(version.path, "scripts")
            for version in job.output.history()
        ),
    )
    assert (list(first), list(second)) == (["a 1%+.sql"], ["_c.sql"])
    assert sorted(
        collect_tuples(job.read(), "workbook_id", "status", "n_tuples", "sha256")
    ) == [
        ("7/old", "ok", 0, None),
        ("_c", "ok", 1, hashlib.sha256(second["_c.sql"].encode()).hexdigest()),
        ("a 1%+", "ok", 2, hashlib.sha256(first["a 1%+.sql"].encode()).hexdigest()),
        ("alone", "unreadable", 0, None),
        ("empty", "unreadable", 0, None),
    ]


def test_partially_written_workbook_is_converted_when_complete(spark, tmp_path, output):
    workbook_bytes = build_rule_workbook([1, 2])
    # Simulate two in-progress copies and one file that will never be a valid workbook.
    input_dir = write_files(
        tmp_path / "in", {"a.xlsx": workbook_bytes[:99], "b.xlsx": b"", "c": "text"}
    )
    job = WorkbookExport(spark, input_dir, output)
    job.catch_up(job.arrivals())
    write_files(tmp_path / "in", {"a.xlsx": workbook_bytes, "b.xlsx": workbook_bytes})
    job.catch_up(job.arrivals())
    write_files(tmp_path / "in", {"a.xlsx": build_rule_workbook([3])})
    job.catch_up(job.arrivals())
    assert [version.report["n_workbooks"] for version in job.output.history()] == [
        2,
        1,
        2,
    ]
    expected = [("a", "ok", 2), ("b", "ok", 2), ("c", "unreadable", 0)]
    assert (
        sorted(collect_tuples(job.read(), "workbook_id", "status", "n_tuples"))
        == expected
    )


def test_hidden_workbook_is_converted_when_it_arrives_last(spark, tmp_path, output):
    input_dir = write_files(tmp_path / "in", {"_a.xlsx": build_rule_workbook([1])})
    job = WorkbookExport(spark, input_dir, output, sweep_seconds=0.2)
    job.catch_up(job.arrivals())
    job.catch_up(job.arrivals())
    assert (job.output.current().number, collect_tuples(job.read(), "workbook_id")) == (
        1,
        [("_a",)],
    )

    query = job.start(job.arrivals(), every="1 second")
    try:
        write_files(tmp_path / "waiting", {".b.xlsx": build_rule_workbook([2])})
        (tmp_path / "waiting/.b.xlsx").rename(tmp_path / "in/.b.xlsx")
        deadline = time.monotonic() + 120
        while job.output.current().number == 1 and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        query.stop()
    assert sorted(collect_tuples(job.read(), "workbook_id", "n_tuples")) == [
        (".b", 1),
        ("_a", 1),
    ]
