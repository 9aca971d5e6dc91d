from types import SimpleNamespace

import pytest

from sheetwright.plans import rows_files, script_folders, workbooks
from sheetwright.queries import exports, rules
from sheetwright.sinks import output as output_module
from sheetwright.sinks.output import OutputFolder
from sheetwright.sinks.tables import AppendOnlyTable
from sheetwright.storage import (
    exists,
    materialize,
    materialize_step,
    qualify_path,
    scratch_folder,
    scratch_scope,
)
from tests.helpers import to_local_path, collect_tuples, write_files
from tests.xlsx_builder import build_rule_workbook


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a minimal SparkSession stub for a cluster whose default filesystem is HDFS."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        sql=lambda statement: SimpleNamespace(
            first=lambda: {"value": "hdfs://namenode:8020"}
        ),
    )


def test_cluster_scratch_folder_requires_shared_checkpoint_dir():
    folder = scratch_folder(
        make_fake_cluster_session({"spark.checkpoint.dir": "/shared/"}), "rows"
    )
    assert folder.startswith("hdfs://namenode:8020/shared/rows-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_fake_cluster_session({}), "rows")


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("/a/b/", "file:/a/b"),
        ("file:///a b", "file:/a b"),
        ("s3a://bucket/a/", "s3a://bucket/a"),
    ],
)
def test_qualify_path_returns_canonical_form(spark, path, expected):
    assert qualify_path(spark, path) == expected


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outside")
    with scratch_scope():
        scoped_file = to_local_path(
            materialize(spark.range(3), "inside").inputFiles()[0]
        )
        assert scoped_file.exists()
    assert not scoped_file.parent.exists()
    assert outer_df.count() == 3


def test_materialize_step_cleans_up_intermediate_files(spark):
    intermediate_files = []

    def build():
        intermediate_files.extend(materialize(spark.range(3), "inside").inputFiles())
        return spark.read.parquet(*intermediate_files)

    assert materialize_step(spark, "result", build).count() == 3
    assert intermediate_files and not any(map(exists, intermediate_files))


def test_job_results_are_readable_after_scratch_cleanup(
    spark, small_dir, tmp_path, output
):
    input_dir = write_files(tmp_path / "in", {"a.xlsx": build_rule_workbook([1, 2])})
    with scratch_scope():
        results = [
            exports.select_into_script(spark, small_dir),
            rules.deployment_script(spark, small_dir),
            workbooks.convert_workbooks(spark, input_dir, output).rows,
            workbooks.merge_workbook_batches(
                spark, input_dir, f"{output}-workflow"
            ).rows,
            rows_files.index_rows_files(spark, output, f"{output}-indexed").rows,
            script_folders.merge_script_folders(spark, output, f"{output}-merged").rows,
        ]
    assert all(collect_tuples(df) for df in results)


def test_current_version_lookup_uses_logarithmic_probes(spark, output, monkeypatch):
    folder, probes = OutputFolder(spark, output), []
    monkeypatch.setattr(
        output_module, "exists", lambda path: probes.append(path) or exists(path)
    )
    for version_number in range(1, 301):
        folder.begin().publish(None)
        probes.clear()
        assert folder.current().number == version_number
        assert len(probes) <= 2 * version_number.bit_length() + 2


def test_compaction_limits_paths_read_after_many_appends(spark, output, monkeypatch):
    monkeypatch.setattr("sheetwright.sinks.tables.ROWS_PER_BUCKET", 20)
    folder = OutputFolder(spark, output)
    table = AppendOnlyTable(folder, "keys", "id long", ["id"])
    for start, stop in [(-500, 0), *((3 * i, 3 * i + 3) for i in range(40))]:
        version = folder.begin()
        version.publish(table.add(version, spark.range(start, stop, numPartitions=1)))
        assert len(table.parts()) <= 12
    assert sorted(collect_tuples(table.read())) == list(zip(range(-500, 120)))
    assert table.read(as_of=2).count() == 503
    for key in (-500, 0, 119):
        candidates_df = table.rows_like(spark.range(key, key + 1))
        assert len(candidates_df.inputFiles()) <= len(table.parts()) == 6
        assert (key,) in collect_tuples(candidates_df)
        assert candidates_df.count() < 620 / 5
