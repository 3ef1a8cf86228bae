from types import SimpleNamespace

import pytest

from presstally.sinks.outputs import Outputs
from presstally.storage import (
    exists,
    frees_scratch,
    materialize,
    qualify_path,
    get_shared_folder,
)


def make_fake_cluster_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(
            make_fake_cluster_session(
                {"spark.sql.warehouse.dir": "file:/home/me/warehouse"}
            )
        )


def test_shared_folder_falls_back_to_warehouse_dir():
    session = make_fake_cluster_session(
        {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    assert get_shared_folder(session) == "hdfs:///warehouse/presstally-work"


def test_job_cleans_up_scratch_data_and_preserves_result(spark):
    scratch_files = []

    @frees_scratch
    def run_job(should_fail: bool):
        df = materialize(spark.range(5))
        scratch_files.extend(df.inputFiles())
        if should_fail:
            raise KeyError
        return df.filter("id > 2")

    result_df = run_job(should_fail=False)
    with pytest.raises(KeyError):
        run_job(should_fail=True)
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)
    assert result_df.count() == 2


def test_materialized_dataframe_reads_from_shared_folder(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    folder = qualify_path(spark, get_shared_folder(spark)).partition(":")[2]
    assert df.inputFiles() and all(folder in path for path in df.inputFiles())


def test_save_table_handles_special_characters_in_path(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path / "Ann's 100% reports"))
    outputs.save_table(
        "numbers", spark.range(4).selectExpr("id", "id % 2 AS half"), ["half"]
    )
    assert spark.table("presstally.numbers").filter("half = 1").count() == 2


def test_scratch_run_does_not_overwrite_regular_tables(spark, outputs):
    outputs.save_table("numbers", spark.range(4))
    Outputs.fresh(spark).save_table("numbers", spark.range(1))
    assert spark.table("presstally.numbers").count() == 4


def test_save_table_does_not_drop_existing_managed_table(spark, tmp_path):
    spark.range(4).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        Outputs(spark, str(tmp_path), "default").save_table("precious", spark.range(1))
    assert spark.table("default.precious").count() == 4
