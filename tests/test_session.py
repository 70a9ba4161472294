"""Test checkpoint and scratch locations, and that existing output is never overwritten."""

import pytest
from pyspark.errors import AnalysisException

from yearfit import session
from yearfit.plans.scoring import fill_missing_years


def test_checkpoint_writes_to_configured_dir(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": tmp_path,
        }
    )
    files = session.checkpoint(spark.range(3)).inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_scratch_space_cleans_up_and_keeps_result(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": tmp_path,
        }
    )
    existing_df = session.checkpoint(spark.range(2))
    with session.scratch_space(spark) as path:
        with session.scratch_space(spark) as inner_path:
            inner_df = session.write_table(
                session.checkpoint(spark.range(3)), inner_path
            )
        result_df = session.write_table(inner_df, path)
    assert (existing_df.count(), result_df.count()) == (2, 3)
    assert len(list((tmp_path / "yearfit").iterdir())) == 2


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_work_dir(spark, "anything")


def test_existing_output_is_not_overwritten(spark, sample_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="already exists"):
        fill_missing_years(spark, sample_dir, str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep me"
