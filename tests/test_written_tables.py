"""Jobs that leave tables or models behind: what they write can be read back, and a rerun adds nothing."""

import datetime as dt
import os

from pyspark.ml import PipelineModel

from candlewright.plans import models


def test_training_run_saves_models_and_records_once(spark, sf_dir, tmp_path):
    path = str(tmp_path / "training")
    runs = models.model_training_run(spark, sf_dir, path, models.LOGISTIC).collect()
    assert runs and {r.algorithm for r in runs} == {models.LOGISTIC}
    again = models.model_training_run(spark, sf_dir, path, models.LOGISTIC).collect()
    stored = spark.read.parquet(f"{path}/runs").collect()
    assert {r.model_id for r in stored} == {r.model_id for r in runs} == {r.model_id for r in again}
    assert len(stored) == len(runs)
    assert sorted(os.listdir(f"{path}/models")) == sorted(r.model_id for r in runs)
    for run in runs:
        weights = PipelineModel.load(f"{path}/models/{run.model_id}").stages[-1].coefficients
        assert len(weights) == len(run.feature_names)
