import os

import pytest

from candlewright.plans import models as MP
from candlewright.plans import tick_reports as T
from candlewright.plans import trade_reports as R
from tests.support import assert_same_rows, duck

CASES = [
    (MP.feature_importance, MP.FEATURE_IMPORTANCE_SQL),
    (MP.model_catalog, MP.MODEL_CATALOG_SQL),
    (MP.model_history, MP.MODEL_HISTORY_SQL),
    (R.evaluate_forecasts, R.EVALUATE_FORECASTS_SQL),
    (T.tick_history_load, T.TICK_HISTORY_LOAD_SQL),
    (T.resolve_labels, T.RESOLVE_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
