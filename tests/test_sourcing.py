import os

import pytest

from spendlens.operators import sourcing
from spendlens.plans import Layers, jobs
from tests.compare import assert_same
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _case(lay: Layers, name: str):
    return {
        "category_metrics": lambda: (lay.category_metrics.select(*jobs.METRIC_COLUMNS),
                                     sourcing.CATEGORY_METRICS_SQL),
        "savings_scenarios": lambda: (lay.savings_scenarios.select(*sourcing.SCENARIO_COLUMNS),
                                      sourcing.SAVINGS_SCENARIOS_SQL),
        "sourcing_candidates": lambda: (lay.candidates.select(*jobs.CANDIDATE_COLUMNS),
                                        sourcing.SOURCING_CANDIDATES_SQL),
        "executive_savings_summary": lambda: (lay.savings_summary,
                                              sourcing.EXECUTIVE_SAVINGS_SUMMARY_SQL),
    }[name]()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["category_metrics", "savings_scenarios", "sourcing_candidates",
                                  "executive_savings_summary"])
def test_sourcing_matches_its_statements(spark, folder, name):
    root = os.path.join(data_root(), folder)
    df, sql = _case(Layers.read(spark, root), name)
    assert_same(df, sql, root)


def test_every_candidacy_status_appears(spark, sf01):
    statuses = {r[0] for r in Layers.read(spark, sf01).candidates.select("candidacy_status").distinct().collect()}
    assert statuses == {"TOP CANDIDATO ACUERDO MARCO", "CANDIDATO SECUNDARIO", "NO PRIORIZADO"}
