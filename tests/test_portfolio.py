import pytest

from spendlens import jobs
from spendlens.operators import portfolio as P
from tests.compare import assert_same, duck

CASES = [
    ("vendor_summary", P.VENDOR_SUMMARY_SQL, ["vendor"]),
    ("portfolio_kpis", P.PORTFOLIO_KPIS_SQL, None),
    ("concentration_risk", P.CONCENTRATION_RISK_SQL, None),
    ("negotiation_targets", P.NEGOTIATION_TARGETS_SQL, ["vendor"]),
    ("relationship_tiers", P.RELATIONSHIP_TIERS_SQL, ["vendor"]),
    ("strategy_rules", P.STRATEGY_RULES_SQL, ["rule"]),
    ("savings_scenarios", P.SAVINGS_SCENARIOS_SQL, ["scenario", "lever"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, sf001, name, sql, key):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), sql, key)


def test_scorecard_matches_oracle(spark, sf001):
    from spendlens.plans.scorecard import VENDOR_SCORECARD_SQL

    assert_same(jobs.vendor_scorecard(spark, sf001), duck(sf001), VENDOR_SCORECARD_SQL, ["vendor"])


def test_strategic_insights_shape(spark, sf001):
    rows = jobs.strategic_insights(spark, sf001).collect()
    kinds = [r.insight_type for r in rows]
    assert kinds.count("top_vendor") == 4 and kinds.count("lever") == 6
    assert len(rows) <= 12
