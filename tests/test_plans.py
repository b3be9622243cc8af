"""Check that every plan with reference SQL returns the same rows as DuckDB."""

import importlib
import inspect
import pkgutil

import pytest

from nightbook import plans
from tests.comparison import assert_matches_sql


def find_plans():
    """Yield (name, (plan, sql)) for each plan; sql is None if the plan has no reference SQL."""
    for module_info in pkgutil.iter_modules(plans.__path__, "nightbook.plans."):
        if module_info.name.endswith("_sql"):
            statements = vars(importlib.import_module(module_info.name))
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, plan in inspect.getmembers(module, inspect.isfunction):
                if plan.__module__ == module.__name__ and not name.startswith("_"):
                    yield name, (plan, statements.get(name.upper()))


PLANS = dict(find_plans())


@pytest.mark.parametrize("name", [name for name, (_, sql) in PLANS.items() if sql])
def test_plan_matches_sql(spark, sample_dir, name):
    plan, sql = PLANS[name]
    assert_matches_sql(plan(spark, sample_dir), sql, sample_dir)


def test_only_approximate_ml_and_feed_cycle_plans_lack_sql():
    assert {name for name, (_, sql) in PLANS.items() if not sql} == {
        "approx_distinct_holdings",
        "approx_position_quantiles",
        "cluster_accounts_by_allocation",
        "predict_risk_profile",
        "stream_ledger_driven_loads",
    }
