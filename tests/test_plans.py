"""Physical-plan checks: pushdown, pruning, partial aggregation, bounded rankings, no Python UDFs."""

import contextlib
import inspect
import io
import os
import re

import pytest

from basketflow import analyses
from tests.conftest import data_root


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def all_analyses():
    return sorted(
        name for name, fn in inspect.getmembers(analyses, inspect.isfunction) if fn.__module__ == analyses.__name__
    )


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


#: Fitted models; recommendations are scored as matrix products, a block of buyers at a time.
MODELS = {"user_behavior_segments", "purchase_propensity", "product_recommendations"}


@pytest.mark.parametrize("name", [n for n in all_analyses() if n not in MODELS])
def test_no_python_udf(spark, data_dir, name):
    text = formatted(getattr(analyses, name)(spark, data_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, name


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    text = formatted(analyses.user_interaction_counts(spark, data_dir))
    assert "PushedFilters: [IsNotNull(user_id)]" in text
    assert "ReadSchema: struct<user_id:bigint>" in text


def test_conversion_aggregates_before_joining(spark, data_dir):
    text = formatted(analyses.category_conversion(spark, data_dir))
    assert "SortMergeJoin FullOuter" in text
    assert "partial_count" in text
    # One shuffle for activity, two for sales (per product and category, then per product), one per
    # category: the full outer join reuses the per-product partitioning and adds none of its own.
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 4


def test_global_top_k_never_sorts_everything(spark, data_dir):
    df = analyses.top_engaged_users(spark, data_dir)
    df.collect()
    assert "TakeOrderedAndProject" in formatted(df)


def test_per_group_top_k_trims_before_the_window(spark, data_dir):
    df = analyses.top_products_by_category(spark, data_dir)
    assert "WindowGroupLimit" in formatted(df)


def test_catalog_is_broadcast_when_small(spark, data_dir):
    df = analyses.category_activity_funnel(spark, data_dir)
    df.collect()
    assert "BroadcastHashJoin" in formatted(df)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from basketflow.plans import conversion, timing
    from basketflow.sources import tables

    act, tx = tables.activity(spark, data_dir), tables.transactions(spark, data_dir)
    base = sorted(conversion.category_conversion(act, tx).collect())
    shuffled = sorted(conversion.category_conversion(act.repartition(7), tx.repartition(5)).collect())
    assert base == shuffled
    base = sorted(timing.peak_purchase_hour(tx).collect())
    assert base == sorted(timing.peak_purchase_hour(tx.repartition(9)).collect())
