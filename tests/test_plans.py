"""Plan checks: queries stay in the JVM and never pair rows by a cartesian product."""

import re

import pytest

from quarry.plans import table_queries as q

# Queries whose work is mostly outside the SQL planner (ALS fits, streams, written jobs).
SKIP = {"als_fit", "als_predict", "als_top_products_per_user", "als_grid_search", "als_holdout_report",
        "als_holdout_in_sample", "als_tuned_report", "als_similar_products", "recommendation_report",
        "streaming_word_count", "streaming_residue_counts", "streaming_product_means", "approx_frequent_words"}
NAMES = sorted(n for n in dir(q) if not n.startswith("_") and callable(getattr(q, n))
               and getattr(q, n).__module__ == q.__name__ and n not in SKIP and n != "review_layout")


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_jvm_only_and_pair_free(spark, data_dir, name):
    df = getattr(q, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan), plan
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan), plan


_PASS_THROUGH = ("Project", "Filter", "Sort", "Window", "WholeStageCodegen", "ColumnarToRow", "InputAdapter",
                 "AQEShuffleRead", "ShuffleQueryStage", "Union")
_BOUNDED = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "LocalTableScan")


def _operators_below(lines, start):
    """Operator names in the subtree under line ``start`` of a plan tree printout."""
    depth = len(lines[start]) - len(lines[start].lstrip(" :+-"))
    for line in lines[start + 1:]:
        stripped = line.lstrip(" :+-")
        if len(line) - len(stripped) <= depth:
            break
        yield re.sub(r"^\*\(\d+\) ", "", stripped).split(" ")[0].split("(")[0]


@pytest.mark.parametrize("name", NAMES)
def test_single_partition_steps_only_see_aggregated_tables(spark, data_dir, name):
    df = getattr(q, name)(spark, f"{data_dir}/sf0.001")
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        first = next((op for op in _operators_below(lines, i) if not op.startswith(_PASS_THROUGH)), None)
        assert first is not None and first.startswith(_BOUNDED), (name, first, line)
