"""Test operator execution: JVM-only plans where guaranteed, scratch data cleanup and task retries."""

from __future__ import annotations

import random
import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from loadstone.llm import frames
from loadstone.llm.jaccard import near_duplicate_components
from loadstone.llm.line_dedup import remove_repeated_lines
from loadstone.llm.quality import judge_quality
from loadstone.llm.substring_dedup import WindowConfig, remove_repeated_substrings
from loadstone.sources.scratch import freeze, get_shared_folder
from tests.helpers import to_multiset
from tests.llm.corpus import documents, generate_random_text


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(13)
    lines = [generate_random_text(rng, 30) for _ in range(6)]
    return documents(spark, [(n, "\n".join(rng.sample(lines, 3))) for n in range(60)])


@pytest.mark.parametrize("operator", [judge_quality, remove_repeated_lines])
def test_plans_contain_no_python_execution_or_cross_joins(docs, monkeypatch, operator):
    step_dfs = []
    monkeypatch.setattr(frames, "freeze", lambda df: step_dfs.append(df) or freeze(df))
    step_dfs.append(operator(docs))
    plans = "".join(
        step_df._jdf.queryExecution().executedPlan().toString() for step_df in step_dfs
    )
    assert len(step_dfs) > 5 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|ExistingRDD", plans
    )


@pytest.mark.parametrize(
    "operator", [near_duplicate_components, remove_repeated_substrings]
)
def test_results_are_unchanged_by_task_retries_in_each_step(
    spark, docs, monkeypatch, operator
):
    def fail_first_attempt(batches):
        yield from batches
        if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
            0,
            0,
        ):
            raise OSError("executor lost")

    initial_checkpoints = get_shared_folder(spark).names("frozen-*")
    expected = sorted(operator(docs).collect())
    assert (
        len(get_shared_folder(spark).names("frozen-*")) == len(initial_checkpoints) + 1
    )
    monkeypatch.setattr(
        frames,
        "freeze",
        lambda df: freeze(df.mapInArrow(fail_first_attempt, df.schema)),
    )
    assert sorted(operator(docs).collect()) == expected


def broadcasts_generated_rows(node, in_broadcast: bool = False) -> bool:
    """Return whether a physical plan broadcasts Generate output, which Spark's size estimates ignore."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return broadcasts_generated_rows(node.initialPlan())
    children = map(node.children().apply, range(node.children().size()))
    in_broadcast = in_broadcast or name == "BroadcastExchange"
    return (in_broadcast and name == "Generate") or any(
        broadcasts_generated_rows(c, in_broadcast) for c in children
    )


def test_skewed_anchor_windows_are_not_broadcast_without_size_stats(spark, monkeypatch):
    rng, step_dfs = random.Random(14), []
    texts = [generate_random_text(rng, 100) for _ in range(100)]
    docs_df = documents(spark, [(n, f"{texts[n // 2]} {n}") for n in range(200)])
    monkeypatch.setattr(frames, "freeze", lambda df: step_dfs.append(df) or freeze(df))
    remove_repeated_substrings(docs_df, WindowConfig(crowded_bytes=1))
    plans = [
        (step_df.columns, step_df._jdf.queryExecution().executedPlan())
        for step_df in step_dfs
    ]
    assert [columns for columns, plan in plans if broadcasts_generated_rows(plan)] == []


def test_prefix_sums_and_ranks_are_global_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = frames.with_global_rank(
        session.range(1000).selectExpr("-id AS value", "nullif(id % 2, 0) AS kind"),
        "value",
    )
    totals_df = frames.with_exclusive_prefix_sum(
        ranked_df, "before", lit(3), ["kind"], "block", ["rank"]
    )
    assert ranked_df.select("block").distinct().count() > 1
    assert to_multiset(totals_df.select("value", "rank", "before")) == to_multiset(
        (n - 999, n, n // 2 * 3) for n in range(1000)
    )
