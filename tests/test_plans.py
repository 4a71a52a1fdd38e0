"""Plan checks: no Python UDFs, and no single-task window over provider rows."""

from __future__ import annotations

import pytest

from tierplan.plans import dashboard, segmentation, summaries


def optimized(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def _bracket_groups(text: str) -> list[str]:
    """The top-level [...] groups of a plan line, in order."""
    groups, depth, current = [], 0, ""
    for ch in text:
        if ch == "[":
            depth += 1
            if depth == 1:
                current = ""
                continue
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(current)
                continue
        if depth >= 1:
            current += ch
    return groups


def _unpartitioned(window_line: str) -> bool:
    """Spark prints ``Window [functions], [partition keys], [order]`` and leaves out an empty
    group; the window is unpartitioned when no group of plain keys (no sort direction) is left."""
    groups = _bracket_groups(window_line.split("Window ", 1)[1])[1:]
    plain = [g for g in groups if g.strip() and " ASC" not in g and " DESC" not in g]
    return not plain


def windows_over_provider_rows(lines: list[str]) -> list[str]:
    """Unpartitioned windows whose input is not an aggregation (through one projection).

    Such a window runs in one task over all its input. Windows partitioned by a key, or over
    rows already aggregated, are fine.
    """
    bad = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        below = " ".join(lines[i + 1 : i + 3])
        if _unpartitioned(line) and "Aggregate" not in below:
            bad.append(line.strip())
    return bad


@pytest.mark.parametrize(
    "query",
    [
        summaries.regional_workload,
        summaries.specialty_summary,
        segmentation.segment_ntile,
        segmentation.segment_qcut,
        segmentation.sort_by_rank,
        dashboard.workload_cube,
        segmentation.ordinal_rank,
        segmentation.tier_within_specialty,
    ],
)
def test_no_python_and_no_single_task_window_over_provider_rows(spark, data_root, query):
    df = query(spark, f"{data_root}/sf0.01")
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    assert windows_over_provider_rows(optimized(df)) == []


def test_parquet_scan_reads_only_needed_columns(spark, data_root):
    df = segmentation.ratio_half_up(spark, f"{data_root}/sf0.01")
    physical = df._jdf.queryExecution().executedPlan().toString()
    schema = physical.split("ReadSchema:")[1].splitlines()[0]
    assert "hcp_name" not in schema and "region" not in schema


def test_checker_flags_a_single_task_window(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{data_root}/sf0.01/hcp_prescriptions.parquet")
    ranked = df.withColumn("r", F.rank().over(Window.orderBy(F.col("trx_count").desc())))
    assert windows_over_provider_rows(optimized(ranked)) != []
    per_region = df.withColumn("r", F.rank().over(Window.partitionBy("region").orderBy("trx_count")))
    assert windows_over_provider_rows(optimized(per_region)) == []
