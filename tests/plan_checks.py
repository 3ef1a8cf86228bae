"""Detect plan patterns that do not scale. They are forbidden in both final and intermediate queries."""

import re

from pyspark.sql import DataFrame

FORBIDDEN_PATTERNS = {
    "all pairs": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python row by row": r"BatchEvalPython",
    "a window over the whole table": r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition",
    "all rows in one task": r"Coalesce 1\n|Exchange SinglePartition, REPARTITION",
    "an exact percentile in one buffer": r"partial_percentile\(",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def find_plan_violations(df: DataFrame) -> set[str]:
    plan = get_physical_plan(df)
    return {
        violation
        for violation, pattern in FORBIDDEN_PATTERNS.items()
        if re.search(pattern, plan)
    }
