"""Helpers for reading shuffle and scan metrics from a DataFrame's executed plan."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return sum(_collect_plan_metric(df, "ShuffleExchangeExec", "shuffleRecordsWritten"))


def count_shuffled_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle bytes written."""
    return sum(_collect_plan_metric(df, "ShuffleExchangeExec", "shuffleBytesWritten"))


def count_rows_per_scan(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows read by each file scan."""
    return _collect_plan_metric(df, "FileSourceScanExec", "numOutputRows")


def _collect_plan_metric(df: DataFrame, operator: str, metric: str) -> list[int]:
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += (children.apply(index) for index in range(children.size()))
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == operator:
            values.append(node.metrics().apply(metric).value())
    return values
