"""Helpers for reading metrics from executed Spark plans."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written when ``df`` was collected."""

    def sum_shuffle_records(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(plan.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        node_records = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        children = plan.children()
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
