"""Test helper for reading shuffle metrics from a DataFrame's executed plan."""

from pyspark.sql import DataFrame

from linkrank.session import sql_settings

ROWS, BYTES = "shuffleRecordsWritten", "dataSize"


def measure_shuffles(df: DataFrame, metric: str = ROWS) -> list[int]:
    """Execute a DataFrame and return each shuffle's row count or uncompressed bytes, excluding cached inputs."""
    with sql_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df = df.select("*")
        df.collect()
    metric_values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            metric_values.append(node.metrics().apply(metric).value())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return metric_values
