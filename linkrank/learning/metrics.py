"""Persist model evaluation metrics to a table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from linkrank.sources.layout import write_and_read_table

log = logging.getLogger(__name__)


def write_metrics(
    spark: SparkSession,
    path: str,
    metrics: dict[str, float | None],
    replace: bool = False,
) -> DataFrame:
    """Write ``metric, value`` rows. A value is null if there was no data to compute the metric on."""
    log.info("metrics in %s: %s", path, metrics)
    metric_structs = [
        struct(lit(name), lit(value).cast("double")) for name, value in metrics.items()
    ]
    metrics_df = (
        spark.range(0, 1, numPartitions=1)
        .select(inline(array(*metric_structs)))
        .toDF("metric", "value")
    )
    return write_and_read_table(metrics_df, path, replace)
