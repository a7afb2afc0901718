"""Read and write the text output of a ranking run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkrank.functions.rank_text import (
    RUN_FOLDER,
    SIDECAR_FOLDER,
    SIDECAR_ID,
    parse_line_id,
    parse_line_rank,
    format_rank_line,
)
from linkrank.sources.storage import get_write_mode


class RankOutput:
    """Output stored as ``(id,rank)`` lines in ``<out>/Iteration<T>``, with a nested ``(0,dangling mass)`` sidecar."""

    def __init__(self, spark: SparkSession, out: str, iterations: int):
        self.spark = spark
        self.path = f"{out}/{RUN_FOLDER}{iterations}"
        self.sidecar_path = f"{self.path}/{SIDECAR_FOLDER}"

    def write(
        self, ranks: DataFrame, dangling_mass: float, replace: bool = False
    ) -> None:
        """Write ``id, rank`` rows before the sidecar, since overwriting its parent directory would delete it."""
        self.write_ranks(ranks, replace)
        self.write_sidecar(dangling_mass)

    def write_ranks(self, ranks: DataFrame, replace: bool = False) -> None:
        """Write the rank lines, one file per partition."""
        ranks.select(format_rank_line(col("id"), col("rank"))).write.mode(
            get_write_mode(replace)
        ).text(self.path)

    def write_sidecar(self, dangling_mass: float) -> None:
        """Write the dangling mass as a single line in a single file."""
        line = format_rank_line(lit(SIDECAR_ID), lit(float(dangling_mass)))
        self.spark.range(0, 1, numPartitions=1).select(line).write.text(
            self.sidecar_path
        )

    def read(self) -> DataFrame:
        """Read ``id, rank`` rows and add the sidecar's ``dangling_mass`` as a constant column."""
        return self.read_ranks().withColumn(
            "dangling_mass", lit(self.read_sidecar().first().dangling_mass)
        )

    def read_ranks(self) -> DataFrame:
        """Read ``id, rank`` rows. The read is not recursive, so it skips the sidecar."""
        return self._read(self.path).toDF("id", "rank")

    def read_sidecar(self) -> DataFrame:
        """Read the sidecar as a single ``id, dangling_mass`` row."""
        return self._read(self.sidecar_path).toDF("id", "dangling_mass")

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.text(path).select(
            parse_line_id("value"), parse_line_rank("value")
        )
