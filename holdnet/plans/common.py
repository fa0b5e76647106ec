"""Shared inputs of the query plans: the register's stakes and default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.operators.control import whole_graph
from holdnet.sources.register import read_table, to_stakes


def stakes_of(spark: SparkSession, folder: str) -> DataFrame:
    """N and V rows of ``holdings`` with a known share: ``site, owner, owned, share``."""
    return to_stakes(read_table(spark, folder, "holdings"))


def graph_of(spark: SparkSession, folder: str) -> DataFrame:
    """The whole register as one consolidated graph, self-holdings dropped."""
    return whole_graph(stakes_of(spark, folder))


def default_pair(spark: SparkSession, folder: str) -> tuple[int, int]:
    """The default question: the stored control question with the smallest id whose
    source and target differ."""
    row = (
        read_table(spark, folder, "control_questions")
        .where(F.col("source") != F.col("target"))
        .orderBy("question_id")
        .select("source", "target")
        .first()
    )
    if row is None:
        raise ValueError(f"no control question with distinct ends in {folder}")
    return int(row["source"]), int(row["target"])


def write_result(df: DataFrame, out: str | None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a result table when ``out`` is given and return it read back."""
    if out is None:
        return df
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out).select(*df.columns)
