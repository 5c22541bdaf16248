"""Writing results as partitioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "overwrite") -> str:
    """Write ``df`` to ``path``; each partition column becomes a folder level."""
    if partition_by:
        # Few tasks write each value; adaptive execution splits values too large for one.
        w = df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode(mode).partitionBy(*partition_by)
    else:
        w = df.write.mode(mode)
    w.parquet(path)
    return path


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table back with its original column types and order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_and_reload(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a result and return the written table, which also cuts the lineage."""
    write_table(df, path, partition_by)
    return read_written(df.sparkSession, path, df.schema)
