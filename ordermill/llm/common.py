"""Reading corpus tables and protecting their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import bound_batches


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder."""
    bound_batches(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def packed(docs: DataFrame) -> DataFrame:
    """All columns as one struct, ``row``, so that none of them clashes with those that an operator adds."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
