"""Intermediate tables in the shared folder, so a lost executor never costs more than a reread."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rollcall.session import shared_dir


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared folder, and read back."""
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/llm/{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
