"""Intermediate tables in the session's shared folder.

A table that several later steps read is written once as Parquet under the
folder the session names in ``spark.checkpoint.dir``. Later steps read files
that every executor sees, so a lost executor costs its running tasks only.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from tollbook.session import work_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared work folder that nothing has used yet."""
    return posixpath.join(work_dir(spark), "tollbook-llm", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to a fresh folder of the shared work folder and read back."""
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
