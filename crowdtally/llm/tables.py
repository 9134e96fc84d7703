"""Reading the text tables, and shared storage for what jobs keep between passes."""

from __future__ import annotations

import numpy as np
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from crowdtally.session import job_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new table in the shared checkpoint folder and read it back.

    Later passes then read columns of the table, and a lost executor costs
    no earlier pass.
    """
    path = f"{job_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_file(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file's integers: mapped into memory if the folder is mounted, else read."""
    filesystem, path = pafs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if filesystem.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(filesystem, pafs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with filesystem.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)
