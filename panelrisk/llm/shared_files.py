"""Files in the folder that all executors share, and tables kept there between steps."""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.session import new_run_dir


def create(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """Open a new file for writing. Every attempt of a task gets a name of its own."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, store.open_output_stream(f"{path}/{name}", compression=None)


def reader(folder: str, name: str) -> BinaryIO:
    store, path = fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{path}/{name}")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a table to a new shared folder and read it back: cuts the lineage, survives lost executors."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


def in_file_order(index: DataFrame, place: list[str], size: str, task_size: int) -> DataFrame:
    """Index rows in order of their place in the files, dealt so that a task fetches about ``task_size``."""
    total = index.agg(F.sum(size)).first()[0] or 0
    return index.repartitionByRange(int(total // task_size) + 1, *place).sortWithinPartitions(*place)
