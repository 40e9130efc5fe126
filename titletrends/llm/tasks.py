"""Runs a function of Arrow batches in Spark tasks, with this package at hand on the executors."""

from __future__ import annotations

import ctypes
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import titletrends

_shipped: set[str] = set()


def package_on_executors(spark: SparkSession) -> None:
    """Sends this package's code to the executors once, as ``--py-files`` would; Spark serves the file."""
    context = spark.sparkContext
    root = Path(titletrends.__file__).parent
    if context.applicationId in _shipped or not root.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="titletrends-code-"), "titletrends.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, Path(root.name, path.relative_to(root)))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` on executors that can import this package."""
    package_on_executors(rows.sparkSession)
    return rows.mapInArrow(partial(_returning_memory, function), schema)


def _returning_memory(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                      batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs ``function``, then gives freed memory back to the system.

    Spark keeps Python workers for later tasks. An idle one would otherwise hold the memory
    of its largest task, beside that of the stages that follow.
    """
    yield from function(batches)
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library of most Linux systems has it
    if trim:
        trim(0)


def columns_of(rows: DataFrame) -> str:
    """The columns of ``rows`` in the form that ``map_batches`` takes as a schema."""
    return ", ".join(f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}" for field in rows.schema)
