"""Helpers for running Python on executors over column slices of bounded byte size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tillmart.sources.files import Location
from tillmart.sources.scratch import new_scratch_folder

SLICE_BYTES = 4 << 20

_PACKAGE = Path(__file__).parents[1]
_applications_with_package: set[str] = set()


def sanitize_text(column: str | Column) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8, as the operators expect."""
    return make_valid_utf8(coalesce(column, lit("")))


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file accessible to all executors, including those added later, and return its path."""
    location = Location(spark, f"{new_scratch_folder(spark, 'shipped')}/{name}")
    location.create_whole(content)
    return str(location)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable:
    """Wrap ``func`` as an Arrow UDF over one non-null string or binary column. Other columns stay in the JVM."""
    _ship_package(spark)

    def apply_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[row_slice]) for row_slice in iter_slices(values)]
        )

    return arrow_udf(apply_in_slices, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into row slices, each holding at most ``target_bytes`` plus one value."""
    _, offsets = flatten_binary_array(values)
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data``, with values delimited by consecutive byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source so executors don't need it installed. If run from an archive, they already have it."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    sc.addPyFile(
        write_shared_file(spark, f"{_PACKAGE.name}-source.zip", buffer.getvalue())
    )
    _applications_with_package.add(sc.applicationId)
