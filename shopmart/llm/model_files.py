"""Model persistence as named NumPy arrays, which unlike pickles cannot contain executable code."""

import io
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from shopmart.sources.files import Folder


def save_arrays(spark: SparkSession, folder: str, name: str, arrays: Mapping) -> None:
    """Write ``<name>.npz`` to any file system that Spark can access, without overwriting."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    Folder(spark, folder).create(f"{name}.npz", buffer.getvalue())


def load_arrays(spark: SparkSession, folder: str, name: str) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`save_arrays`."""
    with np.load(io.BytesIO(Folder(spark, folder).read(f"{name}.npz"))) as arrays:
        return dict(arrays)
