"""Save and load a trained model's arrays as a single file on any file system that Spark supports."""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from crowdtape.files import FileSystem

# Cap the size because a model is loaded on the driver and shipped to every task.
MAX_MODEL_BYTES = 2**28


def write_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write the arrays to a new NumPy `.npz` file. Never overwrites an existing file."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    FileSystem(spark, path).write(path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the arrays written by `write_arrays`, keyed by name."""
    fs = FileSystem(spark, path)
    if fs.size(path) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a model")
    return dict(np.load(io.BytesIO(fs.read(path)), allow_pickle=False))
