"""Helpers for tables with an ``embedding`` vector column."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, size

# Block size: the number of values a single search call holds from each side.
BLOCK_NUMBERS = 2**19

# Per-row overhead on top of the vector, measured in values.
_ROW_OVERHEAD_VALUES = 8


def is_finite_vector() -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite components."""
    return forall("embedding", lambda value: F.abs(value.cast("double")) < math.inf)


def to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack one or more embeddings into a matrix. They must have equal lengths and no nulls."""
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(rows.num_rows, -1)


def row_block_fraction() -> Column:
    """Return the fraction of a block occupied by a row, including its vector."""
    return (size("embedding") + _ROW_OVERHEAD_VALUES) / BLOCK_NUMBERS
