"""Dense block storage of vectors for multi-pass algorithms.

Spark decodes array columns and transfers them to Python element by element, which costs far more
than the arithmetic in a pass. Each block is a single binary value in the narrowest lossless dtype.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from sectorloom.llm import corpus

# Target elements per block, and the minimum rows needed to keep matrix products efficient.
BLOCK_ENTRIES, LEAST_ROWS = 2**15, 32


def pack_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Pack valid vectors into blocks of ``n_rows`` vectors, without a shuffle.

    Each block also stores per-dimension ``sums``, ``lowest`` and ``highest``. Integer sums are
    exact, and the task fails if they could overflow a long.
    """
    vectors = df.select(F.col(vector_col).alias("vector"))
    is_integer = isinstance(vectors.schema[0].dataType.elementType, IntegralType)
    array_type = "array<long>" if is_integer else "array<double>"
    schema = StructType.fromDDL(
        f"n_rows long, sums {array_type}, lowest {array_type}, highest {array_type}, "
        "origin binary, entry_type string, entries binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_dense_matrix(
                batch["vector"].filter(valid_vector_mask(batch["vector"]))
            )
            block_rows = max(BLOCK_ENTRIES // max(matrix.shape[1], 1), LEAST_ROWS)
            blocks = [
                _block(matrix[i : i + block_rows])
                for i in range(0, len(matrix), block_rows)
            ]
            yield pa.RecordBatch.from_pylist(blocks, arrow_schema)

    corpus.limit_arrow_batch_size(df.sparkSession)
    return vectors.select(F.col("vector").cast(array_type)).mapInArrow(
        pack_partition, schema
    )


def centred_sum(
    blocks: DataFrame, mean: np.ndarray, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``block_fn`` over all mean-centred blocks in one pass and return the flattened result."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            _unpack_centred_block(mean, *block)
            for batch in batches
            for block in zip(*batch.columns)
        )
        total = np.ravel(sum(map(block_fn, matrices), 0.0))
        yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    block_data = blocks.select("n_rows", "origin", "entry_type", "entries")
    partial_sums = block_data.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value"))
    return totals.toArrow().sort_by("cell")["value"].to_numpy()


def valid_vector_mask(vectors: pa.Array) -> np.ndarray:
    """Return a boolean mask of the vectors that are non-null and contain only finite values."""
    is_finite = (
        pc.is_finite(vectors.flatten()).fill_null(False).to_numpy(zero_copy_only=False)
    )
    invalid_rows = np.searchsorted(
        _vector_lengths(vectors).cumsum(), np.flatnonzero(~is_finite), "right"
    )
    is_valid = np.array(vectors.is_valid())
    is_valid[invalid_rows] = False
    return is_valid


def to_dense_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Stack valid vectors as the rows of a matrix, zero-padding shorter ones."""
    lengths = _vector_lengths(vectors)
    entries = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), entries.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = entries
    return matrix


def _vector_lengths(vectors: pa.Array) -> np.ndarray:
    return vectors.value_lengths().fill_null(0).to_numpy()


def _block(matrix: np.ndarray) -> dict:
    """Encode a matrix as a block.

    Integers are stored as offsets from the per-dimension minimum. Doubles are downcast to float32
    if that is lossless.
    """
    mins = matrix.min(axis=0)
    maxs = matrix.max(axis=0)
    if matrix.dtype.kind == "i":
        if (
            max(-int(mins.min(initial=0)), int(maxs.max(initial=0))) * len(matrix)
            >= 2**63
        ):
            raise OverflowError(
                "sums of these integers may not fit a long; cast them to double"
            )
        origin = mins
        entries = (matrix - origin).astype(
            np.min_scalar_type((maxs - mins).max(initial=0))
        )
    else:
        origin = np.zeros_like(mins)
        with np.errstate(over="ignore"):
            downcast = matrix.astype(np.float32)
        entries = downcast if np.array_equal(downcast, matrix) else matrix
    return {
        "n_rows": len(matrix),
        "sums": matrix.sum(axis=0),
        "lowest": mins,
        "highest": maxs,
        "origin": origin.astype("<f8").tobytes(),
        "entry_type": entries.dtype.str,
        "entries": entries.tobytes(),
    }


def _unpack_centred_block(
    mean: np.ndarray,
    n_rows: pa.Scalar,
    origin: pa.Scalar,
    entry_type: pa.Scalar,
    entries: pa.Scalar,
) -> np.ndarray:
    base = np.frombuffer(origin.as_buffer(), "<f8")
    encoded = np.frombuffer(entries.as_buffer(), entry_type.as_py())
    matrix = np.zeros((n_rows.as_py(), len(mean)))
    np.add(encoded.reshape(len(matrix), len(base)), base, out=matrix[:, : len(base)])
    matrix -= mean
    return matrix
