"""Load pretrained neural networks from JSON and run inference with them."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import ArrayType, DoubleType

from fitloom.functions.vectors import is_finite_vector
from fitloom.operators.blocks import matrix_to_arrow, map_batches, arrow_to_matrix

NETWORK_PATH = "models/network.json"
MAX_FILE_BYTES = 256 << 20


@dataclass(frozen=True)
class SavedNetwork:
    """A feed-forward network of ``(weights, bias)`` layers, with one weight row per output and ReLU between layers."""

    layers: tuple[tuple[np.ndarray, np.ndarray], ...]

    @staticmethod
    def parse(content: bytes, input_dim: int, output_dim: int) -> SavedNetwork | None:
        """Parse ``{"layers": [{"weights": ..., "bias": ...}]}``; return None if malformed or the shapes mismatch."""
        try:
            layer_specs = json.loads(content.decode(errors="replace"))["layers"]
            layers = tuple(
                (np.array(layer["weights"]), np.array(layer["bias"]))
                for layer in layer_specs
            )
        except (ValueError, KeyError, TypeError):
            return None
        for weights, bias in layers:
            all_finite = all(
                param.dtype.kind in "if" and np.isfinite(param).all()
                for param in (weights, bias)
            )
            if (
                not all_finite
                or bias.ndim != 1
                or weights.shape != (len(bias), input_dim)
            ):
                return None
            input_dim = len(bias)
        return SavedNetwork(layers) if layers and input_dim == output_dim else None

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Run a forward pass and return the logits for each row, in double precision."""
        for layer_index, (weights, bias) in enumerate(self.layers):
            vectors = (
                np.maximum(vectors, 0) if layer_index else vectors
            ) @ weights.T + bias
        return vectors

    def score(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Replace ``vector_col`` with ``logits``, which is null unless the vector is finite and of the input size."""
        valid_vector = when(
            is_finite_vector(vector_col, self.layers[0][0].shape[1]), col(vector_col)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_valid = batch[vector_col].is_valid().to_numpy(zero_copy_only=False)
                vectors = batch[vector_col].drop_null()
                logits = matrix_to_arrow(
                    self.logits(arrow_to_matrix(vectors))
                    if len(vectors)
                    else np.empty((0, 1))
                )
                indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
                yield batch.drop_columns(vector_col).append_column(
                    "logits", logits.take(indices)
                )

        schema = df.drop(vector_col).schema.add("logits", ArrayType(DoubleType()))
        return map_batches(
            df.withColumn(vector_col, valid_vector), score_batches, schema
        )


def load_network(
    files: DataFrame, input_dim: int, output_dim: int, path: str = NETWORK_PATH
) -> SavedNetwork | None:
    """Load a network from a landed file; return None if it is missing, malformed or has other dimensions."""
    within_size_limit = length("file_bytes") <= MAX_FILE_BYTES
    row = (
        files.filter(col("file_path") == path)
        .select(when(within_size_limit, col("file_bytes")))
        .first()
    )
    if row is not None and row[0] is None:
        raise ValueError(
            f"{path} is larger than the {MAX_FILE_BYTES} bytes that every task can be sent"
        )
    return (
        None
        if row is None
        else SavedNetwork.parse(bytes(row[0]), input_dim, output_dim)
    )
