"""Byte-aligned variable-length integers with separate control bytes (Stream VByte; Lemire, Kurz and Rupp, 2018).

Each 32-bit value is stored in the data stream as its 1 to 4 least significant bytes, little-endian.
Each control byte stores ``length - 1`` for four values, starting from its two least significant bits.
"""

from __future__ import annotations

import numpy as np

# Maps each control byte to a mask of which of its four values' 16 bytes are stored in the data stream.
_BYTE_MASK_TABLE = np.array(
    [
        [
            byte_index <= control >> 2 * value_index & 3
            for value_index in range(4)
            for byte_index in range(4)
        ]
        for control in range(256)
    ]
)
_VALUE_BATCH_SIZE = 1 << 18


def num_control_bytes(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned values below 2 ** 32 as control bytes and data bytes."""
    controls, data = [], []
    for start in range(0, len(values), _VALUE_BATCH_SIZE):
        batch = values[start : start + _VALUE_BATCH_SIZE].astype("<u4")
        length_codes = np.zeros(4 * num_control_bytes(len(batch)), np.uint8)
        for bits in (8, 16, 24):
            length_codes[: len(batch)] += batch >= 1 << bits
        control = (
            length_codes[::4]
            | length_codes[1::4] << 2
            | length_codes[2::4] << 4
            | length_codes[3::4] << 6
        )
        controls.append(control)
        data.append(
            batch.view(np.uint8).compress(_build_byte_mask(control, len(batch)))
        )
    return b"".join(controls), b"".join(data)


def decode(controls: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values, raising ``ValueError`` if the data length does not match the control bytes."""
    values, bytes_read = np.zeros(count, "<u4"), 0
    for start in range(0, count, _VALUE_BATCH_SIZE):
        batch = values[start : start + _VALUE_BATCH_SIZE]
        byte_indices = np.flatnonzero(
            _build_byte_mask(
                controls[start // 4 : num_control_bytes(start + len(batch))], len(batch)
            )
        )
        if bytes_read + len(byte_indices) > len(data):
            raise ValueError("the data bytes end before the control bytes do")
        batch.view(np.uint8)[byte_indices] = data[
            bytes_read : bytes_read + len(byte_indices)
        ]
        bytes_read += len(byte_indices)
    if bytes_read != len(data):
        raise ValueError("there are more data bytes than the control bytes describe")
    return values


def _build_byte_mask(controls: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASK_TABLE.take(controls, axis=0).ravel()[: 4 * count]
