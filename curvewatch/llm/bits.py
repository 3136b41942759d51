"""Scramble and pack arrays of 64-bit integers inside tasks."""

import numpy as np
import zstandard


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Map unsigned integers one to one onto well-mixed ones. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def compress_integers(values: np.ndarray) -> bytes:
    """Compress integers. Bytes of equal significance are put together, so small numbers take little room."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def decompress_integers(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """The integers that ``pack`` was given."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return planes.T.ravel().view("<u8").astype(dtype, copy=False)
