"""Serialize arrays into one compressed value to shuffle one row per task instead of per token."""

import struct

import numpy as np
import zstandard

_HEADER_FORMAT = "<cI"


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize and compress one-dimensional arrays.

    Values are split into byte planes (all first bytes, then all second bytes, and so on), so small
    numbers compress well regardless of dtype.
    """
    size = sum(array.nbytes + struct.calcsize(_HEADER_FORMAT) for array in arrays)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size)
    chunks = []
    for array in arrays:
        chunks.append(
            compressor.compress(
                struct.pack(_HEADER_FORMAT, array.dtype.char.encode(), len(array))
            )
        )
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packet: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by ``pack_arrays``."""
    data = zstandard.decompress(packet)
    arrays, offset = [], 0
    while offset < len(data):
        type_code, count = struct.unpack_from(_HEADER_FORMAT, data, offset)
        dtype = np.dtype(type_code.decode())
        offset += struct.calcsize(_HEADER_FORMAT)
        planes = np.frombuffer(data, np.uint8, count * dtype.itemsize, offset)
        arrays.append(planes.reshape(dtype.itemsize, count).T.flatten().view(dtype))
        offset += len(planes)
    return arrays
