"""A minimal Level 5 MAT-file writer for building test recordings."""

from __future__ import annotations

import struct
import zlib

import numpy as np

TYPES = {"f8": (9, 6), "i2": (3, 6), "f4": (7, 7), "u1": (2, 9)}


def _element(order, dtype, payload):
    pad = (-len(payload)) % 8
    return struct.pack(order + "II", dtype, len(payload)) + payload + b"\0" * pad


def _matrix(order, name, values, storage="f8", char=False):
    if char:
        arr = np.frombuffer(values.encode("utf-16-le" if order == "<" else "utf-16-be"),
                            dtype=np.uint16)
        dims = (1, arr.size)
        flags = struct.pack(order + "II", 4, 0)
        data = _element(order, 4, arr.astype(np.dtype("u2").newbyteorder(order)).tobytes())
    else:
        arr = np.asarray(values, dtype=np.float64)
        if arr.ndim == 1:
            arr = arr.reshape(1, -1)
        dims = arr.shape
        mi_type, mx_class = TYPES[storage]
        flags = struct.pack(order + "II", mx_class, 0)
        col_major = arr.ravel(order="F").astype(np.dtype(storage).newbyteorder(order))
        data = _element(order, mi_type, col_major.tobytes())
    body = (_element(order, 6, flags)
            + _element(order, 5, np.array(dims, dtype=np.dtype("i4").newbyteorder(order)).tobytes())
            + _element(order, 1, name.encode())
            + data)
    return struct.pack(order + "II", 14, len(body)) + body


def mat_bytes(variables, compress=False, big_endian=False):
    """Bytes of a MAT file holding ``variables``: (name, values[, storage])
    tuples, or (name, text, 'char') for a character array."""
    order = ">" if big_endian else "<"
    header = b"MATLAB 5.0 MAT-file, made up for tests".ljust(116, b" ")
    header += b"\0" * 8 + struct.pack(order + "H", 0x0100) + (b"MI" if big_endian else b"IM")
    out = header
    for var in variables:
        name, values = var[0], var[1]
        storage = var[2] if len(var) > 2 else "f8"
        elem = _matrix(order, name, values, storage, char=(storage == "char"))
        if compress:
            z = zlib.compress(elem)
            out += struct.pack(order + "II", 15, len(z)) + z
        else:
            out += elem
    return out
