"""Decoding of MATLAB Level 5 MAT files into named numeric arrays.

A small per-file helper run inside Spark tasks: it reads the 128-byte header
(byte order from the endian indicator), then the data elements in file
order, inflating zlib-compressed ones. Numeric matrices are returned as
float64 arrays flattened row by row, whatever their storage type (an int16
store of a double array gives its stored counts). Character, cell, struct,
sparse and object variables are reported without samples. Anything that is
not a complete Level 5 file raises ``MatFileError``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER_BYTES = 128
HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"

# Data element types of the format.
MI_INT8, MI_UINT8, MI_INT16, MI_UINT16 = 1, 2, 3, 4
MI_INT32, MI_UINT32, MI_SINGLE, MI_DOUBLE = 5, 6, 7, 9
MI_INT64, MI_UINT64, MI_MATRIX, MI_COMPRESSED = 12, 13, 14, 15
MI_UTF8, MI_UTF16, MI_UTF32 = 16, 17, 18

NUMERIC_TYPES = {
    MI_INT8: "i1", MI_UINT8: "u1", MI_INT16: "i2", MI_UINT16: "u2",
    MI_INT32: "i4", MI_UINT32: "u4", MI_SINGLE: "f4", MI_DOUBLE: "f8",
    MI_INT64: "i8", MI_UINT64: "u8",
}
# Array classes holding numbers: double, single, int8 .. uint64.
NUMERIC_CLASSES = set(range(6, 16))


class MatFileError(ValueError):
    """The bytes are not a complete Level 5 MAT file."""


def _elements(buf: bytes, order: str, pos: int, end: int):
    """Yield (type, payload) of the data elements in ``buf[pos:end]``."""
    while pos < end:
        if end - pos < 8:
            if any(buf[pos:end]):
                raise MatFileError("file cut short inside a data element tag")
            return
        (first,) = struct.unpack_from(order + "I", buf, pos)
        if first >> 16:
            dtype, nbytes = first & 0xFFFF, first >> 16
            if nbytes > 4:
                raise MatFileError("invalid small data element")
            yield dtype, buf[pos + 4:pos + 4 + nbytes]
            pos += 8
            continue
        dtype = first
        (nbytes,) = struct.unpack_from(order + "I", buf, pos + 4)
        start = pos + 8
        if start + nbytes > end:
            raise MatFileError("file cut short inside a data element")
        yield dtype, buf[start:start + nbytes]
        pos = start + nbytes
        if dtype != MI_COMPRESSED:
            pos += (-nbytes) % 8


def _numeric(dtype: int, payload: bytes, order: str) -> np.ndarray:
    code = NUMERIC_TYPES.get(dtype)
    if code is None:
        raise MatFileError(f"unsupported numeric storage type {dtype}")
    width = np.dtype(code).itemsize
    if len(payload) % width:
        raise MatFileError("numeric data of a partial element")
    return np.frombuffer(payload, dtype=np.dtype(code).newbyteorder(order)).astype(np.float64)


def _matrix(payload: bytes, order: str):
    """(name, samples or None) of one miMATRIX element."""
    if not payload:
        return "", None
    parts = list(_elements(payload, order, 0, len(payload)))
    if len(parts) < 3:
        raise MatFileError("matrix element without flags, dimensions and name")
    (flags_t, flags), (dims_t, dims_b), (name_t, name_b) = parts[:3]
    if flags_t != MI_UINT32 or len(flags) < 4:
        raise MatFileError("matrix element with invalid array flags")
    (flag_word,) = struct.unpack_from(order + "I", flags, 0)
    array_class = flag_word & 0xFF
    dims = [int(d) for d in _numeric(dims_t, dims_b, order)]
    name = bytes(name_b).decode("utf-8", errors="replace")
    if array_class not in NUMERIC_CLASSES:
        return name, None
    if len(parts) < 4:
        raise MatFileError(f"numeric variable {name!r} without data")
    data = _numeric(parts[3][0], parts[3][1], order)
    count = int(np.prod(dims)) if dims else 0
    if data.size != count:
        raise MatFileError(f"variable {name!r} holds {data.size} values for {count}")
    if count == 0:
        return name, np.empty(0, dtype=np.float64)
    # Stored column by column; flatten row by row.
    return name, data.reshape(dims, order="F").ravel(order="C")


def decode(content: bytes | None):
    """All variables of a MAT file as ``[(name, samples or None), ...]``.

    Raises ``MatFileError`` for anything but a complete Level 5 file.
    """
    if content is None or len(content) == 0:
        raise MatFileError("empty file")
    if len(content) < HEADER_BYTES:
        raise MatFileError("file shorter than a MAT header")
    if content[:10] == b"MATLAB 7.3" or content[512:520] == HDF5_SIGNATURE:
        raise MatFileError("MAT version 7.3 (HDF5) files are not supported")
    indicator = content[126:128]
    if indicator == b"IM":
        order = "<"
    elif indicator == b"MI":
        order = ">"
    else:
        raise MatFileError("not a Level 5 MAT file (no endian indicator)")
    (version,) = struct.unpack_from(order + "H", content, 124)
    if version != 0x0100:
        raise MatFileError(f"unsupported MAT file version {version:#06x}")
    out = []
    for dtype, payload in _elements(content, order, HEADER_BYTES, len(content)):
        if dtype == MI_COMPRESSED:
            try:
                inflater = zlib.decompressobj()
                raw = inflater.decompress(payload)
            except zlib.error as exc:
                raise MatFileError(f"corrupt compressed element: {exc}") from exc
            if not inflater.eof:
                raise MatFileError("compressed element cut short")
            for inner_t, inner in _elements(raw, order, 0, len(raw)):
                if inner_t == MI_MATRIX:
                    out.append(_matrix(inner, order))
        elif dtype == MI_MATRIX:
            out.append(_matrix(payload, order))
    return out


def choose_channel(variables):
    """Index of the drive-end channel among decoded variables, or None.

    The first variable whose name contains 'DE_time' wins, even when empty;
    failing that, the first non-empty numeric one whose name does not start
    with '__'.
    """
    for i, (name, samples) in enumerate(variables):
        if samples is not None and "DE_time" in name:
            return i
    for i, (name, samples) in enumerate(variables):
        if samples is not None and samples.size > 0 and not name.startswith("__"):
            return i
    return None
