"""Decoding of generated MAT files: byte orders, compression, odd layouts."""

from __future__ import annotations

import numpy as np
import pytest

from tests.matwriter import mat_bytes
from vibrascope.sources.matfile import MatFileError, choose_channel, decode


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("big", [False, True])
def test_round_trip(compress, big):
    raw = mat_bytes([("X1_FE_time", [1.5, -2.0]), ("X1_DE_time", np.arange(5.0)),
                     ("note", "made up", "char"), ("m", [[1, 2], [3, 4]])],
                    compress=compress, big_endian=big)
    got = decode(raw)
    assert [n for n, _ in got] == ["X1_FE_time", "X1_DE_time", "note", "m"]
    assert got[2][1] is None
    assert got[3][1].tolist() == [1.0, 2.0, 3.0, 4.0]
    assert choose_channel(got) == 1


def test_int16_storage_gives_counts():
    got = decode(mat_bytes([("X_DE_time", [1, -2, 300], "i2")]))
    assert got[0][1].tolist() == [1.0, -2.0, 300.0]


def test_channel_rules():
    two = decode(mat_bytes([("A_DE_time", [1.0]), ("B_DE_time", [2.0, 3.0])]))
    assert choose_channel(two) == 0
    fallback = decode(mat_bytes([("empty", np.zeros(0)), ("vibration", [1.0, 2.0])]))
    assert choose_channel(fallback) == 1
    empty_de = decode(mat_bytes([("X_DE_time", np.zeros(0)), ("other", [1.0])]))
    assert choose_channel(empty_de) == 0 and empty_de[0][1].size == 0
    assert choose_channel(decode(mat_bytes([]))) is None


@pytest.mark.parametrize("raw", [b"", b"\x01\x02" * 300,
                                 mat_bytes([("x", np.arange(100.0))])[:-40],
                                 b"MATLAB 7.3 MAT-file".ljust(600, b"\0")])
def test_bad_files_raise(raw):
    with pytest.raises(MatFileError):
        decode(raw)
