"""Decoding RIFF/WAVE bytes into mono float samples (a per-row helper for Arrow UDFs).

Supported: format 1 (integer PCM, 8/16/24/32 bits; 8-bit is unsigned) and format 3
(32-bit IEEE float). Integer PCM is divided by 2^(bits-1); channels are averaged
per time step. Anything else is reported with a short reason instead of raising,
so one bad file never aborts a corpus-wide job.
"""

from __future__ import annotations

import struct

import numpy as np

EMPTY = "empty"
NOT_WAV = "not_wav"
UNSUPPORTED = "unsupported_format"
TRUNCATED = "truncated"

PCM = 1
IEEE_FLOAT = 3


class WavError(Exception):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _chunks(data: bytes):
    pos = 12
    n = len(data)
    while pos + 8 <= n:
        cid = data[pos:pos + 4]
        size = struct.unpack_from("<I", data, pos + 4)[0]
        yield cid, pos + 8, size
        pos += 8 + size + (size & 1)


def read_header(data: bytes) -> tuple[int, int, int, int, int, int]:
    """``(format, channels, rate, bits, data_offset, data_size)``; raises :class:`WavError`."""
    if len(data) == 0:
        raise WavError(EMPTY)
    if len(data) < 12 or data[0:4] != b"RIFF" or data[8:12] != b"WAVE":
        raise WavError(NOT_WAV)
    chunks: dict[bytes, tuple[int, int]] = {}
    for name, start, size in _chunks(data):
        if name in (b"fmt ", b"data"):
            chunks.setdefault(name, (start, size))
        if len(chunks) == 2:
            break
    if b"fmt " not in chunks:
        raise WavError(NOT_WAV)
    start, size = chunks[b"fmt "]
    if size < 16 or start + 16 > len(data):
        raise WavError(TRUNCATED)
    code, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", data, start)
    if bits not in {PCM: (8, 16, 24, 32), IEEE_FLOAT: (32,)}.get(code, ()) or channels < 1 or rate < 1:
        raise WavError(UNSUPPORTED)
    start, size = chunks.get(b"data", (len(data), 1))
    if start + size > len(data):
        raise WavError(TRUNCATED)
    return code, channels, rate, bits, start, size


def probe(data: bytes) -> tuple[int, int, int, int]:
    """``(rate, channels, bits, n_samples)`` from the header alone; raises :class:`WavError`."""
    _, channels, rate, bits, _, size = read_header(data)
    return rate, channels, bits, size // ((bits // 8) * channels)


def decode(data: bytes) -> tuple[int, int, int, np.ndarray]:
    """``(rate, channels, bits, mono float32 samples)``; raises :class:`WavError`."""
    code, channels, rate, bits, start, size = read_header(data)
    width = bits // 8
    frames = size // (width * channels)
    raw = memoryview(data)[start:start + frames * width * channels]
    if code == IEEE_FLOAT:
        x = np.frombuffer(raw, dtype="<f4").astype(np.float64)
    elif bits == 8:
        x = (np.frombuffer(raw, dtype=np.uint8).astype(np.float64) - 128.0) / 128.0
    elif bits == 16:
        x = np.frombuffer(raw, dtype="<i2").astype(np.float64) / 32768.0
    elif bits == 24:
        b = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 3).astype(np.int32)
        v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
        v = np.where(v >= 1 << 23, v - (1 << 24), v)
        x = v.astype(np.float64) / float(1 << 23)
    else:
        x = np.frombuffer(raw, dtype="<i4").astype(np.float64) / float(1 << 31)
    mono = x.reshape(frames, channels).mean(axis=1) if channels > 1 else x
    return rate, channels, bits, mono.astype(np.float32)


def encode_pcm16(samples: np.ndarray, rate: int, channels: int = 1) -> bytes:
    """A 16-bit PCM WAV file of ``samples`` (shape ``(n,)`` or ``(n, channels)``), for exports and tests."""
    x = np.asarray(samples, dtype=np.float64)
    if x.ndim == 1:
        x = x[:, None].repeat(channels, axis=1)
    pcm = np.clip(np.round(x * 32768.0), -32768, 32767).astype("<i2").tobytes()
    header = struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + len(pcm), b"WAVE", b"fmt ", 16, PCM, x.shape[1], rate,
                         rate * 2 * x.shape[1], 2 * x.shape[1], 16, b"data", len(pcm))
    return header + pcm
