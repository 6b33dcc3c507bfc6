"""Per-clip signal helpers (NumPy), called inside Arrow UDFs one clip at a time.

The formulas are the standard short-time ones: frames of 2048 samples every 512,
centred by padding 1024 samples on each side, a periodic Hann window for spectra,
Slaney-style mel bands, decibels with an 80 dB floor below the clip's maximum,
the orthonormal DCT-II for cepstra, Savitzky-Golay derivatives over nine frames,
pitch-class (chroma) energies with a per-clip tuning estimate and octave-band
spectral contrast. Filter banks are cached per worker process.

Frames and spectra are taken a block at a time, so that a clip's length hardly matters for memory:
an hour keeps its mel bands (about 115 MB) and little else beside its samples. What depends on the
whole clip, such as its maximum or its tuning, is merged from the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SR = 16000
N_FFT = 2048
HOP = 512
N_MELS = 128
AMIN = 1e-10
TOP_DB = 80.0
BLOCK_FRAMES = 256


def n_frames(n: int, hop: int = HOP) -> int:
    return 1 + n // hop


def frame_blocks(y: np.ndarray, frame: int = N_FFT, hop: int = HOP, mode: str = "constant") -> Iterator[tuple[int, np.ndarray]]:
    """``(first frame, (t, frame) samples)`` of the centred frames, a block at a time, padded as ``numpy.pad`` does by ``mode``."""
    total = n_frames(len(y), hop)
    for first in range(0, total, BLOCK_FRAMES):
        last = min(first + BLOCK_FRAMES, total) - 1
        start, stop = first * hop - frame // 2, last * hop + frame // 2
        part = np.asarray(y[max(0, start) : stop], dtype=np.float64)
        padded = np.pad(part, (max(0, -start), max(0, stop - len(y))), mode=mode)
        yield first, np.lib.stride_tricks.sliding_window_view(padded, frame)[::hop]


def rms(y: np.ndarray, frame: int = N_FFT, hop: int = HOP) -> np.ndarray:
    """Root mean square of each zero-padded frame (no window)."""
    return np.concatenate([np.sqrt(np.mean(f * f, axis=1)) for _, f in frame_blocks(y, frame, hop)])


def zero_crossing_rate(y: np.ndarray, frame: int = N_FFT, hop: int = HOP, threshold: float = 1e-10) -> np.ndarray:
    """Sign changes among each frame's adjacent pairs divided by the frame length (edge-padded).

    Magnitudes up to ``threshold`` count as zero, and zero counts as positive.
    """
    below = (f < -threshold for _, f in frame_blocks(y, frame, hop, mode="edge"))
    return np.concatenate([np.count_nonzero(b[:, 1:] != b[:, :-1], axis=1) / float(frame) for b in below])


@lru_cache(maxsize=4)
def hann(n: int = N_FFT) -> np.ndarray:
    """Periodic Hann window."""
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(n) / n)


def spectra(y: np.ndarray, n_fft: int = N_FFT, hop: int = HOP) -> Iterator[tuple[int, np.ndarray]]:
    """``(first frame, (n_fft // 2 + 1, t) magnitudes)`` of the Hann-windowed, zero-centred frames, a block at a time."""
    for first, frames in frame_blocks(y, n_fft, hop):
        yield first, np.abs(np.fft.rfft(frames * hann(n_fft), axis=1)).T


def hz_to_mel(f):
    f = np.asarray(f, dtype=np.float64)
    lin = 3.0 * f / 200.0
    log = 15.0 + 27.0 * np.log(np.maximum(f, 1e-300) / 1000.0) / np.log(6.4)
    return np.where(f >= 1000.0, log, lin)


def mel_to_hz(m):
    m = np.asarray(m, dtype=np.float64)
    lin = 200.0 * m / 3.0
    log = 1000.0 * np.exp((m - 15.0) * np.log(6.4) / 27.0)
    return np.where(m >= 15.0, log, lin)


@lru_cache(maxsize=8)
def mel_filters(sr: int = SR, n_fft: int = N_FFT, n_mels: int = N_MELS) -> np.ndarray:
    """``(n_mels, n_fft // 2 + 1)`` triangular bands on ``n_mels + 2`` mel-spaced points, area-normalised."""
    freqs = np.arange(n_fft // 2 + 1) * sr / n_fft
    pts = mel_to_hz(np.linspace(hz_to_mel(0.0), hz_to_mel(sr / 2.0), n_mels + 2))
    lower = (freqs[None, :] - pts[:-2, None]) / (pts[1:-1, None] - pts[:-2, None])
    upper = (pts[2:, None] - freqs[None, :]) / (pts[2:, None] - pts[1:-1, None])
    w = np.maximum(0.0, np.minimum(lower, upper))
    return w * (2.0 / (pts[2:] - pts[:-2]))[:, None]


def mel_power(y: np.ndarray, sr: int = SR, n_fft: int = N_FFT, hop: int = HOP, n_mels: int = N_MELS) -> np.ndarray:
    """``(n_mels, T)`` mel-band power."""
    bank, mel = mel_filters(sr, n_fft, n_mels), np.empty((n_mels, n_frames(len(y), hop)))
    for first, mag in spectra(y, n_fft, hop):
        mel[:, first : first + mag.shape[1]] = bank @ (mag * mag)
    return mel


def power_to_db(
    s: np.ndarray, ref: float = 1.0, top_db: float | None = TOP_DB, peak: float | None = None, out: np.ndarray | None = None
) -> np.ndarray:
    """``10 log10(max(s, 1e-10)) - 10 log10(max(ref, 1e-10))`` floored at the maximum minus ``top_db``.

    ``peak`` is the largest power of the clip where ``s`` is only a part of it; ``out`` may be ``s`` itself.
    """
    if peak is None:
        peak = s.max(initial=0.0)
    level = lambda x: 10.0 * math.log10(max(x, AMIN))
    db = np.maximum(s, AMIN, out=out)
    np.log10(db, out=db)
    db *= 10.0
    db -= level(ref)
    return db if top_db is None else np.maximum(db, level(peak) - level(ref) - top_db, out=db)


@lru_cache(maxsize=4)
def dct_matrix(n_in: int = N_MELS, n_out: int = 13) -> np.ndarray:
    """Rows of the orthonormal DCT-II."""
    k = np.arange(n_out)[:, None]
    m = np.arange(n_in)[None, :]
    d = np.cos(np.pi * k * (2 * m + 1) / (2.0 * n_in))
    scale = np.full((n_out, 1), math.sqrt(2.0 / n_in))
    scale[0, 0] = math.sqrt(1.0 / n_in)
    return d * scale


def mfcc_from_mel(mel: np.ndarray, n_mfcc: int = 13, peak: float | None = None) -> np.ndarray:
    """``(n_mfcc, T)`` cepstra of mel power (dB with reference 1, 80 dB floor below ``peak``)."""
    return dct_matrix(mel.shape[0], n_mfcc) @ power_to_db(mel, peak=peak)


def savgol_weights(order: int, width: int = 9) -> np.ndarray:
    half = width // 2
    k = np.arange(-half, half + 1, dtype=np.float64)
    if order == 1:
        return k / np.sum(k * k)
    # second derivative of a least-squares quadratic over the window
    s2 = np.sum(k ** 2)
    s4 = np.sum(k ** 4)
    n = float(width)
    return 2.0 * (n * k ** 2 - s2) / (n * s4 - s2 * s2)


def derivative(x: np.ndarray, order: int, width: int = 9) -> np.ndarray:
    """Time derivative of ``(C, T)`` features; the first and last ``width // 2`` frames copy the nearest interior one."""
    half = width // 2
    t = x.shape[1]
    if t < width:
        raise ValueError(f"derivatives need at least {width} frames, got {t}")
    w = savgol_weights(order, width)
    out = np.zeros_like(x, dtype=np.float64)
    for i, wk in enumerate(w):
        out[:, half:t - half] += wk * x[:, i:t - width + 1 + i]
    out[:, :half] = out[:, half:half + 1]
    out[:, t - half:] = out[:, t - half - 1:t - half]
    return out


# ---------------------------------------------------------------- chroma


def semitones(hz: np.ndarray, tuning: float = 0.0) -> np.ndarray:
    """Semitones above the A at 27.5 Hz, for a clip tuned ``tuning`` semitones sharp."""
    return 12.0 * np.log2(hz / 27.5) - tuning


class TuningVotes:
    """A mergeable histogram of a clip's tones, from which its tuning is read.

    Tones are the spectral peaks between 150 and 4000 Hz above a tenth of their frame's maximum, placed
    by a parabola through three bins. They are counted by height, 256 levels to a doubling, and by how
    far they lie off the A440 scale, in hundredths of a semitone.
    """

    LEVELS = 256

    def __init__(self) -> None:
        self.keys, self.counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def add(self, power: np.ndarray, sr: int = SR, n_fft: int = N_FFT) -> TuningVotes:
        under, top, over = power[:-2], power[1:-1], power[2:]
        k, t = np.nonzero((top > under) & (top >= over) & (top > 0.1 * power.max(axis=0, initial=0.0)))
        hz_per_bin = sr / n_fft
        inside = (150.0 <= (k + 1) * hz_per_bin) & ((k + 1) * hz_per_bin < 4000.0)
        k, t = k[inside], t[inside]
        slope = (over[k, t] - under[k, t]) / 2.0
        offset = slope / (2.0 * top[k, t] - over[k, t] - under[k, t])
        level = np.floor(self.LEVELS * np.log2(top[k, t] + slope * offset / 2.0)).astype(np.int64)
        vote = np.floor(100.0 * ((semitones((k + 1 + offset) * hz_per_bin) + 0.5) % 1.0)).astype(np.int64)
        self._merge(*np.unique(level * 100 + vote, return_counts=True))
        return self

    def _merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, place = np.unique(np.concatenate((self.keys, keys)), return_inverse=True)
        self.counts = np.bincount(place, np.concatenate((self.counts, counts)), len(self.keys)).astype(np.int64)

    def tuning(self) -> float:
        """How many semitones (-0.5 to 0.5) the louder half of the tones lies off the scale, by most votes."""
        if not len(self.keys):
            return 0.0
        middle = np.searchsorted(np.cumsum(self.counts), self.counts.sum() // 2, side="right")
        loud = self.keys // 100 >= self.keys[middle] // 100
        return float(np.bincount(self.keys[loud] % 100, self.counts[loud]).argmax() / 100.0 - 0.5)


@lru_cache(maxsize=64)
def chroma_filters(tuning: float, sr: int = SR, n_fft: int = N_FFT) -> np.ndarray:
    """``(12, n_fft // 2 + 1)`` weight of every spectrum bin in the pitch classes C, C#, ... B.

    A bin counts for the classes near its pitch by a bell curve as wide as the bin (a semitone at
    least), and for all of them less the further it lies from the fifth octave.
    """
    pitch = semitones(np.arange(1, n_fft // 2 + 2) * sr / n_fft, tuning)
    width = np.concatenate(([18.0], np.maximum(np.diff(pitch), 1.0)))
    pitch = np.concatenate(([pitch[0] - 18.0], pitch[:-1]))
    from_c = pitch - 3.0  # the scale of ``semitones`` starts at A, three below C
    away = (from_c - np.arange(12.0)[:, None] + 6.0) % 12.0 - 6.0
    near = np.exp(-2.0 * (away / width) ** 2)
    return near / np.sqrt((near**2).sum(axis=0)) * np.exp(-((pitch / 12.0 - 5.0) ** 2) / 8.0)


def chroma(power: np.ndarray, tuning: float, sr: int = SR, n_fft: int = N_FFT) -> np.ndarray:
    """``(12, T)`` pitch-class energies, each frame divided by its maximum."""
    c = chroma_filters(round(float(tuning), 6), sr, n_fft) @ power
    peak = np.max(np.abs(c), axis=0, keepdims=True)
    peak[peak < np.finfo(c.dtype).tiny] = 1.0
    return c / peak


def band_extremes(mag: np.ndarray, sr: int = SR, n_fft: int = N_FFT) -> np.ndarray:
    """``(2, 7, T)``: means of the loudest and of the quietest 2 % of each octave band.

    Bands end at 200, 400, ... 6400 Hz and at the top of the spectrum.
    """
    stops = (200.0 * 2.0 ** np.arange(6) * n_fft / sr).astype(int)
    loud, quiet = [], []
    for band in np.split(mag, stops):
        n = max(1, round(0.02 * len(band)))
        ranked = np.sort(band, axis=0)
        quiet.append(ranked[:n].mean(axis=0))
        loud.append(ranked[-n:].mean(axis=0))
    return np.array([loud, quiet])


def contrast_from_extremes(extremes: np.ndarray, peaks: tuple[float, float] | None = None) -> np.ndarray:
    """``(7, T)`` decibels from quiet to loud in each band, each floored 80 dB below the clip's own maximum."""
    loud, quiet = peaks or (None, None)
    return power_to_db(extremes[0], peak=loud) - power_to_db(extremes[1], peak=quiet)


# ---------------------------------------------------------------- resampling and fixed length


def resampled_length(n: int, rate: int, target: int = SR) -> int:
    return int(math.ceil(n * target / rate))


# The filter's half width in zero crossings, its edge as a share of the lower rate's band, and its window's shape.
SINC_ZEROS, SINC_EDGE, SINC_BETA = 64, 0.95, 9.0
BLOCK_SAMPLES = 4096


@lru_cache(maxsize=8)
def sinc_taps(up: int, down: int) -> np.ndarray:
    """``(up, width)`` Kaiser-windowed sinc low-pass: row ``p`` gives the value ``p / up`` samples after the middle tap."""
    band = SINC_EDGE * min(1.0, up / down)
    reach = SINC_ZEROS / band
    half = math.ceil(reach)
    at = np.arange(-half, half + 2) - np.arange(up)[:, None] / up
    window = np.i0(SINC_BETA * np.sqrt(np.maximum(0.0, 1.0 - (at / reach) ** 2))) * (np.abs(at) <= reach)
    taps = np.sinc(band * at) * window
    return taps / taps.sum(axis=1, keepdims=True)


def resample(y: np.ndarray, rate: int, target: int = SR) -> np.ndarray:
    """``y`` at ``target`` Hz by a polyphase filter, block by block; silence surrounds the clip."""
    if rate == target or y.size == 0:
        return np.asarray(y, dtype=np.float32)
    common = math.gcd(rate, target)
    up, down = target // common, rate // common
    taps = sinc_taps(up, down)
    before, width = taps.shape[1] // 2 - 1, taps.shape[1]
    out = np.empty(resampled_length(len(y), rate, target), dtype=np.float32)
    for first in range(0, len(out), BLOCK_SAMPLES):
        sample, phase = np.divmod(np.arange(first, min(first + BLOCK_SAMPLES, len(out))) * down, up)
        start, stop = sample[0] - before, sample[-1] - before + width
        part = np.pad(np.asarray(y[max(0, start) : stop], dtype=np.float64), (max(0, -start), max(0, stop - len(y))))
        windows = np.lib.stride_tricks.sliding_window_view(part, width)[sample - sample[0]]
        out[first : first + len(phase)] = np.einsum("ij,ij->i", windows, taps[phase])
    return out


def peak_normalize(y: np.ndarray) -> np.ndarray:
    peak = float(np.max(np.abs(y))) if y.size else 0.0
    return (y / np.float32(peak)).astype(np.float32) if peak > 0 else np.asarray(y, dtype=np.float32)


def pad_truncate(x: np.ndarray, length: int) -> np.ndarray:
    """First ``length`` columns of ``(C, T)``, zero-padded on the right."""
    out = np.zeros((x.shape[0], length), dtype=np.float64)
    k = min(length, x.shape[1])
    out[:, :k] = x[:, :k]
    return out


def acoustic_features(y16: np.ndarray, frames: int = 200) -> tuple[np.ndarray, int]:
    """``(frames, 60)`` float32 time-major features of a normalised 16 kHz clip, and its frame count.

    Channels: 13 MFCC, 13 delta, 13 second delta, zero-crossing rate, RMS,
    12 chroma, 7 spectral contrast. Levels and tuning are those of the full clip, and
    derivatives are taken before the sequence is cut or padded.
    """
    total = n_frames(len(y16))
    used = min(total, frames + 4)  # derivatives look four frames ahead
    votes, peaks, kept = TuningVotes(), np.zeros(3), []
    for first, mag in spectra(y16):
        power, extremes = mag * mag, band_extremes(mag)
        mel = mel_filters() @ power
        votes.add(power)
        peaks = np.maximum(peaks, (mel.max(), *extremes.max(axis=(1, 2))))
        if first < used:
            kept.append([x[..., : used - first].copy() for x in (mel, power, extremes)])
    mel, power, extremes = (np.concatenate(parts, axis=-1) for parts in zip(*kept))
    mf = mfcc_from_mel(mel, peak=peaks[0])
    z, r = zero_crossing_rate(y16)[None, :used], rms(y16)[None, :used]
    contrast = contrast_from_extremes(extremes, tuple(peaks[1:]))
    stacked = np.vstack([mf, derivative(mf, 1), derivative(mf, 2), z, r, chroma(power, votes.tuning()), contrast])
    return pad_truncate(stacked, frames).T.astype(np.float32), total


def grey_image(mel_db: np.ndarray) -> np.ndarray:
    """uint8 image of a dB spectrogram: ``floor(255 (S - lo) / (hi - lo + 1e-8))`` in float32 steps."""
    lo, hi = np.float32(mel_db.min()), np.float32(mel_db.max())
    image = np.empty(mel_db.shape, dtype=np.uint8)
    for row, levels in zip(image, mel_db):
        row[:] = np.floor(np.float32(255) * (levels.astype(np.float32) - lo) / (hi - lo + np.float32(1e-8)))
    return image


def clip_image(y16: np.ndarray) -> np.ndarray:
    """The 128 x T grey image of a clip's mel spectrogram in dB below its maximum."""
    mel = mel_power(y16)
    return grey_image(power_to_db(mel, ref=float(mel.max()), out=mel))
