"""WAV decoding, frame features and audio jobs, on signals whose answers are known."""

from __future__ import annotations

import datetime as dt
import math
import os
import struct
import tracemalloc

import numpy as np
import pytest

from comparing import assert_same, tables_dir
from vocalis.functions import signal as sig
from vocalis.functions import wav
from vocalis.plans import jobs as J
from vocalis.plans import reference_sql as R
from vocalis.sources.tables import AUDIO_FILES

SR = 16000


def pcm_wav(samples: np.ndarray, rate: int, bits: int = 16, fmt: int = 1) -> bytes:
    """A WAV file of ``samples`` (``(n,)`` or ``(n, channels)``) in the given encoding."""
    x = np.asarray(samples, dtype=np.float64)
    if x.ndim == 1:
        x = x[:, None]
    ch = x.shape[1]
    if fmt == 3:
        data = x.astype("<f4").tobytes()
    elif bits == 8:
        data = np.clip(np.round(x * 128 + 128), 0, 255).astype(np.uint8).tobytes()
    elif bits == 16:
        data = np.clip(np.round(x * 32768), -32768, 32767).astype("<i2").tobytes()
    elif bits == 24:
        v = np.clip(np.round(x * (1 << 23)), -(1 << 23), (1 << 23) - 1).astype(np.int64).reshape(-1)
        v = np.where(v < 0, v + (1 << 24), v)
        data = np.stack([v & 255, (v >> 8) & 255, (v >> 16) & 255], axis=1).astype(np.uint8).tobytes()
    else:
        data = np.clip(np.round(x * (1 << 31)), -(1 << 31), (1 << 31) - 1).astype("<i4").tobytes()
    width = bits // 8
    header = struct.pack(
        "<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + len(data), b"WAVE", b"fmt ", 16, fmt, ch, rate,
        rate * width * ch, width * ch, bits, b"data", len(data),
    )
    return header + data


def sine(n=SR, f=440.0, rate=SR):
    return np.sin(2 * np.pi * f * np.arange(n) / rate)


# ---------------------------------------------------------------- decoding


def whole_spectrum(y):
    return np.hstack([mag for _, mag in sig.spectra(y)])


@pytest.mark.parametrize("bits, fmt", [(8, 1), (16, 1), (24, 1), (32, 1), (32, 3)])
def test_decode_round_trips_each_encoding(bits, fmt):
    x = 0.5 * sine(1000)
    rate, ch, b, y = wav.decode(pcm_wav(x, 22050, bits, fmt))
    assert (rate, ch, b, len(y)) == (22050, 1, bits, 1000)
    step = 1.0 / 128 if bits == 8 else 1e-4
    assert np.max(np.abs(y - x)) <= step


def test_chunks_may_come_in_any_order():
    plain = wav.encode_pcm16(np.array([0.5, -0.25]), 8000)
    fmt, data = plain[12:36], plain[36:]
    swapped = plain[:12] + data + b"LIST\x03\x00\x00\x00abc\x00" + fmt
    assert wav.probe(swapped) == (8000, 1, 16, 2)
    assert wav.decode(swapped)[3].tolist() == [0.5, -0.25]


def test_stereo_is_averaged_per_time_step():
    left = 0.5 * sine(SR)
    rate, ch, _, y = wav.decode(pcm_wav(np.stack([left, -left], axis=1), 48000))
    assert (rate, ch, len(y)) == (48000, 2, SR)
    assert np.all(y == 0)


@pytest.mark.parametrize(
    "data, reason",
    [
        (b"", "empty"),
        (b"just some notes\n", "not_wav"),
        (pcm_wav(sine(100), SR, 16, 2), "unsupported_format"),
        (pcm_wav(sine(1000), SR)[:500], "truncated"),
    ],
)
def test_bad_files_give_a_reason(data, reason):
    with pytest.raises(wav.WavError) as e:
        wav.decode(data)
    assert e.value.reason == reason
    with pytest.raises(wav.WavError):
        wav.probe(data)


def test_probe_agrees_with_decode():
    data = pcm_wav(np.stack([sine(777), sine(777)], axis=1), 8000, 24)
    rate, ch, bits, y = wav.decode(data)
    assert wav.probe(data) == (rate, ch, bits, len(y))


# ---------------------------------------------------------------- frame features on analytic signals


def test_sine_frames_rms_and_crossings():
    y = sig.peak_normalize(sine().astype(np.float32))
    r = sig.rms(y)
    z = sig.zero_crossing_rate(y)
    assert len(r) == len(z) == 32
    assert np.allclose(r[4:-4], math.sqrt(0.5), atol=2e-3)
    assert np.allclose(z[4:-4], 880 * 2048 / SR / 2048, atol=2e-3)
    mag = whole_spectrum(y)
    assert int(np.argmax(mag[:, 10])) == 56
    chroma = sig.chroma(mag * mag, 0.0)
    assert int(np.argmax(chroma[:, 10])) == 9


def test_silence_cepstra():
    mf = sig.mfcc_from_mel(sig.mel_power(np.zeros(SR, dtype=np.float32)))
    assert np.allclose(mf[0], -100 * math.sqrt(128))
    assert np.allclose(mf[1:], 0, atol=1e-9)


def test_constant_and_alternating_signals():
    const = sig.peak_normalize(np.full(SR, 0.5, dtype=np.float32))
    r = sig.rms(const)
    assert r[0] == pytest.approx(math.sqrt(0.5))
    assert np.allclose(r[4:-4], 1.0)
    assert np.all(sig.zero_crossing_rate(const) == 0)
    alt = np.tile(np.array([1.0, -1.0], dtype=np.float32), SR // 2)
    assert np.allclose(sig.zero_crossing_rate(alt)[4:-4], 2047 / 2048)


def test_frame_counts_and_fixed_length():
    feats, t = sig.acoustic_features(sig.peak_normalize(sine(101888).astype(np.float32)))
    assert t == 200 and feats.shape == (200, 60) and feats.dtype == np.float32
    feats, t = sig.acoustic_features(sig.peak_normalize(sine(102400).astype(np.float32)))
    assert t == 201 and feats.shape == (200, 60)
    with pytest.raises(ValueError):
        sig.acoustic_features(sine(4095).astype(np.float32))
    feats, t = sig.acoustic_features(sig.peak_normalize(sine(4096).astype(np.float32)))
    assert t == 9 and np.all(feats[9:] == 0)


def test_derivatives_of_polynomials():
    t = np.arange(30, dtype=np.float64)[None, :]
    assert np.allclose(sig.derivative(t, 1), 1.0)
    assert np.allclose(sig.derivative(t * t, 2), 2.0)


def test_mel_power_equals_a_direct_dft():
    rng = np.random.default_rng(3)
    y = rng.uniform(-1, 1, 5000)
    padded = np.pad(y, 1024)
    n = np.arange(2048)
    window = 0.5 - 0.5 * np.cos(2 * np.pi * n / 2048)
    k = np.arange(1025)[:, None]
    basis = np.exp(-2j * np.pi * k * n[None, :] / 2048)
    frames = np.stack([padded[512 * t:512 * t + 2048] * window for t in range(1 + 5000 // 512)], axis=1)
    power = np.abs(basis @ frames) ** 2
    # mel filters from the stated formula: 130 mel points, triangles scaled by 2 / (f[i+2] - f[i])
    def mel(f):
        return np.where(f < 1000, 3 * f / 200, 15 + 27 * np.log(np.maximum(f, 1e-9) / 1000) / np.log(6.4))

    def hz(m):
        return np.where(m < 15, 200 * m / 3, 1000 * np.exp((m - 15) * np.log(6.4) / 27))

    pts = hz(np.linspace(0, mel(np.array(8000.0)), 130))
    f = np.arange(1025) * 16000 / 2048
    bank = np.zeros((128, 1025))
    for i in range(128):
        up = (f - pts[i]) / (pts[i + 1] - pts[i])
        down = (pts[i + 2] - f) / (pts[i + 2] - pts[i + 1])
        bank[i] = np.maximum(0, np.minimum(up, down)) * 2 / (pts[i + 2] - pts[i])
    assert np.allclose(sig.mel_power(y), bank @ power, rtol=1e-9, atol=1e-9)


def test_blocks_of_frames_equal_the_whole_clip():
    rng = np.random.default_rng(3)
    y = sig.peak_normalize((rng.normal(size=60 * SR) * np.linspace(0.01, 1, 60 * SR)).astype(np.float32))
    mag = whole_spectrum(y)
    assert mag.shape[1] == sig.n_frames(len(y)) > 4 * sig.BLOCK_FRAMES
    padded = np.pad(y.astype(float), 1024)
    for t in (0, 255, 256, 1300, mag.shape[1] - 1):
        assert np.allclose(mag[:, t], np.abs(np.fft.rfft(padded[512 * t : 512 * t + 2048] * sig.hann())))
    # The loudest frame is the last, so the first frames' floor comes from another block.
    feats, _ = sig.acoustic_features(y)
    assert np.allclose(feats[:, :13], sig.mfcc_from_mel(sig.mel_filters() @ mag**2)[:, :200].T, atol=1e-3)
    votes = sig.TuningVotes().add(mag**2)
    parts = sig.TuningVotes().add(mag[:, :700] ** 2).add(mag[:, 700:] ** 2)
    assert parts.tuning() == votes.tuning() and (parts.counts == votes.counts).all()


def test_a_long_clip_needs_little_memory():
    y = np.random.default_rng(4).normal(size=360 * SR).astype(np.float32)  # a tenth of an hour
    for work in (sig.acoustic_features, sig.clip_image, sig.mel_power):
        tracemalloc.start()
        work(y)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 40e6


@pytest.mark.parametrize("rate", [8000, 22050, 44100, 48000])
def test_resampling_keeps_speech_and_drops_what_does_not_fit(rate):
    tone = lambda hz, r: np.sin(2 * np.pi * hz * np.arange(r) / r)
    y = sig.resample(tone(1000, rate), rate)
    assert len(y) == SR and np.allclose(y[500:-500], tone(1000, SR)[500:-500], atol=1e-3)
    assert np.allclose(sig.resample(np.ones(rate), rate)[500:-500], 1.0, atol=1e-4)
    if rate > SR:
        assert np.abs(sig.resample(tone(8200, rate), rate)[500:-500]).max() < 1e-3
    assert len(sig.resample(np.ones(3), rate)) == math.ceil(3 * SR / rate)


def test_grey_image_float32_steps():
    db = np.array([[-80.0, -40.0], [0.0, -80.0]])
    img = sig.grey_image(db)
    assert img.dtype == np.uint8 and img[1, 0] == 255 and img[0, 0] == 0
    assert np.all(sig.grey_image(np.zeros((3, 4))) == 0)


def test_resample_length_and_pass_band():
    x = sine(22050, 440.0, 22050)
    y = sig.resample(x, 22050)
    assert len(y) == 16000
    spectrum = np.abs(np.fft.rfft(y))
    assert int(np.argmax(spectrum)) == 440


# ---------------------------------------------------------------- jobs over a built delivery table


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    """A small delivery table: good clips in several encodings, and broken files (all made up for the test)."""
    t0 = dt.datetime(2024, 3, 1)
    tone = 0.25 * sine(8000)
    files = [
        ("data/CODED/s1/Actor_01/03-01-05-01-01-01-01.wav", pcm_wav(tone, SR)),
        ("data/CODED/s1/Actor_02/03-01-03-01-01-01-02.wav", pcm_wav(np.stack([tone, tone], axis=1), SR, 24)),
        ("data/CODED/s1/Actor_03/03-01-04-01-01-01-03.wav", pcm_wav(tone, 22050, 8)),
        ("data/CODED/s1/Actor_04/03-01-02-01-01-01-04.wav", pcm_wav(np.zeros(5000), SR, 32, 3)),
        ("data/KEYWORD/OAF/OAF_back_angry.wav", b""),
        ("data/KEYWORD/OAF/OAF_dog_sad.wav", os.urandom(300)),
        ("data/KEYWORD/OAF/OAF_cat_happy.wav", pcm_wav(tone, SR)[:2000]),
        ("data/KEYWORD/OAF/OAF_pen_fear.wav", pcm_wav(sine(4095), SR)),
        ("data/KEYWORD/OAF/OAF_hat_neutral.wav", pcm_wav(tone, SR, 16, 2)),
    ]
    rows = [(i + 1, p, t0 + dt.timedelta(hours=i), len(b), b) for i, (p, b) in enumerate(files)]
    folder = os.path.join(scratch, "corpus")
    spark.createDataFrame(rows, AUDIO_FILES).write.mode("overwrite").parquet(f"{folder}/audio_files.parquet")
    return folder


def test_decode_audio_job(spark, corpus):
    got = {r.clip_id: r for r in J.decode_audio_job(spark, corpus).collect()}
    assert len(got) == 9
    assert got["KEYWORD/OAF/OAF_back_angry"].error == "empty"
    assert got["KEYWORD/OAF/OAF_dog_sad"].error == "not_wav"
    assert got["KEYWORD/OAF/OAF_cat_happy"].error == "truncated"
    assert got["KEYWORD/OAF/OAF_hat_neutral"].error == "unsupported_format"
    stereo = got["CODED/s1/Actor_02/03-01-03-01-01-01-02"]
    assert (stereo.sample_rate, stereo.channels, stereo.bits, stereo.n_samples, stereo.error) == (SR, 2, 24, 8000, None)
    assert stereo.samples is not None and len(stereo.samples) == 8000
    bad = got["KEYWORD/OAF/OAF_dog_sad"]
    assert bad.sample_rate is None and bad.samples is None


def test_corrupt_file_report_job(spark, corpus):
    got = {r.clip_id: r.reason for r in J.corrupt_file_report_job(spark, corpus).collect()}
    assert got == {
        "KEYWORD/OAF/OAF_back_angry": "empty",
        "KEYWORD/OAF/OAF_dog_sad": "not_wav",
        "KEYWORD/OAF/OAF_cat_happy": "truncated",
        "KEYWORD/OAF/OAF_hat_neutral": "unsupported_format",
        "KEYWORD/OAF/OAF_pen_fear": "too_short",
    }
    # exactly the clips not reported are extracted without error
    extracted = {r.clip_id for r in J.extract_acoustic_job(spark, corpus).where("error is null").collect()}
    assert extracted == {
        "CODED/s1/Actor_01/03-01-05-01-01-01-01",
        "CODED/s1/Actor_02/03-01-03-01-01-01-02",
        "CODED/s1/Actor_03/03-01-04-01-01-01-03",
        "CODED/s1/Actor_04/03-01-02-01-01-01-04",
    }


def test_format_inventory_and_durations(spark, corpus):
    inv = {(r.dataset, r.sample_rate, r.channels, r.bits): (r.clips, r.seconds) for r in J.format_inventory_job(spark, corpus).collect()}
    assert inv[("CODED", 22050, 1, 8)] == (1, pytest.approx(8000 / 22050))
    assert inv[("KEYWORD", SR, 1, 16)] == (1, pytest.approx(4095 / SR))
    dur = {(r.dataset, r.emotion): r for r in J.clip_durations_job(spark, corpus).collect()}
    assert dur[("CODED", "angry")].clips == 1 and dur[("CODED", "angry")].frames_over_200 == 0


def test_frame_jobs_match_numpy(spark, corpus):
    cid = "CODED/s1/Actor_01/03-01-05-01-01-01-01"
    y = sig.peak_normalize((np.round(0.25 * sine(8000) * 32768) / 32768).astype(np.float32))
    rms = sorted((r.frame, r.rms) for r in J.rms_energy_job(spark, corpus).where(f"clip_id = '{cid}'").collect())
    assert [f for f, _ in rms] == list(range(16))
    assert np.allclose([v for _, v in rms], sig.rms(y))
    silent = {r.clip_id: r for r in J.peak_normalize_job(spark, corpus).collect()}
    assert silent["CODED/s1/Actor_04/03-01-02-01-01-01-04"].peak == 0.0
    coeffs = J.mfcc_job(spark, corpus).where("clip_id like '%Actor_04%'").collect()
    assert all(r.coeffs[0] == pytest.approx(-100 * math.sqrt(128)) for r in coeffs)
    grey = {r.clip_id: r for r in J.spectrogram_grey_image_job(spark, corpus).collect()}
    assert (grey[cid].height, grey[cid].width, grey[cid].channels, len(grey[cid].pixels)) == (128, 16, 1, 128 * 16)


def test_spectrogram_images_job(spark, corpus):
    rows = {r.clip_id: r for r in J.spectrogram_images_job(spark, corpus).collect()}
    ok = rows["CODED/s1/Actor_01/03-01-05-01-01-01-01"]
    assert (ok.height, ok.width, ok.channels, len(ok.pixels), ok.error) == (224, 224, 3, 224 * 224 * 3, None)
    px = np.frombuffer(ok.pixels, dtype=np.uint8).reshape(224, 224, 3)
    assert np.all(px[:, :, 0] == px[:, :, 1]) and np.all(px[:, :, 1] == px[:, :, 2])
    assert rows["KEYWORD/OAF/OAF_dog_sad"].error == "not_wav"


HEADER_CASES = [
    (J.corrupt_file_report_job, R.CORRUPT_FILE_REPORT_SQL),
    (J.format_inventory_job, R.FORMAT_INVENTORY_SQL),
    (J.clip_durations_job, R.CLIP_DURATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", HEADER_CASES, ids=[c[0].__name__ for c in HEADER_CASES])
def test_header_reports_match_sql(spark, scale, job, sql):
    assert_same(job(spark, tables_dir(scale)), sql, tables_dir(scale))


def test_extraction_can_stop_at_the_first_bad_file(spark, corpus):
    from vocalis.operators import audio as A
    from vocalis.operators import extraction as X
    from vocalis.sources.tables import read_table

    files = A.catalog_files(read_table(spark, corpus, "audio_files"))
    assert X.extract_acoustic(files).where("error is not null").count() == 5
    with pytest.raises(Exception, match="cannot extract"):
        X.extract_acoustic(files, on_error="fail").collect()


def test_chroma_and_contrast_cover_clips_of_every_rate(spark, corpus):
    accepted = {r.clip_id for r in J.extract_acoustic_job(spark, corpus).where("error is null").collect()}
    for job in (J.chroma_job, J.spectral_contrast_job):
        assert {r.clip_id for r in job(spark, corpus).select("clip_id").distinct().collect()} == accepted


def test_contrast_of_a_hand_made_spectrum():
    mag = np.ones((1025, 1))
    mag[30] = 10.0  # second band: one bin at its loudest
    mag[900:904] = 100.0  # last band: four bins make up its top
    assert np.allclose(sig.contrast_from_extremes(sig.band_extremes(mag))[:, 0], [0, 10, 0, 0, 0, 0, 20])


def test_chroma_weights_and_tuning_against_loops():
    filters = sig.chroma_filters(0.2)
    hz = [k * SR / 2048 for k in range(1, 1026)]
    pitch = [12 * math.log2(f / 27.5) - 0.2 for f in hz]
    for k in (20, 57, 300, 1000):
        width = max(pitch[k] - pitch[k - 1], 1.0)
        distance = [((pitch[k - 1] - 3 - c + 6) % 12) - 6 for c in range(12)]
        near = [math.exp(-2 * (d / width) ** 2) for d in distance]
        fade = math.exp(-((pitch[k - 1] / 12 - 5) ** 2) / 8) / math.sqrt(sum(x * x for x in near))
        assert np.allclose(filters[:, k], [x * fade for x in near])
    tone = np.sin(2 * np.pi * 440 * 2 ** (0.25 / 12) * np.arange(SR) / SR)
    assert sig.TuningVotes().add(whole_spectrum(tone) ** 2).tuning() == pytest.approx(0.25, abs=0.05)
