"""The bidirectional recurrent sequence classifier as NumPy forward and backward passes.

Architecture (time-major input ``(B, T, 60)``): two bidirectional LSTM layers of
width 64 (gates in the order input, forget, cell, output; two bias vectors per
direction), dropout 0.3 between them; the mean over time of the 128 outputs;
dense 128 with ReLU and dropout 0.3; dense to the class count. It has 181,384
parameters for 8 classes. Only the recurrence runs step by step; input and weight
gradients are single matrix products over all steps.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 64
DROPOUT = 0.3


def init_bilstm(n_classes: int, channels: int = 60, seed: int = 42) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(H), 1/sqrt(H)) recurrent weights; Uniform(-1/sqrt(fan_in), ...) dense weights."""
    rng = np.random.default_rng(seed)
    bound = 1.0 / np.sqrt(HIDDEN)
    p = {}
    for layer, width in ((0, channels), (1, 2 * HIDDEN)):
        for d in ("f", "r"):
            p[f"l{layer}{d}.wih"] = rng.uniform(-bound, bound, (4 * HIDDEN, width))
            p[f"l{layer}{d}.whh"] = rng.uniform(-bound, bound, (4 * HIDDEN, HIDDEN))
            p[f"l{layer}{d}.bih"] = rng.uniform(-bound, bound, 4 * HIDDEN)
            p[f"l{layer}{d}.bhh"] = rng.uniform(-bound, bound, 4 * HIDDEN)
    b1 = 1.0 / np.sqrt(2 * HIDDEN)
    p["fc1.w"] = rng.uniform(-b1, b1, (128, 2 * HIDDEN))
    p["fc1.b"] = rng.uniform(-b1, b1, 128)
    b2 = 1.0 / np.sqrt(128)
    p["fc2.w"] = rng.uniform(-b2, b2, (n_classes, 128))
    p["fc2.b"] = rng.uniform(-b2, b2, n_classes)
    return p


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def _lstm_forward(x, wih, whh, bih, bhh):
    """Outputs ``(B, T, H)`` of one direction over ``x`` ``(B, T, D)``, and the cache for the backward pass."""
    bsz, t_len, _ = x.shape
    h_dim = whh.shape[1]
    pre = x @ wih.T + bih + bhh  # input contribution of every step at once
    h = np.zeros((bsz, h_dim))
    c = np.zeros((bsz, h_dim))
    hs = np.zeros((bsz, t_len, h_dim))
    gates = np.zeros((bsz, t_len, 4 * h_dim))
    cs = np.zeros((bsz, t_len, h_dim))
    for t in range(t_len):
        z = pre[:, t] + h @ whh.T
        i = _sigmoid(z[:, :h_dim])
        f = _sigmoid(z[:, h_dim:2 * h_dim])
        g = np.tanh(z[:, 2 * h_dim:3 * h_dim])
        o = _sigmoid(z[:, 3 * h_dim:])
        c = f * c + i * g
        h = o * np.tanh(c)
        gates[:, t] = np.concatenate([i, f, g, o], axis=1)
        cs[:, t] = c
        hs[:, t] = h
    return hs, (x, hs, gates, cs)


def _lstm_backward(dhs, cache, wih, whh):
    x, hs, gates, cs = cache
    bsz, t_len, h_dim = hs.shape
    dz = np.zeros((bsz, t_len, 4 * h_dim))
    dh_next = np.zeros((bsz, h_dim))
    dc_next = np.zeros((bsz, h_dim))
    for t in range(t_len - 1, -1, -1):
        i, f, g, o = np.split(gates[:, t], 4, axis=1)
        c = cs[:, t]
        c_prev = cs[:, t - 1] if t > 0 else np.zeros_like(c)
        tc = np.tanh(c)
        dh = dhs[:, t] + dh_next
        dc = dc_next + dh * o * (1 - tc * tc)
        dzt = np.concatenate([dc * g * i * (1 - i), dc * c_prev * f * (1 - f), dc * i * (1 - g * g), dh * tc * o * (1 - o)], axis=1)
        dz[:, t] = dzt
        dh_next = dzt @ whh
        dc_next = dc * f
    h_prev = np.concatenate([np.zeros((bsz, 1, h_dim)), hs[:, :-1]], axis=1)
    flat = dz.reshape(-1, 4 * h_dim)
    dwih = flat.T @ x.reshape(-1, x.shape[-1])
    dwhh = flat.T @ h_prev.reshape(-1, h_dim)
    db = flat.sum(axis=0)
    dx = dz @ wih
    return dx, dwih, dwhh, db


def _bi_forward(p, layer, x):
    fwd, cf = _lstm_forward(x, p[f"l{layer}f.wih"], p[f"l{layer}f.whh"], p[f"l{layer}f.bih"], p[f"l{layer}f.bhh"])
    rev, cr = _lstm_forward(x[:, ::-1], p[f"l{layer}r.wih"], p[f"l{layer}r.whh"], p[f"l{layer}r.bih"], p[f"l{layer}r.bhh"])
    return np.concatenate([fwd, rev[:, ::-1]], axis=2), (cf, cr)


def _bi_backward(p, layer, dout, cache, grads):
    cf, cr = cache
    dx_f, grads[f"l{layer}f.wih"], grads[f"l{layer}f.whh"], db = _lstm_backward(
        dout[:, :, :HIDDEN], cf, p[f"l{layer}f.wih"], p[f"l{layer}f.whh"]
    )
    grads[f"l{layer}f.bih"] = db
    grads[f"l{layer}f.bhh"] = db.copy()
    dx_r, grads[f"l{layer}r.wih"], grads[f"l{layer}r.whh"], db = _lstm_backward(
        dout[:, ::-1, HIDDEN:], cr, p[f"l{layer}r.wih"], p[f"l{layer}r.whh"]
    )
    grads[f"l{layer}r.bih"] = db
    grads[f"l{layer}r.bhh"] = db.copy()
    return dx_f + dx_r[:, ::-1]


def _dropout_mask(shape, train, rng):
    if not train:
        return np.ones(shape)
    return (rng.random(shape) >= DROPOUT) / (1.0 - DROPOUT)


def forward(p, buffers, x, train=False, rng=None):
    """Logits of ``x`` ``(B, T, 60)``, the (empty) buffers and the cache for :func:`backward`."""
    x = np.asarray(x, dtype=np.float64)
    h1, c1 = _bi_forward(p, 0, x)
    keep1 = _dropout_mask(h1.shape, train, rng)
    h2, c2 = _bi_forward(p, 1, h1 * keep1)
    m = h2.mean(axis=1)
    f1 = m @ p["fc1.w"].T + p["fc1.b"]
    r1 = np.maximum(f1, 0.0)
    keep2 = _dropout_mask(r1.shape, train, rng)
    d1 = r1 * keep2
    logits = d1 @ p["fc2.w"].T + p["fc2.b"]
    return logits, buffers, (c1, keep1, c2, h2.shape[1], m, f1, keep2, d1)


def backward(p, cache, dlogits):
    """Gradients of every parameter, given the gradient of the loss with respect to the logits."""
    c1, keep1, c2, t_len, m, f1, keep2, d1 = cache
    g = {"fc2.w": dlogits.T @ d1, "fc2.b": dlogits.sum(axis=0)}
    df1 = (dlogits @ p["fc2.w"]) * keep2 * (f1 > 0)
    g["fc1.w"] = df1.T @ m
    g["fc1.b"] = df1.sum(axis=0)
    dm = df1 @ p["fc1.w"]
    dh2 = np.repeat(dm[:, None, :] / t_len, t_len, axis=1)
    dh1 = _bi_backward(p, 1, dh2, c2, g) * keep1
    _bi_backward(p, 0, dh1, c1, g)
    return g
