"""The convolutional sequence classifier as NumPy forward and backward passes, run inside Spark tasks.

Architecture (time-major input ``(B, T, 60)``): two blocks of 1-D convolution
(kernel 3, padding 1), batch normalisation, ReLU and max-pooling by 2; the mean
over time; dense 128 with ReLU and dropout 0.3; dense to the class count. It has
54,216 parameters for 8 classes. Training uses softmax cross-entropy and Adam.

Parameters and optimiser state are flat dictionaries of arrays, so they
serialise to one byte string that Spark broadcasts to tasks and collects back.
"""

from __future__ import annotations

import io

import numpy as np

BN_EPS = 1e-5
BN_MOMENTUM = 0.1
DROPOUT = 0.3


def init_cnn1d(n_classes: int, channels: int = 60, seed: int = 42) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases; unit scale and zero shift for batch norm."""
    rng = np.random.default_rng(seed)

    def uniform(shape, fan_in):
        bound = 1.0 / np.sqrt(fan_in)
        return rng.uniform(-bound, bound, shape)

    p = {
        "conv1.w": uniform((64, channels, 3), channels * 3), "conv1.b": uniform((64,), channels * 3),
        "bn1.g": np.ones(64), "bn1.b": np.zeros(64),
        "conv2.w": uniform((128, 64, 3), 64 * 3), "conv2.b": uniform((128,), 64 * 3),
        "bn2.g": np.ones(128), "bn2.b": np.zeros(128),
        "fc1.w": uniform((128, 128), 128), "fc1.b": uniform((128,), 128),
        "fc2.w": uniform((n_classes, 128), 128), "fc2.b": uniform((n_classes,), 128),
    }
    return p


def init_buffers() -> dict[str, np.ndarray]:
    """Batch-norm running statistics."""
    return {"bn1.mean": np.zeros(64), "bn1.var": np.ones(64), "bn2.mean": np.zeros(128), "bn2.var": np.ones(128)}


# ---------------------------------------------------------------- layers


# Activations are time-major, ``(B, T, C)``, as the sequences are stored: every step reads memory in order.


def _conv_forward(x, w, b):
    bsz, t, c = x.shape
    cols = np.empty((bsz, t, 3, c))
    cols[:, 0, 0] = cols[:, -1, 2] = 0.0
    cols[:, 1:, 0] = x[:, :-1]
    cols[:, :, 1] = x
    cols[:, :-1, 2] = x[:, 1:]
    cols = cols.reshape(bsz * t, 3 * c)
    out = cols @ w.transpose(2, 1, 0).reshape(3 * c, -1)
    out += b
    return out.reshape(bsz, t, -1), cols


def _conv_backward(dout, cols, w):
    """Gradients of the weights and the bias."""
    d = dout.reshape(-1, dout.shape[-1])
    return (d.T @ cols).reshape(len(w), 3, -1).transpose(0, 2, 1), d.sum(axis=0)


def _conv_input_gradient(dout, w):
    bsz, t, _ = dout.shape
    dx = dout @ w[:, :, 1]
    dx[:, :-1] += (dout @ w[:, :, 0])[:, 1:]
    dx[:, 1:] += (dout @ w[:, :, 2])[:, :-1]
    return dx


def _bn_forward(x, g, b, mean, var, train):
    if train:
        n = x.shape[0] * x.shape[1]
        mu = x.mean(axis=(0, 1))
        xhat = x - mu
        v = np.einsum("btc,btc->c", xhat, xhat) / n
        new_mean = (1 - BN_MOMENTUM) * mean + BN_MOMENTUM * mu
        new_var = (1 - BN_MOMENTUM) * var + BN_MOMENTUM * v * n / max(n - 1, 1)
    else:
        xhat, v, new_mean, new_var = x - mean, var, mean, var
    inv = 1.0 / np.sqrt(v + BN_EPS)
    xhat *= inv
    out = xhat * g
    out += b
    return out, (xhat, inv), new_mean, new_var


def _bn_backward(dy, cache, g):
    xhat, inv = cache
    n = dy.shape[0] * dy.shape[1]
    dg = np.einsum("btc,btc->c", dy, xhat)
    db = dy.sum(axis=(0, 1))
    dx = xhat * (-dg / n)
    dx += dy
    dx -= db / n
    dx *= g * inv
    return dx, dg, db


def _pool_forward(x):
    h = x.shape[1] // 2
    even, odd = x[:, 0:2 * h:2], x[:, 1:2 * h:2]
    return np.maximum(even, odd), even >= odd


def _pool_backward(dout, first, t):
    bsz, h, c = dout.shape
    dx = np.zeros((bsz, t, c))
    np.multiply(dout, first, out=dx[:, 0:2 * h:2])
    np.multiply(dout, ~first, out=dx[:, 1:2 * h:2])
    return dx


# ---------------------------------------------------------------- network


def forward(p, buffers, x, train=False, rng=None):
    """Logits of ``x`` ``(B, T, 60)`` (time-major), new buffers and the cache for :func:`backward`."""
    cache = {}
    nb = dict(buffers)
    h = np.asarray(x, dtype=np.float64)
    for i in (1, 2):
        z, cols = _conv_forward(h, p[f"conv{i}.w"], p[f"conv{i}.b"])
        zn, bn_cache, nb[f"bn{i}.mean"], nb[f"bn{i}.var"] = _bn_forward(
            z, p[f"bn{i}.g"], p[f"bn{i}.b"], buffers[f"bn{i}.mean"], buffers[f"bn{i}.var"], train
        )
        a = np.maximum(zn, 0.0, out=zn)
        pooled, first = _pool_forward(a)
        cache[i] = (cols, bn_cache, a, first)
        h = pooled
    t_len = h.shape[1]
    m = h.mean(axis=1)
    f1 = m @ p["fc1.w"].T + p["fc1.b"]
    r1 = np.maximum(f1, 0.0)
    if train:
        keep = (rng.random(r1.shape) >= DROPOUT) / (1.0 - DROPOUT)
    else:
        keep = np.ones_like(r1)
    d1 = r1 * keep
    logits = d1 @ p["fc2.w"].T + p["fc2.b"]
    cache["head"] = (t_len, m, f1, keep, d1)
    return logits, nb, cache


def softmax_cross_entropy(logits, labels):
    """Mean loss and its gradient with respect to the logits."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(shifted)
    probs = e / e.sum(axis=1, keepdims=True)
    n = logits.shape[0]
    loss = float(np.mean(np.log(e.sum(axis=1)) - shifted[np.arange(n), labels]))
    grad = probs.copy()
    grad[np.arange(n), labels] -= 1.0
    return loss, grad / n


def backward(p, cache, dlogits):
    """Gradients of every parameter, given the gradient of the loss with respect to the logits."""
    g = {}
    t_len, m, f1, keep, d1 = cache["head"]
    g["fc2.w"] = dlogits.T @ d1
    g["fc2.b"] = dlogits.sum(axis=0)
    dd1 = dlogits @ p["fc2.w"]
    df1 = dd1 * keep * (f1 > 0)
    g["fc1.w"] = df1.T @ m
    g["fc1.b"] = df1.sum(axis=0)
    dm = df1 @ p["fc1.w"]
    dh = np.repeat(dm[:, None, :] / t_len, t_len, axis=1)
    for i in (2, 1):
        cols, bn_cache, a, first = cache[i]
        dzn = _pool_backward(dh, first, a.shape[1])
        dzn *= a > 0
        dz, g[f"bn{i}.g"], g[f"bn{i}.b"] = _bn_backward(dzn, bn_cache, p[f"bn{i}.g"])
        g[f"conv{i}.w"], g[f"conv{i}.b"] = _conv_backward(dz, cols, p[f"conv{i}.w"])
        if i == 2:  # the sequences themselves need no gradient
            dh = _conv_input_gradient(dz, p["conv2.w"])
    return g


def adam_step(p, grads, state, lr=1e-3, beta1=0.9, beta2=0.999, eps=1e-8):
    """One Adam update in place; ``state`` holds the moments and the step count."""
    state["step"] = state.get("step", np.zeros(1)) + 1
    t = float(state["step"][0])
    for k, gk in grads.items():
        m = state.setdefault(f"m.{k}", np.zeros_like(gk))
        v = state.setdefault(f"v.{k}", np.zeros_like(gk))
        m *= beta1
        m += (1 - beta1) * gk
        v *= beta2
        v += (1 - beta2) * gk * gk
        mhat = m / (1 - beta1 ** t)
        vhat = v / (1 - beta2 ** t)
        p[k] -= lr * mhat / (np.sqrt(vhat) + eps)


def predict(p, buffers, x, batch: int = 64, forward_fn=None) -> tuple[np.ndarray, np.ndarray]:
    """Top-1 class (first maximum) and logits of ``x`` in evaluation mode (this network unless ``forward_fn``)."""
    forward_fn = forward_fn or forward
    outs = []
    for i in range(0, len(x), batch):
        logits, _, _ = forward_fn(p, buffers, x[i:i + batch], train=False)
        outs.append(logits)
    logits = np.concatenate(outs) if outs else np.zeros((0, p["fc2.b"].shape[0]))
    return np.argmax(logits, axis=1), logits


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


def unpack(blob: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k].copy() for k in z.files}
