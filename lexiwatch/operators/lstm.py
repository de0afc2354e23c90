"""Sequence classifier: embedding -> LSTM -> (dropout) -> linear -> sigmoid.

The network math as a small NumPy helper that runs inside Spark tasks;
``operators/sequence_model.py`` spreads training and scoring over them.

Conventions: gates ordered i, f, g, o; two bias vectors; the padding
embedding row is zero and never updated; the classifier reads the hidden
state after all ``max_len`` steps, padding included.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SIGMOIDS_FIRST = [0, 1, 3, 2]  # gates i, f, g, o taken as i, f, o, g, and back


def _sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def network_shapes(embed_dim: int, hidden: int) -> dict[str, tuple[int, ...]]:
    """The weights beside the embedding, whose size does not depend on the vocabulary."""
    return {"w_ih": (4 * hidden, embed_dim), "w_hh": (4 * hidden, hidden), "b_ih": (4 * hidden,),
            "b_hh": (4 * hidden,), "w_fc": (hidden,), "b_fc": (1,)}


def init_network(embed_dim: int = 64, hidden: int = 64, seed: int = 42) -> dict[str, np.ndarray]:
    """Uniform weights; the forget gate starts open, so that words survive the padding after them."""
    rng = np.random.default_rng(seed)
    k = 1.0 / np.sqrt(hidden)
    p = {name: rng.uniform(-k, k, shape) for name, shape in network_shapes(embed_dim, hidden).items()}
    p["b_ih"][hidden:2 * hidden] += 1.0
    return p


def init_embedding(token_id: int, embed_dim: int = 64, seed: int = 42, pad_idx: int = 0) -> np.ndarray:
    """A token's first vector, the same in whichever task it is drawn."""
    if token_id == pad_idx:
        return np.zeros(embed_dim)
    return np.random.default_rng([seed, token_id]).standard_normal(embed_dim)


def batch_tokens(ids: np.ndarray, pad_idx: int = 0):
    """The distinct tokens of a batch, padding (the lowest id) first, and the batch as positions among them."""
    tokens, at = np.unique(np.append(ids, pad_idx), return_inverse=True)
    return tokens, at[:-1].reshape(ids.shape)


def forward(params, ids: np.ndarray, keep_cache: bool = False, dropout_mask=None):
    """Probabilities for a batch of id sequences ``(B, T)``.

    Every row of the embedding is multiplied once, however often its token occurs, so pass only rows in use.
    """
    B, T = ids.shape
    H = params["w_hh"].shape[1]
    # sigmoid(x) = 0.5 * tanh(0.5 * x) + 0.5, so one tanh serves all four gates. The three sigmoids lie together.
    scale = np.array([0.5, 0.5, 0.5, 1.0])[:, None, None]
    inputs = params["embedding"] @ params["w_ih"].T + (params["b_ih"] + params["b_hh"])
    inputs = scale * inputs.reshape(-1, 4, H).transpose(1, 0, 2)[SIGMOIDS_FIRST]
    w_hh = scale * np.ascontiguousarray(params["w_hh"].reshape(4, H, H)[SIGMOIDS_FIRST].transpose(0, 2, 1))
    kept = T if keep_cache else 1
    all_gates = np.empty((kept, 4, B, H))
    cells, tanh_cells, outputs = np.empty((3, kept, B, H))
    recurrent, added = np.empty((4, B, H)), np.empty((B, H))
    h = np.zeros((B, H))
    c = np.zeros((B, H))
    for t in range(T):
        at = t % kept
        gates = np.take(inputs, ids[:, t], axis=1, out=all_gates[at], mode="clip")
        gates += np.matmul(h, w_hh, out=recurrent)
        np.tanh(gates, out=gates)
        sigmoids = gates[:3]
        sigmoids *= 0.5
        sigmoids += 0.5
        i, f, o, g = gates
        c = np.multiply(f, c, out=cells[at])
        c += np.multiply(i, g, out=added)
        h = np.multiply(o, np.tanh(c, out=tanh_cells[at]), out=outputs[at])
    hd = h * dropout_mask if dropout_mask is not None else h
    logit = hd @ params["w_fc"] + params["b_fc"][0]
    p = _sigmoid(logit)
    return (p, (all_gates, cells, tanh_cells, outputs, hd)) if keep_cache else p


def loss_and_grads(params, ids: np.ndarray, y: np.ndarray, dropout: float = 0.0, rng=None, pad_idx: int = 0):
    """Mean binary cross-entropy and its gradients (backpropagation through time)."""
    B, T = ids.shape
    H = params["w_hh"].shape[1]
    mask = None
    if dropout > 0:
        mask = (rng.random((B, H)) >= dropout) / (1.0 - dropout)
    p, (all_gates, cells, tanh_cells, outputs, hd) = forward(params, ids, keep_cache=True, dropout_mask=mask)
    eps = 1e-12
    loss = float(-np.mean(y * np.log(p + eps) + (1 - y) * np.log(1 - p + eps)))
    dlogit = (p - y) / B
    dh = dlogit[:, None] * params["w_fc"][None, :]
    if mask is not None:
        dh = dh * mask
    start, dc = np.zeros((2, B, H))
    w_hh = params["w_hh"].reshape(4, H, H)[SIGMOIDS_FIRST]
    dw_hh, dw_step = np.zeros((2, 4, H, H))
    arriving, part = np.empty((4, B, H)), np.empty((4, B, H))
    di, df, do, dg = arriving
    for t in range(T - 1, -1, -1):
        gates, tc = all_gates[t], tanh_cells[t]
        h_prev, c_prev = (outputs[t - 1], cells[t - 1]) if t else (start, start)
        i, f, o, g = gates
        np.multiply(dh, tc, out=do)
        dh *= o
        dh *= np.subtract(1, np.multiply(tc, tc, out=part[0]), out=part[0])
        dc += dh
        np.multiply(dc, g, out=di)
        np.multiply(dc, c_prev, out=df)
        np.multiply(dc, i, out=dg)
        dc *= f
        np.subtract(1, gates, out=part)  # s * (1 - s) for a sigmoid, (1 + g) * (1 - g) for the tanh
        g += 1
        gates *= part
        gates *= arriving  # the gradients take the place of the gates
        dw_hh += np.matmul(gates.transpose(0, 2, 1), h_prev, out=dw_step)
        from_i, from_f, from_o, from_g = np.matmul(gates, w_hh, out=part)
        np.add(from_i, from_f, out=dh)
        dh += from_g
        dh += from_o
    # Positions of a token share its vector, so their gradients are summed before they are multiplied.
    row, step = np.nonzero(ids != pad_idx)
    E = params["embedding"]
    per_token = np.zeros((len(E), 4, H))
    for token, gradient in zip(ids[row, step], all_gates[step, :, row]):
        per_token[token] += gradient
    per_token = per_token[:, SIGMOIDS_FIRST].reshape(-1, 4 * H)
    db = all_gates.sum(axis=(0, 2))[SIGMOIDS_FIRST].ravel()
    return loss, {"embedding": per_token @ params["w_ih"], "w_ih": per_token.T @ E, "w_hh": dw_hh[SIGMOIDS_FIRST].reshape(4 * H, H),
                  "b_ih": db, "b_hh": db, "w_fc": hd.T @ dlogit, "b_fc": np.array([dlogit.sum()])}, p


@dataclass
class AdamState:
    m: dict
    v: dict
    t: float = 0


def adam_step(params, grads, state: AdamState, tokens: np.ndarray, lr=1e-3, b1=0.9, b2=0.999, eps=1e-8):
    """One step, in place. The embedding's gradient has a row for each of ``tokens``; other rows move by their moments."""
    state.t += 1
    rate, root = lr / (1 - b1 ** state.t), np.sqrt(1 - b2 ** state.t)
    for k, grad in grads.items():
        p, m, v = params[k], state.m[k], state.v[k]
        met = tokens if k == "embedding" else slice(None)
        m *= b1
        v *= b2
        m[met] += (1 - b1) * grad
        v[met] += (1 - b2) * grad ** 2
        for start in range(0, len(p), 128):  # pieces that fit the processor's cache
            part = slice(start, start + 128)
            step = np.sqrt(v[part])
            step /= root
            step += eps
            np.divide(m[part], step, out=step)
            step *= rate
            p[part] -= step


def train_rows(params, state: AdamState, ids: np.ndarray, y: np.ndarray, batch_size=32, lr=1e-3, dropout=0.0,
               seed=0):
    """One pass of mini-batch Adam over the rows, in place; returns loss sum and correct count."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    loss_sum, correct = 0.0, 0
    for start in range(0, len(order), batch_size):
        idx = order[start:start + batch_size]
        tokens, at = batch_tokens(ids[idx])
        met = {**params, "embedding": params["embedding"][tokens]}
        loss, grads, p = loss_and_grads(met, at, y[idx], dropout, rng)
        adam_step(params, grads, state, tokens, lr)
        loss_sum += loss * len(idx)
        correct += int(((p > 0.5).astype(float) == y[idx]).sum())
    return loss_sum, correct
