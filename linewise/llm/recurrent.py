"""A gated recurrent language model in numpy.

Symbols are frequent words, ``WIDTH`` to a class, and kinds of rare words,
each a class of its own.  The probability of a symbol is that of its class
times that of the word within it.  Symbol 0 ends a text.
"""

from __future__ import annotations

import numpy as np

WIDTH, CLASSES, HIDDEN = 64, 64, 32
WORDS = WIDTH * CLASSES


def new_model(counts: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights that predict each symbol by its count alone; training adds context."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.normal(size=shape) * 0.1).astype(np.float32)
    words = np.log(counts[:WORDS] + 1e-3).reshape(CLASSES, WIDTH)
    classes = np.concatenate((counts[:WORDS].reshape(CLASSES, WIDTH).sum(1), counts[WORDS:]))
    return {"inputs": normal(len(counts), 3 * HIDDEN), "state": normal(HIDDEN, 3 * HIDDEN),
            "classes": 0 * normal(HIDDEN, len(classes)), "class_bias": np.log(classes + 0.5).astype(np.float32),
            "words": 0 * normal(CLASSES, HIDDEN, WIDTH), "word_bias": words.astype(np.float32)}


def _step(model: dict, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after the symbols, the gates keep and reset, the fresh part, and what the reset gate acts on."""
    parts = model["inputs"].reshape(-1, HIDDEN).take(symbols * 3 + np.arange(3)[:, None], axis=0)
    carried = state @ model["state"].reshape(HIDDEN, 3, HIDDEN).transpose(1, 0, 2)
    gates, fresh = parts[:2], parts[2]
    gates += carried[:2]
    gates *= 0.5  # the logistic function, as a hyperbolic tangent
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    fresh += gates[1] * carried[2]
    np.tanh(fresh, out=fresh)
    after = state - fresh
    after *= gates[0]
    after += fresh
    return after, *gates, fresh, carried[2]


def _softmax(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log probability of each row's column ``at``, all probabilities times
    a total, that total); overwrites ``x``."""
    if max(x.max(), -x.min()) > 60:  # only then could a sum overflow or vanish
        x -= x.max(axis=1, keepdims=True)
    chosen = x[np.arange(len(x)), at]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    return chosen - np.log(total), x, total


def _errors(p: np.ndarray, total: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Loss gradients of the scores behind ``_softmax``."""
    p *= (1 / total)[:, None]
    p[np.arange(len(p)), at] -= 1
    return p


def _predict(model: dict, states: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probabilities of the targets; with ``grads``, also adds the loss
    gradients of the output weights and returns those of the states."""
    classes = np.where(targets < WORDS, targets // WIDTH, targets - WORDS + CLASSES).astype(np.uint8)
    order = np.argsort(classes, kind="stable")  # the rows of a class lie together
    states, within, classes = states[order], targets[order] % WIDTH, classes[order]
    scores = states @ model["classes"]
    scores += model["class_bias"]
    score, *p = _softmax(scores, classes)
    back = None
    if grads is not None:
        p = _errors(*p, classes)
        grads["classes"] += states.T @ p
        grads["class_bias"] += p.sum(axis=0)
        back = p @ model["classes"].T
    cuts = np.searchsorted(classes, np.arange(CLASSES + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        rows = slice(cuts[k], cuts[k + 1])
        more, *p = _softmax(states[rows] @ model["words"][k] + model["word_bias"][k], within[rows])
        score[rows] += more
        if grads is not None:
            p = _errors(*p, within[rows])
            grads["words"][k] += states[rows].T @ p
            grads["word_bias"][k] += p.sum(axis=0)
            back[rows] += p @ model["words"][k].T
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return score[place], None if back is None else back[place]


def log_likelihoods(model: dict, texts: list[np.ndarray], held: int = 1 << 15) -> np.ndarray:
    """Natural log probability of each whole text (its symbols and end).

    All texts advance together, the state of each carried on to its end;
    predictions are made for about ``held`` symbols at a time.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    flat = np.concatenate([np.zeros(0, np.int64), *texts]).astype(np.int64)
    begins = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    state, before = np.zeros((len(texts), HIDDEN), np.float32), np.zeros(len(texts), np.int64)
    total, states, targets, rows, waiting = np.zeros(len(texts)), [], [], [], 0
    for t, n in enumerate(active.tolist()):
        state = _step(model, before[:n], state[:n])[0]
        before = flat[begins[:n] + t]
        states.append(state)
        targets.append(before)
        rows.append(order[:n])
        waiting += n
        if waiting >= held or t == len(active) - 1:
            score = _predict(model, np.concatenate(states), np.concatenate(targets))[0]
            total += np.bincount(np.concatenate(rows), score, len(texts))
            states, targets, rows, waiting = [], [], [], 0
    return total


def gradients(model: dict, symbols: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict, float, np.ndarray]:
    """Loss gradients over one window of streams (step, stream), the summed
    loss, and the state after it.  A state is cleared where a text ended."""
    grads = {name: np.zeros_like(value) for name, value in model.items()}
    shape = (*symbols.shape, HIDDEN)
    held, states, keeps, resets = (np.empty(shape, state.dtype) for _ in range(4))
    errors = np.empty((3, *shape), state.dtype)  # of keep, reset and fresh: first for each unit of the state's error
    for t, now in enumerate(symbols):
        held[t] = state
        held[t, now == 0] = 0
        states[t], keep, reset, fresh, carried = _step(model, now, held[t])
        state, keeps[t], resets[t] = states[t], keep, reset
        shut = 1 - keep
        np.multiply(shut, 1 - fresh * fresh, out=errors[2, t])
        np.multiply((held[t] - fresh) * keep, shut, out=errors[0, t])
        np.multiply(errors[2, t] * carried, reset * (1 - reset), out=errors[1, t])
    score, back = _predict(model, states.reshape(-1, HIDDEN), targets.ravel(), grads)
    back = back.reshape(shape)
    later, weights = np.zeros_like(state), np.ascontiguousarray(model["state"].reshape(HIDDEN, 3, HIDDEN).transpose(1, 2, 0))
    for t in reversed(range(len(symbols))):
        later += back[t]
        errors[:, t] *= later
        resets[t] *= errors[2, t]
        later *= keeps[t]
        for error, weight in zip((errors[0, t], errors[1, t], resets[t]), weights):
            later += error @ weight
        later[symbols[t] == 0] = 0
    through = (errors[0], errors[1], resets)
    grads["state"] += np.concatenate([held.reshape(-1, HIDDEN).T @ error.reshape(-1, HIDDEN) for error in through], axis=1)
    units = np.arange(3 * HIDDEN).reshape(3, 1, HIDDEN) + symbols.reshape(-1, 1) * (3 * HIDDEN)
    np.add.at(grads["inputs"].reshape(-1), units.ravel(), errors.ravel())
    return grads, -float(score.sum()), state.copy()


def _adjust(weights: np.ndarray, grad: np.ndarray, mean: np.ndarray, square: np.ndarray, size: int, rate: float, update: int) -> None:
    """One step of Adam, in place, by the gradient summed over ``size`` symbols; overwrites ``grad``."""
    grad /= size
    mean *= 0.9
    mean += 0.1 * grad
    grad *= grad
    square *= 0.99
    square += 0.01 * grad
    np.sqrt(np.multiply(square, 1 / (1 - 0.99 ** update), out=grad), out=grad)
    grad += 1e-6
    np.divide(mean, grad, out=grad)
    grad *= rate / (1 - 0.9 ** update)
    weights -= grad


def train(model: dict, texts: list[np.ndarray], streams: int | None = None, window: int = 16) -> dict:
    """Truncated backpropagation over the texts, laid end to end in streams.

    The first texts follow the last until all streams are equally long.  Long
    texts are read in more ``streams``, so that updates are fewer, and larger.
    """
    flat = np.concatenate([np.zeros(1, np.int64), *texts]).astype(np.int64)
    streams = streams or min(max(len(flat) // 2000, 128), 512)
    rate = 0.0008 * streams ** 0.5
    streams = min(streams, max(1, (len(flat) - 1) // window))
    length = -(-(len(flat) - 1) // streams)
    flat = np.concatenate((flat, flat[1:streams * length + 2 - len(flat)]))
    symbols, targets = (flat[i:i + streams * length].reshape(streams, length).T for i in (0, 1))
    weights = np.concatenate([value.ravel() for value in model.values()])
    ends = np.cumsum([value.size for value in model.values()])
    model = {name: weights[end - value.size:end].reshape(value.shape) for (name, value), end in zip(model.items(), ends)}
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    state = np.zeros((streams, HIDDEN), np.float32)
    for update, begin in enumerate(range(0, length, window), 1):
        part = slice(begin, begin + window)
        grads, _, state = gradients(model, symbols[part], targets[part], state)
        grad = np.concatenate([value.ravel() for value in grads.values()])
        for at in range(0, len(grad), 1 << 14):  # parts that stay in the processor's cache
            _adjust(*(x[at:at + (1 << 14)] for x in (weights, grad, mean, square)), targets[part].size, rate, update)
    return model
