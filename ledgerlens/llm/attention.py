"""A small causal self-attention model over token classes, trained and run in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Output classes, attention heads, numbers per head, tokens per window, and those of them that are context only.
CLASSES, HEADS, WIDTH, WINDOW, OVERLAP = 128, 1, 16, 64, 8
STEPS, BATCH, RATE = 500, 64, 0.01
#: Windows scored at once; their numbers fit into a processor's cache.
AT_ONCE = 16
#: Bound on what a token may add to an exponent.
MOST = 40
_DISTANCE = np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW))


class Model(NamedTuple):
    """``pairs`` scores a class by the one before it; attention over the window adds to that."""
    pairs: np.ndarray    # class x class
    query: np.ndarray    # head x class x width, like key and value
    key: np.ndarray
    value: np.ndarray
    nearness: np.ndarray  # head x distance
    out: np.ndarray      # head x width x class


def attend(model: Model, seen: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Scores of the next class after each token of the windows ``seen``, and what training needs again."""
    scores, parts = model.pairs[seen], []
    ones = np.ones((WINDOW, 1), dtype=np.float32)
    for h in range(HEADS):
        q, k, v = model.query[h][seen], model.key[h][seen], model.value[h][seen]
        weight = q @ k.transpose(0, 2, 1)
        weight += np.where(_DISTANCE < 0, np.float32(-np.inf), model.nearness[h][np.maximum(_DISTANCE, 0)])
        np.exp(weight, out=weight)
        weight /= weight @ ones
        mixed = weight @ v
        scores += mixed.reshape(-1, WIDTH).dot(model.out[h]).reshape(scores.shape)
        parts.append((q, k, v, weight, mixed))
    return scores, parts


def gradients(model: Model, seen: np.ndarray, target: np.ndarray) -> Model:
    scores, parts = attend(model, seen)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=2, keepdims=True)
    wrong = scores.reshape(-1, CLASSES)
    wrong[np.arange(len(wrong)), target.ravel()] -= 1
    wrong /= len(wrong)
    member = np.zeros((CLASSES, len(wrong)), dtype=np.float32)
    member[seen.ravel(), np.arange(len(wrong))] = 1
    found: list[list[np.ndarray]] = []
    for h, (q, k, v, weight, mixed) in enumerate(parts):
        back = (wrong @ model.out[h].T).reshape(mixed.shape)
        to_weight = back @ v.transpose(0, 2, 1)
        to_weight = weight * (to_weight - (to_weight * weight).sum(axis=2, keepdims=True))
        by_class = [member @ x.reshape(-1, WIDTH) for x in (
            to_weight @ k, to_weight.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ back)]
        near = np.bincount(np.maximum(_DISTANCE, 0).ravel(), to_weight.sum(axis=0).ravel(), WINDOW).astype(np.float32)
        found.append([*by_class, near, mixed.reshape(-1, WIDTH).T @ wrong])
    return Model(member @ wrong, *[np.stack(x) for x in zip(*found)])


def count_pairs(classes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How often each class of ``after`` follows each one of ``classes``, flattened."""
    return np.bincount(classes.astype(np.int64) * CLASSES + after, minlength=CLASSES ** 2)


def start(pairs: np.ndarray) -> Model:
    """A model that knows pair counts (as of ``count_pairs``), with attention still to be fitted."""
    rng = np.random.default_rng(5)
    pairs = pairs.reshape(CLASSES, -1)
    single = pairs.sum(axis=0) + 0.5
    pairs = np.log(pairs + 20 * single / single.sum()) - np.log(pairs.sum(axis=1, keepdims=True) + 20)
    table = lambda scale: rng.normal(0, scale, (HEADS, CLASSES, WIDTH))
    nearness = np.zeros((HEADS, WINDOW))
    nearness[0, 1] = 3  # one head starts out with the token before the last
    return Model(*[x.astype(np.float32) for x in (
        pairs, table(0.1), table(0.1), table(0.3), nearness, rng.normal(0, 0.1, (HEADS, WIDTH, CLASSES)))])


def improve(model: Model, classes: np.ndarray) -> Model:
    """Adam steps on every window of a stream of classes, in random order; a short stream is filled up to ``STEPS`` with more windows."""
    last = len(classes) - WINDOW - 1
    if last < 0:
        return model
    rng, model = np.random.default_rng(5), Model(*[x.copy() for x in model])
    every = np.append(np.arange(0, last, WINDOW), last)
    begins = rng.permutation(np.append(every, rng.integers(0, last + 1, max(0, STEPS * BATCH - len(every)))))
    batches = np.array_split(begins, -(-len(begins) // BATCH))
    mean, square = [np.zeros_like(x) for x in model], [np.zeros_like(x) for x in model]
    for step, begin in enumerate(batches, start=1):
        at = begin[:, None] + np.arange(WINDOW)
        rate = RATE * min(1, step / 20, 2 * (1 - step / (len(batches) + 1)))
        for x, g, m, s in zip(model, gradients(model, classes[at], classes[at + 1]), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            x -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return bounded(model)


def bounded(model: Model) -> Model:
    """The model with numbers small enough to keep every exponential finite, whatever the window."""
    for left, right in ((model.query, model.key), (model.value, model.out)):
        most = WIDTH * np.abs(left).max() * np.abs(right).max()
        left *= min(1, MOST / most)
    return model


def train(classes: np.ndarray) -> Model:
    """Fit a model on a stream of classes: pair counts first, then attention."""
    return improve(start(count_pairs(classes[:-1], classes[1:])), classes)


def score_streams(model: Model, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log probability of every class of each stream but its first, given those before it.

    ``classes`` holds the streams one after another. Windows of a stream overlap by
    ``OVERLAP`` tokens, which only serve as context in all but the first window, so
    that each token is scored once.
    """
    step, place = WINDOW - OVERLAP, np.arange(WINDOW)
    ends = np.cumsum(sizes)
    windows = np.maximum(1, -(-(sizes - 1 - OVERLAP) // step))
    number = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    start, last = np.repeat(ends - sizes, windows) + number * step, np.repeat(ends - 1, windows)
    result, ones = np.zeros(len(classes), dtype=np.float32), np.ones(CLASSES, dtype=np.float32)
    for first in range(0, len(start), AT_ONCE):
        now = slice(first, first + AT_ONCE)
        at, limit = start[now, None] + place, last[now, None]
        scores, _ = attend(model, classes[np.minimum(at, limit)])
        target = classes[np.minimum(at + 1, limit)]
        own = np.take_along_axis(scores, target[:, :, None], axis=2)[:, :, 0]
        np.exp(scores, out=scores)
        own -= np.log(scores @ ones)
        fresh = (at < limit) & ((place >= OVERLAP) | (number[now, None] == 0))
        result[at[fresh] + 1] = own[fresh]
    return np.delete(result, ends - sizes)
