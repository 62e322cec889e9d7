"""A small character tagger in numpy: a bidirectional LSTM with CRF transitions between tags."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HIDDEN = 12
RATE = 0.02
CLIP = 5.0


class Tagger(NamedTuple):
    """Weights. Index 0 of the first axis of inputs and memory reads forwards, index 1 backwards."""

    inputs: np.ndarray  # (2, codes, 4 * hidden)
    memory: np.ndarray  # (2, hidden, 4 * hidden)
    emit: np.ndarray  # (2 * hidden, tags)
    prior: np.ndarray  # (tags,)
    moves: np.ndarray  # (tags, tags): from, to


def new_tagger(codes: int, tags: int, seed: int) -> Tagger:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    inputs = draw(2, codes, 4 * HIDDEN)
    inputs[:, :, HIDDEN : 2 * HIDDEN] += 1  # remember at first
    return Tagger(inputs, draw(2, HIDDEN, 4 * HIDDEN), draw(2 * HIDDEN, tags), np.zeros(tags, np.float32), draw(tags, tags))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(inputs: np.ndarray, memory: np.ndarray, codes: np.ndarray) -> list[tuple]:
    """The states (gates, cell before, tanh of cell, output before, output) after each code of (time, rows)."""
    out = cell = np.zeros((codes.shape[1], HIDDEN), np.float32)
    steps = []
    for code in codes:
        gates = inputs[code] + out @ memory
        gates[:, : 3 * HIDDEN] = _sigmoid(gates[:, : 3 * HIDDEN])
        gates[:, 3 * HIDDEN :] = np.tanh(gates[:, 3 * HIDDEN :])
        enter, keep, show, new = np.split(gates, 4, 1)
        before, last = cell, out
        cell = keep * cell + enter * new
        shown = np.tanh(cell)
        out = show * shown
        steps.append((gates, before, shown, last, out))
    return steps


def _unread(steps: list[tuple], codes: np.ndarray, slopes: np.ndarray, memory: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of inputs and memory from those of the outputs."""
    of_inputs, of_memory = np.zeros((size, 4 * HIDDEN), np.float32), np.zeros_like(memory)
    of_out = of_cell = np.zeros_like(slopes[0])
    for (gates, before, shown, last, _), code, slope in zip(reversed(steps), codes[::-1], slopes[::-1], strict=True):
        enter, keep, show, new = np.split(gates, 4, 1)
        of_out = of_out + slope
        of_cell = of_cell + of_out * show * (1 - shown**2)
        raw = np.concatenate(
            [of_cell * new * enter * (1 - enter), of_cell * before * keep * (1 - keep), of_out * shown * show * (1 - show), of_cell * enter * (1 - new**2)], 1
        )
        np.add.at(of_inputs, code, raw)
        of_memory += last.T @ raw
        of_out, of_cell = raw @ memory.T, of_cell * keep
    return of_inputs, of_memory


def _emissions(model: Tagger, codes: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
    reads = [_read(model.inputs[0], model.memory[0], codes), _read(model.inputs[1], model.memory[1], codes[::-1])]
    states = np.concatenate([np.stack([s[-1] for s in reads[0]]), np.stack([s[-1] for s in reads[1]])[::-1]], 2)
    return reads, states, states @ model.emit + model.prior


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def gradients(model: Tagger, codes: np.ndarray, tags: np.ndarray) -> tuple[float, Tagger]:
    """The mean negative log-likelihood of tags (time, rows) given codes (time, rows), and its gradients."""
    reads, states, scores = _emissions(model, codes)
    time, rows, kinds = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, time):
        ahead[t] = scores[t] + _total(ahead[t - 1][:, :, None] + model.moves, 1)
    for t in range(time - 2, -1, -1):
        behind[t] = _total(model.moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    whole = _total(ahead[-1], 1)
    chance = np.exp(ahead + behind - whole[:, None])
    pair = np.exp(ahead[:-1, :, :, None] + model.moves + (scores[1:] + behind[1:])[:, :, None, :] - whole[:, None, None]).sum((0, 1))
    np.subtract.at(pair, (tags[:-1], tags[1:]), 1)
    at = np.arange(time)[:, None], np.arange(rows), tags
    loss = float((whole - scores[at].sum(0) - model.moves[tags[:-1], tags[1:]].sum(0)).mean())
    chance[at] -= 1
    chance, pair = chance / rows, pair / rows
    back = chance @ model.emit.T
    first = _unread(reads[0], codes, back[:, :, :HIDDEN], model.memory[0], model.inputs.shape[1])
    second = _unread(reads[1], codes[::-1], back[::-1, :, HIDDEN:], model.memory[1], model.inputs.shape[1])
    flat = chance.reshape(-1, kinds)
    emit = states.reshape(len(flat), -1).T @ flat
    return loss, Tagger(np.stack([first[0], second[0]]), np.stack([first[1], second[1]]), emit, flat.sum(0), pair)


def train_tagger(codes: np.ndarray, tags: np.ndarray, kinds: int, symbols: int, steps: int, batch: int, seed: int) -> Tagger:
    """Train on rows of codes and tags (rows, time) with Adam."""
    model, rng = new_tagger(symbols, kinds, seed), np.random.default_rng(seed)
    first, second = ([np.zeros_like(w) for w in model] for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(codes), batch)
        _, slopes = gradients(model, codes[rows].T, tags[rows].T)
        scale = min(1.0, CLIP / (float(np.sqrt(sum((g**2).sum() for g in slopes))) + 1e-9))
        rate = RATE * (1 - step / (steps + 1))
        weights = []
        for i, (weight, g) in enumerate(zip(model, slopes, strict=True)):
            first[i] = 0.9 * first[i] + 0.1 * scale * g
            second[i] = 0.99 * second[i] + 0.01 * (scale * g) ** 2
            move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-6)
            weights.append((weight - rate * move).astype(np.float32))
        model = Tagger(*weights)
    return model


def decode(model: Tagger, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best tags of each row of codes (rows, time), and by how much each tag's emission beats tag 0's."""
    _, _, scores = _emissions(model, codes.T)
    best, came = scores[0], []
    for score in scores[1:]:
        ways = best[:, :, None] + model.moves
        came.append(ways.argmax(1))
        best = score + ways.max(1)
    tags = [best.argmax(1)]
    rows = np.arange(len(codes))
    for way in reversed(came):
        tags.append(way[rows, tags[-1]])
    tags = np.stack(tags[::-1], 1)
    lead = np.take_along_axis(scores.transpose(1, 0, 2), tags[:, :, None], 2)[:, :, 0] - scores[:, :, 0].T
    return tags, lead
