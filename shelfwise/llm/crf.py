"""A skip-chain conditional random field over the number-like entities of a text.

Entities are the nodes. Neighbouring ones are linked, and so are distant ones
that repeat or resemble one another, so that a document labels an entity the
same way throughout. Weights are learned by pseudo-likelihood; labels are
inferred by loopy message passing.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np

NEAR, ALIKE = 0, 1
OPEN = -1
SHAPES, WORDS = 128, 512
FEATURES = SHAPES + 2 * WORDS
_PLAIN = re.compile(r"[^0-9a-z]+")
_AROUND = 32


@dataclass
class Graph:
    """Feature indices per entity, and the links (entity, later entity, NEAR or ALIKE)."""

    features: list[list[int]]
    links: list[tuple[int, int, int]]
    known: list[int] = field(default_factory=list)  # label per entity, or OPEN


def _features(shown: str, before: str, after: str, checked: int) -> list[int]:
    """The entity's shape, its ``checked`` class (0 to 3) and the words on both sides.

    Every entity has the same number of features; the first is always there.
    """
    digits = sum(map(str.isdigit, shown))
    letters = sum(map(str.isalpha, shown))
    around = [_PLAIN.sub("", word[0].lower()) if word else "" for word in (before.split()[-1:], after.split()[:1])]
    return [
        0,
        1 + min(digits, 24),
        26 + min(letters, 20),
        47 + min(shown.count("."), 5),
        53 + min(shown.count("-"), 5),
        59 + ("@" in shown),
        61 + shown.startswith("+"),
        63 + ("(" in shown),
        65 + min(len(shown), 40),
        106 + min(shown.count(" "), 5),
        112 + checked,
        SHAPES + zlib.crc32(around[0].encode()) % WORDS,
        SHAPES + WORDS + zlib.crc32(around[1].encode()) % WORDS,
    ]


def _keys(shown: str) -> list[str]:
    """What an entity shares with those like it: all letters and digits, and the last
    seven digits or the name before the at sign. Short ones must repeat as written."""
    shown = shown.lower()
    plain, at = _PLAIN.sub("", shown), shown.find("@")
    keys = [plain if len(plain) >= 7 else shown]
    if at > 0:
        keys.append(shown[: at + 1])
    elif len(plain) > 7 and plain[-7:].isdigit():
        keys.append(plain[-7:])
    return keys


def graph(text: str, places: list[tuple[int, int]], checked: list[int]) -> Graph:
    """The graph of the entities at the given places in ``text``, by start.

    Entities next to each other are linked, and each with the last one before it
    that is like it.
    """
    links, last, features = [], {}, []
    for at, (start, end) in enumerate(places):
        shown = text[start:end]
        features.append(_features(shown, text[max(0, start - _AROUND) : start], text[end : end + _AROUND], checked[at]))
        if at and start - places[at - 1][1] <= 1:
            links.append((at - 1, at, NEAR))
        keys = _keys(shown)
        before = next((last[key] for key in keys if key in last), None)
        if before is not None:
            links.append((before, at, ALIKE))
        last.update(dict.fromkeys(keys, at))
    return Graph(features, links)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


class SkipChain:
    """Weights of ``labels`` per feature and per pair of labels on a link of each kind."""

    def __init__(self, labels: int):
        self.words = np.zeros((FEATURES, labels))
        self.pairs = np.zeros((2, labels, labels))

    def _alone(self, graph: Graph) -> np.ndarray:
        return self.words[np.array(graph.features)].sum(axis=1)

    def fit(self, graphs: list[Graph], steps: int = 6000, rate: float = 0.2, seed: int = 3) -> None:
        """Raise each known label's chance given its neighbours' labels, graph by graph.

        There are at least six passes, and more until ``steps`` graphs were seen.
        Open entities teach nothing. Each entity is also learned as if mentioned
        again in a form that tells nothing by itself, so that the links between
        like entities gain weight even where texts seldom repeat one.
        """
        generator = np.random.default_rng(seed)
        graphs = [g for g in graphs if g.features]
        epochs = max(6, -(-steps // max(len(graphs), 1)))
        for epoch in range(epochs if graphs else 0):
            for at in generator.permutation(len(graphs)):
                g = graphs[at]
                n, features = len(g.features), np.array(g.features)
                truth = np.tile(np.array(g.known), 2)
                again = [(i, n + i, ALIKE) for i in range(n)]
                a, b, kind = np.array(g.links + again, dtype=int).T
                taught = (truth[a] != OPEN) & (truth[b] != OPEN)
                a, b, kind = a[taught], b[taught], kind[taught]
                scores = np.concatenate([self._alone(g), np.tile(self.words[0], (n, 1))])
                np.add.at(scores, a, self.pairs[kind, :, truth[b]])
                np.add.at(scores, b, self.pairs[kind, truth[a]])
                error = -_softmax(scores)
                error[np.arange(2 * n), truth] += 1
                error[truth == OPEN] = 0
                step = rate / (1 + 6 * epoch / epochs) / np.sqrt(n)
                np.add.at(self.words, features, step * error[:n, None, :])
                self.words[0] += step * error[n:].sum(axis=0)
                np.add.at(self.pairs, (kind, truth[a]), step * error[b])
                np.add.at(self.pairs.transpose(0, 2, 1), (kind, truth[b]), step * error[a])

    def infer(self, graph: Graph, rounds: int = 12) -> np.ndarray:
        """Each entity's label chances. Known labels are held fixed."""
        alone = self._alone(graph)
        known = np.array(graph.known)
        held = np.flatnonzero(known >= 0)
        alone[held] = -50.0
        alone[held, known[held]] = 0.0
        if not graph.links:
            return _softmax(alone)
        a, b, kind = np.array(graph.links).T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        pairs = np.concatenate([self.pairs[kind], self.pairs[kind].transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(a))  # the same link the other way
        messages = np.zeros((len(source), alone.shape[1]))
        for _ in range(rounds):
            belief = alone.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + pairs
            top = sent.max(axis=1)
            sent = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
            sent -= sent.max(axis=1, keepdims=True)
            moved = np.abs(sent - messages).max()
            messages = 0.5 * messages + 0.5 * sent if moved > 1e-3 else sent
            if moved <= 1e-3:
                break
        belief = alone.copy()
        np.add.at(belief, target, messages)
        return _softmax(belief)
