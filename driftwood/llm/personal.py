"""Personal data: patterns, and a skip-chain conditional random field that labels repeated mentions alike."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL, DOMAIN = re.compile(r"[A-Za-z0-9._%+-]"), re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Only tokens with a digit or an @ can be personal data; all others are fixed to none and need no node.
#: Neighbouring groups of up to four digits are one token: ``20 7946 0958``.
GROUP = r"\(?[0-9]{1,4}+(?:[().-]{1,2}+[0-9]{1,4}+)*+\)?(?![^\s,;:!?.])"
TOKEN = re.compile(rf"(?<!\S)\+?{GROUP}(?:\x20{GROUP})++|(?<!\S)[^\s0-9@]*+[0-9@]\S*")
Span = tuple[int, int, str]


def digits(text: str) -> str:
    """The ASCII digits of a text."""
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def patterned(text: str) -> list[Span]:
    """(start, end, kind) of every match, by start, then kind in the order of ``KINDS``."""
    spans, end = [], 0
    for at in (m.start() for m in re.finditer("@", text)):
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append((start, end, "email"))
    spans += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3
                                                                  for p in m[0].split("."))]
    spans += [(*m.span(), "card") for m in CARD.finditer(text) if 12 <= len(n := digits(m[0])) <= 19 and luhn(n)]
    spans += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def features(token: str) -> list[float]:
    """What a token looks like: signs and the number of its digits."""
    n = len(digits(token))
    return [1.0, "@" in token, "." in token.partition("@")[2], token.count(".") == 3, token[0] == "+", "(" in token,
            "-" in token, ":" in token or "/" in token or "=" in token, any(c.isalpha() for c in token), n == 0, 1 <= n <= 3,
            4 <= n <= 6, 7 <= n <= 11, 12 <= n <= 19, n > 19]


def mention(token: str) -> str:
    """Tokens with the same mention are linked: the last seven digits, or what stands before an @."""
    n = digits(token)
    return token.partition("@")[0].strip("<(\"'").lower() if "@" in token else n[-7:] if len(n) >= 7 else ""


def shortened(token: str) -> str:
    """How a later mention may repeat a token: a number without its first digits or sign, an address without its ending."""
    if "@" in token:
        name, _, domain = token.partition("@")
        return f"{name}@{domain.partition('.')[0]}"
    rest = re.sub("^[^0-9]*[0-9]+[^0-9]*", "", token)
    return rest if len(digits(rest)) >= 7 else token.lstrip("+(")


@dataclass
class Graph:
    """The tokens of many documents with links to neighbours (type 0) and from a mention to all its repeats (type 1).

    Where a pattern found one of several equal mentions, the first such one speaks for the others, else the first of all.
    """

    spans: list[tuple[int, int, int]]
    shapes: np.ndarray
    links: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, texts: list[str], found: list[list[Span]]) -> Graph:
        """``labels`` holds the kind of each token in ``found``: 0 for none, else its place in ``KINDS`` from 1."""
        spans, shapes, links, labels = [], [], [], []
        for doc, text in enumerate(texts):
            equal: dict[str, list[int]] = {}
            matches, at = sorted(found[doc]), 0
            for m in TOKEN.finditer(text):
                here = len(spans)
                if spans and spans[-1][0] == doc and not text[spans[-1][2]:m.start()].strip():
                    links.append((here - 1, here, 0))
                if key := mention(m[0]):
                    equal.setdefault(key, []).append(here)
                while at < len(matches) and matches[at][1] <= m.start():
                    at += 1
                hit = at < len(matches) and matches[at][0] < m.end()
                labels.append(1 + KINDS.index(matches[at][2]) if hit else 0)
                spans.append((doc, *m.span()))
                shapes.append(features(m[0]))
            for group in equal.values():
                first = next((i for i in group if labels[i]), group[0])
                links += [(first, i, 1) for i in group if i != first]
        return cls(spans, np.array(shapes, float).reshape(-1, len(features("0"))), np.array(links, int).reshape(-1, 3),
                   np.array(labels, int))

    @classmethod
    def lesson(cls, text: str) -> Graph:
        """The tokens of a text to learn from.

        What a pattern misses though it found an equal mention is unknown (-1). Every other mention gets a shortened repeat
        with its own label, as few texts repeat one in another form.
        """
        graph = cls.of([text], [patterned(text)])
        labels, links, shapes = graph.labels.copy(), graph.links.tolist(), graph.shapes.tolist()
        for first, again, kind in graph.links:
            if kind and graph.labels[first] and not graph.labels[again]:
                labels[again] = -1
        labels = labels.tolist()
        for i, (_, start, end) in enumerate(graph.spans):
            if labels[i] >= 0 and mention(text[start:end]):
                links.append([i, len(shapes), 1])
                shapes.append(features(shortened(text[start:end])))
                labels.append(labels[i])
        return cls([], np.array(shapes, float).reshape(-1, graph.shapes.shape[1]),
                   np.array(links, int).reshape(-1, 3), np.array(labels, int))


@dataclass
class SkipChain:
    """Weights of the token features, and of label pairs on neighbour links and on mention links."""

    shape: np.ndarray
    pairs: np.ndarray

    @classmethod
    def fit(cls, graph: Graph, rounds: int = 400, rate: float = 0.5, decay: float = 1e-4) -> SkipChain:
        """Maximise the pseudo-likelihood: every known label given the token's features and its linked tokens' labels.

        Repeats learn from the mention that speaks for them, not the other way round.
        """
        k, labels = len(KINDS) + 1, graph.labels
        one, around = np.eye(k)[labels] * (labels >= 0)[:, None], np.zeros((2, len(labels), k))
        near = graph.links[graph.links[:, 2] == 0]
        for links, a, b in ((graph.links, 1, 0), (near, 0, 1)):
            np.add.at(around, (links[:, 2], links[:, a]), one[links[:, b]])
        inputs, one = np.hstack([graph.shapes, *around])[labels >= 0], one[labels >= 0]
        labels = labels[labels >= 0]
        weights, speed = np.zeros((inputs.shape[1], k)), np.zeros((inputs.shape[1], k))
        for _ in range(rounds if len(labels) else 0):
            miss = softmax(inputs @ weights) - one
            speed = 0.9 * speed - rate * (inputs.T @ miss / len(labels) + decay * weights)
            weights += speed
        shape, *pairs = np.split(weights, [graph.shapes.shape[1], graph.shapes.shape[1] + k])
        return cls(shape, np.array([(p + p.T) / 2 for p in pairs]))

    def marginals(self, graph: Graph, known: np.ndarray | None = None, rounds: int = 1000) -> np.ndarray:
        """The probability of every label of each token, by loopy belief propagation over all links at once.

        Messages pass until none changes any more; ``rounds`` only ends those that swing for ever.
        Tokens with a label other than 0 in ``known`` keep it and pass it on.
        """
        own = graph.shapes @ self.shape
        if known is not None:
            own[known > 0] = np.where(np.eye(own.shape[1], dtype=bool)[known[known > 0]], 0.0, -1e9)
        source, target = np.concatenate([graph.links[:, :2], graph.links[:, 1::-1]]).T
        pair = self.pairs[np.tile(graph.links[:, 2], 2)]
        back = np.roll(np.arange(len(source)), len(source) // 2)
        sent = np.zeros((len(source), own.shape[1]))
        belief = own
        for _ in range(rounds if len(source) else 0):
            told = (belief[source] - sent[back])[:, :, None] + pair
            top = told.max(axis=1)
            new = top + np.log(np.exp(told - top[:, None]).sum(axis=1))
            change = new - new.max(axis=1, keepdims=True) - sent
            sent = sent + 0.5 * change
            belief = own.copy()
            np.add.at(belief, target, sent)
            if np.abs(change).max() < 1e-6:
                break
        return softmax(belief)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Rows of probabilities."""
    raised = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return raised / raised.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, id: str = "doc_id", text: str = "text", sample: int = 4000) -> SkipChain:
    """Learn from the patterns' matches in up to ``sample`` documents with a digit or an @, chosen by a hash of the id.

    Only the tokens that may be personal data and the links between them reach the driver.
    """
    ids = (docs.filter(F.col(text).rlike("[0-9@]")).select(F.col(id).alias("id")).dropna().distinct()
           .orderBy(F.xxhash64("id"), "id").limit(sample))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            graphs = [Graph.lesson(t) for t in texts if t]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in (
                ([g.shapes.ravel().tolist() for g in graphs], pa.list_(pa.float64())),
                ([g.links.ravel().tolist() for g in graphs], pa.list_(pa.int64())),
                ([g.labels.tolist() for g in graphs], pa.list_(pa.int64())))], ["shapes", "links", "labels"])

    rows = (docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(ids), "id").select("text")
            .mapInArrow(cut, "shapes array<double>, links array<long>, labels array<long>").collect())
    rows.sort()
    sizes = np.cumsum([0, *(len(r.labels) for r in rows)])
    links = [np.array(r.links, int).reshape(-1, 3) + [at, at, 0] for r, at in zip(rows, sizes)]
    width = len(features("0"))
    graph = Graph([], np.concatenate([np.zeros((0, width)), *(np.reshape(r.shapes, (-1, width)) for r in rows)]),
                  np.concatenate([np.zeros((0, 3), int), *links]),
                  np.concatenate([np.zeros(0, int), *(np.array(r.labels, int) for r in rows)]))
    return SkipChain.fit(graph)


def labelled(texts: list[str], model: SkipChain, sure: float) -> list[list[Span]]:
    """The spans that the model adds to the patterns' own in each text, without the punctuation around them."""
    graph = Graph.of(texts, [patterned(t) for t in texts])
    added: list[list[Span]] = [[] for _ in texts]
    if graph.spans:
        chances = model.marginals(graph, graph.labels)
        for (doc, start, end), chance, old in zip(graph.spans, chances, graph.labels):
            label = int(chance.argmax())
            if label and not old and chance[label] >= sure:
                token = texts[doc][start:end]
                start += len(token) - len(token.lstrip(".,;:!?\"'<([{"))
                added[doc].append((start, start + len(token.strip(".,;:!?\"'<>()[]{}")), KINDS[label - 1]))
    return added


def find(docs: DataFrame, model: SkipChain, sure: float = 0.9, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Returns per row ``id``, ``patterned`` and ``labelled``: arrays of (start, end, kind) in code points.

    ``patterned`` holds the patterns' matches, ``labelled`` what only the model marks with a chance of at least
    ``sure``. NULL and empty texts have neither.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        wrap = lambda spans: pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in spans], kind)
        for batch in batches:
            texts = [t if (t := s.as_py()) and re.search("[0-9@]", t) else "" for s in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), wrap(map(patterned, texts)), wrap(labelled(texts, model, sure))],
                ["id", "patterned", "labelled"])

    span = "array<struct<start: long, end: long, kind: string>>"
    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        search, f"id {kind}, patterned {span}, labelled {span}").withColumnRenamed("id", id)
