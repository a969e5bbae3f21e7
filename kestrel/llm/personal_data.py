"""Personal data in texts: patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail and IP addresses, card and phone numbers.  People also write the same
number or address in other ways: without the country code, without the domain, in groups.  So
every word with a digit or an ``@`` is a node of a random field whose labels are the kinds of
personal data and "none".  Nodes inside a pattern's match keep its kind.  Words directly behind
one another are linked, and so are distant words of a document that are repeated or similar.
Messages are passed along all links, loops included, and tell the label of every other node.

The weights are fitted here, on a bounded sample of the documents labelled by the patterns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.support import schema_of, slices, with_text

KINDS = ("email", "ip", "card", "phone")
NONE = 0  # the label of words that are no personal data; kind i has the label i + 1

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word that holds a digit or an @.
_WORD = re.compile(r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++")
_TELLING = re.compile(r"[0-9@]")
_EDGES = "\"'`.,;:!?|<>[]{}*#$%&~=/\\"


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    own = sum(map(int, digits[-1::-2]))
    return (own + sum(d // 5 + 2 * d % 10 for d in map(int, digits[-2::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for found in _DOMAIN.finditer(text):
        # The name before an @ reaches back to the first other character or the last match.
        at = found.start()
        begin = max(done, text.rfind("@", done, at) + 1)
        name = text[begin:at]
        size = len(name) - len(name.rstrip(_LOCAL))
        if size:
            yield at - size, found.end()
            done = found.end()
        else:
            done = at + 1


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(label, start, end) of all pattern matches, by kind and start.

    Matches of a kind are the leftmost ones that do not overlap.  Those that fail the kind's
    check (parts of an IP address up to 255, 16 to 19 digits with a right check digit for
    cards, 8 to 15 digits for phones) are dropped.
    """
    if not _TELLING.search(text):
        return []
    spans = [(1, a, z) for a, z in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            spans.append((2, *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = _digits(m.group())
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((3, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m.group())) <= 15:
            spans.append((4, *m.span()))
    return spans


# A word's shape: how many digits it has, and which of these hold.
_SIZES = np.searchsorted([1, 3, 4, 7, 8, 13, 16, 20], np.arange(21), "right").tolist()
_MARKS = "@.+(-"
SHAPES = 1 << 4 + len(_MARKS) + 3
# How much a word of a shape that no example had is more likely to be no personal data.
UNKNOWN = 2.0


def shape_of(word: str) -> int:
    digits, letters = _digits(word), any(map(str.isalpha, word))
    card_like = not letters and 16 <= len(digits) <= 19
    holds = [mark in word for mark in _MARKS]
    holds += [letters, card_like and not passes_luhn(digits), word.count(".") == 3 and not word.strip(".0123456789")]
    return sum((1 << 4 + i for i, held in enumerate(holds) if held), _SIZES[min(len(digits), 20)])


def _likenesses(word: str) -> set[str]:
    """Words of a document with a likeness in common are linked."""
    name = word.partition("@")[0]
    plain = {"".join(filter(str.isalnum, w)).lower() for w in (word, name)}
    keys = {p for p in plain if len(p) >= 5 and any(c.isdigit() for c in p)}
    digits = _digits(word)
    if len(digits) >= 7 and not any(c.isalpha() for c in word):
        keys.add(digits[-7:])
    return keys


@dataclass
class Nodes:
    """The nodes of one document, their labels by patterns, and the links between them."""

    spans: list[tuple[int, int]]
    shapes: list[int]
    labels: list[int]
    near: list[tuple[int, int]]
    alike: list[tuple[int, int]]


def nodes_of(text: str, patterns: list[tuple[int, int, int]]) -> Nodes:
    nodes = Nodes([], [], [], [], [])
    matches, at = sorted((a, z, label) for label, a, z in patterns), 0
    seen: dict[str, int] = {}
    told: dict[str, int] = {}
    waiting = defaultdict(list)
    for m in _WORD.finditer(text):
        word = m.group()
        # The brackets of an area code belong to it.
        edges = _EDGES if word.strip(_EDGES + "()").isdigit() else _EDGES + "()"
        begin = m.start() + len(word) - len(word.lstrip(edges))
        end = m.end() - len(word) + len(word.rstrip(edges))
        if begin >= end:
            continue
        while at < len(matches) and matches[at][1] <= begin:
            at += 1
        label = matches[at][2] if at < len(matches) and matches[at][0] < end else NONE
        here = len(nodes.spans)
        if here and begin - nodes.spans[-1][1] <= 2 and text[nodes.spans[-1][1]:begin].isspace():
            nodes.near.append((here - 1, here))
        nodes.spans.append((begin, end))
        nodes.shapes.append(shape_of(text[begin:end]))
        nodes.labels.append(label)
        linked = set()
        for key in sorted(_likenesses(text[begin:end])):
            # A word with a pattern's label speaks to all that are like it, however far away.
            if label:
                linked.update(waiting.pop(key, ()))
            elif key not in told:
                waiting[key].append(here)
            linked.add(told.get(key, seen.get(key, here)))
            seen[key] = here
            if label:
                told[key] = here
        nodes.alike.extend((other, here) for other in sorted(linked - {here}))
    return nodes


@dataclass
class Field:
    """Weights: of shapes for labels, and of label pairs for both kinds of links."""

    own: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def prior_field() -> Field:
    """What is assumed before any document is seen: most words are nothing, like words agree."""
    own = np.zeros((SHAPES, len(KINDS) + 1))
    own[:, NONE] = UNKNOWN
    return Field(own, np.zeros((len(KINDS) + 1,) * 2), 3.0 * np.eye(len(KINDS) + 1))


def _joined(documents: list[Nodes]):
    """The nodes of several documents as one graph: shapes, labels and both kinds of links."""
    first = np.cumsum([0] + [len(d.spans) for d in documents])
    links = [np.array([(n + a, n + b) for n, d in zip(first.tolist(), documents) for a, b in getattr(d, kind)],
                      np.int64).reshape(-1, 2) for kind in ("near", "alike")]
    shapes, labels = (np.array([v for d in documents for v in getattr(d, name)], np.int64) for name in ("shapes", "labels"))
    return first, shapes, labels, *links


def _summed(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``values`` added up by index."""
    return np.stack([np.bincount(index, v, size) for v in values.T], axis=1)


def fit_field(documents: list[Nodes], steps: int = 400, rate: float = 0.1) -> Field:
    """The field that best tells each node's label from its shape and its neighbours'
    labels (pseudo-likelihood with a normal prior around ``prior_field``)."""
    prior = prior_field()
    _, shapes, labels, near, alike = _joined(documents)
    if not len(labels):
        return prior
    size, kinds = len(labels), len(KINDS) + 1
    truth = np.eye(kinds)[labels]
    weights = [prior.own.copy(), prior.near.copy(), prior.alike.copy()]
    assumed = [prior.own, prior.near, prior.alike]
    slopes = [np.zeros_like(w) for w in weights]
    squares = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        score = weights[0][shapes]
        for w, links in ((weights[1], near), (weights[2], alike)):
            score += _summed(links[:, 1], w[labels[links[:, 0]]], size)
            score += _summed(links[:, 0], w.T[labels[links[:, 1]]], size)
        score = np.exp(score - score.max(1, keepdims=True))
        error = truth - score / score.sum(1, keepdims=True)
        gradients = [_summed(shapes, error, SHAPES)]
        for links in (near, alike):
            gradients.append(_summed(labels[links[:, 0]], error[links[:, 1]], kinds)
                             + _summed(labels[links[:, 1]], error[links[:, 0]], kinds).T)
        for i, gradient in enumerate(gradients):
            gradient = gradient - (weights[i] - assumed[i])
            slopes[i] = 0.9 * slopes[i] + 0.1 * gradient
            squares[i] = 0.99 * squares[i] + 0.01 * gradient ** 2
            weights[i] += rate * slopes[i] / (1 - 0.9 ** step) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
    return Field(*weights)


def infer(field: Field, documents: list[Nodes], rounds: int = 30) -> list[np.ndarray]:
    """The most probable label of every node of every document, by loopy message passing.

    The number of rounds is fixed, so a document's labels do not depend on the others.
    """
    first, shapes, labels, near, alike = _joined(documents)
    size, kinds = len(labels), len(KINDS) + 1
    own = field.own[shapes]
    own[labels != NONE] = -1e4
    own[labels != NONE, labels[labels != NONE]] = 0
    source = np.concatenate((near[:, 0], alike[:, 0], near[:, 1], alike[:, 1]))
    target = np.concatenate((near[:, 1], alike[:, 1], near[:, 0], alike[:, 0]))
    which = np.repeat([0, 1, 2, 3], [len(near), len(alike)] * 2)
    weight = np.stack([field.near, field.alike, field.near.T, field.alike.T])[which]
    back = np.roll(np.arange(len(source)), len(source) // 2)
    sent = np.zeros((len(source), kinds))
    for _ in range(rounds if len(source) else 0):
        belief = own + _summed(target, sent, size)
        new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + weight, axis=1)
        new -= new.max(1, keepdims=True)
        sent = (sent + new) / 2
    best = (own + _summed(target, sent, size)).argmax(1) if size else labels
    return [best[a:z] for a, z in zip(first[:-1], first[1:])]


def _further_spans(nodes: Nodes, labels: np.ndarray) -> list[tuple[int, int, int]]:
    """Words that the field alone calls personal data, neighbours of one kind together."""
    spans: list[tuple[int, int, int]] = []
    near, last = {b for _, b in nodes.near}, None
    for i, (label, known) in enumerate(zip(labels.tolist(), nodes.labels)):
        if label != NONE and known == NONE:
            begin, end = nodes.spans[i]
            if last == i - 1 and i in near and spans[-1][0] == label:
                begin = spans.pop()[1]
            spans.append((label, begin, end))
            last = i
    return spans


def fit_personal_data(docs: DataFrame, text_column: str = "text", sample: int = 20_000,
                      most_nodes: int = 1_000) -> Field:
    """The field fitted on about ``sample`` documents, chosen by a hash of their text.

    Of them, those with up to ``most_nodes`` words that hold a digit or ``@`` are used.
    """
    count = docs.count()
    text = F.col(text_column)
    chosen = docs.where(text.isNotNull() & (F.pmod(F.xxhash64(text), F.lit(max(1, count // sample))) == 0)).select(
        text.alias("text"))

    def label(batches):
        for batch in slices(batches):
            found = []
            for text in batch.column(0).to_pylist():
                patterns = pattern_spans(text)
                nodes = nodes_of(text, patterns) if _TELLING.search(text) else None
                if nodes and 0 < len(nodes.spans) <= most_nodes:
                    found.append({"shapes": nodes.shapes, "labels": nodes.labels, "near": nodes.near,
                                  "alike": nodes.alike})
            yield pa.RecordBatch.from_pylist(found, _EXAMPLE)

    rows = chosen.mapInArrow(label, "shapes array<int>, labels array<int>, near array<array<int>>, alike array<array<int>>")
    rows = rows.orderBy(F.xxhash64(*rows.columns), *rows.columns).limit(sample).collect()
    return fit_field([Nodes([(0, 0)] * len(r["labels"]), *r) for r in rows])


_LIST = pa.list_(pa.list_(pa.int32()))
_EXAMPLE = pa.schema([("shapes", pa.list_(pa.int32())), ("labels", pa.list_(pa.int32())), ("near", _LIST), ("alike", _LIST)])
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))


def with_personal_data(docs: DataFrame, field: Field, text_column: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``personal``, an array of kind, start, end (code points, end exclusive) and
    whether a pattern found the span; in order of kind (e-mail, ip, card, phone) and start.

    ``keep`` names the columns to return (default: all); one named ``personal`` is replaced.
    Null and empty texts have no spans.  Repeated rows are treated alike: the spans of a text
    depend on nothing but the text and ``field``.
    """
    keep = [c for c in (keep if keep is not None else docs.columns) if c != "personal"]
    rows, at = with_text(docs, keep, text_column)
    told = docs.sparkSession.sparkContext.broadcast(field)

    def find(batches):
        field = told.value
        for batch in slices(batches):
            texts = batch.column(at).to_pylist()
            patterns = [pattern_spans(t or "") for t in texts]
            graphs = {i: nodes_of(t, patterns[i]) for i, t in enumerate(texts) if t and _TELLING.search(t)}
            further = dict(zip(graphs, map(_further_spans, graphs.values(), infer(field, list(graphs.values())))))
            spans = [sorted([(*s, True) for s in known] + [(*s, False) for s in further.get(i, ())])
                     for i, known in enumerate(patterns)]
            column = [[{"kind": KINDS[label - 1], "start": a, "end": z, "pattern": known} for label, a, z, known in s]
                      for s in spans]
            yield pa.record_batch([*batch.columns[:len(keep)], pa.array(column, _SPANS)], [*keep, "personal"])

    return rows.mapInArrow(find, schema_of(
        rows, keep, "personal array<struct<kind: string, start: bigint, end: bigint, pattern: boolean>>"))
