import random

import numpy as np
import pytest

from kestrel.llm import byte_repeats, word_repeats
from tests.llm.corpus import ODD_TEXTS, documents, words


def shared_texts():
    """Texts with passages in common, periodic ones and exact copies."""
    rng = random.Random(4)
    passages = [" ".join(words(90 + i, 60)) for i in range(6)]
    texts = []
    for i in range(60):
        own = words(i, rng.randrange(0, 80))
        own.insert(rng.randrange(len(own) + 1), rng.choice(passages)[rng.randrange(60):rng.randrange(150, 360)])
        texts.append(" \n"[i % 2].join(own))
    return texts + ["ab" * 300, "x" * 199, "x" * 200, "x" * 201, "é" * 150, texts[0], texts[1] + texts[1],
                    "ab" * 101, " ".join(["la"] * 40), " ".join(["la"] * 13), " ".join(["la"] * 12)]


def plain_bytes(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for t in data:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    out = []
    for t in data:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        out.append((len(t), len(gone), sum(i - 1 not in gone for i in gone),
                    bytes(b for i, b in enumerate(t) if i not in gone)))
    return out


def plain_words(texts, window):
    data = [(t or "").encode().split() for t in texts]
    first = {}
    for d, t in enumerate(data):
        for i in range(len(t) - window + 1):
            first.setdefault(tuple(t[i:i + window]), d)
    out = []
    for d, t in enumerate(data):
        gone = set()
        for i in range(len(t) - window + 1):
            if first[tuple(t[i:i + window])] < d:
                gone.update(range(i, i + window))
        out.append((len(t), len(gone), b" ".join(w for i, w in enumerate(t) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("length", [32, 200])
def test_bytes_match_trying_every_string(spark, length):
    texts = ODD_TEXTS + shared_texts()
    rows = byte_repeats.remove_repeated_bytes(documents(spark, texts, "doc mark").repartition(4), length).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert len(rows) == len(texts) and found == dict(enumerate(plain_bytes(texts, length)))


@pytest.mark.parametrize("window", [4, 13])
def test_words_match_trying_every_window(spark, window):
    texts = ODD_TEXTS + shared_texts()
    rows = word_repeats.remove_repeated_words(documents(spark, texts, "doc mark").repartition(4), window).collect()
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows}
    assert len(rows) == len(texts) and found == dict(enumerate(plain_words(texts, window)))


def test_repeated_and_missing_ids(spark):
    text, other = " ".join(words(1, 60)), " ".join(words(2, 60))
    docs = spark.createDataFrame([(1, text), (1, text), (1, other), (None, text), (None, "short")],
                                 "doc_id long, text string")
    rows = word_repeats.remove_repeated_words(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed) for r in rows) == [
        ("1", 60, 0), ("1", 60, 0), ("1", 60, 0), ("None", 1, 0), ("None", 60, 60)]
    rows = byte_repeats.remove_repeated_bytes(docs).collect()
    assert sorted((str(r.doc_id), r.n_removed > 0) for r in rows) == [
        ("1", False), ("1", True), ("1", True), ("None", False), ("None", True)]
    for remove in (word_repeats.remove_repeated_words, byte_repeats.remove_repeated_bytes):
        assert remove(docs.limit(0)).count() == 0


def test_match_lengths_take_few_lookups(monkeypatch):
    rng, most = random.Random(5), 13
    text = [rng.randrange(1, 40) for _ in range(1500)]
    text = np.array(text + [0] + text[200:260] + text[700:712] + [0])
    ends = np.array([i for i in range(most - 1, len(text)) if 0 not in text[i - most + 1:i + 1]])
    looked_up, count = [], word_repeats.WaveletMatrix.count
    monkeypatch.setattr(word_repeats.WaveletMatrix, "count",
                        lambda self, values, at: looked_up.append(len(at)) or count(self, values, at))
    lengths, low, high = word_repeats.FmIndex(text, most).matches(text, ends, most, np.zeros(len(ends), bool))

    data = bytes(text.tolist())

    def longest(end):
        return max(n for n in range(most + 1) if data.find(data[end - n + 1:end + 1], data.find(
            data[end - n + 1:end + 1]) + 1) >= 0)

    assert lengths.tolist() == [longest(e) for e in ends.tolist()]
    assert (high - low).tolist() == [2] * int((lengths == most).sum()) and (lengths == most).any()
    assert sum(looked_up) < 4 * len(ends)
