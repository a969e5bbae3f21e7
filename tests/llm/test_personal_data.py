import hashlib
import random
import re

import pytest

from kestrel.llm import personal_data as pd
from kestrel.llm.queries import personal_data_spans
from tests.llm.corpus import ODD_TEXTS, documents

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == 1:
        return all(int(p) <= 255 for p in match.split("."))
    if kind == 2:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == 0 or 8 <= len(digits) <= 15


def spans_by_regex(text):
    return [(kind + 1, *m.span()) for kind, p in enumerate(PATTERNS) for m in re.finditer(p, text)
            if _valid(kind, m.group())]


def test_patterns_match_like_plain_regular_expressions():
    # Made-up text of the characters that the patterns are about.
    rng = random.Random(1)
    parts = ["a", "@", ".", "-", " ", "1", "2", "55", "256", "+", "(", ")", "4539 1488 0343 6467", "b.c", "é", "%", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 16)))
        assert pd.pattern_spans(text) == spans_by_regex(text)


@pytest.mark.parametrize("part", ["a", "1", "1.", "a@", "+1", "1 ", "@", "(1) "])
def test_very_long_runs_take_linear_time(part):
    text = part * 200_000
    pd.nodes_of(text, pd.pattern_spans(text))


# Made-up personal data, as patterns know it.
KNOWN = ["write to jo.smith34@mail7.example.com please", "call +1 (017) 555-7713 now", "host 10.0.0.12 is down",
         "card 4539148803436467 was used", "in 2024 there were 45 or 12.5 of 1,234"]


@pytest.fixture(scope="module")
def field():
    return pd.fit_field([pd.nodes_of(t, pd.pattern_spans(t)) for t in KNOWN * 50])


def further(field, text):
    nodes = pd.nodes_of(text, pd.pattern_spans(text))
    return [(pd.KINDS[k - 1], text[a:z]) for k, a, z in pd._further_spans(nodes, pd.infer(field, [nodes])[0])]


def test_other_ways_to_write_the_same_are_found(field):
    gap = " and so on" * 500
    assert further(field, KNOWN[0] + gap + " jo.smith34 wrote in 2024") == [("email", "jo.smith34")]
    assert further(field, KNOWN[1] + gap + " or 555-7713.") == [("phone", "555-7713")]
    assert further(field, "10-0-0-12" + gap + KNOWN[2]) == [("ip", "10-0-0-12")]
    for text in KNOWN:
        assert further(field, text) == []
    assert further(field, "on 2024-01-02 we had 45 apples, version 3.14") == []


def test_repeated_words_get_one_label_however_many_there_are(field):
    assert further(field, "id 10-0-0-12 " * 300 + KNOWN[2]) == [("ip", "10-0-0-12")] * 300


def test_inference_equals_adding_up_all_labellings():
    # A tree of links: messages are exact there.
    import itertools

    import numpy as np
    rng = np.random.default_rng(2)
    field = pd.Field(rng.normal(size=(pd.SHAPES, 5)), rng.normal(size=(5, 5)), rng.normal(size=(5, 5)))
    nodes = pd.Nodes([(0, 0)] * 5, [1, 2, 3, 4, 5], [0, 0, 2, 0, 0], [(0, 1), (1, 2)], [(1, 3), (2, 4)])
    total = np.zeros((5, 5))
    for labels in itertools.product(range(5), repeat=5):
        if labels[2] == 2:
            score = sum(field.own[s, x] for i, (s, x) in enumerate(zip(nodes.shapes, labels)) if i != 2)
            score += sum(field.near[labels[a], labels[b]] for a, b in nodes.near)
            score += sum(field.alike[labels[a], labels[b]] for a, b in nodes.alike)
            total[range(5), labels] += np.exp(score)
    assert pd.infer(field, [nodes, nodes])[1].tolist() == total.argmax(1).tolist()


def test_odd_rows_and_other_columns(spark, field):
    texts = ODD_TEXTS + KNOWN + [KNOWN[0]] * 3
    docs = documents(spark, texts, extra="personal kind")
    got = pd.with_personal_data(docs, field)
    assert got.columns == [*(c for c in docs.columns if c != "personal"), "personal"]
    for row in got.collect():
        assert [(pd.KINDS.index(s.kind) + 1, s.start, s.end) for s in row.personal if s.pattern] == spans_by_regex(row.text or "")
    assert pd.with_personal_data(docs.limit(0), pd.fit_personal_data(docs.limit(0))).count() == 0


def test_reports_the_documents_of_a_folder(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = personal_data_spans(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = spans_by_regex(texts[r.doc_id])
        told = [f"{pd.KINDS[k - 1]}:{a}:{z}" for k, a, z in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(told).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for k, *_ in spans) for n in (1, 2, 3, 4)]
        assert set(told) <= set(r.spans.split(","))
