import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm import packing
from tests.llm.corpus import ODD_TEXTS, documents, words


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_sequences_hold_every_id_once(spark, tokenizer):
    from tokenizers import Tokenizer

    texts = ODD_TEXTS + [" ".join(words(i, 13 * i)) for i in range(1, 60)]
    plain = Tokenizer.from_file(tokenizer)
    rows = packing.pack_documents(documents(spark, texts, "start ids"), tokenizer, length=256).collect()
    docs, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        docs.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    for i, text in enumerate(texts):
        expected = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(docs[i])
        assert sum((p[1] for p in pieces), []) == expected
        assert all(p[2] == len(expected) for p in pieces)
        assert [p[0] for p in pieces] == np.cumsum([0] + [len(p[1]) for p in pieces[:-1]]).tolist()
    fills = []
    for pieces in sequences.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        fills.append(at)
    assert max(fills) <= 256 and sum(f < 256 for f in fills) <= 4  # one per task
    assert packing.pack_documents(documents(spark, ["a"]).limit(0), tokenizer).count() == 0


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(list("ab's1.,\n\t  　\x1cé<|")), max_size=30))
def test_ids_are_those_of_the_tokenizer_file(tokenizer, text):
    tokens = packing.tokens_of(tokenizer)
    for t in (text, text + "<|endoftext|> " + text):
        expected = tokens.tokenizer.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(t), "<u4").tolist() == expected


@pytest.mark.parametrize("text", [" " * 1_500_000 + "x", "a" + "\n" * 1_100_000, "a" * 1_500_000])
def test_very_long_runs_of_one_character(tokenizer, text):
    tokens = packing.tokens_of(tokenizer)
    expected = tokens.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokens.encode(text), "<u4").tolist() == expected


def test_the_level_minimises_the_sum_of_squares():
    rng = np.random.default_rng(1)
    packer = packing.SumOfSquares(12, 0)
    for _ in range(400):
        packer.counts[1:12] = rng.integers(0, 4, 11)
        size = int(rng.integers(1, 12))

        def cost(level):
            counts = packer.counts.copy()
            if level:
                counts[level] -= 1
            counts[level + size] += 1
            return (counts[1:12] ** 2).sum()

        options = [0, *(h for h in range(1, 13 - size) if packer.counts[h])]
        assert cost(packer.level_for(size)) == min(map(cost, options))
