"""Every column of the corpus queries against plain Python over a few made-up rows."""

import hashlib
import os
import re
import tempfile
import zlib

import pytest

from kestrel.llm import queries
from tests.llm.corpus import ODD_TEXTS, documents, words
from tests.llm.test_decontaminate import ITEMS, plain_hits
from tests.llm.test_repeats import plain_bytes, plain_words
from tests.llm.test_simhash import plain_components, plain_fingerprint

PASSAGE = " ".join(words(1, 60))
TEXTS = ODD_TEXTS + [PASSAGE, PASSAGE.replace(" ", "\n"), PASSAGE + "  ", "Before " + PASSAGE.upper() + " after",
                     "ü " + PASSAGE + " ü", "only THREE words", " ".join(words(2, 900))]


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="kestrel-queries-")
    documents(spark, TEXTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"http://e/{i}", t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def found(df, columns: str) -> dict:
    """The named columns by the first one, which no two rows share."""
    rows = df.select(*columns.split()).collect()
    out = {r[0]: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows) == len(TEXTS)
    return out


def test_near_duplicates(spark, tables):
    marks = {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    groups = plain_components(list(marks), marks, 2)
    assert found(queries.near_duplicates(spark, tables), "doc_id fingerprint component_id") == {
        i: (f"{m:016x}", groups[i]) for i, m in marks.items()}


def test_packed_sequences(spark, tables):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(queries.default_tokenizer())
    ids = [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in TEXTS]
    held, filled = dict.fromkeys(range(len(TEXTS)), 0), {}
    for r in queries.packed_sequences(spark, tables).orderBy("doc_id", "start").collect():
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert (r.start, r.length, r.doc_tokens) == (held[r.doc_id], len(piece), len(ids[r.doc_id]))
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
        held[r.doc_id] += r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert held == {i: len(x) for i, x in enumerate(ids)}
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024


def test_repeated_bytes(spark, tables):
    columns = "doc_id n_bytes n_removed n_spans kept_sha256"
    assert found(queries.repeated_bytes(spark, tables), columns) == {
        i: (*counts, sha(kept)) for i, (*counts, kept) in enumerate(plain_bytes(TEXTS, 200))}


def test_predicted_languages(spark, tables):
    rows = found(queries.predicted_languages(spark, tables), "doc_id held_out lang_pred score")
    for i, text in enumerate(TEXTS):
        held_out, language, score = rows[i]
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert (language, score) == (("en", 1.0) if any(map(str.isalpha, text or "")) else ("und", 0.0))


def test_shard_assignment(spark, tables):
    rows = found(queries.shard_assignment(spark, tables), "doc_id size text_crc32 law grown_shard shard slot")
    data = [(t or "").encode() for t in TEXTS]
    assert {i: r[:4] for i, r in rows.items()} == {
        i: (len(d) + 16, zlib.crc32(d), "rows", None) for i, d in enumerate(data)}
    assert len({r[4:] for r in rows.values()}) == len(TEXTS)
    assert {r[4] for r in rows.values()} <= set(range(40)) and {r[5] for r in rows.values()} == {0}


def test_archived_pages(spark, tables):
    expected = {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        last = max(j for j, t in enumerate(TEXTS) if (t or "").encode() == data) if len(data) >= 1000 else i
        expected[i] = (len(data), hashlib.sha1(data).hexdigest(), "response" if last == i else "revisit",
                       None if last == i else last)
    columns = "page_id payload_bytes payload_digest record_type refers_to"
    assert found(queries.archived_pages(spark, tables), columns) == expected


def test_repeated_words(spark, tables):
    assert found(queries.repeated_words(spark, tables), "doc_id n_words n_removed kept_sha256") == {
        i: (*counts, sha(kept)) for i, (*counts, kept) in enumerate(plain_words(TEXTS, 13))}


def test_benchmark_contamination(spark, tables):
    expected = {}
    for i, text in enumerate(TEXTS):
        n_words, n_hit, items = plain_hits(text)
        expected[i] = (n_words, n_hit, len(items), sha(",".join(items)), n_hit > 0)
    columns = "doc_id n_words n_hit n_items items_sha256 contaminated"
    assert found(queries.benchmark_contamination(spark, tables), columns) == expected


def test_exact_duplicates(spark, tables):
    content = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in TEXTS]
    expected = {}
    for i, text in enumerate(content):
        group = [j for j, t in enumerate(content) if t == text]
        keep = min(group, key=lambda j: (-len(TEXTS[j] or ""), j))
        expected[i] = (keep, len(group), keep == i, sha(text))
    assert found(queries.exact_duplicates(spark, tables), "doc_id keep_id group_size kept text_sha256") == expected
