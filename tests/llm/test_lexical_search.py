import math
import re
from collections import Counter

from kestrel.llm import lexical_search
from kestrel.llm.queries import ranked_documents
from tests.llm.corpus import ODD_TEXTS, documents, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs, items, k=10):
    """Every document scored for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n, total = len(counts), sum(size for *_, size in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c, size in counts:
            m = 10 + 90 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) & c.keys())
            if score and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_ranks_like_scoring_every_document(spark):
    texts = ODD_TEXTS + [" ".join(words(n, 5 + 3 * n, 60)) for n in range(60)] + ["W1 w2, w3"] * 25 + ["x" * 9 + " w1 " * 4000]
    items = [(1, "w1 w2 w3 É é"), (2, "W4 w4 w5"), (3, None), (4, ""), (5, "nowhere"), (6, " ".join(words(3, 80, 60)))]
    docs = documents(spark, texts, extra="score item_id rank")
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = ranked(enumerate(texts), items)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, queries).collect())) == want
    # One pass for every item, and documents that lie in other tasks.
    passes = lexical_search.rank_documents(docs.repartition(5), queries, pass_bytes=1)
    assert sorted(map(tuple, passes.collect())) == want


def test_rows_of_an_item_and_of_a_document(spark):
    docs = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "a b"), (3, "a c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (None, "c")], "item_id long, text string")
    got = lexical_search.rank_documents(docs, items).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in got) == [(0, 1, 3), (1, 1, 7), (1, 2, 7), (1, 3, 3)]


def test_empty_tables(spark, sf001):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_ranks_documents_of_a_folder(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, ranked_documents(spark, odd).collect())) == ranked(docs, items)
