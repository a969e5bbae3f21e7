import numpy as np
import pytest
import xxhash

from kestrel.llm import simhash
from kestrel.llm.components import components
from tests.llm.corpus import ODD_TEXTS, documents, words


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([b" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, marks, radius):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= radius:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def test_groups_match_comparing_all_pairs(spark):
    texts = list(ODD_TEXTS)
    for i in range(12):
        base = words(i, 300)
        for edit in range(6):
            texts.append(" ".join(base[:edit] + ["new"] * (edit > 0) + base[edit + 1:]))
    rows = simhash.near_duplicate_groups(documents(spark, texts, "fingerprint id")).collect()
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == marks
    assert {r.doc_id: r.component_id for r in rows} == plain_components(list(marks), marks, 2)


@pytest.mark.parametrize("large_bucket", [2, 1000])
def test_no_link_is_lost_in_large_buckets(spark, large_bucket):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(0, 1 << 63, 6)]
    marks = sorted({b ^ 1 << int(i) ^ 1 << int(j) ^ 1 << int(k) for b in base for i, j, k in rng.integers(0, 64, (60, 3))})
    rows = [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(marks)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "id long, fingerprint long"), 2, large_bucket)
    found = {r.id: r.root for r in components(links).collect()}
    expected = plain_components(range(len(marks)), marks, 2)
    assert {i: found.get(i, i) for i in range(len(marks))} == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_comparison_matches_bit_counts(radius):
    rng = np.random.default_rng(radius)
    sizes = np.array([1, 2, 63, 64, 65, 200, 3])
    values = rng.integers(0, 1 << 63, sizes.sum(), dtype=np.uint64)
    near = rng.integers(0, 2, len(values)).astype(bool)
    values[near] = values[0] ^ (np.uint64(1) << rng.integers(0, 64, near.sum()).astype(np.uint64))
    left, root = simhash.bucket_links(values, sizes, radius, at_once=50)
    found = dict(zip(left.tolist(), root.tolist()))
    start = 0
    for size in sizes.tolist():
        ids = list(range(start, start + size))
        expected = plain_components(ids, {i: int(values[i]) for i in ids}, radius)
        assert {i: found.get(i, i) for i in ids} == expected
        start += size


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 100)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    found = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 101)}, **{i: 500 for i in range(501, 560)}}


def test_one_document_of_a_group_stays(spark):
    text = " ".join(words(1, 200))
    docs = documents(spark, [text, text, "something else", None, ""], "dropped_id component_id")
    docs = docs.union(docs.where("doc_id = 0").selectExpr("cast(null as long)", *docs.columns[1:]))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 2, 3, None]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
