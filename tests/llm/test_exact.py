import hashlib
import re

from kestrel.llm import exact
from tests.llm.corpus import ODD_TEXTS, documents, words


def test_groups_match_a_plain_grouping(spark):
    texts = ODD_TEXTS + [" ".join(words(i % 7, 40)) + "\n" * (i % 3) for i in range(60)]
    rows = exact.exact_duplicate_groups(documents(spark, texts, "bucket digest")).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    expected = {}
    for content, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            expected[i] = (keep, len(members), i == keep, hashlib.sha256(content.encode()).digest())
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in rows} == expected
    assert len(rows) == len(texts)


def test_buckets_are_divided_until_they_fit(spark):
    docs = documents(spark, [" ".join(words(i, 50)) for i in range(200)])
    bits = exact.bucket_bits(exact.text_signatures(docs), table_bytes=2_000)
    assert bits >= 4
    assert exact.distinct_documents(docs, bits).count() == 200
    # One text longer than a table cannot be divided and must not loop.
    assert exact.bucket_bits(exact.text_signatures(documents(spark, ["x" * 9000] * 3)), 100) == 0


def test_tasks_grow_with_the_distinct_text(spark):
    signatures = exact.text_signatures(documents(spark, ["x" * 500] * 90 + ["y" * 500, "z" * 500]))
    assert exact.task_count(signatures) is None
    assert exact.task_count(signatures, table_bytes=50) == 30
    docs = documents(spark, [f"{i % 9} text" for i in range(50)])
    assert exact.distinct_documents(docs, 4, tasks=30).count() == 9


def test_one_row_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, ["same", "same", "other", None], "group_size bucket digest")
    docs = docs.union(docs.where("doc_id = 0")).union(docs.selectExpr(
        "cast(null as long)", *docs.columns[1:]).where("text = 'other'"))
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert exact.exact_duplicate_groups(docs).count() == 0
    assert exact.drop_exact_duplicates(docs).count() == 0
