import random

import corpus_pipeline
from tests.llm.corpus import documents


def test_stages_keep_rows_as_they_are(spark, sf001):
    docs = spark.read.parquet(sf001 + "/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001).cache()
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0
        docs = kept
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {
        r.doc_id for r in docs.select("doc_id").collect()}


def _made_up_folder(spark, folder):
    """Made-up documents: each stage has one group to remove rows from, and ten clean ones stay."""
    rng = random.Random(5)
    words = [a + b for a in ("ba", "lo", "mi", "ter", "sun", "da") for b in ("ne", "ka", "rit", "vo", "les", "gu", "")]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    clean = [prose(60) for _ in range(10)]
    leaked = prose(20)
    long = prose(4000)
    gone = {
        "language": [None, "12 34", "".join(rng.choice("qxzjwkvphfy") for _ in range(400))],
        "exact copies": [clean[0].replace(" ", "\n"), clean[0]],
        "near copies": [long.replace(" ", " , ", 1)],
        "benchmark leaks": [prose(15) + " " + leaked.upper() + " " + prose(15)],
    }
    texts = clean + [long] + [t for group in gone.values() for t in group]
    # Nobody labels random letters with a language.
    docs = documents(spark, texts, "hits digest lang_pred number").selectExpr(
        "* except (lang)", "if(doc_id in (11, 12, 13), null, lang) as lang")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i1", leaked), (None, None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return {name: len(group) for name, group in gone.items()}, len(texts)


def test_every_stage_removes_its_own_rows(spark, scratch):
    expected, _ = _made_up_folder(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch).cache()
        assert (name, docs.count() - kept.count()) == (name, expected[name])
        docs = kept
    assert {r.doc_id for r in docs.collect()} >= set(range(1, 10))
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == docs.count() == 11


def test_odd_rows_pass_all_stages(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert 0 < packed.select("doc_id").distinct().count() <= spark.read.parquet(odd + "/documents.parquet").count()
