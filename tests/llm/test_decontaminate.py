import re

from kestrel.llm import decontaminate
from tests.llm.corpus import ODD_TEXTS, documents, words

ITEMS = [(1, " ".join(words(1, 30))), (2, "Only three words"), (3, None), (4, "..."), (None, "x y"), (5, "w1"),
         (6, " ".join(words(1, 30)[5:18]))]


def plain_hits(text):
    def cut(t):
        t = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)

    own, hit, found = cut(text), set(), set()
    for item, passage in ITEMS:
        if item is None or not cut(passage):
            continue
        passage = cut(passage)
        n = min(10, len(passage))
        windows = {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)}
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_hits_match_trying_every_window(spark):
    passage = ITEMS[0][1].split()
    texts = ODD_TEXTS + [" ".join(words(i, 50, 60)) for i in range(40)] + [
        "x, " + "; ".join(passage[3:15]).upper() + "! y", " ".join(passage[3:12]), "only THREE-words. only three",
        " ".join(passage * 3)]
    docs = documents(spark, texts, "hits searched")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = {i: plain_hits(t) for i, t in enumerate(texts)}
    for pass_bytes in (decontaminate.PASS_BYTES, 20):
        rows = decontaminate.with_benchmark_hits(docs, benchmark, pass_bytes=pass_bytes).collect()
        assert {r.doc_id: (r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in rows} == expected
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[1]}


def test_empty_tables(spark):
    docs = documents(spark, ["a b"])
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(docs, none).count() == 1
    assert decontaminate.drop_contaminated(docs.limit(0), none).count() == 0


def test_a_large_benchmark_is_held_one_pass_at_a_time(spark, monkeypatch):
    held, most, context = set(), [], type(spark.sparkContext)
    broadcast = context.broadcast

    def counted(self, value):
        made = broadcast(self, value)
        destroy = made.destroy
        made.destroy = lambda *a: (held.discard(id(made)), destroy(*a))
        held.add(id(made))
        most.append(len(held))
        return made

    monkeypatch.setattr(context, "broadcast", counted)
    benchmark = spark.createDataFrame([(i, " ".join(words(i, 12))) for i in range(4)], "item_id long, text string")
    docs = documents(spark, [" ".join(words(2, 12)), "a b"])
    rows = decontaminate.with_benchmark_hits(docs, benchmark, pass_bytes=20).orderBy("doc_id").collect()
    assert "2" in rows[0].hits["items"] and rows[1].hits.n_hit == 0
    assert most == [1] * 4
