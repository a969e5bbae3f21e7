import numpy as np

from kestrel.llm import language
from tests.llm.corpus import ODD_TEXTS, documents

# Made-up vocabularies of three languages.
VOCABULARY = {"aa": "kala mina tolo suve rano", "bb": "schrum pfolz grachten kneb", "cc": "oui éta çavu nûo"}


def text_of(lang, n, shift=0):
    found = VOCABULARY[lang].split()
    return " ".join(found[(i * i + shift) % len(found)] for i in range(n))


def labelled(spark):
    rows = [(i, text_of(lang, 20 + i, i), lang) for i in range(30) for lang in VOCABULARY]
    rows += [(900, "kala", None), (901, None, "aa"), (902, "12", "bb")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_texts_and_mixtures(spark):
    model = language.fit_languages(labelled(spark))
    assert sorted(model) == sorted(VOCABULARY)
    texts = [text_of(lang, 15, 3) for lang in VOCABULARY] + ODD_TEXTS
    rows = language.with_language(documents(spark, texts, "score judged"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:3]] == list(VOCABULARY)
    for row, text in zip(rows[3:], ODD_TEXTS):
        undetermined = text is None or not any(c.isalpha() for c in text)
        assert (row.lang_pred == "und") == undetermined and 0 <= row.score <= 1
    shares = language.MixtureModel(model).shares(text_of("aa", 60) + " " + text_of("cc", 20))
    assert list(shares) == ["aa", "cc"] and 0.5 < shares["aa"] < 0.95
    long = language.MixtureModel(model).shares(text_of("bb", 20_000))
    assert list(long)[0] == "bb"


def test_the_sample_is_bounded(spark):
    few, all_ = (language.fit_languages(labelled(spark), rows_per_language=n) for n in (5, 100))
    assert 0 < few["aa"].sum() < all_["aa"].sum()


def test_only_texts_without_letters_are_dropped(spark):
    docs = documents(spark, ODD_TEXTS, "lang_pred score predicted")
    kept = language.drop_undetermined(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(ODD_TEXTS) if t and any(map(str.isalpha, t))}
    unlabelled = docs.selectExpr("* except (lang)", "cast(null as string) as lang")
    assert language.drop_undetermined(unlabelled).count() == len(ODD_TEXTS)
    assert language.drop_undetermined(docs.limit(0)).count() == 0


def test_shares_of_close_languages_converge():
    # Made-up languages that use the same words about equally often.
    random = np.random.default_rng(5)
    vocabulary = ["".join(random.choice(list("aeioklmnrst"), 5)) for _ in range(300)]
    cells = [language.trigrams(w) for w in vocabulary]
    often = random.dirichlet(np.full(300, 2.0)) * np.exp(random.normal(0, 0.4, (8, 300)))
    counts = {f"l{i}": sum(np.bincount(c, minlength=language.CELLS) * int(1e5 * n) for c, n in zip(cells, row))
              for i, row in enumerate(often)}
    model = language.MixtureModel(counts)
    for _ in range(30):
        mixed = random.dirichlet(np.ones(8)) @ (often / often.sum(axis=1, keepdims=True))
        text = " ".join(random.choice(vocabulary, 1500, p=mixed))
        found = model.shares(text)
        odds = model.odds[language.trigrams(text)][:, [model.languages.index(x) for x in found]]
        # At the greatest likelihood no language gains from a larger share.
        gain = (odds / (odds @ np.array(list(found.values())))[:, None]).mean(axis=0)
        assert len(odds) * (gain.max() - 1) < 0.02
