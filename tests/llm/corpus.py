"""Small tables the corpus tests build, odd rows included."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, extra: str = ""):
    """A table of documents with ids 0, 1, ... and, as ``extra``, more string columns."""
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOC_SCHEMA)
    for name in extra.split():
        df = df.selectExpr("*", f"'x' as `{name}`")
    return df


ODD_TEXTS = [None, "", " ", "\n\t", "a", "a ", "A", "é", "　", "<|endoftext|>", "a" * 5000, "b c " * 3000, None, "a"]
