"""Language identification by multilingual mixture inference.

A model holds the smoothed frequencies of letter trigrams in every language.  A
document is taken as a mixture: expectation-maximisation estimates which share of its
trigrams each language produced.  Languages are then taken into the document's set,
largest share first, as long as the gain in log-likelihood outweighs the penalty for one
more language.  The predicted language is the one with the largest share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.support import schema_of, slices, unused, with_text

UNDETERMINED = "und"
# Labelled documents per language that a model is fitted on, about.
TRAINING_ROWS = 4000
# Trigrams are counted in this many cells (a power of two).
CELLS = 1 << 16
# Log-likelihood that the shares of a mixture may lack.
CLOSE = 0.01

_NOT_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def trigrams(text: str) -> np.ndarray:
    """The cells of all byte trigrams of the lower-cased words, each between spaces."""
    words = text.lower().encode("utf-8", "replace").translate(_NOT_LETTERS).split()
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    keys = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return keys * np.uint32(2654435761) >> np.uint32(32 - CELLS.bit_length() + 1)


def fit_languages(labelled: DataFrame, rows_per_language: int = TRAINING_ROWS, label_column: str = "lang",
                  id_column: str = "doc_id", text_column: str = "text") -> dict[str, np.ndarray]:
    """Trigram counts by language.

    Learns from about ``rows_per_language`` documents of every label, chosen by a hash of
    their id, so that fitting takes the same time at any size.  Rows without a label, text
    or letter teach nothing.
    """
    rows = labelled.select(F.col(label_column).alias("lang"), F.col(text_column).alias("text"),
                           F.col(id_column).alias("id")).where("lang is not null")
    found = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not found:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in found.items() for x in (lang, min(1.0, rows_per_language / n))))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        totals: dict = {}
        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if has_letter(text):
                    held = totals.setdefault(lang, np.zeros(CELLS, np.int64))
                    held += np.bincount(trigrams(text), minlength=CELLS)
        for lang, held in totals.items():
            cells = np.flatnonzero(held)
            yield pa.record_batch([pa.array([lang] * len(cells), pa.string()), pa.array(cells), pa.array(held[cells])],
                                  ["lang", "cell", "n"])

    counts = chosen.select("lang", "text").mapInArrow(count, "lang string, cell long, n long")
    model: dict = {}
    for lang, cells, n in (counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).groupBy("lang")
                           .agg(F.collect_list("cell"), F.collect_list("n")).orderBy("lang").toLocalIterator()):
        model[lang] = np.zeros(CELLS, np.int64)
        model[lang][cells] = n
    return model


def _fit_mixture(odds: np.ndarray, weight: np.ndarray | None, n: int) -> tuple[np.ndarray, float]:
    """Expectation-maximisation: shares of the columns of ``odds`` and the log-likelihood.

    Runs until no other shares could have a log-likelihood greater by ``CLOSE``.  Two steps tell
    where the shares are heading; a leap that way is taken if it is at least as likely.
    """
    def likelihood(share):
        logs = np.log(odds @ share)
        return float(logs.sum() if weight is None else logs @ weight)

    def gains(share):
        scale = 1 / (odds @ share)
        return (scale if weight is None else scale * weight) @ odds / n

    share = np.full(odds.shape[1], 1 / odds.shape[1])
    while len(share) > 1:
        gain = gains(share)
        if not n * (gain.max() - 1) > CLOSE:
            break
        once = share * gain
        twice = once * gains(once)
        step, turn = once - share, twice - 2 * once + share
        far = max(1.0, np.sqrt(step @ step / max(turn @ turn, 1e-300)))
        # No share falls to zero, from where it could not rise again.
        leap = np.maximum(share + 2 * far * step + far * far * turn, twice / 10)
        leap /= leap.sum()
        share = leap if likelihood(leap) >= likelihood(twice) else twice
    return share, likelihood(share)


class MixtureModel:
    """Language shares of texts under the trigram frequencies of ``counts``."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        table = np.stack([(c + 0.5) / (c.sum() + 0.5 * CELLS) for c in (counts[x] for x in self.languages)], axis=1)
        peak = table.max(axis=1, keepdims=True)
        self.odds = np.ascontiguousarray(table / peak)
        # Against trigrams that all are equally frequent, as in random letters.
        self.over_chance = np.log(peak[:, 0] * CELLS)

    def explains(self, text: str) -> bool:
        """Whether the languages of the model explain a text better than chance does."""
        cells = trigrams(text)
        odds, weight = self._observed(cells)
        needed = np.log(len(cells) + 1) - self.over_chance[cells].sum()
        even = np.log(odds.mean(axis=1))
        # No mixture is less likely than the best one, so one that explains the text is enough.
        if (even.sum() if weight is None else even @ weight) > needed:
            return True
        return _fit_mixture(odds, weight, len(cells))[1] > needed

    def _observed(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """The odds of a text's trigrams and, for long texts, how often each occurs."""
        if len(cells) <= CELLS:
            return self.odds[cells], None
        weight = np.bincount(cells, minlength=CELLS)
        cells = np.flatnonzero(weight)
        return self.odds[cells], weight[cells].astype(float)

    def shares(self, text: str) -> dict[str, float]:
        """The languages of a text's set and their shares, the largest first."""
        cells = trigrams(text)
        n = len(cells)
        odds, weight = self._observed(cells)
        share, _ = _fit_mixture(odds, weight, n)
        order = np.argsort(-share, kind="stable")
        chosen, (best, likelihood) = order[:1], _fit_mixture(odds[:, order[:1]], weight, n)
        penalty = np.log(n + 1)
        for size in range(2, len(order) + 1):
            wider, gained = _fit_mixture(odds[:, order[:size]], weight, n)
            if gained - likelihood <= penalty:
                break
            chosen, best, likelihood = order[:size], wider, gained
        return dict(sorted(((self.languages[i], float(s)) for i, s in zip(chosen, best)), key=lambda x: -x[1]))


def with_language(docs: DataFrame, counts: dict[str, np.ndarray], text_column: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language of the largest share and
    that share (0 to 1); columns of these names are replaced.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text when nothing was learned.  ``keep`` names the columns to return (default: all).
    """
    keep = [c for c in (keep if keep is not None else docs.columns) if c not in ("lang_pred", "score")]
    rows, at = with_text(docs, keep, text_column)
    model = docs.sparkSession.sparkContext.broadcast(counts)

    def judge(batches):
        mixture = MixtureModel(model.value) if model.value else None
        for batch in slices(batches):
            best = [next(iter(mixture.shares(t).items())) if mixture and has_letter(t) else (UNDETERMINED, 0.0)
                    for t in batch.column(at).to_pylist()]
            yield pa.record_batch([*batch.columns[:len(keep)], pa.array([b[0] for b in best], pa.string()),
                                   pa.array([min(1.0, b[1]) for b in best], pa.float64())],
                                  [*keep, "lang_pred", "score"])

    return rows.mapInArrow(judge, schema_of(rows, keep, "lang_pred string, score double"))


def drop_undetermined(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the documents in which no language can be told: null texts, texts
    without a letter, and texts that no mixture of the known languages explains better than
    equally frequent trigrams do, such as random letters.

    The model learns from the labels of ``docs`` itself; when there are none, all documents
    stay.  Repeated rows are judged alike, and an empty table stays empty.
    """
    counts = fit_languages(docs)
    if not counts:
        return docs
    model = docs.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf("boolean")
    def told(texts: pa.Array) -> pa.Array:
        mixture = MixtureModel(model.value)
        return pa.array([has_letter(t) and mixture.explains(t) for t in texts.to_pylist()], pa.bool_())

    return docs.where(told(text_column))
