"""Language identification by error-correcting output codes.

Every language gets a codeword of +1 and -1.  For each position of the codeword
a binary classifier over letter n-grams predicts the bit.  A text is given the
language whose codeword fits all predictions best, weighted by their margins,
so a few wrong bits are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.text import blocks, text_bytes

GRAM_BITS = 14
GRAMS = 1 << GRAM_BITS
UNKNOWN = "und"
SURE = 0.6


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Counts of hashed three-byte letter grams of each lower-cased text.

    Everything but letters counts as one space, and grams of spaces only are left out.
    """
    letters = np.where((data >= 97) & (data <= 122) | (data >= 128), data, np.uint8(32))
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    x = letters[keep].astype(np.uint32)
    grams = (x[:-2] * np.uint32(0x01000193) ^ x[1:-1] * np.uint32(0x9E3779B1)
             ^ x[2:] * np.uint32(0x85EBCA77)) if len(x) > 2 else np.zeros(0, np.uint32)
    grams = (grams * np.uint32(0xC2B2AE35)) >> np.uint32(32 - GRAM_BITS)
    bounds = kept_before[offsets]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        yield np.bincount(grams[lo:max(lo, hi - 2)], minlength=GRAMS)


def codewords(n: int) -> np.ndarray:
    """An n-row matrix of +1 and -1 whose rows differ in many places.

    Up to 5 languages use every way to split them in two; more use the best of
    several random codes of about ten bits per doubling.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:
        return np.array([(1, *bits) for bits in product((1, -1), repeat=n - 1)][1:]).T
    bits = int(np.ceil(10 * np.log2(n)))
    best, distance = None, -1
    for seed in range(50):
        code = np.random.default_rng(seed).choice([-1, 1], (n, bits))
        near = (bits - code @ code.T) // 2 + np.eye(n, dtype=int) * bits
        if near.min() > distance and (abs(code.sum(axis=0)) < n).all():
            best, distance = code, near.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords, and gram weights of each bit's classifier."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[int, float]:
        """The best language's index and its score from 0 to 1.

        A score near 1 / (number of languages) means that codewords tie.
        """
        total = max(counts.sum(), 1)
        margins = counts @ self.weights / np.sqrt(total)
        losses = (np.abs(margins) * np.log1p(np.exp(-self.code * np.clip(margins, -30, 30)))).sum(axis=1)
        fit = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        return best, float(fit[best] / fit.sum())


def fit_language_model(labelled: DataFrame, text_col: str = "text",
                       lang_col: str = "lang") -> LanguageModel:
    """Train the bit classifiers on all rows with a text and a language.

    Executors count grams per language; the driver receives at most ``GRAMS``
    counts for each distinct language.  No labelled rows give a model without languages.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            langs = batch.column(1).to_pylist()
            for lo, hi in blocks(offsets):
                part = gram_counts(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                for lang, counts in zip(langs[lo:hi], part):
                    if lang not in totals:
                        totals[lang] = np.zeros(GRAMS, np.int64)
                    totals[lang] += counts
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()),
                 pa.array(counts[found], pa.int64())], ["lang", "gram", "n"])

    rows = (labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
            .select(F.lower(text_col), F.col(lang_col).cast("string"))
            .mapInArrow(count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    shares = np.full((len(languages), GRAMS), 0.5)
    for i, lang in enumerate(languages):
        mine = rows[rows["lang"] == lang]
        shares[i, mine["gram"]] += mine["n"]
    shares /= shares.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((GRAMS, 1)))
    sides = [np.stack([shares[bit == side].mean(axis=0) for bit in code.T], axis=1) for side in (1, -1)]
    return LanguageModel(languages, code, np.log(sides[0]) - np.log(sides[1]))


def has_letter(text: Column) -> Column:
    """Whether the text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to every row, from its whole text alone.

    A guess is ambiguous when its score is below ``SURE``, as when two codewords fit alike.
    Null texts, texts without a letter, and all texts under a model without
    languages get ``und`` with score 0.  Columns of those names are replaced.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[tuple]) -> Iterator[pa.Array]:
        known = broadcast.value
        for column in batches:
            data, offsets = text_bytes(column)
            found = [known.predict(counts) for lo, hi in blocks(offsets)
                     for counts in gram_counts(data[offsets[lo]:offsets[hi]],
                                               offsets[lo:hi + 1] - offsets[lo])]
            yield pa.StructArray.from_arrays(
                [pa.array([known.languages[i] for i, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], ["lang", "score"])

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0),
                                 "ambiguous": F.lit(True)})
    # Marked so that a filter on the result doesn't run the model a second time.
    udf = F.arrow_udf(predict, "lang string, score double").asNondeterministic()
    known = has_letter(F.col(text_col))
    guess = "_language_guess"
    return (docs.withColumn(guess, udf(F.lower(text_col)))
            .withColumns({"lang_pred": F.when(known, F.col(guess)["lang"]).otherwise(UNKNOWN),
                          "score": F.when(known, F.col(guess)["score"]).otherwise(0.0)})
            .withColumn("ambiguous", F.col("score") < SURE).drop(guess))
