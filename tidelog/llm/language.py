"""Language identification with a sparse linear model on character n-grams.

Texts become TF-IDF weights of hashed character n-grams. A multinomial logistic regression
is fitted with the follow-the-regularised-leader rule and elastic-net penalties, which keeps
most weights at zero; a temperature then makes its probabilities honest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import map_batches, read_corpus
from tidelog.operators.joins import saved, small

#: Hashed n-grams are told apart by so many bits.
GRAM_BITS = 15
#: Documents that the weights and the temperature are fitted on, over all languages.
SAMPLE_DOCUMENTS = 4000
_BLOCK = 1 << 20


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed run of 1 to 3 letters or word ends occurs; None without letters."""
    if not text:
        return None
    counts, found = np.zeros(1 << GRAM_BITS, dtype=np.int64), False
    for start in range(0, len(text), _BLOCK):
        block = text[max(0, start - 2) : start + _BLOCK].lower()
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        letter = _letters()[codes]
        found = found or bool(letter.any())
        codes = np.where(letter, codes, np.uint32(32))
        kept = np.r_[True, letter[1:] | letter[:-1]]  # one space between words
        first = (codes[kept] + np.uint32(1)) * np.uint32(0x9E3779B1)
        for grams in _runs(first):
            counts += np.bincount((grams * np.uint32(0x85EBCA6B)) >> np.uint32(32 - GRAM_BITS), minlength=1 << GRAM_BITS)
    return counts if found else None


def _runs(first: np.ndarray):
    yield first
    second = first[:-1] * np.uint32(31) ^ first[1:]
    yield second
    yield second[:-1] * np.uint32(131) ^ first[2:]


@dataclass
class LanguageModel:
    """Inverse document frequencies, weights (n-grams x languages) and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[grams]
        return (x / (np.sqrt(x @ x) or 1)).astype(np.float32)

    def probabilities(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.features(grams, counts) @ self.weights[grams] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return "und", 0.0
        grams = np.flatnonzero(counts)
        p = self.probabilities(grams, counts[grams])
        return self.languages[int(p.argmax())], float(p.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max())
    return e / e.sum()


def fit(
    languages: list[str], idf: np.ndarray, rows: list[tuple[str, np.ndarray, np.ndarray]],
    alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, epochs: int = 3,
) -> LanguageModel:
    """A model from ``(language, n-grams, counts)`` rows; every fifth row only sets the temperature."""
    model = LanguageModel(languages, idf, np.zeros((len(idf), len(languages)), dtype=np.float32))
    rows = [rows[i] for i in np.random.default_rng(7).permutation(len(rows))]
    kept, fitted = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    z, n = np.zeros(model.weights.shape), np.zeros(model.weights.shape)

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for language, grams, counts in fitted:
            x, zg, ng = model.features(grams, counts), z[grams], n[grams]
            w = weights(zg, ng)
            error = softmax(x @ w)
            error[languages.index(language)] -= 1
            g = x[:, None] * error
            n[grams] = ng + g * g
            z[grams] = zg + g - (np.sqrt(n[grams]) - np.sqrt(ng)) / alpha * w
    model.weights = weights(z, n).astype(np.float32)
    scores = [(model.features(g, c) @ model.weights[g], languages.index(lang)) for lang, g, c in kept]

    def loss(t: float) -> float:
        return -sum(np.log(softmax(s / t)[y] + 1e-12) for s, y in scores)

    model.temperature = float(min(np.geomspace(0.2, 5, 60), key=loss))
    return model


def train(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """A model from all rows of ``labelled`` that have a ``text`` with letters and a ``lang``.

    Document frequencies come from every row. Weights are fitted on about ``sample`` different
    texts, as many from each language where there are enough: those with the smallest hashes.
    Without such rows the model knows no language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")

    def frequencies(batches):
        seen, rows = np.zeros(1 << GRAM_BITS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                if (counts := gram_counts(text.as_py())) is not None:
                    seen += counts > 0
                    rows += 1
        grams = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[grams, -1]), pa.array(np.r_[seen[grams], rows])], names=["gram", "n"])

    found = map_batches(labelled.select("text"), frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    seen = {r.gram: r.n for r in found}
    total = seen.pop(-1, 0)
    counts = np.zeros(1 << GRAM_BITS)
    counts[list(seen)] = list(seen.values())
    idf = np.log((1 + total) / (1 + counts)) + 1

    labelled = labelled.withColumn("hash", F.xxhash64("text", F.lit(1)))
    texts = saved(labelled.select("lang", "hash").distinct())
    sizes = saved(texts.groupBy("lang").agg(F.count("*").alias("texts")))
    quota = -(-sample // max(1, sizes.count()))
    # Hashes fall evenly into 0 to 1, so a share of that range holds a share of the texts. It is
    # wide enough for the quota, and only the few texts in it are put in order.
    place = F.shiftrightunsigned("hash", 11) / float(1 << 53)
    near = texts.join(small(sizes), "lang").where(place * F.col("texts") < quota + 10 * quota**0.5 + 10)
    order = Window.partitionBy("lang").orderBy(place, "hash")
    chosen = saved(near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= quota).select("lang", "hash"))

    def grams(batches):
        seen = set()
        for batch in batches:
            rows = []
            for text, lang, key in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if (lang, key) not in seen:
                    seen.add((lang, key))
                    if (counts := gram_counts(text.as_py())) is not None:
                        rows.append((lang, key, counts))
            used = [np.flatnonzero(c) for _, _, c in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, _, _ in rows], pa.string()), pa.array([key for _, key, _ in rows], pa.int64()),
                 pa.array([g.astype(np.int32) for g in used], pa.list_(pa.int32())),
                 pa.array([c[g].astype(np.int32) for (_, _, c), g in zip(rows, used)], pa.list_(pa.int32()))],
                names=["lang", "hash", "grams", "counts"])

    rows = labelled.join(small(chosen), ["lang", "hash"]).select("text", "lang", "hash")
    found = map_batches(rows, grams, "lang string, hash long, grams array<int>, counts array<int>")
    table = found.dropDuplicates(["lang", "hash"]).toArrow()
    rows = sorted(
        ((lang, g.values.to_numpy(), c.values.to_numpy()) for lang, g, c in zip(table["lang"].to_pylist(), table["grams"], table["counts"])),
        key=lambda r: (r[0], len(r[1]), r[1].tobytes(), r[2].tobytes()),
    )
    return fit(sorted({r[0] for r in rows}), idf, rows)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    ``und`` with score 0 stands for null, empty and letterless texts. All rows and columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(columns.index("text"))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[*columns, "lang_pred", "score"])

    docs = docs.select(*(F.col(f"`{c}`") for c in columns))
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return map_batches(docs, run, schema)


def held_out() -> Column:
    """A fifth of all documents, by their id, that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every one of ``documents``; a fifth is held out from learning."""
    docs = read_corpus(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
