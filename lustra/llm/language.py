"""Language identification of documents that may mix several languages.

A document is taken as a mixture: each of its byte trigrams was drawn from one
of the languages. Expectation-maximisation finds the shares of the languages
that make the document likeliest; languages are then dropped as long as the
likelihood, less a price for every language kept, does not fall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm.tables import documents, fold

BUCKETS = 1 << 14
UNKNOWN = "und"
RESULT = "doc_id bigint, held_out boolean, lang_pred string, score double, languages array<string>, shares array<double>"


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed byte trigram occurs in the lower-cased text, edges padded with spaces."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    grams = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> 18, minlength=BUCKETS)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities of each language: ``chances`` has a row for each bucket."""

    languages: tuple[str, ...]
    chances: np.ndarray
    #: What a further language must add to the log-likelihood, for each trigram of the document.
    price: float = 0.02

    def mixture(self, text: str | None) -> dict[str, float]:
        """Share of each language in the text, largest first; empty without letters or languages."""
        if not self.languages or not has_letter(text):
            return {}
        counts = trigram_counts(text)
        seen = np.flatnonzero(counts)
        n, p = counts[seen] / counts.sum(), self.chances[seen]
        kept = np.arange(len(self.languages))
        shares, fit = _shares(n, p, np.full(len(kept), 1 / len(kept)), 12)
        while len(kept) > 1:
            rest = np.delete(np.arange(len(kept)), shares.argmin())
            fewer, worse = _shares(n, p[:, kept[rest]], shares[rest] / max(shares[rest].sum(), 1e-300), 4)
            if worse + self.price < fit:
                break
            kept, shares, fit = kept[rest], fewer, worse
        order = np.argsort(-shares, kind="stable")
        return {self.languages[kept[i]]: float(shares[i]) for i in order}


def _shares(n: np.ndarray, p: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Shares of the languages after some steps of expectation-maximisation, and the mean log-likelihood."""
    if len(shares) == 1:
        return np.ones(1), float(n @ np.log(p[:, 0]))
    for _ in range(steps):
        shares = shares * ((n / (p @ shares)) @ p)
    return shares, float(n @ np.log(p @ shares))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of every labelled text (columns ``text`` and ``lang``).

    Rows without a language or a letter teach nothing. Counts are summed by
    the workers first, so at most one row for each language and bucket reaches
    the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if has_letter(text):
                    totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    totals[lang] += trigram_counts(text)
        for lang, sums in totals.items():
            seen = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(sums[seen])], ["lang", "bucket", "n"])

    rows = (
        labelled.select("text", "lang").where("lang is not null and text is not null")
        .mapInArrow(count, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(rows["lang"].unique()))
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[rows["bucket"].to_numpy(int), np.searchsorted(languages, rows["lang"].to_numpy(str)) if languages else []] += rows["n"].to_numpy(float)
    return LanguageModel(languages, counts / counts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, held_out: Column | None = None) -> DataFrame:
    """The main language of every document, its share, and the whole mixture.

    ``lang_pred`` is ``und`` and ``score`` 0 for a null text, one without a
    letter, or a model without languages. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixed = [shared.value.mixture(t) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1),
                    pa.array([next(iter(m), UNKNOWN) for m in mixed], pa.string()),
                    pa.array([min(1.0, next(iter(m.values()), 0.0)) for m in mixed], pa.float64()),
                    pa.array([list(m) for m in mixed], pa.list_(pa.string())),
                    pa.array([list(m.values()) for m in mixed], pa.list_(pa.float64())),
                ],
                ["doc_id", "held_out", "lang_pred", "score", "languages", "shares"],
            )

    held_out = F.lit(False) if held_out is None else held_out
    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce(held_out, F.lit(False)), "text").mapInArrow(identify, RESULT)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents in which the model finds a language, which ``lang`` then names; all other columns are kept.

    Null texts and those without a letter go. Without a column ``lang``, it is
    added as the last one.
    """
    docs = docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string"))
    shared, at, to = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text"), docs.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([next(iter(shared.value.mixture(t)), None) for t in batch.column(at).to_pylist()], pa.string())
            columns = [found if i == to else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(found.is_valid())

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    model = learn_languages(docs.where(fold("doc_id", 4) != 2))
    return identify_languages(docs, model, held_out=fold("doc_id", 4) == 2)
