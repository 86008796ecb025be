"""A convolutional classifier for toxic documents, trained on all labelled texts.

Words and their first letters are hashed to embeddings. Filters of several
widths slide over a document's words, and the strongest answer of each filter
anywhere in the text decides. How strong it must be is set for each language,
which is guessed from the words themselves.

Training goes in rounds, each over another part of the texts. In a round every
task learns from its own share, and the changes that they make are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm.contamination import words
from lustra.llm.tables import documents, fold, tidy_shuffles, utf8

BUCKETS = 1 << 15
STEM = 4
WIDTHS = (1, 2, 3)
#: Parts of the labelled texts. The first one sets the thresholds, each other one is a round of training.
PARTS = 5
#: Tasks of a round; fewer if there are few texts, as each needs some hundred steps.
LEARNERS = 64
#: Texts of each label in a step.
SIDE = 16
#: Numbers of a model that are averaged together.
SLICE = 1 << 16
#: Logits are counted in steps of one part of this.
GRID = 256


def word_codes(text: bytes | None) -> np.ndarray:
    """Hash buckets of each word and of its stem, as two rows; a text without words has one empty word."""
    found = words(text) or [b""]
    whole = np.fromiter(map(crc32, found), np.int64, len(found)) % BUCKETS
    return np.stack([whole, np.fromiter((crc32(w[:STEM]) for w in found), np.int64, len(found)) % BUCKETS + BUCKETS])


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    #: For each width, weights (width x size, filters) and biases.
    filters: list[tuple[np.ndarray, np.ndarray]]
    output: np.ndarray
    bias: float = 0.0
    languages: tuple[str, ...] = ()
    #: Log-likelihood of each word bucket in each language.
    usage: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 1)))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    @classmethod
    def new(cls, size: int = 8, count: int = 8, seed: int = 7) -> ToxicityModel:
        draw = np.random.default_rng(seed).normal
        return cls(
            draw(0, 0.1, (2 * BUCKETS, size)).astype(np.float32),
            [(draw(0, (2 / (w * size)) ** 0.5, (w * size, count)).astype(np.float32), np.zeros(count, np.float32)) for w in WIDTHS],
            draw(0, 0.3, len(WIDTHS) * count).astype(np.float32),
        )

    def weights(self) -> np.ndarray:
        """All that training changes, as one row of numbers."""
        return np.concatenate([self.embeddings.ravel(), *(p.ravel() for f in self.filters for p in f), self.output, [self.bias]]).astype(np.float64)

    def move(self, change: np.ndarray) -> None:
        """Add a change to the weights."""
        at = 0
        for p in [self.embeddings, *(p for f in self.filters for p in f), self.output]:
            p += change[at : at + p.size].reshape(p.shape).astype(np.float32)
            at += p.size
        self.bias += float(change[at])

    def pooled(self, codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The strongest answer of each filter, where it was, and the embedded words."""
        x = self.embeddings[codes[0]] + self.embeddings[codes[1]]
        padded = np.concatenate([x, np.zeros((max(WIDTHS) - 1, x.shape[1]), np.float32)])
        best, places = [], []
        for width, (weights, bias) in zip(WIDTHS, self.filters, strict=True):
            answers = np.concatenate([padded[i : i + len(x)] for i in range(width)], axis=1) @ weights
            at = answers.argmax(axis=0)
            best.append(answers[at, np.arange(len(at))] + bias)
            places.append(at)
        return np.concatenate(best), places, padded

    def logit(self, codes: np.ndarray) -> float:
        return float(np.maximum(self.pooled(codes)[0], 0) @ self.output + self.bias)

    def language(self, codes: np.ndarray) -> int:
        return int(self.usage[codes[0]].sum(axis=0).argmax())

    def score(self, text: bytes | None) -> float:
        """Between 0 and 1; 0.5 is the threshold of the text's language."""
        codes = word_codes(text)
        return float(1 / (1 + np.exp(-np.clip(self.logit(codes) - self.thresholds[self.language(codes)], -60, 60))))

    def step(self, batch: list[tuple[np.ndarray, float]], rate: float, memory: dict) -> None:
        """One step of Adagrad on the cross-entropy of some documents."""
        grads = [np.zeros_like(p) for f in self.filters for p in f] + [np.zeros_like(self.output)]
        rows, changes, shift = [], [], 0.0
        size = self.embeddings.shape[1]
        for codes, label in batch:
            best, places, padded = self.pooled(codes)
            active = np.maximum(best, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ self.output + self.bias, -30, 30))) - label) / len(batch)
            shift += error
            grads[-1] += error * active
            back = np.split(error * self.output * (best > 0), len(WIDTHS))
            for i, (width, at, g) in enumerate(zip(WIDTHS, places, back, strict=True)):
                spots = at[:, None] + np.arange(width)
                grads[2 * i] += (padded[spots].reshape(len(at), -1) * g[:, None]).T
                grads[2 * i + 1] += g
                inner = spots < codes.shape[1]
                moved = (self.filters[i][0].T * g[:, None]).reshape(len(at), width, size)[inner]
                for row in codes:
                    rows.append(row[spots[inner]])
                    changes.append(moved)
        index, where = np.unique(np.concatenate(rows), return_inverse=True)
        change = np.zeros((len(index), size), np.float32)
        np.add.at(change, where, np.concatenate(changes))
        seen = memory.setdefault("embeddings", np.full_like(self.embeddings, 1e-6))
        seen[index] += change**2
        self.embeddings[index] -= rate * change / np.sqrt(seen[index])
        for i, (p, g) in enumerate(zip([*(p for f in self.filters for p in f), self.output], grads, strict=True)):
            seen = memory.setdefault(i, np.full_like(p, 1e-6))
            seen += g**2
            p -= rate * g / np.sqrt(seen)
        self.bias -= rate * shift


def _learner(shared, rate: float, least_steps: int = 150):
    """Train on a task's texts; how this changes the weights, and how often each language has each word.

    Each step takes as many toxic texts as others. All texts have their turn,
    those of the rarer label several times.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng, memory = deepcopy(shared.value), np.random.default_rng(7), {}
        before, usage = model.weights(), {}
        waiting, last = ([], []), ([], [])
        for batch in batches:
            for text, lang, toxic in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                codes = word_codes(text)
                waiting[toxic].append((codes, float(toxic)))
                if lang is not None:
                    np.add.at(usage.setdefault(lang, np.zeros(BUCKETS)), codes[0], 1)
            sides = tuple(new or old for new, old in zip(waiting, last, strict=True))
            if all(sides):
                steps = max(least_steps, -(-max(map(len, sides)) // SIDE))
                turns = [np.resize(rng.permutation(len(side)), (steps, SIDE)) for side in sides]
                for step in range(steps):
                    model.step([side[i] for side, turn in zip(sides, turns, strict=True) for i in turn[step]], rate, memory)
                waiting, last = ([], []), sides
        change = model.weights() - before
        rows = [(None, i, change[i : i + SLICE]) for i in range(0, len(change), SLICE)] + [(lang, 0, n) for lang, n in usage.items()]
        langs, places, numbers = zip(*rows, strict=True)
        task = [TaskContext.get().partitionId()] * len(rows)
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(places, pa.int32()), pa.array(task, pa.int32()), pa.array([n.tobytes() for n in numbers], pa.binary())], ["lang", "place", "task", "numbers"])

    return learn


def _together(rows: pa.Table) -> pa.Table:
    """Word counts added up; changes averaged over the tasks that changed a weight at all, as most see few of the rare words."""
    rows = rows.sort_by("task")
    numbers = np.stack([np.frombuffer(n, np.float64) for n in rows["numbers"].to_pylist()])
    total = numbers.sum(axis=0)
    if rows["lang"][0].as_py() is None:
        total /= np.maximum(1, np.count_nonzero(numbers, axis=0))
    return pa.table({"lang": rows["lang"][:1], "place": rows["place"][:1], "numbers": pa.array([total.tobytes()], pa.binary())})


def _threshold(logits: np.ndarray, toxic: np.ndarray, others: np.ndarray) -> float:
    """The cut with the fewest errors, in the middle of its gap; of equally good cuts the one nearest to 0.

    There are so many toxic and other texts from each of some ascending logits
    to one step of the grid above it.
    """
    if not toxic.sum() or not others.sum():
        return 0.0
    cuts = np.r_[(logits[1:] + logits[:-1] + 1 / GRID) / 2, 0.0]
    below = np.r_[np.arange(1, len(logits)), np.searchsorted(logits, 0.0)]
    errors = np.r_[0, toxic.cumsum()][below] + others.sum() - np.r_[0, others.cumsum()][below]
    best = cuts[errors == errors.min()]
    return float(best[np.abs(best).argmin()])


def _logits(shared):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [word_codes(t) for t in utf8(batch.column(1))]
            language = pa.array([shared.value.language(c) for c in codes], pa.int32())
            logit = np.floor(np.array([shared.value.logit(c) for c in codes], np.float64) * GRID) / GRID
            yield pa.RecordBatch.from_arrays([batch.column(0), language, pa.array(logit)], ["doc_id", "language", "logit"])

    return judge


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on every text that has a label.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``
    and ``toxic``. Texts are dealt out by their hashed ids, so a run can be
    repeated. Rows without a label or a text teach nothing. Without any, every
    text scores about 0.5.
    """
    model, context = ToxicityModel.new(), docs.sparkSession.sparkContext
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return model
    # Some of the rarer label for each task, and about 4,000 texts a round.
    tasks = max(1, min(LEARNERS, sum(sizes.values()) // 20_000, min(sizes.values()) // 500))

    def part(number: int) -> tuple[DataFrame, DataFrame]:
        here = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS)) == number
        return docs.where(here & F.col("text").isNotNull()).select("doc_id", "text", "lang"), labels.where(here)

    usage: dict[str, np.ndarray] = {}
    for number in range(1, PARTS):
        learn = _learner(context.broadcast(model), 0.05 * (PARTS - number) / (PARTS - 1))
        texts, known = part(number)
        # A large join deals rows out anew, to more tasks than can learn well.
        lessons = texts.repartition(tasks, "doc_id").join(known, "doc_id").coalesce(tasks).sortWithinPartitions(F.xxhash64("doc_id"), "text", "toxic", "lang")
        made = lessons.select("text", "lang", "toxic").mapInArrow(learn, "lang string, place int, task int, numbers binary")
        with tidy_shuffles(docs.sparkSession):
            rows = made.groupBy("lang", "place").applyInArrow(_together, "lang string, place int, numbers binary").collect()
        changes = sorted((r["place"], r["numbers"]) for r in rows if r["lang"] is None)
        model.move(np.concatenate([np.frombuffer(n, np.float64) for _, n in changes]))
        for r in rows:
            if r["lang"] is not None:
                usage[r["lang"]] = usage.get(r["lang"], 0.1) + np.frombuffer(r["numbers"], np.float64)
    model.languages = tuple(sorted(usage)) or ("",)
    counts = np.stack([usage[lang] for lang in model.languages], axis=1) if usage else np.full((BUCKETS, 1), 0.1)
    model.usage = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    # Texts are judged where they are read; only their logits meet the labels.
    texts, known = part(0)
    judged = texts.select("doc_id", "text").mapInArrow(_logits(context.broadcast(model)), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, language int, logit double")
    found = judged.join(known, "doc_id")
    found = found.groupBy("language", "logit").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("others")).orderBy("language", "logit").toPandas()
    model.thresholds = np.zeros(len(model.languages))
    for language, rows in found.groupby("language"):
        model.thresholds[language] = _threshold(*(rows[c].to_numpy() for c in ("logit", "toxic", "others")))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, held_out: Column | None = None) -> DataFrame:
    """Toxicity of every text, null and empty ones too: ``score``, and ``predicted`` 1 from 0.5 on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t) for t in utf8(batch.column(2))], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), scores], ["doc_id", "held_out", "score"])

    held_out = F.coalesce(F.lit(False) if held_out is None else held_out, F.lit(False))
    scored = docs.select(F.col("doc_id").cast("bigint"), held_out, "text").mapInArrow(score, "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    return score_toxicity(docs, learn_toxicity(docs, labels), held_out=fold("doc_id", 5) == 0)
