"""Document quality by a factorisation machine.

A text's features are its hashed words, its structure (word length, symbols, capitals,
repetition) and its declared length. Besides a weight each has a short vector, and the
dot product of two vectors weighs their pair. The sum over all pairs takes linear time:
half of the squared sum of the vectors less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import run_hashes, slices, word_bounds
from quayside.sources.tables import read_table

WORDS = 1 << 14
BINS = 32
MEASURES = 7
FEATURES = WORDS + BINS * MEASURES
FACTORS = 8
SAMPLE = 6000  # labelled documents that the machine is fitted on, at most
SYMBOL, CAPITAL, DIGIT = np.zeros((3, 256), np.float64)
SYMBOL[[*b"#*$%&|<>!~^=_{}[]\\/@"]] = 1
CAPITAL[[*range(65, 91)]] = 1
DIGIT[[*range(48, 58)]] = 1


def features(column: pa.Array, declared: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse features of consecutive texts: the first text, then row, feature and value."""
    for texts in slices(column):
        starts, ends, first = word_bounds(texts)
        count, rows = np.diff(first), np.arange(len(texts))
        words = (run_hashes(texts.data, starts, ends) % np.uint64(WORDS)).astype(np.int64)
        cells, uses = np.unique(np.repeat(rows, count) * WORDS + words, return_counts=True)
        row, word = np.divmod(cells, WORDS)
        total = np.maximum(count, 1)
        size = np.maximum(np.diff(texts.bounds), 1)
        per_text = lambda table: np.diff(np.r_[0, np.cumsum(table[texts.data])][texts.bounds])
        squares = np.bincount(row, uses.astype(float) ** 2, len(texts))
        given = declared[texts.first: texts.first + len(texts)]
        bins = np.stack([
            2 * (np.bincount(np.repeat(rows, count), ends - starts, len(texts)) / total),
            40 * per_text(SYMBOL) / total,
            40 * per_text(CAPITAL) / size,
            40 * per_text(DIGIT) / size,
            BINS * np.bincount(row, minlength=len(texts)) / total,
            2 * np.log2(1 + BINS * squares / total ** 2 * np.minimum(total, 1000)),
            np.where(np.isnan(given), BINS - 1, np.log2(1 + np.maximum(np.nan_to_num(given), 0)))])
        bins = np.clip(bins, 0, BINS - 1).astype(np.int64) + WORDS + BINS * np.arange(MEASURES)[:, None]
        yield (texts.first, np.r_[row, np.tile(rows, MEASURES)], np.r_[word, bins.ravel()],
               np.r_[np.sqrt(uses / total[row]), np.ones(bins.size)])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 8, rate: float = 0.05
            ) -> FactorisationMachine:
        """Logistic loss by adaptive gradient steps over small batches, both labels weighed
        alike; without rows of both labels every score is 0.5."""
        draw = np.random.default_rng(7)
        machine = cls(0.0, np.zeros(FEATURES), draw.normal(0, 0.01, (FEATURES, FACTORS)))
        if len(set(labels.tolist())) < 2:
            machine.factors[:] = 0
            return machine
        share = labels.mean()
        seen, seen_factors = np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6)
        for _ in range(epochs):
            for batch in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // 64)):
                index = np.concatenate([rows[i][0] for i in batch])
                value = np.concatenate([rows[i][1] for i in batch])
                row = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
                score, sums = machine._raw(row, index, value, len(batch))
                target = labels[batch]
                slope = (1 / (1 + np.exp(-score)) - target) * np.where(target == 1, 0.5 / share, 0.5 / (1 - share))
                machine.bias -= rate * slope.mean()
                used, place = np.unique(index, return_inverse=True)
                pull = slope[row] * value / len(batch)
                step = np.bincount(place, pull, len(used)) + 1e-6 * machine.weights[used]
                seen[used] += step ** 2
                machine.weights[used] -= rate * step / np.sqrt(seen[used])
                steps = pull[:, None] * (sums[row] - value[:, None] * machine.factors[index])
                step = np.stack([np.bincount(place, steps[:, k], len(used)) for k in range(FACTORS)], 1)
                seen_factors[used] += step ** 2
                machine.factors[used] -= 0.2 * rate * step / np.sqrt(seen_factors[used])
        return machine

    def _raw(self, row: np.ndarray, index: np.ndarray, value: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.factors[index] * value[:, None]
        sums = np.stack([np.bincount(row, vectors[:, k], count) for k in range(FACTORS)], 1)
        pairs = 0.5 * ((sums ** 2).sum(1) - np.bincount(row, (vectors ** 2).sum(1), count))
        return self.bias + np.bincount(row, self.weights[index] * value, count) + pairs, sums

    def scores(self, row: np.ndarray, index: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
        """Probability of label 1 for each of ``count`` texts."""
        return 1 / (1 + np.exp(-np.clip(self._raw(row, index, value, count)[0], -500, 500)))


def _declared(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("n_chars").cast(pa.float64()).to_numpy(zero_copy_only=False)


def held_out() -> Column:
    """Whether a document's label is kept for testing: a third of all, by a hash of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit the machine on at most ``sample`` documents with a quality label of 0 or 1 that is
    not held out, chosen by a hash of their id."""
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, row, index, value in features(batch.column("text"), _declared(batch)):
                order = np.argsort(row, kind="stable")
                count = int(row.max()) + 1
                bounds = pa.array(np.searchsorted(row[order], np.arange(count + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("quality").slice(first, count), pa.ListArray.from_arrays(bounds, pa.array(index[order], pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(value[order], pa.float32()))], ["quality", "index", "value"])

    rows = (docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
            .select("text", "n_chars", F.col("quality").cast("int"))
            .mapInArrow(run, "quality int, index array<int>, value array<float>").toArrow())
    pairs = [(np.asarray(i), np.asarray(v, np.float64)) for i, v in zip(
        rows.column("index").to_numpy(), rows.column("value").to_numpy())]
    return FactorisationMachine.fit(pairs, rows.column("quality").to_numpy())


def _batch_scores(batch: pa.RecordBatch, machine: FactorisationMachine) -> np.ndarray:
    scores = np.zeros(batch.num_rows)
    for first, row, index, value in features(batch.column("text"), _declared(batch)):
        count = int(row.max()) + 1
        scores[first: first + count] = machine.scores(row, index, value, count)
    return scores


def keep_good(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """The documents with a score of 0.5 or more, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(batch, machine) >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Score every document (doc_id, text, n_chars): ``held_out``, ``score`` from 0 to 1 and
    ``predicted`` (1 from 0.5 on). A null text is empty and gets a score too, from its
    structure; a null n_chars counts as not declared. Each row is scored on its own;
    labels and other columns are no inputs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_batch_scores(batch, machine))], ["doc_id", "score"])

    return (docs.select("doc_id", "text", "n_chars").mapInArrow(run, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on the labelled documents that are not held out and score the whole corpus."""
    docs = read_table(spark, source_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, source_dir, "labels")))
