"""Hard negatives for contrastive training, mined through an inverted multi-index.

Each half of a vector has its own codebook, and the two nearest codewords name the cell of a
row. By Cauchy and Schwarz no row of a cell scores higher with an anchor than the scores of
its two codewords plus the anchor's half lengths times the codewords' radii. A heap takes
the cells of an anchor in the order of that bound, and stops where a cell can no longer
change its result: rows of the fitting sample already prove scores above the bound. The
visited cells are then searched exactly, each in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.linking import stored

SCALE = 256
CODEWORDS = 16  # in each half
SAMPLE_ROWS = 4096  # rows that the codebooks are fitted on; every row is indexed
FIT_ROUNDS = 8
BLOCK_ROWS = 16_384
POSITIVES = 5
NEGATIVES = 5
WINDOW = (80, 100)  # percent of the positive's score
SCORES = 1 << 21  # scores held at once


def whole_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, each component floor(256 * x), and
    shorter vectors filled up with zeros."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("vec_id is not null and label is not null").where(finite).select(
        "vec_id", F.struct("label", "embedding").alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    width = usable.select(F.coalesce(F.max(F.size("row.embedding")), F.lit(0))).first()[0]
    scaled = F.transform("row.embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    filled = F.concat(scaled, F.array_repeat(F.lit(0.0), F.lit(width) - F.size("row.embedding")))
    return usable.select("vec_id", F.col("row.label").cast("long").alias("label"), filled.alias("vector")).where(
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < float(1 << 62))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)


def _nearest(points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each point and the distance to it."""
    word = np.argmin((words ** 2).sum(axis=1) - 2 * points @ words.T, axis=1)
    return word, np.sqrt(((points - words[word]) ** 2).sum(axis=1))


def _codebook(points: np.ndarray) -> np.ndarray:
    words = np.unique(points, axis=0)
    words = words[np.linspace(0, len(words) - 1, min(CODEWORDS, len(words))).astype(int)]
    for _ in range(FIT_ROUNDS):
        word, _ = _nearest(points, words)
        words = np.array([points[word == k].mean(axis=0) if (word == k).any() else words[k] for k in range(len(words))])
    return words


class MultiIndex:
    """Two half-space codebooks with their radii, the cells in use and the fitting sample."""

    def __init__(self, sample: list[tuple[int, int, list[float]]]):
        self.ids, self.labels = (np.array([row[k] for row in sample], np.int64) for k in (0, 1))
        self.vectors = np.array([row[2] for row in sample], np.float64)
        self.half = self.vectors.shape[1] // 2
        self.words = [_codebook(part) for part in self.halves(self.vectors)]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def assign(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their cell and the distances from its two codewords."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                (one, near), (two, far) = (_nearest(*x) for x in zip(self.halves(_matrix(batch)), self.words))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(one * len(self.words[1]) + two, pa.int32()), pa.array(near), pa.array(far)],
                    [*batch.schema.names, "cell", "near", "far"])
        return rows.mapInArrow(run, "vec_id long, label long, vector array<double>, cell int, near double, far double")

    def measure(self, indexed: DataFrame) -> None:
        """Learn the number of rows of each cell and the radii; at most one row a cell comes back."""
        cells = indexed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("near").alias("near"), F.max("far").alias("far")).collect()
        self.radii = [np.zeros(len(words)) for words in self.words]
        for cell in cells:
            for radii, word, value in zip(self.radii, divmod(cell.cell, len(self.words[1])), (cell.near, cell.far)):
                radii[word] = max(radii[word], value)
        self.blocks = {cell.cell: -(-cell.rows // BLOCK_ROWS) for cell in cells}

    def visit(self, anchor: np.ndarray, enough: float) -> list[int]:
        """Cells that may hold a row scoring at least ``enough`` with the anchor, best bound first."""
        bounds = [part[0] @ words.T + np.sqrt((part[0] ** 2).sum()) * radii for part, words, radii in
                  zip(self.halves(anchor[None]), self.words, self.radii)]
        slack = 1e-9 * (1 + sum(np.abs(b).max() for b in bounds))  # for rounding
        one, two = (np.argsort(-b, kind="stable") for b in bounds)
        sums = bounds[0][one][:, None] + bounds[1][two][None, :] + slack
        heap, cells = [(-sums[0, 0], 0, 0)], []
        while heap:
            bound, i, j = heapq.heappop(heap)
            if -bound < enough:
                break
            cell = int(one[i]) * len(two) + int(two[j])
            if cell in self.blocks:
                cells.append(cell)
            if j + 1 < len(two):
                heapq.heappush(heap, (-sums[i, j + 1], i, j + 1))
            if not j and i + 1 < len(one):
                heapq.heappush(heap, (-sums[i + 1, 0], i + 1, 0))
        return cells


def _best(scores: np.ndarray, usable: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest usable scores of each row, of equal ones the first."""
    scores = np.where(usable, scores, -np.inf)
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, -count, None]
        row, column = np.nonzero((scores >= least) & usable)
    else:
        row, column = np.nonzero(usable)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[keep], column[keep]


def _windows(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that a negative of each positive may have."""
    return np.ceil(WINDOW[0] * scores / 100), np.floor(WINDOW[1] * scores / 100)


def _search(index: MultiIndex, rows: DataFrame, anchors: DataFrame, enough: Callable, find: Callable, result: str) -> DataFrame:
    """Send each anchor to the blocks of the cells it must visit and ``find`` what they hold.

    ``rows`` are indexed; ``anchors`` has (vec_id, label, vector, wanted), where ``wanted`` is what the anchor
    looks for. ``enough(index, label, vector, id, wanted)`` is a score that its result is proved to reach.
    Within a block the anchors pass by the rows in batches, so any number of them may come."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, wanted = (batch.column(c) for c in ("vec_id", "label", "wanted"))
            for i, vector in enumerate(_matrix(batch)):
                cells = index.visit(vector, enough(index, labels[i].as_py(), vector, ids[i].as_py(), np.array(wanted[i].as_py())))
                places = [(cell, block) for cell in cells for block in range(index.blocks[cell])]
                if places:
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(np.array(x, np.int32)) for x in zip(*places)), pa.array(np.ones(len(places), np.int32)),
                         *(batch.column(c).take(pa.array(np.full(len(places), i))) for c in ("vec_id", "label", "vector", "wanted"))],
                        ["cell", "block", "asks", "vec_id", "label", "vector", "wanted"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, held = None, [], None
        for batch in batches:
            keys = [np.asarray(batch.column(c)) for c in ("cell", "block", "asks")]
            cuts = np.flatnonzero(np.r_[True, np.any([np.diff(k) != 0 for k in keys], axis=0), True])
            for low, high in zip(cuts[:-1], cuts[1:]):
                part, here = batch.slice(low, high - low), (keys[0][low], keys[1][low])
                if here != place:
                    place, parts, held = here, [], None
                if not keys[2][low]:
                    parts.append((np.asarray(part.column("vec_id")), np.asarray(part.column("label")), _matrix(part)))
                    continue
                held = held or [np.concatenate(x) for x in zip(*parts)]
                step = max(1, SCORES // len(held[0]))
                for at in range(0, len(part), step):
                    yield from find(*held, part.slice(at, step))

    asked = anchors.mapInArrow(send, "cell int, block int, asks int, vec_id long, label long, vector array<double>, wanted array<double>")
    placed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.element_at(
        F.create_map(*[F.lit(x) for pair in index.blocks.items() for x in pair]), F.col("cell"))).cast("int")).select(
            "cell", "block", F.lit(0).alias("asks"), "vec_id", "label", "vector", F.array().cast("array<double>").alias("wanted"))
    return (placed.union(asked).repartition("cell", "block").sortWithinPartitions("cell", "block", "asks", "vec_id")
            .mapInArrow(search, result))


def _first(found: DataFrame, keys: list[str], by: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key by falling score, of equal ones by rising id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), by)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, every: int = 100) -> DataFrame:
    """Mine hard negatives for the anchors: the rows whose vec_id is divisible by ``every``.

    ``rows`` has (vec_id, embedding, label); other columns are ignored. Scores are inner products
    of whole numbers, floor(256 * x). An anchor's positives are the 5 other rows of its label
    that score highest. For each, the 5 highest rows of other labels that reach 80 to 100
    percent of the positive's score are returned: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``. Ties go by vec_id; where there are fewer rows,
    all are taken. Rows with a null id or label, or a vector that is null or holds a null or
    non-finite component, take no part; of rows with one id, the smallest by label and vector
    counts. A shorter vector counts as filled up with zeros. Scores are exact up to 2^53; vectors
    so long that a score might not fit 64 bits take no part either.
    """
    usable = stored(whole_vectors(rows), "vectors")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    if not sample:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    index = MultiIndex(sample)
    indexed = stored(index.assign(usable), "multi-index")
    index.measure(indexed)
    anchors = indexed.where(F.col("vec_id") % every == 0).select("vec_id", "label", "vector")

    def known(index: MultiIndex, usable: np.ndarray, scores: np.ndarray, count: int, least: float) -> float:
        """A score that the last of ``count`` results reaches, proved by the sample."""
        scores = scores[usable]
        return float(np.partition(scores, -count)[-count]) if len(scores) >= count else least

    def near_positives(index, label, vector, own, wanted) -> float:
        return known(index, (index.labels == label) & (index.ids != own), index.vectors @ vector, POSITIVES, -np.inf)

    def near_negatives(index, label, vector, own, wanted) -> float:
        scores, other = index.vectors @ vector, index.labels != label
        return min((known(index, other & (scores >= low) & (scores <= high), scores, NEGATIVES, low)
                    for low, high in zip(*_windows(wanted))), default=np.inf)

    def positives(ids, labels, vectors, asks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own, scores = np.asarray(asks.column("vec_id")), _matrix(asks) @ vectors.T
        usable = (np.asarray(asks.column("label"))[:, None] == labels) & (own[:, None] != ids)
        row, column = _best(scores, usable, POSITIVES)
        yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(ids[column]), pa.array(scores[row, column])],
                                         ["anchor_id", "positive_id", "score"])

    def negatives(ids, labels, vectors, asks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own, scores = np.asarray(asks.column("vec_id")), _matrix(asks) @ vectors.T
        other = np.asarray(asks.column("label"))[:, None] != labels
        wanted = asks.column("wanted")
        sizes = wanted.value_lengths().to_numpy()
        starts, values = np.cumsum(sizes) - sizes, wanted.flatten().to_numpy()
        for nth in range(int(sizes.max(initial=0))):
            has = np.flatnonzero(sizes > nth)
            target = values[starts[has] + nth]
            low, high = _windows(target)
            part = scores[has]
            row, column = _best(part, other[has] & (part >= low[:, None]) & (part <= high[:, None]), NEGATIVES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[has][row]), pa.array(target[row]), pa.array(ids[column]), pa.array(part[row, column])],
                ["anchor_id", "positive_score", "negative_id", "score"])

    found = stored(_first(_search(index, indexed, anchors.withColumn("wanted", F.array().cast("array<double>")), near_positives, positives,
                                  "anchor_id long, positive_id long, score double"), ["anchor_id"], "positive_id", POSITIVES), "positives")
    wanted = found.groupBy("anchor_id").agg(F.collect_set("score").alias("wanted"))
    asking = anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "wanted")
    hard = _first(_search(index, indexed, asking, near_negatives, negatives,
                          "anchor_id long, positive_score double, negative_id long, score double"),
                  ["anchor_id", "positive_score"], "negative_id", NEGATIVES)
    return found.withColumnRenamed("score", "positive_score").drop("rank").join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id",
        F.col("positive_score").cast("long"), F.col("score").cast("long").alias("negative_score"))
