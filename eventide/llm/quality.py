"""Document quality by ordinal regression on graded ratings.

One weight per hashed feature is shared by all grades; ordered thresholds on the same
score separate the grades (a cumulative-link, or proportional-odds, model).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.llm.stage import arrow_map, batch_limits, keep_batches_small
from eventide.llm.words import SPACE, buffer_of, portions, word_hashes

BUCKETS = 1 << 22
#: Most rated documents that a fit reads; those with the smallest hashes of their ids.
TRAIN_ROWS = 20_000
EPOCHS, RATE, SHRINK = 150, 0.05, 1e-4
#: Megabytes of text that a task takes up at once. It holds them several times over.
BATCH_MB = 2
#: Feature entries that a sum takes up at once.
PART = 1 << 19
#: Features in fewer than one of so many rated documents get no weight.
RARE = 500

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_MARKS = (_BYTES > 32) & (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in range(256)])

_LAYOUT = np.arange(5, dtype=np.int32) * 16


def features(texts: pa.Array) -> list[np.ndarray]:
    """Per text its distinct feature numbers; none for a text without words.

    There is a feature per word and one per beginning of a word (five bytes), which
    inflected forms share. Five more describe the layout: the shares of capitals,
    punctuation and white space, the mean word length and the share of distinct words,
    each as one of 16 steps.
    """
    data, offsets = buffer_of(texts)
    words, bounds = word_hashes(texts)
    stems, _ = word_hashes(texts, prefix=5)
    room = np.uint64(BUCKETS - 80)
    words, stems = (words % room).astype(np.int32) + 80, (stems // room % room).astype(np.int32) + 80
    total, count = np.maximum(np.diff(offsets), 1), np.diff(bounds)
    share = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / total
    shares = np.stack([share(_UPPER), share(_MARKS), share(SPACE), np.minimum(total / np.maximum(count, 1) / 20, 1)], 1)
    out = []
    for a, b, row in zip(bounds[:-1].tolist(), bounds[1:].tolist(), shares):
        own = np.unique(words[a:b])
        if b > a:
            steps = np.minimum(np.sqrt([*row, len(own) / (b - a)]) * 16, 15).astype(np.int32) + _LAYOUT
            own = np.unique(np.concatenate([steps, own, stems[a:b]]))
        out.append(own)
    return out


@dataclass(frozen=True)
class OrdinalModel:
    """``P(grade > k) = sigmoid(score - thresholds[k])``; the score sums feature weights."""

    numbers: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(BUCKETS, np.float32)
        table[self.numbers] = self.weights
        return table

    def tails(self, rows: list[np.ndarray]) -> np.ndarray:
        """``P(grade >= 1), P(grade >= 2), ...`` per row of feature numbers."""
        scores = np.array([self._table[r].sum() for r in rows], np.float64).reshape(-1)
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _thresholds(first: float, gaps: np.ndarray) -> np.ndarray:
    return first + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def fit(rows: list[np.ndarray], grades: np.ndarray, top: int) -> OrdinalModel:
    """Maximise the likelihood of grades 0..``top`` by gradient steps over all rows."""
    n, at = len(rows), np.arange(len(rows))
    share = [(np.sum(grades > k) + 1) / (n + 2) for k in range(top)]
    cuts = np.array([-np.log(p / (1 - p)) for p in share])
    none = np.zeros(0, np.int64)
    if len(np.unique(grades)) < 2:
        return OrdinalModel(none, none.astype(np.float32), cuts)
    flat, owner = np.concatenate(rows).astype(np.int32, copy=False), np.repeat(at.astype(np.int32), [len(r) for r in rows])
    # Sums go over the features in parts, which keeps what they take small.
    parts = lambda: (slice(i, i + PART) for i in range(0, len(flat), PART))
    often = np.zeros(BUCKETS, np.int32)
    for p in parts():
        often += np.bincount(flat[p], minlength=BUCKETS)
    common = often >= max(2, n / RARE)
    del often
    kept = common[flat]
    flat, owner, numbers = flat[kept], owner[kept], np.flatnonzero(common)
    place = np.zeros(BUCKETS, np.int32)
    place[numbers] = np.arange(len(numbers))
    flat, size = place[flat], len(numbers)
    # The parameters: the weights, the first threshold, and the logarithms of the gaps.
    theta = np.concatenate([np.zeros(size), cuts[:1], np.log(np.maximum(np.diff(cuts), 0.1))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, EPOCHS + 1):
        cuts = _thresholds(theta[size], theta[size + 1:])
        score = sum((np.bincount(owner[p], theta[flat[p]], n) for p in parts()), np.zeros(n))
        tails = np.hstack([np.ones((n, 1)), _sigmoid(score[:, None] - cuts), np.zeros((n, 1))])
        above, below = tails[at, grades], tails[at, grades + 1]
        chance = np.maximum(above - below, 1e-9)
        slope = np.zeros((n, top + 2))
        slope[at, grades] -= above * (1 - above) / chance
        slope[at, grades + 1] += below * (1 - below) / chance
        by_cut = np.cumsum(slope.sum(0)[1:-1][::-1])[::-1]  # a cut moves those after it
        by_cut[1:] *= np.exp(theta[size + 1:])
        error = 1 - above - below
        up = np.concatenate([sum((np.bincount(flat[p], error[owner[p]], size) for p in parts()), np.zeros(size)), by_cut]) / n
        up[:size] -= SHRINK * theta[:size]
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up ** 2
        theta += RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return OrdinalModel(numbers, theta[:size].astype(np.float32), _thresholds(theta[size], theta[size + 1:]))


def train_quality(docs: DataFrame, ratings: DataFrame, top: int, id_col: str = "doc_id", text_col: str = "text",
                  max_rows: int = TRAIN_ROWS) -> OrdinalModel:
    """Fit on rated documents; ``ratings`` has ``id_col`` and an integer ``grade``.

    Of more than ``max_rows`` ratings, those with the smallest hashes of their ids are
    used. Their texts become feature numbers on the executors, and one task fits the
    model. Ratings outside 0..``top``, null ones and those without a text are ignored; with
    several ratings for an id the lowest counts. Without two different grades every
    document gets the same score.
    """
    rated = ratings.where(F.col("grade").between(0, top)).groupBy(F.col(id_col).alias("id")).agg(F.min("grade").alias("grade"))
    rated = F.broadcast(rated.orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def prepare(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [row for some in portions(batch.column(1)) for row in features(some)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], names=["grade", "f"])

    def learn(batches):
        grades, rows = [], []
        for b in batches:
            grades.append(b.column(0).to_numpy())
            rows += list(b.column(1).to_numpy(zero_copy_only=False))
        model = fit(rows, np.concatenate([np.zeros(0, np.int64), *grades]).astype(np.int64), top)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes()]) for x in (model.numbers.astype(np.int64), model.weights, model.thresholds)], names=["n", "w", "t"])

    with batch_limits(docs.sparkSession, BATCH_MB):
        rows = arrow_map(texts.join(rated, "id").select("grade", "text"), prepare, "grade int, f array<int>")
        got = rows.repartition(1).mapInArrow(learn, "n binary, w binary, t binary").first()
    if got is None:
        return fit([], np.zeros(0, np.int64), top)
    return OrdinalModel(np.frombuffer(got.n, np.int64), np.frombuffer(got.w, np.float32), np.frombuffer(got.t))


def grade_documents(docs: DataFrame, model: OrdinalModel, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade``, ``tails`` and ``accepted``.

    ``tails[k]`` is the probability of grade ``k + 1`` or better; a document is accepted
    when its last tail, that of the best grade, is at least ``least``. Texts that are
    null or have no words get grade 0 for sure. Columns of ``docs`` that carry one of
    the three names are replaced. The session's Arrow batches stay small from then on.
    """
    keep_batches_small(docs.sparkSession, BATCH_MB)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    session.ship_package(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def tails(texts: pa.Array) -> pa.Array:
        out = []
        for some in portions(texts):
            rows = features(some)
            out += (shared.value.tails(rows) * np.array([len(r) > 0 for r in rows]).reshape(-1, 1)).tolist()
        return pa.array(out, pa.list_(pa.float64()))

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("expected_grade", "tails", "accepted")]
    rated = docs.select(*kept, tails(text_col).alias("tails"))
    return rated.withColumns({
        "expected_grade": F.aggregate("tails", F.lit(0.0), lambda a, b: a + b),
        "accepted": F.element_at("tails", -1) >= least,
    })
