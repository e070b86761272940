"""Learnt quality score: random Fourier features, ridge regression, isotonic calibration.

Each text becomes a few statistics (shares of character kinds, word lengths,
repetition).  Random cosines of the statistics approximate a Gaussian kernel,
so a ridge regression on them is a smooth non-linear classifier.  Its normal
equations are sums over rows: partitions add up their own and the driver solves
one small system.  Labelled rows left out of the fit turn the raw score into a
probability by isotonic regression.

The model learns from at most ``SAMPLE`` rows of each label; every text is
scored whole.

Defined results for odd rows: a null text counts as empty, and an empty text
gets a score like any other; labels that are null or contradict each other for
one id count by their mean; with no usable labels every score is 0.5; an empty
table gives an empty result.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import bounded_sample, stored

#: Labelled rows of each label that the model may learn from.
SAMPLE = 30_000
#: One labelled row in this many calibrates instead of fitting.
HELD_BACK = 4
FEATURES = 400
#: Width of the kernel in standard deviations of the statistics, and the ridge per row.
WIDTH = 3.0
RIDGE = 1e-4
#: Partitions that the normal equations are summed in.
SUMS = 8

_KINDS = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "stop": b".,;:?",
    "shout": b"!",
    "symbol": b"#*$%&<>@=^~_+",
    "bar": b"|/\\",
    "bracket": b"()[]{}\"'",
    "line": b"\n",
    "wide": range(128, 256),
}
_MEMBERS = np.array([[b in kind for kind in _KINDS.values()] for b in range(256)], dtype=float)
STATISTICS = len(_KINDS) + 6


def statistics(text: str | None) -> np.ndarray:
    """The statistics of one text; shares are damped so that short texts stay near the middle."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [x for x in data.split(b"\n") if x]
    n = len(words)
    kinds = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ _MEMBERS
    twins = sum(map(operator.eq, words, words[1:]))
    letters = kinds[0] + kinds[1]
    return np.concatenate(
        [
            np.log1p(10 * kinds / (n + 5)),
            [
                np.log1p(n),
                kinds[0] / (letters + 20),
                (len(data) + 30) / (n + 5) / 10,
                len(set(words)) / (n + 1),
                np.log1p(20 * twins / (n + 5)),
                1 - len(set(lines)) / len(lines) if lines else 0.0,
            ],
        ]
    )


def text_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with ``statistics`` (array of double) in place of its text."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    keep = [F.col(f"`{c}`") for c in df.columns if c not in (text_col, "statistics")]
    return df.select(*keep, measured(text_col).alias("statistics"))


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(20)
        turns = random.normal(scale=1 / WIDTH, size=(STATISTICS, FEATURES))
        scaled = np.clip((rows - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ turns + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated chance of label 1."""
        if self.steps is None:
            return np.full(len(rows), 0.5)
        return np.clip(np.interp(self.features(rows) @ self.weights, *self.steps), 0, 1)


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps closest to ``label`` in squares, by pooling neighbours that fall: their centres and levels."""
    order = np.argsort(raw, kind="stable")
    pools: list[list[float]] = []
    for x, y in zip(raw[order].tolist(), label[order].tolist(), strict=True):
        pools.append([x, y, 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            x_sum, y_sum, n = pools.pop()
            pools[-1] = [pools[-1][0] + x_sum, pools[-1][1] + y_sum, pools[-1][2] + n]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, STATISTICS))


def fit_quality(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """Learn ``label_col`` of ``labels`` from the statistics of the rows with the same id."""
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.avg(label_col).alias("label"))
    rows = measured.join(known, id_col).select("statistics", "label", (F.col("label") >= 0.5).alias("side"), F.xxhash64(F.col(id_col), F.lit(5)).alias("order"))
    sample = stored(bounded_sample(rows.withColumn("key", F.col("order")), "side", SAMPLE, F.col("order")).repartition(SUMS, "key"), "labelled")
    fitted = F.pmod(F.xxhash64("key"), F.lit(HELD_BACK)) != 0
    scale = sample.select(F.posexplode("statistics").alias("k", "x")).groupBy("k").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).orderBy("k").collect()
    if not scale:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1))
    model = QualityModel(np.array([r["m"] for r in scale]), np.array([max(r["s"], 0.02) for r in scale]), np.zeros(FEATURES + 1))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        square, right, n = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1), 0
        for batch in batches:
            z = model.features(_matrix(batch["statistics"]))
            square, right, n = square + z.T @ z, right + z.T @ batch["label"].to_numpy(), n + len(batch)
        yield pd.DataFrame({"square": [square.tobytes()], "right": [right.tobytes()], "n": [n]})

    sums = sample.filter(fitted).select("statistics", "label").coalesce(SUMS).mapInPandas(summed, "square binary, right binary, n long").collect()
    square = sum(np.frombuffer(r["square"]) for r in sums).reshape(FEATURES + 1, -1)
    n = sum(r["n"] for r in sums)
    model.weights = np.linalg.solve(square + RIDGE * max(n, 1) * np.eye(FEATURES + 1), sum(np.frombuffer(r["right"]) for r in sums))
    spare = sample.filter(~fitted).select("statistics", "label").toPandas()
    if len(spare):
        model.steps = isotonic(model.features(_matrix(spare["statistics"])) @ model.weights, spare["label"].to_numpy(dtype=float))
    return model


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with ``score`` (0 to 1) in place of its statistics."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(_matrix(rows)))

    keep = [F.col(f"`{c}`") for c in measured.columns if c not in ("statistics", "score")]
    return measured.select(*keep, scored("statistics").alias("score"))
