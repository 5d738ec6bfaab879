"""Document quality learned from preferences between documents.

In the Bradley-Terry model the better of two documents wins with a probability
that is logistic in the difference of their scores.  Scores are linear in text
features, so learning is a logistic loss on feature differences of labelled
pairs.  The decision threshold is a quantile of the learned scores: the share
of poor documents among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.llm.common import remainder_of_id, stored, table, utf8
from latepanes.session import ship_package

#: Preference pairs that a small set of labelled rows gives; a larger one gives at
#: least one for each row.
PAIRS = 50_000
#: Rows of the rarer class that a group of labelled rows has; pairs are made in groups.
GROUP = 5_000
#: Scores that are sorted at once to find the threshold.
SORTED = 10_000
SEED = 17
#: The probability that a score at the threshold gets.
THRESHOLD = 0.3
HELD_OUT_OF = 5

UPPER_CASE = bytes(range(0x41, 0x5B))
LETTERS = UPPER_CASE + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
DIGITS = bytes(range(0x30, 0x3A))
STOPS = b".,;:?"
FEATURES = (
    "log_words", "word_bytes", "capitals", "letters", "digits", "stops", "exclamations",
    "other_marks", "bars", "distinct_words", "distinct_pairs", "stutters", "distinct_lines", "words_per_line",
)


def features(text: bytes) -> list[float]:
    """The values of FEATURES, each defined for an empty text too."""
    size, words, lines = len(text), text.split(), text.split(b"\n")
    count = lambda chars: size - len(text.translate(None, chars))
    n, some = len(words), max(1, size - text.count(b" "))
    letters, digits, stops, shouts, bars = count(LETTERS), count(DIGITS), count(STOPS), text.count(b"!"), text.count(b"|")
    spaces = size - len(b"".join(words))
    return [
        np.log1p(n),
        (size - spaces) / max(1, n),
        count(UPPER_CASE) / max(1, letters),
        letters / some,
        digits / some,
        stops / some,
        shouts / some,
        max(0, size - spaces - letters - digits - stops - shouts - bars) / some,
        bars / some,
        len(set(words)) / n if n else 1,
        len(set(zip(words, words[1:]))) / (n - 1) if n > 1 else 1,
        sum(map(eq, words, words[1:])) / max(1, n),
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
    ]


@dataclass(frozen=True)
class Ranking:
    """A fitted model: features are centred, scaled and limited to a few
    deviations, so that one odd value can't decide alone."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, values: np.ndarray) -> np.ndarray:
        return np.clip((values - self.centre) / self.scale, -5, 5) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        """From 0 to 1; the threshold's raw score gives THRESHOLD."""
        shifted = self.raw(values) - self.threshold + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


def preference_pairs(values: np.ndarray, better: np.ndarray, times: int) -> np.ndarray:
    """Feature differences of pairs of a better and a poorer row; each row is in
    ``times`` pairs at least."""
    draw, sides = np.random.default_rng(SEED), []
    rows = max(better.sum(), (~better).sum())
    for side in (better, ~better):
        turns = [np.resize(draw.permutation(np.flatnonzero(side)), rows) for _ in range(times)]
        sides.append(values[np.concatenate(turns)])
    return sides[0] - sides[1]


def summed(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``measure`` makes of each group's features and labels."""

    def of_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        values = group["values"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
        sums = measure(values, group["quality"].to_numpy() == 1)
        return pa.table({"at": np.arange(sums.size), "value": sums.ravel().astype(float)})

    sums = rows.groupBy("group").applyInArrow(of_group, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(sums.collect())])


def fit_weights(rows: DataFrame, centre: np.ndarray, scale: np.ndarray, times: int) -> np.ndarray:
    """Newton's method on the pairs of all groups."""
    width = len(FEATURES)
    weights = np.zeros(width)
    for _ in range(25):

        def slopes(values: np.ndarray, better: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            if better.all() or not better.any():
                return np.zeros((width + 1, width + 1))
            differences = preference_pairs(np.clip((values - centre) / scale, -5, 5), better, times)
            losing = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
            sums = np.zeros((width + 1, width + 1))
            sums[0, 0], sums[0, 1:] = len(differences), differences.T @ losing
            sums[1:, 1:] = (differences * (losing * (1 - losing))[:, None]).T @ differences
            return sums

        sums = summed(rows, slopes).reshape(width + 1, width + 1)
        penalty = 1e-3 * max(1, sums[0, 0])
        step = np.linalg.solve(sums[1:, 1:] + penalty * np.eye(width), sums[0, 1:] - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def smallest(scores: DataFrame, places: tuple[int, int]) -> list[float]:
    """The scores at two neighbouring ``places`` (from 0) of their order, found by
    counting ever narrower ranges."""
    found = []
    for place in places:
        rest = scores
        while True:
            lo, hi, count = rest.agg(F.min("score"), F.max("score"), F.count("*")).first()
            if count <= SORTED or lo == hi:
                found.append(lo if lo == hi else sorted(row.score for row in rest.collect())[place])
                break
            span = F.floor((F.col("score") - lo) / (hi - lo) * 1000)
            for row in sorted(rest.groupBy(span.alias("span")).count().collect()):
                if place < row["count"]:
                    break
                place -= row["count"]
            rest = rest.where(span == row.span)
    return found


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on all labelled documents outside the held-out fifth.

    ``labels`` has doc_id and quality, 1 for good and 0 for poor; other and
    null values are left out.  Without rows of both kinds there is nothing to
    prefer: all weights are zero and every document scores the same.
    """
    ship_package(docs.sparkSession)
    usable = labels.where(F.col("quality").isin(0, 1) & (remainder_of_id("doc_id", HELD_OUT_OF) != 0))
    usable = usable.select("doc_id", "quality").distinct()
    # Features are taken where texts are read, so that no text is shuffled.
    rows = stored(docs.select("doc_id", text_features("text").alias("values")).join(usable, "doc_id"))
    counts = {row.quality: row["count"] for row in rows.groupBy("quality").count().collect()}
    poor, good, width = counts.get(0, 0), counts.get(1, 0), len(FEATURES)
    if not poor or not good:
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), -3.0 if good else 3.0)
    group = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, min(poor, good) // GROUP)))
    rows = stored(rows.withColumn("group", group).repartition("group"))
    moments = [F.struct(F.avg(F.col("values")[i]).alias("mean"), F.stddev_pop(F.col("values")[i]).alias("sd")) for i in range(width)]
    centre, scale = np.array(rows.agg(F.array(*moments)).first()[0], float).T
    scale = scale + 1e-9
    weights = fit_weights(rows, centre, scale, max(1, round(PAIRS / max(poor, good))))
    fitted = Ranking(centre, scale, weights, 0.0)

    @F.arrow_udf("double")
    def raw(values: pa.Array) -> pa.Array:
        return pa.array(fitted.raw(values.flatten().to_numpy().reshape(-1, width)))

    # As many labelled rows lie below the threshold as are poor.
    return replace(fitted, threshold=float(np.mean(smallest(stored(rows.select(raw("values").alias("score"))), (poor - 1, poor)))))


def text_features(text: str):
    @F.arrow_udf("array<double>")
    def measure(batch: pa.Array) -> pa.Array:
        return pa.array([features(data) for data in utf8(batch)], pa.list_(pa.float64()))

    return measure(text)


def quality_score(text: str, ranking: Ranking):
    """Column of scores from 0 to 1 of a text column; null is scored as empty."""

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        values = np.array([features(data) for data in utf8(batch)], float).reshape(-1, len(FEATURES))
        return pa.array(ranking.score(values))

    return score(text)


def keep_preferred(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """The rows of ``docs`` that reach the threshold, with all their columns."""
    return docs.where(quality_score("text", ranking) >= THRESHOLD)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = table(spark, data_dir, "documents")
    ranking = learn_ranking(docs, table(spark, data_dir, "labels"))
    held_out = remainder_of_id("doc_id", HELD_OUT_OF) == 0
    return docs.select("doc_id", held_out.alias("held_out"), quality_score("text", ranking).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
