"""Toxicity scores from Kneser-Ney language models of toxic and of ordinary documents.

One character model reads toxic documents, the other ordinary ones. Each predicts
the letters of a word from up to seven letters before, so a spelling never seen
still shares its beginning with known words. Where a model has no evidence it
backs off to continuation counts that both share, and the models then agree.
A text is judged by its log-likelihoods under both models, compared per word.

Harmless words can form a toxic expression. Two further models of the same kind
therefore predict each word from the one before, and the expression that speaks
most for the toxic one counts too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import held_out, join_small, new_work_dir, stored, text_batches

ORDER = 8
DISCOUNT = 0.75
SAMPLE_DOCUMENTS = 5_000
MIN_DOCUMENTS = 2
MIN_EXPRESSION_DOCUMENTS = 5
CACHED_WORDS = 400_000
MEASURES = "toxic int, words double, word double, expression double"
LETTERS = re.compile(r"[^\W\d_]+")


class WordRatios(dict):
    """Log-likelihood ratio of words, toxic against ordinary, worked out when a word is first looked up.

    ``expressions`` holds the ratio of known word pairs.
    """

    def __init__(self, grams: dict[str, float], contexts: dict[str, float], expressions: dict[tuple[str, str], float]):
        super().__init__()
        self.grams, self.contexts, self.expressions = grams, contexts, expressions

    def __missing__(self, word: str) -> float:
        text, value = f"^{word}$", 0.0
        for end in range(2, len(text) + 1):
            gram = text[max(0, end - ORDER) : end]
            ratio = self.grams.get(gram)
            value += self.contexts.get(gram[:-1], 0.0) if ratio is None else ratio
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value
        return value

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Mean ratio per word, that of the second most toxic word (one odd word is no evidence), and of the most toxic expression."""
        words = LETTERS.findall((text or "").lower())
        values = np.array(list(map(self.__getitem__, words)) or [0.0])
        expression = max(map(self.expressions.get, zip(words, words[1:]), repeat(0.0)), default=0.0)
        return float(values.mean()), float(np.partition(values, -2)[-2] if len(values) > 1 else min(values[0], 0.0)), max(expression, 0.0)


def fit_ratios(counts: list[tuple[str | tuple, int, int]]) -> tuple[dict, dict]:
    """Log-likelihood ratios of grams and of contexts from ``(gram, toxic count, ordinary count)`` of the highest order.

    A gram is a text of letters or a tuple of words. The ratio of a context is that
    of any symbol never seen after it.
    """
    followers = defaultdict(lambda: [0, 0, 0, 0])
    shared = defaultdict(set)
    for gram, *by_class in counts:
        entry = followers[gram[:-1]]
        for k, n in enumerate(by_class):
            entry[k] += n
            entry[2 + k] += n > 0
        for start in range(1, len(gram)):
            shared[gram[start:]].add(gram[start - 1])
    continuations = {gram: len(left) for gram, left in shared.items()}
    totals = defaultdict(lambda: [0, 0])
    for gram, n in continuations.items():
        totals[gram[:-1]][0] += n
        totals[gram[:-1]][1] += 1
    alphabet = max((kinds for context, (_, kinds) in totals.items() if not context), default=1)

    def backoff(gram) -> float:
        chance = 1.0 / alphabet
        for start in range(len(gram) - 1, -1, -1):
            part = gram[start:]
            total, kinds = totals.get(part[:-1], (0, 0))
            if total:
                chance = (max(continuations.get(part, 0) - DISCOUNT, 0.0) + DISCOUNT * kinds * chance) / total
        return chance

    def left_over(context, k: int) -> float:
        n, kinds = followers[context][k], followers[context][2 + k]
        return DISCOUNT * kinds / n if n else 1.0

    contexts = {context: log(left_over(context, 0)) - log(left_over(context, 1)) for context in list(followers)}
    grams = {}
    for gram, *by_class in counts:
        context, lower = gram[:-1], backoff(gram[1:])
        chance = [(max(n - DISCOUNT, 0.0) / followers[context][k] if n else 0.0) + left_over(context, k) * lower for k, n in enumerate(by_class)]
        grams[gram] = log(chance[0]) - log(chance[1])
    return grams, contexts


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, centre and scale of a lightly regularised logistic curve with balanced classes."""
    centre, scale = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack(((features - centre) / scale, np.ones(len(features))))
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())) * len(labels)
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.01] * (x.shape[1] - 1) + [1e-6]) * len(labels) / 10
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (balance * (chance - labels)) + ridge @ weights
        curve = (x * (balance * chance * (1 - chance))[:, None]).T @ x + ridge
        weights = weights - np.linalg.solve(curve, slope)
    return weights, centre, scale


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    Both models learn from at most ``sample`` labelled documents per class, taken by
    a hash of their id and never from the held-out third. A fifth of the sample only
    calibrates the score. Words and pairs of words count once per document; words of a
    single document are left to the shared counts, and so are pairs of fewer than
    ``MIN_EXPRESSION_DOCUMENTS``. Texts without letters, null and empty ones score as texts
    whose words are equally likely under both models. Without labels of both classes
    every score is 0.
    """
    folder = new_work_dir(docs, "toxicity")
    marks = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = stored(marks.where("toxic = 1").orderBy(order, "doc_id").limit(sample)
                    .unionByName(marks.where("toxic = 0").orderBy(order, "doc_id").limit(sample)), folder, "sample")
    texts = stored(join_small(docs.select("doc_id", "text").where("text is not null"), chosen, "doc_id", "inner")
                   .withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0), folder, "texts")

    learned = texts.where("not calibrates").select("toxic", F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)).alias("words"))

    def documents_with(terms, least: int) -> DataFrame:
        return (learned.select("toxic", F.explode(F.array_distinct(terms)).alias("word"))
                .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
                .where(F.col("toxic") + F.col("ordinary") >= least))

    words = documents_with(F.col("words"), MIN_DOCUMENTS)
    rest = F.greatest(F.size("words") - 1, F.lit(0))
    following = F.zip_with(F.slice("words", F.lit(1), rest), F.slice("words", F.lit(2), rest), lambda a, b: F.concat_ws(" ", a, b))
    pairs = documents_with(following, MIN_EXPRESSION_DOCUMENTS).toPandas()
    marked = words.withColumn("word", F.concat(F.lit("^"), "word", F.lit("$")))
    ends = F.explode(F.sequence(F.lit(2), F.length("word"))).alias("end")
    grams = (marked.select("word", "toxic", "ordinary", ends)
             .select(F.substring("word", F.greatest(F.col("end") - ORDER, F.lit(0)) + 1, F.least(F.col("end"), F.lit(ORDER))).alias("gram"), "toxic", "ordinary")
             .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    table = grams.toPandas()
    counted = lambda names, table: list(zip(names, table["toxic"].astype(int), table["ordinary"].astype(int)))
    letters, contexts = fit_ratios(counted(table["gram"], table))
    expressions, _ = fit_ratios(counted([tuple(pair.split(" ")) for pair in pairs["word"]], pairs))
    shared = docs.sparkSession.sparkContext.broadcast((letters, contexts, expressions))

    measured = text_batches(texts.where("calibrates").select("toxic", "text")).mapInArrow(_measure(shared), MEASURES).toPandas()
    if measured["toxic"].nunique() < 2:
        measured = text_batches(texts.select("toxic", "text")).mapInArrow(_measure(shared), MEASURES).toPandas()
    curve = None
    if measured["toxic"].nunique() == 2:
        curve = fit_logistic(measured[["words", "word", "expression"]].to_numpy(), measured["toxic"].to_numpy())
    rows = text_batches(docs.select("doc_id", held_out().alias("held_out"), "text"))
    return rows.mapInArrow(_score(shared, curve, threshold), "doc_id long, held_out boolean, score double, predicted int")


def _measure(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WordRatios(*shared.value)
        for batch in batches:
            values = np.array([model.features(text) for text in batch.column("text").to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), *map(pa.array, values.T.copy())], ["toxic", "words", "word", "expression"])
    return run


def _score(shared, curve, threshold: float):
    def chance(features: tuple[float, ...]) -> float:
        weights, centre, scale = curve
        value = float(np.dot((np.array(features) - centre) / scale, weights[:-1]) + weights[-1])
        return 1 / (1 + exp(-max(-30.0, min(30.0, value))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WordRatios(*shared.value)
        for batch in batches:
            scores = [chance(model.features(text)) if curve else 0.0 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("held_out"), pa.array(scores, pa.float64()),
                 pa.array([int(s >= threshold) for s in scores], pa.int32())], ["doc_id", "held_out", "score", "predicted"])
    return run
