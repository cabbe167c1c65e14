"""Quality classifier: a document's own evidence combined with what its site and path are like.

Two logistic models, for junk and for toxic text, are fitted to labelled documents. Their scores, averaged by site and
by path within a site, give each of these a posterior that is shrunk toward the level above it: the fewer documents a
place has, the more it is taken to be like the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.shared import release_memory, stored

LABELLED_ROWS = 20_000
TELLING_WORDS = 2_000
MIN_DOCUMENTS = 5
MIN_SHARE = 0.002
MIN_DEVIATION = 6.0
LETTERS = regex.compile(r"\p{L}+")


def text_features(text: str | None, weights: dict[str, float]) -> list[float]:
    """What the models see of a text: its telling words, repetition, and make-up."""
    text = text or ""
    words, pieces, lines = LETTERS.findall(text.lower()), text.split(), text.split("\n")
    distinct, n = set(words), max(1, len(words))
    telling = [weights[w] for w in weights.keys() & distinct]
    return [
        max(telling, default=0.0), min(5.0, len(telling)), np.log(n),
        sum(map(eq, words, words[1:])) / n,
        np.log1p(len(distinct)) / np.log1p(n),
        1 - len(set(lines)) / len(lines),
        1 - sum(map(len, words)) / max(1, len(text)),
        pieces.count("|") / max(1, len(pieces)),
        sum(map(text.count, "!?#*$&%{}<>=")) / max(1, len(pieces)),
        sum(map(str.isupper, pieces)) / max(1, len(pieces)),
    ]


@dataclass
class Model:
    """A logistic model over ``text_features`` with the words it looks for."""

    weights: dict[str, float]
    mean: np.ndarray
    scale: np.ndarray
    coefficients: np.ndarray

    def log_odds(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([text_features(t, self.weights) for t in texts]).reshape(len(texts), -1)
        return np.c_[np.ones(len(x)), np.clip((x - self.mean) / self.scale, -8, 8)] @ self.coefficients


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Coefficients, the intercept first, by Newton's method with a ridge penalty."""
    x, w = np.c_[np.ones(len(x)), x], np.zeros(x.shape[1] + 1)
    penalty = np.diag([1e-3, *[ridge] * (x.shape[1] - 1)])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w


def telling_words(labelled: DataFrame, label: str) -> dict[str, float]:
    """Words that documents with ``label`` = 1 use far more often than chance allows, with their shrunk log odds."""
    total = labelled.agg(F.count("*"), F.sum(label)).first()
    rate = (total[1] or 0) / max(1, total[0])
    if not 0 < rate < 1:
        return {}
    words = labelled.select(F.col(label).alias("hit"), F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("word"))
    n, hits = F.col("n"), F.col("hits")
    excess = (hits - n * rate) / F.sqrt(n * rate * (1 - rate))
    found = (words.where("word != ''").groupBy("word").agg(F.count("*").alias("n"), F.sum("hit").alias("hits")).where(n >= max(MIN_DOCUMENTS, MIN_SHARE * total[0]))
             .withColumn("excess", excess).where(F.col("excess") > MIN_DEVIATION)
             .orderBy(F.desc("excess"), "word").limit(TELLING_WORDS).collect())
    return {r["word"]: float(np.log((r["hits"] + rate) / (r["n"] - r["hits"] + 1 - rate) * (1 - rate) / rate)) for r in found}


def fit_models(docs: DataFrame, labels: DataFrame) -> tuple[Model, Model]:
    """Models for junk (``quality`` = 0) and for ``toxic`` text, from at most ``LABELLED_ROWS`` labelled documents.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, quality, toxic``. The rows are a fixed random choice. Half of them find the telling
    words and the other half fit the models, so that words which fit by accident get little weight.
    """
    chosen = (labels.where("doc_id is not null and quality is not null and toxic is not null").select("doc_id", "quality", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "toxic").limit(LABELLED_ROWS))
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                      .select("text", (1 - F.col("quality")).alias("junk"), "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0).alias("words")),
                      "labelled")
    models = []
    for label in ("junk", "toxic"):
        weights = telling_words(labelled.where("words"), label)
        features = F.pandas_udf(lambda texts, weights=weights: pd.Series([text_features(t, weights) for t in texts]), "array<double>")
        rows = labelled.where("not words").select(F.col(label), features("text").alias("x")).toPandas()
        x = np.stack(rows["x"]) if len(rows) else np.zeros((1, len(text_features("", {}))))
        y = rows[label].to_numpy(float) if len(rows) else np.zeros(1)
        mean, scale = x.mean(0), x.std(0) + 1e-6
        models.append(Model(weights, mean, scale, fit_logistic((x - mean) / scale, y)))
    return tuple(models)


def rejection_evidence(models: tuple[Model, Model], text_col: str = "text") -> Column:
    """Probability, from the text alone, that a document is junk or toxic."""
    def score(texts: pd.Series) -> pd.Series:
        release_memory()
        good = np.ones(len(texts))
        for m in models:
            good /= 1 + np.exp(np.clip(m.log_odds(texts.tolist()), -30, 30))
        return pd.Series(1 - good)

    return F.pandas_udf(score, "double")(F.col(text_col))


def shrunk(groups: DataFrame, keys: list[str], above: Column, prefix: str) -> DataFrame:
    """Posterior means of groups with ``n``, ``total`` and ``squares`` of their scores, shrunk toward ``above``.

    The prior weighs as many documents as its own spread over the groups warrants (method of moments): if groups
    differ no more than chance makes them, it outweighs them all.
    """
    within = F.greatest(F.col("squares") / F.col("n") - F.pow(F.col("total") / F.col("n"), 2), F.lit(1e-9))
    spread = groups.select(F.sum(F.col("n") * within).alias("w"), F.sum("n").alias("n"), F.count("*").alias("k"),
                           F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - above, 2)).alias("b")).first()
    noise = (spread["w"] or 0) / max(1, spread["n"] or 0)
    between = max(1e-9, ((spread["b"] or 0) - spread["k"] * noise) / max(1, spread["n"] or 0))
    weight = min(1e9, noise / between + 1)
    return groups.select(*keys, ((F.col("total") + F.lit(weight) * above) / (F.col("n") + F.lit(weight))).alias(prefix))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """``site, path, posterior, overall`` from ``site, path, evidence`` rows, with one partial sum per group and task."""
    sums = lambda df, *keys: df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    paths = stored(sums(scored.select("site", "path", F.lit(1).alias("n"), F.col("evidence").alias("total"),
                                      F.pow("evidence", F.lit(2)).alias("squares")), "site", "path"), "path-scores")
    all_rows = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    sites = shrunk(sums(paths, "site"), ["site"], F.lit(float(all_rows)), "site_posterior").withColumnRenamed("site", "_site")
    nested = stored(paths.join(sites, F.col("site").eqNullSafe(F.col("_site"))).drop("_site"), "site-scores")
    return stored(shrunk(nested, ["site", "path"], F.col("site_posterior"), "posterior").withColumn("overall", F.lit(float(all_rows))), "posteriors")


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def classify(docs: DataFrame, labels: DataFrame, site_col: str = "source", path_col: str = "lang", id_col: str = "doc_id",
             text_col: str = "text", rejection_col: str = "rejection", keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with the probability that each row is junk or toxic in ``rejection_col`` (replaced if it exists).

    Rows above 0.5 are more likely bad than good. A null text counts as empty; null sites and paths are places of their own. Without usable labels
    every document gets the same score. Each text is scored once: the score is written beside the kept columns, and both the places'
    posteriors and the result come from there.
    """
    models = fit_models(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), labels)
    # The rows travel whole in one column, so that theirs can have any names.
    scored = stored(docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col(site_col).alias("site"), F.col(path_col).alias("path"),
                                rejection_evidence(models, text_col).alias("evidence")), "scored")
    places = site_posteriors(scored).select(F.col("site").alias("own_site"), F.col("path").alias("own_path"), "posterior", "overall")
    lift = _log_odds(F.col("posterior")) - _log_odds(F.col("overall"))
    combined = F.coalesce(1 / (1 + F.exp(-(_log_odds(F.col("evidence")) + lift))), F.col("evidence"))
    return (scored.join(places, F.col("site").eqNullSafe(F.col("own_site")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
            .select(F.col("row").withField(rejection_col, combined).alias("row")).select("row.*"))


def without_rejected(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` that ``classify`` takes for neither junk nor toxic, with the columns of ``docs``."""
    free = next(name for i in range(len(docs.columns) + 1) if (name := f"rejection_{i}") not in map(str.lower, docs.columns))
    return classify(docs, labels, rejection_col=free, **columns).where(F.col(free) <= 0.5).drop(free)
