"""Toxicity as the contrast between the two language models of :mod:`leadgrid.llm.kneser_ney`."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.llm.kneser_ney import LanguageModels, fit_language_models
from leadgrid.llm.tables import get_labelled_texts
from leadgrid.sources.scratch import workspace


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, and the logistic curve that turns their log-likelihood ratio into a score."""

    languages: LanguageModels
    slope: float
    intercept: float


def fit_toxicity(
    examples: DataFrame,
    labels: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "label",
    discount: float = 0.75,
    min_ratio: float = 4.0,
    min_evidence: float = 3.0,
) -> ToxicityModel:
    """Count both models, and fit the curve, on all distinct whole texts labelled 1 for toxic or 0.

    The label is a column of the ``labels`` table, matched by id, or else of ``examples``. Rows with any other label,
    or none, are left out. An expression tells the classes apart if there are ``min_evidence`` nats of evidence that one
    of them uses it over ``min_ratio`` times as often. If a class has no example, every text gets the same score, which
    is 0.5 without any example. The model's tables last as long as the application.
    """
    with workspace(examples.sparkSession) as keep:
        texts = keep(
            get_labelled_texts(
                examples, labels, id_col=id_col, text_col=text_col, label_col=label_col
            )
        )
        languages = fit_language_models(
            texts, discount=discount, min_ratio=min_ratio, min_evidence=min_evidence
        )
        ratios = keep(
            languages.with_ratio(texts, "text", lambda ratio: {"ratio": ratio}).drop(
                "text"
            )
        )
        return ToxicityModel(languages, *_fit_platt_scaling(ratios))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add each whole text's ``score`` from 0 to 1, ``predicted`` (1 from ``threshold`` on) and ``log_ratio``.

    A null text is empty and scores like a text without any telling expression. Each row is scored by itself, so
    repeated rows and null keys pass through. Other columns are kept; those three are replaced.
    """

    def verdict(log_ratio: Column) -> dict[str, Column]:
        score = 1 / (1 + F.exp(-(model.slope * log_ratio + model.intercept)))
        return {
            "score": score,
            "predicted": (score >= threshold).cast("int"),
            "log_ratio": log_ratio,
        }

    return model.languages.with_ratio(docs, text_col, verdict)


def _fit_platt_scaling(ratios: DataFrame) -> tuple[float, float]:
    """Slope and intercept by Platt's method, whose softened targets keep them finite if the classes do not overlap.

    Both classes weigh the same, so the score does not depend on how many examples each one has. Each Newton step
    takes six sums over all rows of the stored table of ``ratio`` and ``label``.
    """
    ratio, toxic = F.col("ratio"), F.col("label") == 1
    positives, negatives = ratios.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    if not (positives and negatives):
        return 0.0, math.log((positives + 1) / (negatives + 1))
    target = F.when(toxic, (positives + 1) / (positives + 2)).otherwise(
        1 / (negatives + 2)
    )
    weight = F.when(toxic, 1 / positives).otherwise(1 / negatives)
    logit = F.col("logit")
    softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    score = F.exp(logit - softplus)
    error = score - target
    variance = score * (1 - score)
    terms = (
        softplus - target * logit,
        error * ratio,
        error,
        variance * ratio * ratio,
        variance * ratio,
        variance,
    )
    sums = [F.sum(weight * term) for term in terms]

    def loss_and_step(curve: np.ndarray) -> tuple[float, np.ndarray]:
        slope, intercept = curve.tolist()
        totals = (
            ratios.withColumn("logit", slope * ratio + intercept).agg(*sums).first()
        )
        loss, *gradient, in_slope, mixed, in_intercept = totals
        return (
            loss,
            np.linalg.lstsq(
                [[in_slope, mixed], [mixed, in_intercept]], gradient, rcond=1e-12
            )[0],
        )

    curve = np.zeros(2)
    loss, step = loss_and_step(curve)
    for _ in range(100):
        if np.abs(step).max() < 1e-6:
            curve -= step
            break
        next_loss, next_step = loss_and_step(curve - step)
        # The order of a distributed sum varies, so a rise within rounding is no sign of a step too long.
        if next_loss > loss + 1e-12:
            step /= 2
        else:
            curve, loss, step = curve - step, next_loss, next_step
    return float(curve[0]), float(curve[1])
