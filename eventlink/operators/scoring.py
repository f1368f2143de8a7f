"""Scoring candidate pairs instead of ranking them by time alone.

* :func:`train_link_scorer` fits a logistic regression (Spark ML, trained on
  the executors) on pairs around arrivals whose link is confirmed by an equal
  key; the linked pair is the positive and the arrival's other nearby
  attendances are negatives.
* :func:`fellegi_sunter` estimates match and non-match agreement
  probabilities per field with expectation-maximisation, unsupervised. The
  pairs are first reduced to counts per agreement pattern, a table of at most
  ``3 * 3 * 3 * 3`` rows, so the iterations run on that small table and the
  resulting weights are joined back to every pair.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlink.operators.linkage import GAP, NEAR_TIME_TOLERANCE
from eventlink.operators.sizing import cut

# Agreement of identifiers is left out: training links were found by it, and the
# pairs to be scored have none.
FEATURES = ["abs_gap", "signed_gap", "main_trust", "ambulance_mode"]


def pair_features(pairs: DataFrame, main_trust: str) -> DataFrame:
    """Adds the numeric features of a pair; ``pairs`` carry both sides' linkage columns and times (``at_a``, ``at_c`` in microseconds)."""
    signed = (F.col("at_c") - F.col("at_a")) / 1e6 / NEAR_TIME_TOLERANCE
    return pairs.withColumns(
        {
            "abs_gap": F.abs(signed),
            "signed_gap": signed,
            "main_trust": F.coalesce((F.col("conveying_ambulance_trust") == main_trust).cast("double"), F.lit(0.0)),
            "ambulance_mode": F.coalesce((F.col("arrival_mode_mnemonic") == "Ambulance").cast("double"), F.lit(0.0)),
        }
    )


def train_link_scorer(training: DataFrame, label: str = "label"):
    """A fitted pipeline (features -> logistic regression) predicting ``label``.

    Equal rows are counted and weigh as much as their number. With times in whole
    seconds a few thousand rows are left to fit, however many pairs there are.
    """
    counted = cut(training.groupBy(*FEATURES, label).agg(F.count(F.lit(1)).cast("double").alias("n")))
    rows, squares = counted.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0.0))).first()
    # Features are scaled by their deviation, which comes out larger for weighted rows than for the rows themselves.
    same_scale = (rows - squares / max(rows, 1.0)) / max(rows - 1, 1.0)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=label, weightCol="n", maxIter=100, regParam=0.01 * same_scale)
    return Pipeline(stages=[assembler, model]).fit(counted)


def score(model, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``score``: the model's probability that the pair is a true link.

    The fitted weights are applied as a column expression, which needs no feature vector for each pair.
    """
    fitted = model.stages[-1]
    weighted = sum(F.col(name) * float(weight) for name, weight in zip(FEATURES, fitted.coefficients, strict=True))
    return pairs.withColumn("score", 1 / (1 + F.exp(-(weighted + F.lit(float(fitted.intercept))))))


def agreement_levels(pairs: DataFrame, main_trust: str) -> DataFrame:
    """Per pair, the agreement level (0 disagree, 1 agree, 2 missing) of call, vehicle, time band and trust."""

    def level(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | b.isNull(), 2).when(a == b, 1).otherwise(0)

    gap = F.col(GAP)
    return pairs.withColumns(
        {
            "f_call": level(F.col("amb_call_number"), F.col("cleaned_call_id")),
            "f_vehicle": level(F.col("vehicle_callsign"), F.col("cleaned_vehicle_id")),
            "f_time": F.when(gap <= 300, 1).when(gap <= 900, 2).otherwise(0),
            "f_trust": F.when(F.col("conveying_ambulance_trust").isNull(), 2)
            .when(F.col("conveying_ambulance_trust") == main_trust, 1)
            .otherwise(0),
        }
    )


FIELDS = ["f_call", "f_vehicle", "f_time", "f_trust"]


def fellegi_sunter(pairs: DataFrame, spark: SparkSession, iterations: int = 200, prior: float = 0.1) -> DataFrame:
    """Match weight and probability per agreement pattern, estimated by EM on the pattern counts.

    Returns one row per observed pattern: the four levels, ``n``,
    ``match_weight`` (log2 of the likelihood ratio) and ``match_probability``.
    """
    counts = pairs.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n")).collect()
    if not counts:
        return spark.createDataFrame([], ", ".join(f"{f} int" for f in FIELDS) + ", n long, match_weight double, match_probability double")
    pat = np.array([[r[f] for f in FIELDS] for r in counts], dtype=int)
    n = np.array([r["n"] for r in counts], dtype=float)
    levels = 3
    m = np.full((len(FIELDS), levels), 1.0 / levels)
    u = np.full((len(FIELDS), levels), 1.0 / levels)
    m[:, 1], m[:, 0] = 0.8, 0.1
    u[:, 1], u[:, 0] = 0.1, 0.8
    p = prior
    for _ in range(iterations):
        lm = np.prod([m[k, pat[:, k]] for k in range(len(FIELDS))], axis=0)
        lu = np.prod([u[k, pat[:, k]] for k in range(len(FIELDS))], axis=0)
        g = p * lm / (p * lm + (1 - p) * lu)
        p = float(np.clip((g * n).sum() / n.sum(), 1e-6, 1 - 1e-6))
        for k in range(len(FIELDS)):
            for v in range(levels):
                sel = pat[:, k] == v
                m[k, v] = ((g * n)[sel].sum() + 1e-9) / ((g * n).sum() + levels * 1e-9)
                u[k, v] = (((1 - g) * n)[sel].sum() + 1e-9) / (((1 - g) * n).sum() + levels * 1e-9)
    lm = np.prod([m[k, pat[:, k]] for k in range(len(FIELDS))], axis=0)
    lu = np.prod([u[k, pat[:, k]] for k in range(len(FIELDS))], axis=0)
    post = p * lm / (p * lm + (1 - p) * lu)
    rows = [
        (*[int(x) for x in pat[i]], int(n[i]), float(math.log2(lm[i] / lu[i])), float(post[i])) for i in range(len(n))
    ]
    schema = ", ".join(f"{f} int" for f in FIELDS) + ", n long, match_weight double, match_probability double"
    return spark.createDataFrame(rows, schema)
