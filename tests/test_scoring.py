"""Pairs for scoring, and the scorer fitted on counted rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from eventlink.operators.scoring import FEATURES, score, train_link_scorer

BASE = dt.datetime(2024, 3, 1, 8, 0)


def test_scorer_on_counted_rows_equals_one_on_all_rows(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(400):  # few distinct gaps, so that most rows repeat
        gap = rnd.randrange(-5, 6) / 5
        rows.append((abs(gap), gap, float(rnd.random() < 0.7), float(rnd.random() < 0.5), float(rnd.random() < 0.8 - 0.6 * abs(gap))))
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in [*FEATURES, "label"]))
    plain = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(maxIter=100, regParam=0.01)
    ]).fit(df).transform(df)
    want = {tuple(r[n] for n in FEATURES): r["p"] for r in plain.withColumn("p", vector_to_array("probability")[1]).collect()}
    got = score(train_link_scorer(df), df).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["score"] == pytest.approx(want[tuple(r[n] for n in FEATURES)], rel=1e-5)
