"""Laws of the training steps and the fitted ensemble (small member settings)."""

import tempfile
import tracemalloc
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector

from barwright import config
from barwright.plans import models

T0 = datetime(2024, 2, 1)
WIDTH = len(config.FEATURES)


def rows(spark, sizes: dict[int, int], separable: bool = True):
    out, i = [], 0
    for label, n in sizes.items():
        for k in range(n):
            base = float(label * 10) if separable else 0.0
            feats = [base + ((k * 7 + j) % 5) * 0.1 for j in range(WIDTH)]
            out.append(("S", T0 + timedelta(hours=i), feats, label))
            i += 1
    return spark.createDataFrame(out, "symbol STRING, ts TIMESTAMP, features ARRAY<DOUBLE>, signal INT")


def test_vector_helper_roundtrip(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "a ARRAY<DOUBLE>").select(array_to_vector("a").alias("v"))
    assert df.first()["v"].toArray().tolist() == [1.0, 2.0]
