"""Entity spans from BIO tags and box matching on rows built here."""

import numpy as np
import pandas as pd
import pytest
from driftwood.operators.joins import nest_annotations


def test_annotations_nest_and_scale(spark):
    images = spark.createDataFrame([(1, 100, 50), (2, 10, 10)], "image_id long, width int, height int")
    ann = spark.createDataFrame([(1, 7, 10.0, 5.0, 20.0, 10.0, "c", [1.0])],
                                "image_id long, category_id long, x double, y double, w double, h double, "
                                "caption string, keypoints array<double>")
    cats = spark.createDataFrame([(7, "cat")], "category_id long, name string")
    out = {r["image_id"]: r for r in nest_annotations(images, ann, cats).collect()}
    a = out[1]["annotations"][0]
    assert a["category"] == "cat" and a["bbox_normalized"] == [0.1, 0.1, 0.3, 0.3]
    assert out[2]["annotations"] == []
