"""Held-out accuracy and odd rows of the two text classifiers."""

import os

import numpy as np
import pytest

from degreegrid.llm.jobs import document_quality, document_toxicity
from degreegrid.llm.labelled import DECISION_AT, calibrate, sigmoid
from degreegrid.llm.quality import score_quality, train_quality
from degreegrid.llm.toxicity import score_toxicity, train_toxicity
from degreegrid.runtime import read_table

LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(("job", "label", "least"), [(document_quality, "quality", 0.98), (document_toxicity, "toxic", 0.85)])
def test_both_classes_are_told_apart_on_held_out_rows(spark, data_dir, job, label, least):
    tables = os.path.join(data_dir, "sf0.1")
    scored = job(spark, tables).where("held_out").join(read_table(spark, tables, "labels"), "doc_id")
    rows = scored.select("predicted", label).collect()
    for value in (0, 1):
        hits = [r.predicted == value for r in rows if r[label] == value]
        assert np.mean(hits) >= least


def test_best_cut_lands_on_the_decision_threshold():
    margins, y = np.array([-3.0, -2.0, -1.0, 2.0, 3.0]), np.array([0, 0, 0, 1, 1])
    slope, offset = calibrate(margins, y)
    assert ((sigmoid(slope * margins + offset) >= DECISION_AT) == (y == 1)).all()


@pytest.mark.parametrize(("train", "score"), [(train_quality, score_quality), (train_toxicity, score_toxicity)])
def test_odd_rows_and_missing_labels(spark, train, score):
    rows = [(1, None, "a"), (2, "", "a"), (2, "", "a"), (None, "word " * 100_000, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    for labels in ([], [(1, 1, 1), (2, 0, 0), (2, 1, 1), (None, 1, 1), (77, None, 5)]):
        got = score(docs, train(docs, spark.createDataFrame(labels, LABELS))).collect()
        assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
        assert len({r.score for r in got if not r.text}) == 1
