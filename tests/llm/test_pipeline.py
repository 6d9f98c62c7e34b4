"""Stages of the corpus pipeline."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_copies_alike_by_four_fifths_are_dropped(spark):
    words = [f"w{i}" for i in range(204)]
    copy = [f"other{i}" if i in (20, 60, 100, 140) else word for i, word in enumerate(words)]
    # 200 shingles each, of which 180 are in both: 180 / 220 = 0.818
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, "something else")], "doc_id long, text string")
    assert {row.doc_id for row in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {1, 3}
