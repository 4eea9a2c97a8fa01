"""The line field against sums over all labellings, and its scores on held-out documents."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabloom.llm import jobs, line_quality


def test_marginals_equal_sums_over_all_labellings():
    draw = np.random.default_rng(1)
    per_text = np.array([3, 1, 6, 2])
    field = line_quality.LineField(draw.normal(size=4), draw.normal(size=(2, 2)))
    features = draw.normal(size=(per_text.sum(), 4))
    found, start = field.good_lines(features, per_text), 0
    for n in per_text:
        odds, total = features[start:start + n] @ field.weights, np.zeros(n + 1)
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(np.dot(labels, odds) + sum(field.pairs[a, b] for a, b in zip(labels, labels[1:])))
            total += weight * np.array([*labels, 1])
        assert np.allclose(found[start:start + n], total[:-1] / total[-1])
        start += n


def test_features_of_odd_lines():
    texts = pa.array([None, "", "\n\n", "A a a a\nx", "x\nx\n ", "é" * 9])
    features, per_text, size = line_quality.line_features(texts)
    assert per_text.tolist() == [1, 1, 3, 2, 3, 1] and np.isfinite(features).all()
    assert features[5, 5] == 0.5 and features[8, 6] == 1 and features[7, 6] == 0
    # A text's features don't depend on the texts beside it.
    alone = line_quality.line_features(texts.slice(3, 1))[0]
    assert np.array_equal(alone, features[5:7])


def test_scores_of_held_out_documents(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    scored = jobs.document_quality(spark, base)
    assert scored.count() == jobs.documents(spark, base).count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    known = scored.where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    right = known.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()[0][0]
    assert right >= 0.95


def test_copies_count_once_and_single_labels_are_enough(spark):
    good, bad = "A plain line of words.\nAnd one more of them.", "BUY!! NOW!! $$$ $$$\n$$$ $$$ NOW!!"
    rows = [(good, 1)] * 50 + [(bad, 0), (None, 0), ("Some other words.", 1), ("unlabelled", None)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, text string, quality int")
    docs, labels = table.drop("quality"), table.drop("text")
    assert line_quality.sample(docs, labels, "doc_id", "text", "quality").count() == 4
    assert line_quality.sample(docs, labels, "doc_id", "text", "quality", 2).count() == 2
    score = lambda field: [r[0] for r in table.select(line_quality.quality_score(F.col("text"), field)).collect()]
    scores = score(line_quality.fit(docs, labels))
    assert scores[0] > 0.5 > scores[50]
    assert min(score(line_quality.fit(docs, labels.where("quality = 1")))) > 0.9
    assert set(score(line_quality.fit(docs, labels.limit(0)))) == {0.5}
