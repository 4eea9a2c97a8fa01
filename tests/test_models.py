"""Encoders, metrics and classifier sanity checks."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabloom.ml import models as M


def test_index_order_and_unseen_slot(spark):
    train = spark.createDataFrame([(v,) for v in "bbbccaad"], "c string").withColumn("y", F.lit(0.0))
    fitted = Pipeline(stages=M.encoder_stages(["c"], [])).fit(train)
    assert list(fitted.stages[0].labelsArray[0]) == ["b", "a", "c", "d"]
    test = spark.createDataFrame([("b",), ("d",), ("new",)], "c string")
    rows = fitted.transform(test).select("c", vector_to_array("features").alias("f")).collect()
    got = {r.c: "".join(str(int(x)) for x in r.f) for r in rows}
    assert got == {"b": "1000", "d": "0001", "new": "0000"}


def test_metrics_from_confusion_counts(spark):
    rows = [(1, 1)] * 1 + [(1, 0)] * 2 + [(0, 0)] * 3 + [(0, 1)] * 1
    scored = spark.createDataFrame(rows, "y int, prediction int")
    m = M.metrics(M.confusion(scored, "y"), "y").collect()[0]
    assert math.isclose(m.accuracy, 400 / 7)
    assert math.isclose(m.weighted_recall, m.accuracy)
    assert math.isclose(m.positive_recall, 100 / 3)
    # precision: class 1 = 1/2, class 0 = 3/5; weights 3/7 and 4/7
    assert math.isclose(m.weighted_precision, 100 * (3 / 7 * 0.5 + 4 / 7 * 0.6))


def test_metrics_match_mllib_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rows = [(1.0, 1.0)] * 5 + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 4 + [(0.0, 1.0)] * 3
    scored = spark.createDataFrame(rows, "y double, prediction double")
    ours = M.metrics(M.confusion(scored, "y"), "y").collect()[0]
    for metric, col in [("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall"),
                        ("f1", "weighted_f1"), ("accuracy", "accuracy")]:
        ev = MulticlassClassificationEvaluator(labelCol="y", predictionCol="prediction", metricName=metric)
        assert math.isclose(ev.evaluate(scored) * 100, ours[col], rel_tol=1e-9), metric


def test_unknown_model_is_rejected():
    import pytest

    with pytest.raises(ValueError):
        M.check_model_name("svm")


def test_logistic_probability_is_the_sigmoid_of_the_margin(spark):
    rows = [(float(x), float(x % 3), 1 if x > 10 else 0) for x in range(24)]
    df = spark.createDataFrame(rows, "a double, b double, y int")
    fitted = M.fit(df, "logistic", [], ["a", "b"], "y")
    lr = fitted.stages[-1]
    scored = M.score(fitted, df, "y", keep=["a", "b"]).collect()
    w, b0 = lr.coefficients.toArray(), lr.intercept
    for r in scored:
        p = 1 / (1 + math.exp(-(w[0] * r.a + w[1] * r.b + b0)))
        assert math.isclose(p, r.probability, rel_tol=1e-9)
        assert r.prediction == (1 if p > 0.5 else 0)


def _gini(counts):
    n = sum(counts)
    return 1 - sum((c / n) ** 2 for c in counts) if n else 0.0


def test_depth_one_tree_finds_the_best_gini_split(spark):
    xs = [1, 2, 2, 3, 4, 5, 5, 6, 7, 8, 9, 9, 10]
    ys = [0, 0, 1, 0, 0, 1, 0, 1, 1, 1, 0, 1, 1]
    df = spark.createDataFrame([(float(x), y) for x, y in zip(xs, ys)], "x double, y int")
    fitted = M.fit(df, "tree", [], ["x"], "y", maxDepth=1, maxBins=64)
    leaves = fitted.transform(df.withColumn("y", F.col("y").cast("double")))
    parts = {}
    for r in leaves.select("x", "y", vector_to_array("rawPrediction").alias("raw")).collect():
        parts.setdefault(tuple(r.raw), []).append(int(r.y))
    ours = sum(len(v) / len(xs) * _gini([v.count(0), v.count(1)]) for v in parts.values())
    best = min(
        sum(len(s) / len(xs) * _gini([s.count(0), s.count(1)]) for s in (
            [y for x, y in zip(xs, ys) if x <= t], [y for x, y in zip(xs, ys) if x > t]))
        for t in sorted(set(xs))[:-1]
    )
    assert math.isclose(ours, best, rel_tol=1e-12)


def _one_hot_rows(spark, n=3000):
    c = F.pmod(F.xxhash64("id"), F.lit(40))
    df = spark.range(n).select(c.cast("string").alias("c"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(9)).cast("string").alias("d"), (F.col("id") % 20).cast("double").alias("x"))
    return df.withColumn("y", F.when(F.col("c").isin("3", "5", "8") | (F.col("d") == "2") & (F.col("x") > 6), 1).otherwise(0))


def test_counted_tree_is_the_tree_of_mllib(spark):
    from pyspark.ml.classification import DecisionTreeClassifier

    df = _one_hot_rows(spark).withColumn("y", F.col("y").cast("double"))
    encoded = Pipeline(stages=M.encoder_stages(["c", "d"], ["x"])).fit(df).transform(df).select("features", "y")
    ours = M.classifier("tree", "y").fit(encoded)
    theirs = DecisionTreeClassifier(labelCol="y", maxDepth=5, maxBins=32).fit(encoded)
    assert type(ours) is type(theirs) and ours.numNodes == theirs.numNodes > 5
    probabilities = [[tuple(r.probability) for r in m.transform(encoded).collect()] for m in (ours, theirs)]
    assert probabilities[0] == probabilities[1]


def test_trees_score_rows_by_the_columns_they_split_on(spark):
    df = _one_hot_rows(spark, 800).withColumn("unused", F.lit("u"))
    odd = spark.createDataFrame([(None, "2", 7.0, 0), ("3", None, float("nan"), 1), ("new", "2", None, 1)], "c string, d string, x double, y int")
    rows = df.drop("unused").unionByName(odd).withColumn("unused", F.lit("u"))
    for name in ("tree", "forest"):
        fitted = M.fit(df, name, ["c", "d", "unused"], ["x"], "y")
        mllib = fitted.transform(rows).select("c", "d", "x", "y", F.get(vector_to_array("probability"), 1).alias("p"))
        unread = rows.withColumn("unused", F.raise_error(F.lit("a column without a split was read")).cast("string"))
        ours = M.score(fitted, unread, "y", ["c", "d", "x"]).select("c", "d", "x", "y", "probability")
        assert sorted(map(str, ours.collect())) == sorted(str(r).replace(", p=", ", probability=") for r in mllib.collect())


def test_compared_models_are_those_fitted_alone(spark):
    df = _one_hot_rows(spark)
    counts = M.confusion(M.compare(df, df, ["c", "d"], ["x"], "y", []), "y", ["model"]).collect()
    for name in M.MODEL_NAMES:
        alone = M.confusion(M.score(M.fit(df, name, ["c", "d"], ["x"], "y"), df, "y"), "y").collect()
        assert {tuple(r) for r in alone} == {tuple(r)[1:] for r in counts if r["model"] == name}


def test_each_split_is_written_even_without_rows(spark, tmp_path):
    from tabloom.plans import training

    for name, share in (("both", 0.6), ("one", 1.0)):
        tagged = training.random_split(spark.range(200), share, key=["id"])
        training.write_splits(tagged, str(tmp_path / name))
        stored = spark.read.parquet(str(tmp_path / name)).select("id", "split")
        assert {tuple(r) for r in stored.collect()} == {tuple(r) for r in tagged.collect()}
        assert (spark.read.parquet(str(tmp_path / name / "split=test")).count() == 0) == (name == "one")
