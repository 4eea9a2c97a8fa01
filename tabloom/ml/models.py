"""Baseline classifiers on the screened telemetry table, built from MLlib stages.

Features are the numeric columns, unscaled, followed by one one-hot block per kept
categorical column. Categories are recoded with the learned keep-sets first, so every
`StringIndexer` sees a handful of levels and its label list (collected by MLlib) stays small.
Encoders and models are fitted on the training split only; unseen levels index to the extra
slot that the encoder then drops, giving an all-zero block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, LogisticRegression, RandomForestClassificationModel
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.ml.trees import CountedForestClassifier, CountedTreeClassifier, scored_by_splits
from tabloom.operators.profile import stacked_text

MODEL_NAMES = ("logistic", "tree", "forest")
SPLIT_COLUMN = "split"
TRAIN, TEST = "train", "test"


def check_model_name(name: str) -> str:
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; choose one of {', '.join(MODEL_NAMES)}")
    return name


class CountedIndexer(StringIndexer):
    """MLlib's indexer, most frequent first, with the levels of all its columns counted in one grouping."""

    def _fit(self, dataset: DataFrame) -> StringIndexerModel:
        labels: dict[str, list] = {c: [] for c in self.getInputCols()}
        # Recoded columns have few levels: stacked, they are grouped faster than counted block by block.
        for row in stacked_text(dataset, self.getInputCols()).where("value IS NOT NULL").groupBy("column", "value").count().collect():
            labels[row["column"]].append((-row["count"], row["value"].encode("utf-16-be"), row["value"]))
        jvm, gateway = dataset.sparkSession._jvm, dataset.sparkSession.sparkContext._gateway
        ordered = gateway.new_array(jvm.java.lang.String, len(labels), 0)
        for i, found in enumerate(labels.values()):
            column = gateway.new_array(jvm.java.lang.String, len(found))
            for at, (_, _, value) in enumerate(sorted(found)):
                column[at] = value
            ordered[i] = column
        return self._copyValues(StringIndexerModel(jvm.org.apache.spark.ml.feature.StringIndexerModel(ordered)))


def indexes(categorical: Sequence[str]) -> list[str]:
    """The columns that hold the indexes of categories."""
    return [f"{c}__idx" for c in categorical]


def encoder_stages(categorical: list[str], numeric: list[str]) -> list:
    """Index (most frequent first, unseen kept), one-hot (last slot dropped), assemble."""
    stages: list = []
    encoded: list[str] = []
    if categorical:
        idx = indexes(categorical)
        vec = [f"{c}__vec" for c in categorical]
        stages.append(
            CountedIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc")
        )
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True))
        encoded = vec
    stages.append(VectorAssembler(inputCols=list(numeric) + encoded, outputCol="features", handleInvalid="keep"))
    return stages


def classifier(name: str, label: str, numeric: Sequence[str] = (), categorical: Sequence[str] = (), **params):
    """The named classifier with the baseline settings. `numeric` and `categorical` name the columns that
    the features were taken from, for training rows that still have them and the indexes of the
    categories: trees are then fitted faster.

    logistic: L2-regularised (0.01), 10 iterations, threshold 0.5.
    tree: Gini, depth 5, 32 bins.  forest: 10 such trees on bootstrap samples.
    """
    check_model_name(name)
    if name == "logistic":
        kw = dict(maxIter=10, regParam=0.01, elasticNetParam=0.0, fitIntercept=True, threshold=0.5)
        kw.update(params)
        return LogisticRegression(featuresCol="features", labelCol=label, **kw)
    if name == "tree":
        kw = dict(impurity="gini", maxDepth=5, maxBins=32)
        kw.update(params)
        tree = CountedTreeClassifier(featuresCol="features", labelCol=label, **kw)
        tree.numeric, tree.indexed = numeric, indexes(categorical)
        return tree
    kw = dict(numTrees=10, impurity="gini", maxDepth=5, maxBins=32, seed=11)
    kw.update(params)
    forest = CountedForestClassifier(featuresCol="features", labelCol=label, **kw)
    forest.numeric, forest.indexed = numeric, indexes(categorical)
    return forest


def pipeline(name: str, categorical: list[str], numeric: list[str], label: str, **params) -> Pipeline:
    return Pipeline(stages=encoder_stages(categorical, numeric) + [classifier(name, label, numeric, categorical, **params)])


def fit(train: DataFrame, name: str, categorical: list[str], numeric: list[str], label: str, **params) -> PipelineModel:
    """Fit encoders and the named model on training rows only."""
    check_model_name(name)
    data = train.withColumn(label, F.col(label).cast("double"))
    return pipeline(name, categorical, numeric, label, **params).fit(data)


def unencoded(model: PipelineModel) -> Callable[[int], Column]:
    """The value of each feature by its number, taken from the columns that the encoders of `model` read."""
    *indexers, assembler = [s for s in model.stages[:-1] if not isinstance(s, OneHotEncoderModel)]
    categorical = indexers[0].getInputCols() if indexers else []
    numeric = assembler.getInputCols()[: len(assembler.getInputCols()) - len(categorical)]
    slots = [(c, v) for c, values in zip(categorical, indexers[0].labelsArray if indexers else [], strict=True) for v in values]

    def feature(i: int) -> Column:
        if i < len(numeric):
            return F.col(numeric[i]).cast("double")
        column, level = slots[i - len(numeric)]
        return F.when(F.col(column) == F.lit(level), 1.0).otherwise(0.0)

    return feature


def score(model: PipelineModel, rows: DataFrame, label: str, keep: list[str] | None = None) -> DataFrame:
    """(keep..., label, probability of class 1, prediction = probability > 0.5).

    Trees and forests look at few columns of a row, which are read as they are; other models get
    the row's whole feature vector.
    """
    keep = keep or []
    if isinstance(model.stages[-1], (DecisionTreeClassificationModel, RandomForestClassificationModel)):
        scored = scored_by_splits(model.stages[-1], rows.withColumn("__y", F.col(label)), unencoded(model), "__p1")
        p1 = F.col("__p1")
    else:
        data = rows.withColumn("__y", F.col(label)).withColumn(label, F.col(label).cast("double"))
        scored = model.transform(data)
        p1 = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select(
        *keep,
        F.col("__y").alias(label),
        p1.alias("probability"),
        F.when(p1 > 0.5, 1).otherwise(0).alias("prediction"),
    )


def compare(train: DataFrame, rows: DataFrame, categorical: list[str], numeric: list[str], label: str, keep: list[str]) -> DataFrame:
    """(keep..., label, model, prediction) of every row by every classifier. The encoders are fitted
    once, and each row is encoded once for all the models."""
    encoders = Pipeline(stages=encoder_stages(categorical, numeric)).fit(train)
    encoded = encoders.transform(train).select("features", *numeric, *indexes(categorical), F.col(label).cast("double").alias(label))
    out, found = encoders.transform(rows).select(*keep, label, "features"), []
    for name in MODEL_NAMES:
        columns = [f"{name}_{c}" for c in ("raw", "probability", "prediction")]
        fitted = classifier(name, label, numeric, categorical).fit(encoded)
        fitted.setRawPredictionCol(columns[0]).setProbabilityCol(columns[1]).setPredictionCol(columns[2])
        out = fitted.transform(out)
        p1 = F.get(vector_to_array(F.col(columns[1])), 1)
        found.append(F.struct(F.lit(name).alias("model"), F.when(p1 > 0.5, 1).otherwise(0).alias("prediction")))
    return out.select(*keep, label, F.inline(F.array(*found)))


def confusion(scored: DataFrame, label: str, by: list[str] | None = None) -> DataFrame:
    """(by..., label, prediction, n): the confusion counts, one small aggregate."""
    by = by or []
    return scored.groupBy(*by, label, "prediction").agg(F.count(F.lit(1)).alias("n"))


def metrics(confusion_counts: DataFrame, label: str, by: list[str] | None = None) -> DataFrame:
    """Accuracy, weighted recall/precision/F1 and recall of class 1, all x 100.

    Per-class values are weighted by the class's share of true labels, as MLlib's
    multiclass evaluator does; a class never predicted has precision 0.
    """
    by = by or []
    cc = confusion_counts
    correct = F.when(F.col(label) == F.col("prediction"), F.col("n")).otherwise(0)
    # Every count goes to its label and to its prediction, so the counts are read only once.
    sides = [(F.col(label), F.col("n"), correct, F.lit(0)), (F.col("prediction"), F.lit(0), F.lit(0), F.col("n"))]
    names = ("cls", "support", "tp", "predicted")
    side = lambda values: F.struct(*[v.cast("double" if c == "cls" else "long").alias(c) for c, v in zip(names, values, strict=True)])
    per = cc.select(*by, F.inline(F.array(*map(side, sides)))).groupBy(*by, "cls").agg(*[F.sum(c).alias(c) for c in names[1:]]).where("support > 0")
    recall = F.col("tp") / F.col("support")
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    per = per.withColumn("recall", recall).withColumn("precision", precision)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    per = per.withColumn("f1", f1)
    total = F.sum("support")
    out = per.groupBy(*by).agg(
        (F.sum("tp") / total * 100).alias("accuracy"),
        (F.sum(F.col("support") * F.col("recall")) / total * 100).alias("weighted_recall"),
        (F.sum(F.col("support") * F.col("precision")) / total * 100).alias("weighted_precision"),
        (F.sum(F.col("support") * F.col("f1")) / total * 100).alias("weighted_f1"),
        (F.coalesce(F.max(F.when(F.col("cls") == 1, F.col("recall"))), F.lit(0.0)) * 100).alias("positive_recall"),
        total.alias("n_rows"),
    )
    return out
