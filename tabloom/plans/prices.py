"""Used-car prices predicted from the other columns of the cleaned listing table."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.numbers import plain_number
from tabloom.ml.models import SPLIT_COLUMN, TEST, TRAIN
from tabloom.plans import listing
from tabloom.plans.training import keyed_uniform
from tabloom.session import Stages, new_output_dir

PRICE = "price"


def numeric_listings(lines: DataFrame) -> DataFrame:
    """The cleaned listings as numbers, one double per column and NULL where a value doesn't read as
    one; listings without a price are left out."""
    table = listing.cleaned_table(lines)
    numbers = [plain_number(F.col(c).cast("string")).alias(c) for c in table.columns if c != "line_id"]
    return table.select("line_id", *numbers).where(F.col(PRICE).isNotNull())


def fit_prices(train: DataFrame, trees: int = 20, depth: int = 6, least: int = 20) -> PipelineModel:
    """A random forest for the price, with missing values filled by the mean of the training rows.

    No leaf stands for fewer than `least` listings, so that odd prices don't become rules. The means are part of the fitted pipeline; a column without any value is filled with 0.
    """
    features = [c for c in train.columns if c not in ("line_id", PRICE, SPLIT_COLUMN)]
    means = train.agg(*[F.avg(c).alias(c) for c in features]).collect()[0]
    filled = ", ".join(f"coalesce(`{c}`, double('{means[c] or 0.0!r}')) AS `_{c}`" for c in features)
    fill = SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")
    vector = VectorAssembler(inputCols=[f"_{c}" for c in features], outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol=PRICE, numTrees=trees, maxDepth=depth,
                                   minInstancesPerNode=least, seed=11)
    return Pipeline(stages=[fill, vector, forest]).fit(train)


def listing_price_model(spark: SparkSession, base: str, output: str | None = None, seed: int = 11) -> DataFrame:
    """Fit and save a price model on 60 % of the listings; report the errors of the saved model on
    these and on the others, beside those of always guessing the mean training price.

    Listings are drawn one by one, by seed and line. A split without listings gives no row.
    """
    path, stages = output or new_output_dir(spark, "price_model"), Stages(spark, "price_rows")
    split = F.when(keyed_uniform(["line_id"], seed) < 0.6, TRAIN).otherwise(TEST)
    rows = stages.write(numeric_listings(listing.load_lines(spark, base)).withColumn(SPLIT_COLUMN, split), "listings")
    train = rows.where(F.col(SPLIT_COLUMN) == TRAIN)
    guess = train.agg(F.avg(PRICE)).collect()[0][0]
    if guess is None:
        return spark.createDataFrame([], "split string, n_rows bigint, rmse double, mae double, baseline_rmse double")
    fit_prices(train).write().save(path)
    miss, off = F.col("prediction") - F.col(PRICE), F.col(PRICE) - F.lit(guess)
    report = PipelineModel.load(path).transform(rows).groupBy(SPLIT_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(miss * miss)).alias("rmse"), F.avg(F.abs(miss)).alias("mae"),
        F.sqrt(F.avg(off * off)).alias("baseline_rmse"))
    result = stages.write(report, "report")
    stages.drop(rows)
    return result
