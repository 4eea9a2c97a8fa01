"""The model-ready telemetry table on shared storage, and the jobs that read it.

Screening and recoding the telemetry is most of the work of any fit, so it is done once for each
version of the table: the recoded rows are written with their split (train or test), the roles of
their columns and the levels that kept their value. Every fit, report and saved model reads these
files, in this session or a later one, so all of them see the same splits.

Two forms are stored. The repaired one holds the complete rows of the kept columns. The raw one
recodes values without the two repairs and holds every row, with all numeric columns.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom import presets
from tabloom.ml import models as M
from tabloom.operators import rates
from tabloom.operators.collapse import collapse
from tabloom.plans import telemetry as T
from tabloom.session import compiled_in_parts, written_once
from tabloom.sources.sinks import write_parquet
from tabloom.sources.tables import ROW_KEY, table_path

LABEL = presets.TELEMETRY_LABEL
SEED = 11
TRAIN_SHARE = 0.6


def keyed_uniform(key: list[str], seed: int) -> Column:
    """A number in [0, 1) fixed by the seed and the key columns (NULL keys read as empty)."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return bits / F.lit(float(2**32))


def random_split(df: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED, key: list[str] | None = None) -> DataFrame:
    """Tag each row 'train' with probability `train_share`, else 'test', independently.

    The draw is the first 32 bits of md5('<seed>:<key columns>') scaled to [0, 1): the same key
    lands in the same split whatever the partitioning and the number of cores, and rows sharing
    a key stay together. The default key is the stored row's number (`read_table(numbered=True)`),
    so repeated rows are drawn independently.
    """
    u = keyed_uniform(key or [ROW_KEY], seed)
    return df.withColumn(M.SPLIT_COLUMN, F.when(u < F.lit(train_share), F.lit(M.TRAIN)).otherwise(F.lit(M.TEST)))


def write_splits(tagged: DataFrame, path: str) -> None:
    """Write tagged rows, one folder per split, each in a pass of its own: writing both at once would
    sort all rows by split first."""
    for name in (M.TRAIN, M.TEST):
        tagged.where(F.col(M.SPLIT_COLUMN) == name).drop(M.SPLIT_COLUMN).write.parquet(f"{path}/{M.SPLIT_COLUMN}={name}")


class TrainingTable:
    """A stored table of recoded rows, one folder per split, with its column roles and levels."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        roles = sorted(spark.read.parquet(f"{path}/roles").collect(), key=lambda r: r["position"])
        self.categorical = [r["column"] for r in roles if r["role"] == "categorical"]
        self.numeric = [r["column"] for r in roles if r["role"] == "numeric"]
        self.kept_numeric = [r["column"] for r in roles if r["role"] == "numeric" and r["kept"]]

    def every_row(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/table")

    def rows(self, numeric: list[str] | None = None) -> DataFrame:
        """The rows with a label and a value in each numeric column given (all, by default)."""
        return self.every_row().dropna(how="any", subset=[*(self.numeric if numeric is None else numeric), LABEL])

    def split(self, name: str) -> DataFrame:
        return self.rows().where(F.col(M.SPLIT_COLUMN) == name)

    def recode(self, df: DataFrame) -> DataFrame:
        """Rows of telemetry recoded as these were: repaired, then collapsed with the stored levels."""
        return collapse(T.repair(df), self.spark.read.parquet(f"{self.path}/levels"), self.categorical)

    def fit(self, model: str, **params) -> PipelineModel:
        with compiled_in_parts(self.spark):
            return M.fit(self.split(M.TRAIN), model, self.categorical, self.numeric, LABEL, **params)

    def complete(self) -> Column:
        """Whether a row has a value, NULL and NaN being none, in every numeric column."""
        known = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in self.numeric]
        return F.array_size(F.filter(F.array(F.lit(True), *known), lambda x: ~x)) == 0

    def score(self, fitted: PipelineModel) -> DataFrame:
        return M.score(fitted, self.rows(), LABEL, keep=[M.SPLIT_COLUMN])


def write_training_table(prepared: T.PreparedTable, spark: SparkSession, path: str, seed: int = SEED) -> None:
    """Store prepared rows by split, with the roles of their columns and the kept levels."""
    write_splits(random_split(prepared.rows, seed=seed).drop(ROW_KEY), f"{path}/table")
    kept = F.col("column").isin(prepared.categorical + prepared.kept_numeric + [LABEL])
    write_parquet(prepared.roles(spark).withColumn("kept", kept).coalesce(1), f"{path}/roles")
    write_parquet(prepared.levels(spark), f"{path}/levels")


def training_table(spark: SparkSession, base: str, repaired: bool = True) -> TrainingTable:
    """The stored training table of `telemetry`, written first if this version of it has none."""

    def write(path: str) -> None:
        raw = T.load(spark, base, numbered=True)
        write_training_table(T.PreparedTable(raw, repair_rows=repaired, every_row=not repaired), spark, path)

    name = "training" if repaired else "training-raw"
    return TrainingTable(spark, written_once(spark, name, table_path(base, "telemetry"), write))


# ---------------------------------------------------------------- reports over the stored rows


def prepared_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Rows per label value among the model-ready rows."""
    stored = training_table(spark, base, repaired=False)
    return rates.class_balance(stored.rows(stored.kept_numeric), LABEL)


def prepared_target_rate(spark: SparkSession, base: str) -> DataFrame:
    """Detection rate per collapsed level of the report columns that survive screening, over the
    model-ready rows (raw values recoded with the keep-sets)."""
    stored = training_table(spark, base, repaired=False)
    cols = [c for c in presets.TARGET_RATE_COLUMNS if c in stored.categorical]
    if not cols:
        return spark.createDataFrame([], "column string, value string, n bigint, rate double")
    found = rates.target_rates(stored.rows(stored.kept_numeric), cols, LABEL)
    return found.select("column", "value", "n", "rate")


def prepared_target_rate_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Two-way detection-rate tables over the repaired model-ready rows for the report pairs whose
    columns both survive screening; empty cells show rate 0."""
    stored = training_table(spark, base)
    pairs = [pair for pair in presets.TARGET_RATE_PAIRS if set(pair) <= set(stored.categorical)]
    if not pairs:
        return spark.createDataFrame([], "pair string, row_value string, col_value string, n bigint, rate double")
    return T.pivots(stored.rows(), pairs)


def telemetry_feature_relevance(spark: SparkSession, base: str) -> DataFrame:
    """What each surviving categorical column tells about detections: its number of levels and
    its mutual information with the label, in bits."""
    stored = training_table(spark, base)
    if not stored.categorical:
        return spark.createDataFrame([], "column string, n_levels bigint, gain double")
    return rates.mutual_information(stored.rows(), stored.categorical, LABEL)


# ---------------------------------------------------------------- the saved classifier


def save_model(stored: TrainingTable, model: str, path: str) -> None:
    """Fit the named classifier and its encoders on the training split and save them."""
    stored.fit(M.check_model_name(model)).write().save(path)


def saved_model(spark: SparkSession, base: str, model: str = "tree") -> tuple[TrainingTable, PipelineModel]:
    """The stored training table and the classifier saved for it, fitted first if there is none."""
    M.check_model_name(model)
    stored = training_table(spark, base)
    path = written_once(spark, f"model-{model}", table_path(base, "telemetry"), lambda path: save_model(stored, model, path))
    return stored, PipelineModel.load(path)


def telemetry_train_stored_table(spark: SparkSession, base: str, model: str = "tree", output: str | None = None) -> DataFrame:
    """Train the named classifier from the stored table and save it; per split and label value, the
    rows and how many of them the saved model predicts correctly.

    The model goes to `output`, or to the place where `saved_model` finds it. The rows are scored
    by the model as it is read back.
    """
    if output:
        M.check_model_name(model)
        stored = training_table(spark, base)
        save_model(stored, model, output)
        fitted = PipelineModel.load(output)
    else:
        stored, fitted = saved_model(spark, base, model)
    right = F.count_if(F.col("prediction") == F.col(LABEL))
    counts = stored.score(fitted).groupBy(M.SPLIT_COLUMN, LABEL).agg(F.count(F.lit(1)).alias("n_rows"), right.alias("n_correct"))
    return counts.select(F.lit(model).alias("model"), M.SPLIT_COLUMN, LABEL, "n_rows", "n_correct")
