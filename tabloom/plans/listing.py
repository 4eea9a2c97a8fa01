"""Used-car listing jobs: read quoted CSV lines, profile fields, clean them into a numeric table.

A raw line is a valid record when it is non-empty, well-formed, has exactly 66 fields and
its first field is not the header word `vin`. All parsing is done per line with column
expressions (see `tabloom.sources.csvline`), so no job here reads a file as one unit and
none of the row-wise steps shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom import presets
from tabloom.functions.cells import blank_placeholders, encode_booleans, split_measure, strip_units, trim_ws
from tabloom.functions.encode import dummy_columns
from tabloom.functions.numbers import plain_number
from tabloom.session import checkpointed, new_output_dir
from tabloom.sources import csvline
from tabloom.sources.sinks import write_delimited, write_parquet, write_text
from tabloom.sources.tables import read_table

FIELDS = presets.LISTING_FIELDS
WIDTH = len(FIELDS)
HEADER = FIELDS[0]


def load_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_lines")


def records(lines: DataFrame) -> DataFrame:
    """Valid records: line_id and the `fields` array of 66 raw texts."""
    return csvline.valid_records(lines, WIDTH, HEADER).select("line_id", "fields")


def field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def clean_cell(c: Column) -> Column:
    """The cleaner's per-cell rewrite: trim, delete '--', strip units after digits, 0/1 flags."""
    return encode_booleans(strip_units(blank_placeholders(trim_ws(c)), presets.LISTING_UNITS))


def base_cell(c: Column) -> Column:
    """Trimmed, with every '--' deleted: the form category fields are matched in."""
    return blank_placeholders(trim_ws(c))


def measure_parts(c: Column, sep: str) -> tuple[Column, Column]:
    """Split power or torque text into (magnitude, engine speed) after trimming, deleting
    '--' and ' RPM' after a digit; NULLs unless it splits into exactly two parts."""
    return split_measure(strip_units(base_cell(c), ["RPM"]), sep)


def field_names() -> Column:
    return F.array(*[F.lit(n) for n in FIELDS])


def exploded(lines: DataFrame) -> DataFrame:
    """(line_id, position, value): one row per field of every valid record."""
    recs = records(lines)
    return recs.select("line_id", F.posexplode("fields").alias("position", "value")).select(
        "line_id", F.col("position").cast("int"), "value"
    )


# ---------------------------------------------------------------- reading


def listing_read_quoted(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write line_id and all 66 fields as text for every valid record; return them."""
    named = csvline.named_fields(records(load_lines(spark, base)), FIELDS, keep=["line_id"])
    path = output or new_output_dir(spark, "listing_records")
    write_parquet(named, path)
    cols = ["line_id", "vin", "back_legroom", "description", "exterior_color", "frame_damaged",
            "listing_id", "major_options", "maximum_seating", "mileage", "power", "price", "torque", "year"]
    return spark.read.parquet(path).select(*cols)


def read_listing_files(spark: SparkSession, files: str, output: str | None = None) -> DataFrame:
    """Write all 66 fields as text for every record of listing CSV files whose quoted fields may
    hold line breaks; return them."""
    path = output or new_output_dir(spark, "listing_file_records")
    write_parquet(csvline.read_csv_records(spark, files, FIELDS, HEADER), path)
    return spark.read.parquet(path)


def listing_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are not valid records, with the first reason that applies."""
    return csvline.quarantine(load_lines(spark, base), WIDTH, HEADER)


def listing_head_sample(spark: SparkSession, base: str, n: int = presets.HEAD_SAMPLE_ROWS, output: str | None = None) -> DataFrame:
    """The first `n` raw lines by line_id, written as a text file.

    `orderBy(..).limit(n)` plans as a top-k: each task keeps its own n smallest and one
    task merges those, so no full sort of the table happens.
    """
    sample = checkpointed(load_lines(spark, base).orderBy("line_id").limit(n), "listing_sample_rows")
    path = output or new_output_dir(spark, "listing_sample")
    write_text(sample.coalesce(1), path, "line")
    return sample


# ---------------------------------------------------------------- cell rewrites


def listing_cell_rewrite(spark: SparkSession, base: str) -> DataFrame:
    """(line_id, position, raw, cleaned) for every field of every valid record."""
    ex = exploded(load_lines(spark, base))
    return ex.select("line_id", "position", F.col("value").alias("raw"), clean_cell(F.col("value")).alias("cleaned"))


def power_torque(recs: DataFrame) -> DataFrame:
    hp, hp_rpm = measure_parts(field(presets.POWER_POSITION), presets.POWER_SEPARATOR)
    tq, tq_rpm = measure_parts(field(presets.TORQUE_POSITION), presets.TORQUE_SEPARATOR)
    out = recs.select(
        "line_id", hp.alias("power_hp"), hp_rpm.alias("power_rpm"), tq.alias("torque_lbft"), tq_rpm.alias("torque_rpm")
    )
    return out.withColumn("complete", F.col("power_hp").isNotNull() & F.col("torque_lbft").isNotNull())


def listing_split_power_torque(spark: SparkSession, base: str) -> DataFrame:
    """Power and torque of each valid record split into magnitude and engine speed, with
    `complete` false where either does not split in two (the cleaner drops those)."""
    return power_torque(records(load_lines(spark, base)))


def dummies(recs: DataFrame, cell=base_cell) -> list[Column]:
    cols: list[Column] = []
    for position, vocabulary in presets.LISTING_VOCABULARIES:
        cols += dummy_columns(cell(field(position)), vocabulary, FIELDS[position], presets.DUMMY_BLANKS)
    return cols


def listing_dummy_encode(spark: SparkSession, base: str) -> DataFrame:
    """0/1 columns for the five category fields against their fixed vocabularies; an unlisted
    value sets the last slot, a blank one sets none."""
    recs = records(load_lines(spark, base))
    return recs.select("line_id", *dummies(recs))


def listing_numeric_table(spark: SparkSession, base: str) -> DataFrame:
    """The 20 numeric fields, cleaned and read as doubles (NULL when not a plain number)."""
    recs = records(load_lines(spark, base))
    cells = [
        plain_number(strip_units(base_cell(field(p)), presets.LISTING_UNITS)).alias(FIELDS[p])
        for p in presets.LISTING_NUMERIC_POSITIONS
    ]
    return recs.select("line_id", *cells)


# ---------------------------------------------------------------- profiles


def distinct_values(lines: DataFrame) -> DataFrame:
    """(position, value, n) for every distinct raw value of every field: one shuffle."""
    return exploded(lines).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))


def listing_distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw value of every field over valid records, with its record count."""
    dv = distinct_values(load_lines(spark, base))
    return dv.select("position", F.get(field_names(), F.col("position")).alias("field_name"), "value", "n")


def profile_report(lines: DataFrame, tokens: list[str] = presets.MISSING_TOKENS) -> DataFrame:
    """Per field: valid records, missing count and ratio, distinct values.

    Built on the (position, value) counts, so the missing counts and the distinct counts come
    from the same single aggregation of the exploded fields.
    """
    dv = distinct_values(lines)
    missing = F.col("value").isNull() | F.col("value").isin(*tokens)
    per = dv.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("n_missing"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    return per.select(
        "position",
        F.get(field_names(), F.col("position")).alias("field_name"),
        "n_rows",
        F.col("n_missing").cast("bigint"),
        (F.col("n_missing") / F.col("n_rows")).alias("missing_ratio"),
        "n_distinct",
    )


def listing_profile_report(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Profile of the raw records; the report replaces any earlier report at `output`."""
    report = profile_report(load_lines(spark, base))
    path = output or new_output_dir(spark, "listing_profile")
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def listing_approx_distinct_counts(spark: SparkSession, base: str, exact_up_to: int = 100, rsd: float = 0.02) -> DataFrame:
    """Distinct values per field: a HyperLogLog++ sketch per field, then exact counts for the
    fields whose estimate is small (the second pass shuffles only their few values)."""
    ex = exploded(load_lines(spark, base))
    approx = ex.groupBy("position").agg(F.approx_count_distinct("value", rsd).alias("approx"))
    small = approx.filter(F.col("approx") <= F.lit(2 * exact_up_to)).select("position")
    exact = (
        ex.join(F.broadcast(small), "position", "left_semi")
        .groupBy("position", "value").agg(F.lit(1).alias("one"))
        .groupBy("position").agg(F.count(F.lit(1)).alias("exact"))
    )
    out = approx.join(exact, "position", "left")
    est = F.when(F.col("exact").isNotNull(), F.col("exact")).otherwise(F.col("approx"))
    return out.select(
        "position", F.get(field_names(), F.col("position")).alias("field_name"), est.cast("bigint").alias("approx_distinct")
    )


# ---------------------------------------------------------------- the cleaner


def cleaned_table(lines: DataFrame) -> DataFrame:
    """The 66-column model-ready table: 28 kept fields, power and torque parts, 34 dummies.

    Records whose power or torque does not split in two are dropped, as the cleaner does.
    Everything is one projection and one filter over the lines: no shuffle.
    """
    recs = records(lines)
    kept = [clean_cell(field(p)).alias(FIELDS[p]) for p in presets.LISTING_KEPT_POSITIONS]
    hp, hp_rpm = measure_parts(field(presets.POWER_POSITION), presets.POWER_SEPARATOR)
    tq, tq_rpm = measure_parts(field(presets.TORQUE_POSITION), presets.TORQUE_SEPARATOR)
    parts = [hp.alias("power_hp"), hp_rpm.alias("power_rpm"), tq.alias("torque_lbft"), tq_rpm.alias("torque_rpm")]
    table = recs.select("line_id", *kept, *parts, *dummies(recs, clean_cell))
    return table.filter(F.col("power_hp").isNotNull() & F.col("torque_lbft").isNotNull())


def listing_clean(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Clean the listing records and write them as headerless CSV (replacing earlier output)."""
    table = checkpointed(cleaned_table(load_lines(spark, base)), "listing_cleaned")
    path = output or new_output_dir(spark, "listing_clean")
    write_delimited(table.drop("line_id"), path)
    return table


def listing_clean_counts(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Lines read, valid records, records dropped for power/torque, rows written.

    The cleaned records are written first; the counts come from one aggregate over the
    parsed lines plus the count of what was written.
    """
    lines = load_lines(spark, base)
    path = output or new_output_dir(spark, "listing_clean")
    write_delimited(cleaned_table(lines).drop("line_id"), path)
    parsed = csvline.parse_lines(lines, WIDTH, HEADER)
    hp, _ = measure_parts(field(presets.POWER_POSITION), presets.POWER_SEPARATOR)
    tq, _ = measure_parts(field(presets.TORQUE_POSITION), presets.TORQUE_SEPARATOR)
    valid = F.col("reason").isNull()
    counts = parsed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(valid & (hp.isNull() | tq.isNull())).alias("n_incomplete"),
    )
    n_written = spark.read.text(path).count()
    return counts.select("n_lines", "n_valid", "n_incomplete", F.lit(n_written).cast("bigint").alias("n_written"))


# ---------------------------------------------------------------- comparing prices


def listing_price_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Every used car's price beside the exact median price of cars of its make, model and year.

    Records without a price, year, make or model are left out. Prices of one kind of car are counted
    before their median is taken, so that a kind with many cars is still a small group.
    """
    number = lambda name: plain_number(strip_units(base_cell(field(FIELDS.index(name))), presets.LISTING_UNITS)).alias(name)
    name_of = lambda name: trim_ws(field(FIELDS.index(name))).alias(name)
    kind = ["make_name", "model_name", "year"]
    cars = records(load_lines(spark, base)).select("line_id", name_of("make_name"), name_of("model_name"), number("year"), number("price"))
    cars = cars.where(F.col("price").isNotNull() & F.col("year").isNotNull()
                      & ~F.col("make_name").isin("", "-", "--") & ~F.col("model_name").isin("", "-", "--"))
    cars = checkpointed(cars, "priced_listings")
    prices = cars.groupBy(*kind, "price").agg(F.count(F.lit(1)).alias("n"))
    medians = prices.groupBy(*kind).agg(F.sum("n").alias("n_like"), F.percentile("price", F.lit(0.5), F.col("n")).alias("median_price"))
    ratio = F.try_divide("price", "median_price").alias("price_ratio")
    return cars.join(medians, kind).select("line_id", *kind, "price", "n_like", "median_price", ratio)
