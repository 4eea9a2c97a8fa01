"""Plain-text jobs: line count and word count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators.keys import sum_by_key
from tabloom.operators.rank import row_number_within
from tabloom.session import checkpointed, new_output_dir
from tabloom.sources.sinks import tab_joined, write_text
from tabloom.sources.tables import read_table

# Words are separated by runs of spaces and tabs.
WORD_SEPARATOR = "[ \t]+"


def load_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def words(line: Column) -> Column:
    """Array of the words of a line: tokens exactly as written, empty tokens dropped."""
    return F.filter(F.split(line, WORD_SEPARATOR, -1), lambda w: w != "")


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """(word, n) over all lines; partial counts are combined before the shuffle."""
    tokens = lines.select(F.explode(words(F.col(line))).alias("word"), F.lit(1).cast("bigint").alias("one"))
    return sum_by_key(tokens, "word", "one", "n")


def text_line_count(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the text files, blank ones included."""
    return load_lines(spark, base).agg(F.count(F.lit(1)).alias("n_lines"))


def text_word_count(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """(word, n, rank): rank is the 1-based position in code-point order of the words.

    The rank comes from a distributed sort, not a window over one partition. The counts are
    also written as sorted, tab-separated lines.
    """
    counts = word_counts(load_lines(spark, base)).withColumn("__all", F.lit(0))
    ranked = row_number_within(counts, "__all", [F.asc("word")], "rank")
    out = checkpointed(ranked.select("word", "n", (F.col("rank") + 1).cast("int").alias("rank")), "word_counts")
    path = output or new_output_dir(spark, "word_counts")
    write_text(out.orderBy("rank"), path, tab_joined("word", "n"))
    return out


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """(word, file_name, n, n_files): which text files below `folder` contain a word, how often
    each does, and how many do.

    File names are paths below the folder, as the scan reports them. Words are what stands between
    spaces, tabs and line breaks, exactly as written.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/")
    # The scan's paths are URIs: a plus sign in them stands for itself.
    path = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "^[^/:]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    named = lines.select(F.substring(path, F.lit(len(root) + 2), F.length(path)).alias("file_name"), "value")
    words = named.select("file_name", F.explode(F.split("value", "[ \t\r\n]+")).alias("word")).where("word != ''")
    counts = checkpointed(words.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n")), "word_index")
    return counts.join(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")), "word").select("word", "file_name", "n", "n_files")
