"""Reading the text tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import work_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id long, text string"
#: Column that numbers the rows of a table, as ids may be missing or repeated.
ROW = "_row"
CONVERSATIONS = "conv_id long, turn long, role string, text string"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS).parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BENCHMARK).parquet(f"{data_dir}/benchmark.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy", rows_per_file: int = 0) -> DataFrame:
    """`df` written to a new folder under the shared work folder and read back.

    Later steps then start from the files, so a lost executor never sends them
    back to the work before this point, and that work runs once only. Spark reads many
    rows of a file at once, so very large rows need few `rows_per_file` (0: any number).
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", compression).option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """`docs` with a unique number for each row in `ROW`, stored so that it never changes."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), name, "zstd")


def row_order() -> Column:
    """A number by which rows are ordered by doc_id, those without one last, and then by `ROW`."""
    past = F.lit(str(2 ** 63)).cast("decimal(19,0)")
    return F.coalesce(F.col("doc_id").cast("decimal(19,0)"), past) * past + F.col(ROW)


def in_order(df: DataFrame, name: str, column: str) -> DataFrame:
    """`df` stored with its rows numbered 1, 2, 3 and so on in `column`, partition after partition.

    Sorted partitions of ascending ranges thus give ranks. Only the number of rows
    of each partition is ever brought together.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    kept = stored(df.withColumns({"_part": F.spark_partition_id(), "_place": place}), name)
    sizes = kept.groupBy("_part").agg(F.count("*").alias("_size"))
    before = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    return kept.join(F.broadcast(before), "_part").withColumn(  # one row for each partition
        column, F.col("_before") + F.col("_place") + 1).drop("_part", "_place", "_before")
