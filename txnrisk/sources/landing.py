"""Read landed CSV files as numbered lines, so every error can be traced to a file and line."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from txnrisk.cluster import materialize, get_shared_dir
from txnrisk.operators.joins import join_lookup


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read plain or compressed text files, tagging each line with its source file block."""
    block = F.struct(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    return reader.text(path).select(
        block.alias("block"), F.col("value").alias("line_text")
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with deterministic file splits, which line numbering requires.

    If unset, the minimum partition count varies with the number of active executors.

    A session reused by a builder may hold configs that cannot be set on another session. These are
    skipped, except for the shared directory, which is propagated through the SparkContext.
    """
    get_shared_dir(spark)
    session = spark.newSession()
    split_conf = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
    }
    for key, value in (
        split_conf | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            if error.getCondition() not in (
                "CANNOT_MODIFY_CONFIG",
                "CANNOT_MODIFY_STATIC_CONFIG",
            ):
                raise
    return session


@dataclass(frozen=True)
class LandedFiles:
    """The lines and per-file metadata of a set of complete CSV files.

    ``lines`` has file_name, line_no and line_text. ``files`` has one row per file_name, with the
    header_no and header_text of its first line and filled_lines, its number of non-empty lines.
    """

    lines: DataFrame
    files: DataFrame

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> "LandedFiles":
        """Read the CSV files at a path, which may be a file, a directory or a glob."""
        return cls.from_text(scan_text(_with_fixed_splits(spark).read, path))

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "LandedFiles":
        """Build an instance from a DataFrame of already numbered lines."""
        file_stats = lines.groupBy("file_name").agg(
            F.min("line_no").alias("header_no"),
            F.count_if(F.col("line_text") != "").alias("filled_lines"),
        )
        return cls._with_headers(lines, materialize(file_stats))

    @classmethod
    def from_text(cls, text_df: DataFrame) -> "LandedFiles":
        """Assign line numbers to the output of ``scan_text`` without shuffling the lines.

        A large file is read as many blocks in parallel. A first pass counts the lines per block,
        and the cumulative count of the preceding blocks gives each block's starting line number.
        """
        text_df = text_df.withColumn("ordinal", F.monotonically_increasing_id())
        block_stats = materialize(
            text_df.groupBy("block").agg(
                F.count("*").alias("lines"),
                F.count_if(F.col("line_text") != "").alias("filled_lines"),
                F.min("ordinal").alias("first_ordinal"),
            )
        )
        file_window = Window.partitionBy("block.file_name").orderBy("block.start")
        first_line_no = F.sum("lines").over(file_window) - F.col("lines") + 1
        # Replacing paths with a hash keeps the lookup broadcastable, even with millions of blocks.
        block_id = F.xxhash64("block").alias("block_id")
        offsets = block_stats.select(
            block_id, (first_line_no - F.col("first_ordinal")).alias("shift")
        )
        lines = join_lookup(text_df.select("*", block_id), offsets, "block_id").select(
            "block.file_name",
            (F.col("ordinal") + F.col("shift")).alias("line_no"),
            "line_text",
        )
        file_stats = block_stats.groupBy("block.file_name").agg(
            F.lit(1).cast("long").alias("header_no"),
            F.sum("filled_lines").alias("filled_lines"),
        )
        return cls._with_headers(lines, file_stats)

    @classmethod
    def _with_headers(cls, lines: DataFrame, file_stats: DataFrame) -> "LandedFiles":
        """Look up each file's header with a join. Aggregating the text would sort every line."""
        join_key = F.struct("file_name", F.col("header_no").alias("line_no")).alias(
            "place"
        )
        keyed_lines = lines.select(
            F.struct("file_name", "line_no").alias("place"), "line_text"
        )
        files = join_lookup(keyed_lines, file_stats.select("*", join_key), "place")
        header = F.col("line_text").alias("header_text")
        return cls(lines, materialize(files.select(*file_stats.columns, header)))
