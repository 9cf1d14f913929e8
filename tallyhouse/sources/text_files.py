"""Line-based readers for directories of text files that track each line's source file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.session import materialize
from tallyhouse.sources import files

# By default Spark skips files a week older than the newest, and moving a file preserves its mtime.
ANY_FILE_AGE = {"maxFileAge": "365000d"}


class UnreadableSpoolError(RuntimeError):
    """Raised when a spool directory contains files that Spark ignores because of their names."""


def stream_spool(
    spark: SparkSession, spool_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving in ``spool_dir`` as ``source_file`` and ``payload``.

    Producers must move completed files in; each file is read once and not watched for changes.
    ``split`` is the start offset of the line's input split, required by `with_line_numbers`.
    """
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    lines_df = spark.readStream.options(**ANY_FILE_AGE, **options).text(spool_dir)
    return lines_df.select(
        _file_name().alias("source_file"),
        F.col("value").alias("payload"),
        _split_offset(),
    )


def require_readable_spool(spark: SparkSession, spool_dir: str) -> None:
    """Raise `UnreadableSpoolError` if a non-empty file's name starts with an underscore.

    Spark cannot read these files, so they must be renamed. Dotfiles are allowed because producers
    are still writing them, and empty files such as ``_SUCCESS`` because they contain no data.
    """
    if hidden := files.glob_files(spark, f"{spool_dir}/_*"):
        raise UnreadableSpoolError(
            f"{len(hidden)} files in {spool_dir}, such as {min(hidden)}, were not forwarded: "
            "rename them so that they do not start with an underscore"
        )


def read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the text files in ``input_dir`` as ``file_name``, ``line_no`` and ``line_text``."""
    lines_df = spark.read.text(input_dir).select(
        _file_name().alias("file_name"),
        F.col("value").alias("line_text"),
        _split_offset(),
    )
    numbered_df = with_line_numbers(lines_df, "file_name")
    return materialize(numbered_df.select("file_name", "line_no", "line_text"), "lines")


def with_line_numbers(lines_df: DataFrame, file_column: str) -> DataFrame:
    """Add ``line_no``. The input must come directly from a file scan, which preserves line order.

    Lines are numbered consecutively from 1 per file, even when it is read in parallel splits.
    """
    indexed_df = lines_df.withColumn("position", F.monotonically_increasing_id())
    return with_row_number(
        indexed_df, "line_no", ["split", "position"], keys=[file_column]
    )


def _split_offset() -> Column:
    return F.col("_metadata.file_block_start").alias("split")


def _file_name() -> Column:
    """Decode Spark's percent-encoded file name, preserving literal plus signs."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
