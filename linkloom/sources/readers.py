"""Readers for the text formats. Every ``path`` may be a UTF-8 file, a directory or a glob.

By default, a malformed line fails the job and is included in the error message. If ``quarantine``
is set, malformed lines are written under that directory and the job continues without them.
"""

import posixpath
import uuid
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substr,
    url_decode,
    when,
)

from linkloom.folders import glob_prefix_depth
from linkloom.operators.leagues import parse_page_ids
from linkloom.operators.parsing import (
    KeyType,
    ParsedLines,
    parse_adjacency,
    parse_counts,
)
from linkloom.operators.words import collect_delimiters
from linkloom.workspace import materialize

# Spark's minimum split size is 4 MB, so below this at least half of the cores would be idle.
_MEGABYTES_PER_CORE = 2
# Spark's partition directory prefix for run_name, and the default partition for an empty run name.
_RUN_FOLDER_PREFIX = "run_name="
_UNNAMED_RUN_FOLDER = f"{_RUN_FOLDER_PREFIX}__HIVE_DEFAULT_PARTITION__"
# Uncommitted output of interrupted jobs: staging directories and renamed incomplete directories.
_UNCOMMITTED_PATH_PATTERN = r"(/_draft-[^/]*-[0-9a-f]{32}|\.unfinished-[0-9a-f]+)/"


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across all cores when the input is too small to produce enough splits.

    This is worthwhile before tokenization, which costs far more than the shuffle. Larger inputs
    and inputs of at most 1 MB are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    scan = df._jdf.queryExecution().analyzed().collectLeaves().head()
    size_mb = scan.stats().sizeInBytes() / 2**20
    return (
        df.repartition(num_cores)
        if 1 < size_mb < num_cores * _MEGABYTES_PER_CORE
        else df
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row (text) per line. Lines are terminated by LF, CR or CRLF."""
    return spark.read.text(path).select(col("value").alias("text"))


def with_file_names(text_source: DataFrame) -> DataFrame:
    """Select (file, line) from a batch or streaming text source."""
    return text_source.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as (pos, line), numbered from 1 across all files in file name order.

    To avoid a global sort, lines are counted per input split and the cumulative sum of those
    counts determines each split's starting line number.
    """
    split_cols = ["file_path", "file_block_start"]
    # Materialize, as a second scan could produce different splits if the executor count changes.
    lines = materialize(
        spark.read.text(path).select(
            *(f"_metadata.{col_name}" for col_name in split_cols),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    split_stats = lines.groupBy(*split_cols).agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(*split_cols)) - col("last")
    with_offsets = lines.join(
        split_stats.select(*split_cols, offset.alias("shift")), split_cols
    )
    return with_offsets.select((col("serial") + col("shift")).alias("pos"), "line")


def handle_malformed_lines(parsed: ParsedLines, quarantine: str | None) -> DataFrame:
    """Return the parsed rows, failing on malformed lines or writing them to ``quarantine`` if set.

    Each attempt writes to its own subdirectory, so a rerun neither conflicts with nor overwrites
    previously rejected lines.
    """
    if quarantine is None:
        return parsed.strict()
    attempt_dir = f"attempt={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    valid_df, rejected_df = parsed.sorted_out()
    rejected_df.write.parquet(posixpath.join(quarantine, attempt_dir))
    return valid_df


def read_adjacency(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read ``page: target target ...`` lines as (page_id, links)."""
    lines = with_file_names(spark.read.text(path))
    return handle_malformed_lines(parse_adjacency(lines), quarantine).drop("file")


def read_counts(
    spark: SparkSession,
    path: str,
    key_type: KeyType = "string",
    quarantine: str | None = None,
) -> DataFrame:
    """Read saved ``key<TAB>count`` lines as (key, cnt)."""
    lines = with_file_names(spark.read.text(path))
    return handle_malformed_lines(parse_counts(lines, key_type), quarantine).drop(
        "file"
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def read_count_runs(
    spark: SparkSession,
    path: str,
    key_type: KeyType = "string",
    quarantine: str | None = None,
) -> DataFrame:
    """Read the count directories under ``path`` as distinct (run_name, key, cnt) rows.

    The run name is the directory's path relative to ``path``, such as ``jan/out``, without any
    leading ``run_name=``. Files directly under ``path`` belong to the run ``.``. Uncommitted output
    of interrupted jobs is skipped.
    """
    lines = with_file_names(spark.read.option("recursiveFileLookup", "true").text(path))
    base_pattern = (
        rf"\A[^/]*+(?://[^/]*)?+(?:/[^/]*+){{{glob_prefix_depth(spark, path)}}}"
    )
    committed_lines = lines.where(
        ~col("file").rlike(f"{base_pattern}.*{_UNCOMMITTED_PATH_PATTERN}")
    )
    counts = handle_malformed_lines(parse_counts(committed_lines, key_type), quarantine)
    run_dir = _percent_decode(regexp_extract("file", f"{base_pattern}/(.*)/", 1))
    escaped_name = substr(run_dir, lit(len(_RUN_FOLDER_PREFIX) + 1))
    run_name = (
        when(run_dir == "", ".")
        .when(run_dir == _UNNAMED_RUN_FOLDER, "")
        .when(run_dir.startswith(_RUN_FOLDER_PREFIX), _percent_decode(escaped_name))
        .otherwise(run_dir)
    )
    return counts.select(run_name.alias("run_name"), "key", "cnt").distinct()


def read_lookup(
    spark: SparkSession, path: str, kind: Literal["stopwords", "league"]
) -> DataFrame:
    """Read a lookup file with one entry per line: stop words as (word) or a league as (page_id)."""
    if kind == "stopwords":
        return read_lines(spark, path).toDF("word")
    if kind == "league":
        return parse_page_ids(read_lines(spark, path), "text")
    raise ValueError(f"kind must be 'stopwords' or 'league', not {kind!r}")


def read_delimiters(spark: SparkSession, path: str) -> str:
    """Read a file in which every character is a delimiter."""
    return collect_delimiters(read_lines(spark, path), "text")
