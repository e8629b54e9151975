"""Writers for text reports and Parquet tables.

All writers fail if the output directory exists, and publish it only after the write completes.
Text is not quoted, and sort order is preserved when the part files are read in name order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit

from linkloom.folders import SUCCESS_MARKER_OPTIONS, publishing


def _publish(df: DataFrame, file_format: str, path: str) -> None:
    with publishing(df.sparkSession, path) as staging_path:
        df.write.format(file_format).options(**SUCCESS_MARKER_OPTIONS).save(
            staging_path
        )


def _write_lines(df: DataFrame, line: Column, path: str) -> None:
    _publish(df.select(line.alias("line")), "text", path)


def write_key_values(df: DataFrame, path: str) -> None:
    """Write two columns as ``key<TAB>value`` lines."""
    key, value = (col(name).cast("string") for name in df.columns)
    _write_lines(df, concat_ws("\t", key, value), path)


def write_keys(df: DataFrame, path: str) -> None:
    """Write a single column, one value per line. A null becomes an empty line."""
    (key_col,) = df.columns
    _write_lines(df, col(key_col).cast("string"), path)


def write_adjacency(df: DataFrame, path: str) -> None:
    """Write an ID column and an array column as ``page: id id ...`` lines."""
    page_col, links_col = df.columns
    link_ids = concat_ws(" ", col(links_col).cast("array<string>"))
    _write_lines(df, concat(col(page_col).cast("string"), lit(": "), link_ids), path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _publish(df, "parquet", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
