"""A job's output folder and the writers for each output format."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from fitloom import storage
from fitloom.functions.numeric import format_scientific
from fitloom.sources import landed
from fitloom.sources.files import CSV_DIALECT

log = logging.getLogger(__name__)

_SPARK_FILE_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)


class OutputFolder:
    """Named outputs under one root folder. Each is a folder of part files, written in parallel.

    Writes overwrite any previous output, complete or partial, so an interrupted job can simply be rerun.
    Nothing else in the folder is modified. If ``root`` is omitted, a new scratch folder is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else storage.new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        if not name or name.startswith(".") or "/" in name:
            raise ValueError(f"an output needs a plain name, not {name!r}")
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Check whether the named output was written completely."""
        return storage.is_write_complete(self.spark, self.path(name))

    def write_table(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        df.write.mode("overwrite").parquet(
            self._replaceable(name), compression=compression
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def set_aside(self, name: str, df: DataFrame, is_valid: Column) -> DataFrame:
        """Write invalid rows to the named table and return the valid rows."""
        self.write_table(name, df.filter(~is_valid.eqNullSafe(True)))
        return df.filter(is_valid)

    def quarantine(
        self, name: str, parsed: DataFrame, key: str | None = None
    ) -> DataFrame:
        """Materialize parsed rows, write those that are not ``ok`` to the named table, and return all rows.

        If ``key`` is set, a unique row ID is added under that column name.
        """
        id_cols = {key: monotonically_increasing_id()} if key else {}
        materialized = storage.materialize(
            parsed.withColumns({"text": when(~col("ok"), col("text")), **id_cols})
        )
        self.write_table(name, landed.rejected(materialized))
        return materialized

    def as_landed(self, name: str, file_name: str) -> DataFrame:
        """Read a small text output as a landed file called ``file_name``, so reports can use it like any other."""
        return landed.read_landing_folder(self.spark, self.path(name)).withColumn(
            "file_path", lit(file_name)
        )

    def read_table(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self.spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write UTF-8 CSV with a header, escaping quotes by doubling them, and return the path."""
        writer = df.write.mode("overwrite").options(
            **CSV_DIALECT, header=True, emptyValue="", lineSep="\n"
        )
        writer.csv(self._replaceable(name))
        return self.path(name)

    def write_lines(self, name: str, lines: DataFrame) -> str:
        """Write one column of preformatted CSV lines, with its name as each file's header, and return the path."""
        writer = lines.write.mode("overwrite").options(
            **CSV_DIALECT, header=True, escapeQuotes=False, sep="\x1f"
        )
        writer.csv(self._replaceable(name), lineSep="\n")
        return self.path(name)

    def write_matrix(self, name: str, df: DataFrame) -> str:
        """Write numeric columns without a header, in lossless scientific notation, and return the path."""
        formatted = df.select(
            *(format_scientific(column).alias(column) for column in df.columns)
        )
        formatted.write.mode("overwrite").csv(self._replaceable(name))
        return self.path(name)

    def _replaceable(self, name: str) -> str:
        """Return an output's path after verifying that it holds only Spark-written files and is safe to overwrite."""
        path = self.path(name)
        if not all(
            entry.startswith(_SPARK_FILE_PREFIXES)
            for entry in storage.list_names(self.spark, path)
        ):
            raise ValueError(
                f"{path} holds files that no job has written; choose another output folder"
            )
        log.info("writing %s", path)
        return path
