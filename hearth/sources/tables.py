"""Access to the landing tables of a lake folder.

A lake folder holds one Parquet table per raw dataset: ``sale_records`` (one row per
line of a landed sale file), ``certificate_docs`` (one row per record of a landed
certificate batch), ``lake_files`` (the object listing of the landing bucket) and
``departments`` (the reference list of departments).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of the lake folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """The raw tables of one lake folder, read lazily."""

    spark: SparkSession
    root: str

    def sale_records(self) -> DataFrame:
        return read_table(self.spark, self.root, "sale_records")

    def certificate_docs(self) -> DataFrame:
        return read_table(self.spark, self.root, "certificate_docs")

    def lake_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "lake_files")

    def departments(self) -> DataFrame:
        return read_table(self.spark, self.root, "departments")

    def scope_departments(self) -> DataFrame:
        """Codes of the departments in the default study scope."""
        return self.departments().where(F.col("default_scope")).select("dept_code")
