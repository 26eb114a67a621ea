"""Catalog databases and tables: recreate, load, save and read back by name.

Works with Spark's built-in catalog (no Hive needed): tables are created with ``USING parquet`` and
loaded from parsed DataFrames instead of ``LOAD DATA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` when missing, at ``location`` when given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def recreate_table(spark: SparkSession, database: str, table: str, columns_ddl: str) -> str:
    """Drop ``database.table`` if it exists and create it empty with ``columns_ddl``.
    Returns the qualified table name."""
    name = qualified(database, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet")
    return name


def load_into_table(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching columns by position."""
    df.write.insertInto(table)


def save_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Replace ``database.table`` with ``df`` and return the table read back by name."""
    name = qualified(database, table)
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def load_text_into_table(spark: SparkSession, path: str, table: str, parse) -> None:
    """Append a delimited text file to a table: ``parse`` turns the lines (column ``value``, only
    ``\\n`` ends a line) into the table's columns, in order."""
    lines = spark.read.option("lineSep", "\n").text(path)
    load_into_table(parse(lines), table)
