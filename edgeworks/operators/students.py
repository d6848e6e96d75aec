"""Student records from the relational source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zero_null_numbers(students: DataFrame) -> DataFrame:
    """Read ``id`` and ``age`` as a JDBC ``getInt`` does: a null number becomes 0.

    ``name`` is kept exactly, null included.
    """
    return students.select(
        F.coalesce(F.col("id"), F.lit(0)).cast("bigint").alias("id"),
        F.col("name"),
        F.coalesce(F.col("age"), F.lit(0)).cast("int").alias("age"),
    )


def student_text(students: DataFrame) -> DataFrame:
    """``id, text`` with ``Student{name='N', id=I, age=A}`` (the word null for a null name)."""
    text = F.concat(
        F.lit("Student{name='"),
        F.coalesce(F.col("name"), F.lit("null")),
        F.lit("', id="),
        F.col("id").cast("string"),
        F.lit(", age="),
        F.col("age").cast("string"),
        F.lit("}"),
    )
    return students.select("id", text.alias("text"))
