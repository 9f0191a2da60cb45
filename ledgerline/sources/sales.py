"""Sales records delivered as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json(spark: SparkSession, path: str | list[str], schema=None) -> DataFrame:
    """Read JSON Lines under a declared schema, or infer one from all lines.

    Inference reads the input once more and orders fields by name; pass a
    schema for large inputs.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def schema_table(df: DataFrame) -> DataFrame:
    """One row per top-level field: position (1-based), column_name, data_type (Spark SQL name)."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def load_and_query(spark: SparkSession, path: str, sql: str = "SELECT * FROM sales", view: str = "sales") -> DataFrame:
    """Read sales JSON Lines with an inferred schema, register them as ``view`` and run ``sql``."""
    read_json(spark, path).createOrReplaceTempView(view)
    return spark.sql(sql)


def as_json_lines(df: DataFrame) -> DataFrame:
    """Each row as one JSON object of text, null fields omitted."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("value"))
