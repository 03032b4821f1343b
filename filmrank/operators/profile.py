"""Exact profiles of tables, to compare a copy with its source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE = "array<struct<column_name: string, row_count: bigint, null_count: bigint, distinct_count: bigint, item_count: bigint>>"


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column: ``(table_name, column_name, row_count, null_count, distinct_count, item_count)``.

    ``distinct_count`` counts different values without null: text by code points, lists as a
    whole with their order.  ``item_count`` is the number of all list entries, null for other
    columns.  All columns are counted in one aggregation, which Spark combines before the
    shuffle, so a value that most rows share costs a row per task.
    """
    # positions stand for names: those may clash or hold any characters
    data = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    lists = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.ArrayType)}
    wanted = [F.count("*").alias("rows")]
    for i in range(len(df.columns)):
        wanted += [F.count(f"c{i}").alias(f"filled{i}"), F.count_distinct(f"c{i}").alias(f"different{i}")]
        if i in lists:
            wanted.append(F.coalesce(F.sum(F.when(F.col(f"c{i}").isNotNull(), F.size(f"c{i}").cast("bigint"))), F.lit(0)).alias(f"items{i}"))
    counted = data.agg(*wanted)
    columns = [F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"filled{i}")).alias("null_count"),
                        F.col(f"different{i}").alias("distinct_count"), (F.col(f"items{i}") if i in lists else F.lit(None).cast("bigint")).alias("item_count"))
               for i, c in enumerate(df.columns)]
    return counted.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns).cast(PROFILE)))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, by name."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])
