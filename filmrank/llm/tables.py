"""Reading corpus tables and keeping intermediate ones where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmrank.session import work_dir
from filmrank.sources.tables import table_location


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_location(folder, name))


#: One part in this many of all rows makes a key too frequent for one task.
HOT = 1000


def join_counted(rows: DataFrame, keyed: DataFrame, keys: list[str], n: str, total: int) -> DataFrame:
    """Inner join with a table that has one row for each key and, as ``n``, the key's number of rows.

    ``total`` is the number of all rows.  Keys with more than one in ``HOT`` of them
    are fewer than ``HOT``: they are joined by broadcast, so their rows stay where they are.
    """
    hot = F.col(n) * HOT > total
    frequent = F.broadcast(keyed.where(hot))
    rest = rows.join(frequent.select(*keys), keys, "left_anti").join(keyed.where(~hot), keys)
    return rows.join(frequent, keys).select(rest.columns).unionByName(rest)


#: Makes Spark delete a query's shuffle files when it ends, and not when its plan is collected as garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables that one run writes to the shared folder and drops when they are used up.

    A written table cuts the lineage: a lost executor costs a new read, not
    a new computation.  What was shuffled for it is no longer needed then, and
    frees the executors' disks at once.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder = spark, work_dir(spark, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._folder}/{name}"
        before = self._spark.conf.get(SHUFFLE_CLEANUP, "false")
        self._spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self._spark.conf.set(SHUFFLE_CLEANUP, before)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
