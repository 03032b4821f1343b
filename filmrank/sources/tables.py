"""Typed reads and replacing writes of stored tables.

Any Spark data source works: pass its ``format`` and options (a document
store or search connector, if its jars are installed).  Parquet is the
default.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmrank import schemas
from filmrank.session import materialize


class SchemaDriftError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_location(folder: str, name: str) -> str:
    """Location of input table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, schema: T.StructType,
               format: str = "parquet", **options) -> DataFrame:
    """Scan a stored table under its declared schema.

    Fails with :class:`SchemaDriftError` when a declared column is missing
    or stored with another type; extra stored columns are dropped.  The
    check uses the source's schema only, so no data is read for it, and the
    projection lets the scan prune every undeclared column.
    """
    df = spark.read.format(format).options(**options).load(location)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif not _same_type(stored[f.name], f.dataType):
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaDriftError(f"{location}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType) and isinstance(stored, (T.TimestampType, T.TimestampNTZType)):
        return True
    return _strip_nullability(stored) == _strip_nullability(declared)


def _strip_nullability(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_strip_nullability(t.elementType), True)
    if isinstance(t, T.MapType):
        return T.MapType(_strip_nullability(t.keyType), _strip_nullability(t.valueType), True)
    return t


@dataclass(frozen=True)
class Store:
    """A folder of tables in any format that Spark reads and writes.

    Jobs take one wherever they take the path of a folder of Parquet tables.
    The format must keep column types, as ORC does and CSV doesn't.
    """

    folder: str
    format: str = "parquet"
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, folder: str | Store) -> Store:
        return folder if isinstance(folder, Store) else cls(folder)

    def location(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.format}"

    def read(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
        """One table under its declared schema; a missing or mistyped column is an error."""
        return read_table(spark, self.location(name), schema or schemas.TABLES[name], self.format, **self.read_options)

    def write(self, df: DataFrame, name: str) -> None:
        """Replace one table."""
        write_table(df, self.location(name), self.format, **self.write_options)


def load(spark: SparkSession, folder: str | Store, name: str) -> DataFrame:
    """Read one of the stored input tables of a store, or of a folder of Parquet tables, under its schema."""
    return Store.of(folder).read(spark, name)


def write_table(df: DataFrame, location: str, format: str = "parquet", **options) -> None:
    """Replace a whole table with the rows of ``df``."""
    df.write.mode("overwrite").format(format).options(**options).save(location)


def write_clustered(df: DataFrame, location: str, keys: list[str], sort_keys: list[str] | None = None,
                    num_files: int | None = None, computed: bool = False) -> None:
    """Replace a table, laid out for lookup by ``keys``.

    Rows are range partitioned on the keys, so the files cover increasing,
    disjoint key ranges; each file is sorted.  Only a key with more rows than
    a file holds is split, by its sort keys.  Parquet min/max statistics then
    let a lookup skip all other files.

    The layout reads its input several times; pass ``computed=True`` when
    ``df`` is an expensive result (not a plain scan) so it is checkpointed
    once and read from there.
    """
    if computed:
        df = materialize(df)
    inner = [k for k in (sort_keys or []) if k not in keys]
    # by default one file per input split, so file sizes follow the
    # session's split size (spark.sql.files.maxPartitionBytes) at any scale
    n = int(num_files or max(1, df.rdd.getNumPartitions()))
    laid_out = df
    if inner and n > 1:
        # keys with more than 1 / n of all rows are fewer than n
        large = df.groupBy(*keys).count().where(F.col("count") * n > df.count()).select(*keys, F.lit(True).alias("large_key"))
        laid_out = df.join(F.broadcast(large), keys, "left")
    split = [F.when(F.col("large_key"), F.col(k)) for k in inner] if laid_out is not df else []
    (laid_out.repartitionByRange(n, *keys, *split)
     .sortWithinPartitions(*keys, *inner).select(df.columns)
     .write.mode("overwrite").parquet(location))


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Raise when a key value occurs more than once (one aggregate job)."""
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"{what}: {key} {repeated[0][key]} occurs {repeated[0]['count']} times")


def write_documents(df: DataFrame, location: str, id_col: str = "mid") -> None:
    """Export one JSON document per id, replacing the previous export.

    A repeated id is an error: the export is keyed by id.
    """
    assert_unique(df, id_col, "document export")
    df.write.mode("overwrite").json(location)


def read_documents(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`write_documents`."""
    return spark.read.schema(schema).json(location)
