"""Schema-checked reads of the stored tables and the landing feeds.

A table is read under its declared schema without type inference.  Before
that, the footer of each of its Parquet files is compared with the
declaration, so a file with a missing column or a column of another type
fails the read instead of turning into silent NULLs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from shopledger.schemas import TABLES
from shopledger.session import files_below


class SchemaMismatch(ValueError):
    """Files whose columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


#: Files that passed, with their size and time of change; a changed file is checked again.
_CHECKED: set[tuple] = set()
#: Footers that are read at once.
CHECKS_AT_ONCE = 16


def check_file_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every file at ``path`` has the declared columns and types.

    Each file is compared by itself: in a merged schema, one file's missing
    column would hide behind the others'.
    """
    shape = declared.json()
    new = [f for f in files_below(spark, path) if (shape, *f) not in _CHECKED]
    with ThreadPoolExecutor(CHECKS_AT_ONCE) as pool:
        list(pool.map(lambda f: _check_footers(spark, f[0], declared), new))
    _CHECKED.update((shape, *f) for f in new)


def _check_footers(spark: SparkSession, path: str, declared: T.StructType) -> None:
    try:
        found = spark.read.parquet(path).schema
    except (AnalysisException, SparkRuntimeException, Py4JJavaError) as exc:
        # No Parquet file, or a damaged one.
        raise SchemaMismatch(f"{path}: cannot read its schema: {exc}") from exc
    want, got = _shape(declared), _shape(found)
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    retyped = sorted(n for n in want if n in got and want[n] != got[n])
    if missing or extra or retyped:
        detail = "; ".join(
            part for part in (
                f"missing {missing}" if missing else "",
                f"unexpected {extra}" if extra else "",
                ", ".join(f"{n} is {got[n]} not {want[n]}" for n in retyped),
            ) if part)
        raise SchemaMismatch(f"{path}: {detail}")


def read_table(spark: SparkSession, path: str, schema: T.StructType, check: bool = True) -> DataFrame:
    """Read Parquet files under a fixed schema, checking the files first."""
    if check:
        check_file_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one of the shop's tables or feeds from a data folder by name."""
    return read_table(spark, table_path(data_dir, name), TABLES[name], check=check)


#: Parquet bytes whose rows one task holds while copies are removed.
FILE_BYTES_PER_TASK = 4 << 20


def tasks_by_size(spark: SparkSession, *paths: str) -> int | None:
    """Tasks among which a large table is dealt, so that one task's rows don't grow with it; None for a small one.

    Adaptive execution goes by compressed bytes, and a few of those can hold
    very many narrow rows.  It joins shuffle partitions to about one a core,
    so their configured number bounds nothing.
    """
    tasks = sum(size for path in paths for _, size, _ in files_below(spark, path)) // FILE_BYTES_PER_TASK
    return max(tasks, spark.sparkContext.defaultParallelism) if tasks > 1 else None


def distinct_by(df: DataFrame, key: str | list[str], tasks: int | None = None) -> DataFrame:
    """One row per key value, worked out in ``tasks`` tasks (default: as adaptive execution sees fit).

    Rows that share the key are identical copies (an export that overlaps
    itself, a feed delivered at least once), so which copy survives does not
    matter.  The shuffle is on the key, which is unique, so it never skews.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # Rows are hash-partitioned on the key first and de-duplicated after the
    # shuffle.  With a unique key and few copies, a map-side partial
    # aggregation would build a hash table per scan task that removes almost
    # nothing; here the shuffle's layout already satisfies the aggregation.
    return (df.repartition(tasks, *keys) if tasks else df.repartition(*keys)).dropDuplicates(keys)


class ShopData:
    """The shop's tables in one data folder, read on demand under their schemas."""

    def __init__(self, spark: SparkSession, data_dir: str, check: bool = True):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.check = check

    def raw(self, name: str) -> DataFrame:
        return read_named(self.spark, self.data_dir, name, check=self.check)

    def tasks(self, name: str) -> int | None:
        """Tasks among which a table is dealt; None for a small one."""
        return tasks_by_size(self.spark, table_path(self.data_dir, name))

    def dealt(self, name: str, key: str = "id") -> DataFrame:
        """A table's rows as stored, those that share the key in one task."""
        tasks = self.tasks(name)
        return self.raw(name).repartition(tasks, key) if tasks else self.raw(name)

    def customers(self) -> DataFrame:
        """Distinct stored customers, one row per id."""
        return distinct_by(self.raw("shop_customers"), "id", self.tasks("shop_customers"))

    def orders(self, where: Column | None = None) -> DataFrame:
        """Distinct stored orders, one row per id, optionally only those matching ``where``.

        The row filter is applied before copies are removed.  Copies are
        identical rows, so the result is the same, but the filter then
        reaches the Parquet scan and shrinks the shuffle that removes copies;
        above the de-duplication it could not be pushed down.
        """
        raw = self.raw("shop_orders")
        return distinct_by(raw if where is None else raw.where(where), "id", self.tasks("shop_orders"))

    def feed(self, name: str) -> DataFrame:
        """A landing feed with redelivered copies removed, one row per seq."""
        return distinct_by(self.raw(name), "seq", self.tasks(name))
