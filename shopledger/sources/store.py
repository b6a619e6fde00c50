"""A folder holding the shop's two tables, changed only by whole commits.

Parquet folders have no transactions, keys or sequences, so the store keeps
them itself with plain Spark reads and writes:

* every write goes to a new data folder ``<root>/data/<table>/<token>``;
  nothing is ever overwritten, so no job can delete files it is reading;
* a commit is one row written to ``<root>/_log/commit=<n>``, listing the
  data folders that make up each table.  Readers see only folders named by
  the newest commit, so a load that stops half-way leaves nothing visible,
  and a commit that changes both tables makes both visible together;
* the commit row also keeps the highest customer and order ids ever handed
  out (so ids of deleted rows are never reused) and the drops each feed has
  committed (so a restarted load skips them).

One writer at a time is assumed.  The log is tiny (one row per commit) and
is read with Spark like any table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.schemas import CUSTOMERS, ORDERS
from shopledger.session import numbered_folders, publish
from shopledger.sources.tables import distinct_by, tasks_by_size

TABLE_SCHEMAS = {"customers": CUSTOMERS, "orders": ORDERS}

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("customers", T.ArrayType(T.StringType())),
    T.StructField("orders", T.ArrayType(T.StringType())),
    T.StructField("customer_high", T.LongType()),
    T.StructField("order_high", T.LongType()),
    T.StructField("drops", T.MapType(T.StringType(), T.ArrayType(T.LongType()))),
    T.StructField("sides", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("raw", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("deleted", T.ArrayType(T.StringType())),
    T.StructField("note", T.StringType()),
])

# Deleted customer ids, each with the highest customer and order ids at that time.  Ids only rise, so rows
# above them came later and stay.
DELETED_IDS = T.StructType([T.StructField(c, T.LongType(), True) for c in ("customer_id", "customers", "orders")])


class CommitConflict(RuntimeError):
    """Another commit took the version this writer meant to create."""


@dataclass
class Snapshot:
    """The state of the store as of one commit."""

    version: int
    folders: dict[str, list[str]]
    customer_high: int
    order_high: int
    drops: dict[str, list[int]] = field(default_factory=dict)
    sides: dict[str, list[str]] = field(default_factory=dict)
    # Folders imported as they were exported, which may hold repeated rows.
    raw: dict[str, list[str]] = field(default_factory=dict)
    # Folders of customer ids deleted but not yet rewritten out of the tables.
    deleted: list[str] = field(default_factory=list)


class TableStore:
    """Customers and orders kept in a folder, readable at their latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading --------------------------------------------------------

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def snapshot(self, version: int | None = None) -> Snapshot | None:
        """The newest commit (or commit ``version``), or None for an empty store."""
        commits = numbered_folders(self.spark, self.log_path, "commit")
        if version is None and commits:
            version = commits[-1]
        if version not in commits:
            return None
        r = self.spark.read.schema(LOG_SCHEMA).json(f"{self.log_path}/commit={version:010d}").first()
        return Snapshot(r["version"], {"customers": list(r["customers"] or []), "orders": list(r["orders"] or [])},
                        r["customer_high"] or 0, r["order_high"] or 0,
                        {k: list(v) for k, v in (r["drops"] or {}).items()},
                        {k: list(v) for k, v in (r["sides"] or {}).items()},
                        {k: list(v) for k, v in (r["raw"] or {}).items()},
                        list(r["deleted"] or []))

    def committed_drops(self, feed: str) -> DataFrame:
        """(batch_id) of every drop of ``feed`` committed so far, read from the whole log."""
        if not numbered_folders(self.spark, self.log_path, "commit"):
            return self.spark.createDataFrame([], "batch_id bigint")
        log = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        return log.select(F.explode(F.element_at("drops", F.lit(feed))).alias("batch_id")).distinct()

    def table(self, name: str, snap: Snapshot | None = None) -> DataFrame:
        """A table as of ``snap`` (default: the newest commit), under its fixed schema.

        Imported folders that may hold repeated rows are read with one row
        per id; folders the store wrote itself are read as they are.
        """
        snap = snap if snap is not None else self.snapshot()
        schema = TABLE_SCHEMAS[name]
        folders = snap.folders[name] if snap else []
        raw = set(snap.raw.get(name, [])) if snap else set()
        clean = [f for f in folders if f not in raw]
        parts = []
        if clean:
            parts.append(self.spark.read.schema(schema).parquet(*clean))
        if raw:
            paths = [f for f in folders if f in raw]
            parts.append(distinct_by(self.spark.read.schema(schema).parquet(*paths), "id", tasks_by_size(self.spark, *paths)))
        if not parts:
            return self.spark.createDataFrame([], schema)
        table = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if snap.deleted:
            # Deleted customers leave both tables at read time: an anti-join with
            # their ids, which adaptive execution broadcasts while the list is small.
            gone = self.spark.read.schema(DELETED_IDS).parquet(*snap.deleted)
            key = "id" if name == "customers" else "customer_id"
            table = table.join(gone, (table[key] == gone["customer_id"]) & (table["id"] <= gone[name]), "left_anti")
        return table

    def side(self, kind: str, schema: T.StructType | str, snap: Snapshot | None = None) -> DataFrame:
        """Committed side outputs of one kind (load receipts, rejected rows)."""
        snap = snap if snap is not None else self.snapshot()
        folders = snap.sides.get(kind, []) if snap else []
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def customers(self, snap: Snapshot | None = None) -> DataFrame:
        return self.table("customers", snap)

    def orders(self, snap: Snapshot | None = None) -> DataFrame:
        return self.table("orders", snap)

    # -- writing --------------------------------------------------------

    def write_folder(self, name: str, rows: DataFrame) -> str:
        """Write rows of a table to a new data folder; not visible until committed."""
        folder = f"{self.root}/data/{name}/{uuid.uuid4().hex}"
        rows.select(*TABLE_SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(folder)
        return folder

    def commit(self, *, append: dict[str, list[str]] | None = None, replace: dict[str, list[str]] | None = None,
               customer_high: int | None = None, order_high: int | None = None,
               drops: dict[str, list[int]] | None = None, sides: dict[str, list[str]] | None = None,
               raw: dict[str, list[str]] | None = None, deleted: list[str] | None = None,
               clear_deleted: bool = False, note: str = "", base: Snapshot | None = None,
               restart_ids: bool = False) -> Snapshot:
        """Make written folders visible in one step.

        ``append`` adds folders to a table, ``replace`` swaps a table's
        folders for new ones, ``sides`` adds folders of side outputs.
        High-water ids only ever grow, except that ``restart_ids`` (a full
        reset that renumbers both tables from 1) sets them to the given values.
        ``deleted`` adds folders of deleted customer ids; ``clear_deleted``
        drops them once both tables were rewritten without those customers.
        """
        base = base if base is not None else self.snapshot()
        folders = {k: list(v) for k, v in (base.folders if base else {"customers": [], "orders": []}).items()}
        for name, new in (replace or {}).items():
            folders[name] = list(new)
        for name, new in (append or {}).items():
            folders[name] = folders[name] + list(new)
        all_sides = {k: list(v) for k, v in (base.sides if base else {}).items()}
        for kind, new in (sides or {}).items():
            all_sides[kind] = all_sides.get(kind, []) + list(new)
        # Raw folders stay raw while they are part of their table; a replaced table is clean.
        all_raw = {k: [f for f in v if f in folders.get(k, [])] for k, v in (base.raw if base else {}).items()}
        for name, new in (raw or {}).items():
            all_raw[name] = all_raw.get(name, []) + list(new)
        all_deleted = [] if clear_deleted else list(base.deleted if base else [])
        all_deleted += list(deleted or [])
        version = (base.version if base else 0) + 1
        keep_c = 0 if restart_ids or not base else base.customer_high
        keep_o = 0 if restart_ids or not base else base.order_high
        snap = Snapshot(
            version, folders,
            max(keep_c, customer_high or 0),
            max(keep_o, order_high or 0),
            {k: list(v) for k, v in (drops or {}).items()},
            all_sides,
            all_raw,
            all_deleted,
        )
        row = (snap.version, folders["customers"], folders["orders"], snap.customer_high, snap.order_high,
               snap.drops, all_sides, all_raw, all_deleted, note)
        entry = self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1)
        try:
            publish(self.spark, self.log_path, f"commit={version:010d}", entry.write.json)
        except FileExistsError as error:
            raise CommitConflict(f"commit {version} already exists in {self.root}") from error
        return snap

    def mark_deleted(self, customer_ids: DataFrame, sides: dict[str, list[str]] | None = None,
                     drops: dict[str, list[int]] | None = None, note: str = "delete customers",
                     base: Snapshot | None = None) -> Snapshot:
        """Delete customers and their orders by recording their ids; no table file is rewritten.

        The ids (one column, ``customer_id``) are written to a new folder and
        listed in the commit; readers leave those customers and their orders
        out.  Customers and orders added later are not affected, even if they
        carry such an id.  ``compact`` later rewrites both tables without them.
        """
        base = base if base is not None else self.snapshot()
        folder = f"{self.root}/deleted/{uuid.uuid4().hex}"
        customer_ids.select(F.col("customer_id").cast("bigint"), F.lit(base.customer_high).cast("bigint").alias("customers"),
                            F.lit(base.order_high).cast("bigint").alias("orders")) \
            .write.mode("errorifexists").parquet(folder)
        return self.commit(deleted=[folder], sides=sides, drops=drops, note=note, base=base)

    def compact(self, note: str = "compact") -> Snapshot:
        """Rewrite both tables as they read now (one row per id, deletions applied) into new folders."""
        snap = self.snapshot()
        customers, orders = self.customers(snap), self.orders(snap)
        cf, of = self.write_folder("customers", customers), self.write_folder("orders", orders)
        return self.commit(replace={"customers": [cf], "orders": [of]}, clear_deleted=True, note=note, base=snap)

    @classmethod
    def create(cls, spark: SparkSession, root: str, customers_path: str, orders_path: str,
               note: str = "import") -> "TableStore":
        """A new store whose first version is an exported snapshot, taken in place.

        The exported files are not copied: they become the store's first
        folders, marked as possibly holding repeated rows, so readers see one
        row per id.  The first delete or reset writes clean folders.  The
        snapshot must not change while the store refers to it.
        """
        store = cls(spark, root)
        if store.snapshot() is not None:
            raise CommitConflict(f"{root} already holds a store")
        highs = [spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).agg(F.max("id")).first()[0] or 0
                 for name, path in (("customers", customers_path), ("orders", orders_path))]
        store.commit(replace={"customers": [customers_path], "orders": [orders_path]},
                     raw={"customers": [customers_path], "orders": [orders_path]},
                     customer_high=highs[0], order_high=highs[1], note=note)
        return store
