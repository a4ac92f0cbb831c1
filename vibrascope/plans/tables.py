"""The ledger and the feature table as Parquet tables in the catalog.

Parquet tables have no transactions, keys or MERGE, so updates are staged:
merged rows are first written to a staging folder and the table is then
overwritten from that copy (a table cannot be overwritten from itself).
Spark deletes old files before it writes new ones, so the path of the copy is
kept in the table's properties until the overwrite has ended: after a stop,
:meth:`Tables.create` finishes it, and no row is lost.
The feature table is partitioned by ``file_bucket = file_id div 256``:
blocks of consecutive file ids. New files get consecutive new ids, so an
incremental run rewrites only the blocks of its new and retried files, with
dynamic partition overwrite, and each rewritten block holds at most 256
files' windows. Parquet tables do not enforce NOT NULL,
so the writers check required columns before writing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.operators.keys import number_windows
from vibrascope.schemas import LEDGER, WINDOWS

LEDGER_TABLE = "source_files"
WINDOWS_TABLE = "signal_windows"
FILES_PER_BUCKET = 256
# Table property that names the staged copy of an overwrite under way.
UNFINISHED = "vibrascope.unfinished_overwrite"

# Defaults of omitted columns: SQL expression, and the value as reported.
DEFAULTS = {
    LEDGER_TABLE: {"sampling_rate_hz": ("12000", "12000"), "n_windows": ("0", "0"),
                   "n_skipped": ("0", "0"), "load_status": ("'pending'", "pending"),
                   "created_at": ("localtimestamp()", "now")},
    WINDOWS_TABLE: {"created_at": ("localtimestamp()", "now")},
}
SCHEMAS = {LEDGER_TABLE: LEDGER, WINDOWS_TABLE: WINDOWS}


def _bucket(file_id: Column) -> Column:
    """Partition of a file's windows; beyond the range of the column, numbers start again."""
    return (F.floor(file_id / F.lit(FILES_PER_BUCKET)) % F.lit(2 ** 31)).cast("int")


def _ddl(table: str) -> str:
    cols = []
    for f in SCHEMAS[table].fields:
        col = f"`{f.name}` {f.dataType.simpleString().upper()}"
        if f.name in DEFAULTS[table]:
            col += f" DEFAULT {DEFAULTS[table][f.name][0]}"
        cols.append(col)
    if table == WINDOWS_TABLE:
        cols.append("`file_bucket` INT")
    return ", ".join(cols)


class Tables:
    """The two stored tables of one database, rooted at a shared folder."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark, self.database, self.root = spark, database, root.rstrip("/")
        self._staged: list[tuple[str, str]] = []
        self.ledger_name = f"`{database}`.`{LEDGER_TABLE}`"
        self.windows_name = f"`{database}`.`{WINDOWS_TABLE}`"

    # ------------------------------------------------------------ creation
    def create(self) -> bool:
        """Create the database and both tables where absent, and finish an
        overwrite that an earlier run left undone; True if the ledger table
        was created now."""
        sql = self.spark.sql
        sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/db'")
        created = not self.spark.catalog.tableExists(f"`{self.database}`.`{LEDGER_TABLE}`")
        sql(f"CREATE TABLE IF NOT EXISTS {self.ledger_name} ({_ddl(LEDGER_TABLE)}) "
            f"USING parquet LOCATION '{self.root}/{LEDGER_TABLE}'")
        sql(f"CREATE TABLE IF NOT EXISTS {self.windows_name} ({_ddl(WINDOWS_TABLE)}) "
            f"USING parquet PARTITIONED BY (file_bucket) LOCATION '{self.root}/{WINDOWS_TABLE}'")
        for table in (self.ledger_name, self.windows_name):
            for row in sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == UNFINISHED).collect():
                self._overwrite(table, row["value"])
        return created

    def describe(self) -> DataFrame:
        """Columns of both tables: name, position, type, nullability, default."""
        rows = []
        for table in (LEDGER_TABLE, WINDOWS_TABLE):
            stored = {f.name: f for f in self.spark.table(f"`{self.database}`.`{table}`").schema}
            for i, f in enumerate(SCHEMAS[table].fields, start=1):
                dtype = stored[f.name].dataType.simpleString() if f.name in stored else None
                default = DEFAULTS[table].get(f.name, (None, None))[1]
                rows.append((table, i, f.name, dtype, f.nullable, default))
        return self.spark.createDataFrame(
            rows, "table_name string, ordinal int, column_name string, data_type string, "
                  "nullable boolean, default_value string")

    # ------------------------------------------------------------- reading
    def ledger(self) -> DataFrame:
        return self.spark.table(self.ledger_name)

    def windows(self) -> DataFrame:
        return self.spark.table(self.windows_name).drop("file_bucket")

    # ------------------------------------------------------------- writing
    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def stage(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` to a new staging folder and read it back: this cuts
        the lineage and survives lost executors."""
        path = self.staging(name)
        self._staged.append((name, path))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    @staticmethod
    def _check_required(df: DataFrame, table: str) -> None:
        required = [f.name for f in SCHEMAS[table].fields if not f.nullable]
        cond = F.lit(False)
        for c in required:
            cond = cond | F.col(c).isNull()
        if df.where(cond).limit(1).count():
            raise ValueError(f"rows with NULL required columns for {table}")

    @staticmethod
    def with_defaults(df: DataFrame, table: str) -> DataFrame:
        """``df`` in the stored column order, omitted columns taking their
        default (NULL where a column has none)."""
        cols = []
        for f in SCHEMAS[table].fields:
            if f.name in df.columns:
                value = F.col(f.name)
            elif f.name in DEFAULTS[table]:
                value = F.expr(DEFAULTS[table][f.name][0])
            else:
                value = F.lit(None)
            cols.append(value.cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def _overwrite(self, table: str, staged: str) -> None:
        """Replace the rows of ``table`` (of the feature table: those of the
        staged buckets) by the complete copy in the folder ``staged``."""
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{UNFINISHED}' = '{staged}')")
        self._copy_in(table, staged)
        self.spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ('{UNFINISHED}')")

    def _copy_in(self, table: str, staged: str) -> None:
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            (self.spark.read.parquet(staged).select(*self.spark.table(table).columns)
             .write.insertInto(table, overwrite=True))
        finally:
            self.spark.conf.set(key, previous)

    def write_ledger(self, ledger: DataFrame) -> None:
        """Replace the ledger by ``ledger`` (staged first); omitted columns
        take their defaults."""
        rows = self.with_defaults(ledger, LEDGER_TABLE)
        staged = self.stage(rows, "ledger")
        self._check_required(staged, LEDGER_TABLE)
        self._overwrite(self.ledger_name, self._staged[-1][1])

    def append_windows(self, windows: DataFrame) -> None:
        rows = self._with_bucket(windows)
        rows.write.insertInto(self.windows_name, overwrite=False)

    @classmethod
    def _with_bucket(cls, windows: DataFrame) -> DataFrame:
        """Rows with their bucket, dealt out by it so that each bucket gets few
        files; adaptive execution splits a bucket that is too large for a task."""
        rows = cls.with_defaults(windows, WINDOWS_TABLE)
        return rows.withColumn("file_bucket", _bucket(F.col("file_id"))).hint("rebalance", "file_bucket")

    def replace_windows(self, new_windows: DataFrame, file_ids: DataFrame) -> None:
        """Remove every stored window of the ``file_ids`` rows and add
        ``new_windows``, which get their window ids here.

        Only the buckets holding those files are rewritten, each of them whole.
        """
        ids = file_ids.select(F.col("file_id").cast("long")).distinct()
        buckets = sorted(r[0] for r in ids.select(_bucket(F.col("file_id"))).distinct().collect())
        if not buckets:
            return
        old = (self.spark.table(self.windows_name).where(F.col("file_bucket").isin(buckets))
               .join(ids, "file_id", "left_anti").drop("file_bucket"))
        numbered = number_windows(new_windows, self.windows(), ids)
        merged = self._with_bucket(old.unionByName(numbered.select(*old.columns)))
        staged = self.stage(merged, "windows", partition_by="file_bucket")
        self._check_required(staged, WINDOWS_TABLE)
        self._overwrite(self.windows_name, self._staged[-1][1])

    def import_snapshot(self, ledger: DataFrame, windows: DataFrame) -> None:
        """Fill empty tables with existing ledger and window rows."""
        self.write_ledger(ledger)
        self.append_windows(windows)

    def remove_staging(self, keep: tuple[str, ...] = ()) -> None:
        """Delete the staging folders this object wrote, except those staged
        under a name in ``keep`` (they back results still in use)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        kept = []
        for name, staged in self._staged:
            if name in keep:
                kept.append((name, staged))
                continue
            path = jvm.org.apache.hadoop.fs.Path(staged)
            fs = path.getFileSystem(conf)
            if fs.exists(path):
                fs.delete(path, True)
        self._staged = kept
