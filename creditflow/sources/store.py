"""Snapshot tables on plain Parquet: every write is a new version folder.

Parquet has no MERGE, and a plan may not overwrite the files it reads, so a
table change writes a complete new snapshot ``<root>/<table>/v00001`` and
then moves the table's pointer to it. Readers always see a finished
snapshot; a failed write leaves the previous version current; earlier
versions are kept (nothing here deletes data).

The pointers are kept in a small manifest (``<root>/_manifest/vNNNNN.json``,
one JSON line per table, written through the Hadoop file system API and
made visible by a rename) so a restarted job sees the same tables. A store may
start from existing tables (``inputs``), e.g. the folder of the last
nightly export; those paths are only ever read.

Append-only audit tables (quarantine, runs) grow by adding a folder to the
table's list of parts instead of rewriting what is already stored.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.tables import SCHEMAS, STORED_TABLES, empty_table, table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


def files_at_once(spark: SparkSession, pattern: str, batches: int) -> int:
    """How many files a stream has to take at a time to be through with those that
    match ``pattern`` (folders with all they hold) after so many batches."""
    fs, hpath = _fs(spark, pattern)
    count = sum(fs.getContentSummary(found.getPath()).getFileCount() for found in fs.globStatus(hpath) or [])
    return max(-(-count // batches), 1)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically: a hidden temporary name, then rename."""
    fs, hpath = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        hpath.getParent(), "." + hpath.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise IOError(f"could not publish {path}")


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class TableStore:
    """Versioned snapshots of the stored tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, inputs: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, list[str]] = {k: ([v] if v else [])
                                              for k, v in (inputs or {}).items()}
        self._manifest_version = 0
        self.meta: dict[str, object] = {}
        self._deferred = 0
        self._load_manifest()

    @classmethod
    def over_folder(cls, spark: SparkSession, base_dir: str, root: str,
                    names: tuple[str, ...] = STORED_TABLES + ("feed_pages",)) -> "TableStore":
        """A store whose initial tables are ``<base_dir>/<name>.parquet``
        (names whose file does not exist start empty)."""
        inputs = {}
        for n in names:
            p = table_path(base_dir, n)
            inputs[n] = p if path_exists(spark, p) else None
        return cls(spark, root, inputs)

    # -- manifest ---------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def _load_manifest(self) -> None:
        names = [n for n in list_files(self.spark, self._manifest_dir())
                 if n.startswith("v") and n.endswith(".json")]
        if not names:
            return
        latest = max(names, key=lambda name: int(name[1:-5]))
        self._manifest_version = int(latest[1:-5])
        # a handful of (table, parts) pointers, not data
        for line in read_small_text(self.spark, f"{self._manifest_dir()}/{latest}").splitlines():
            entry = json.loads(line)
            if "meta" in entry:
                self.meta = dict(entry["meta"])
            else:
                self._current[entry["table"]] = list(entry["parts"])

    def _save_manifest(self, force: bool = False) -> None:
        if self._deferred and not force:
            return
        self._manifest_version += 1
        lines = [json.dumps({"table": k, "parts": v}) for k, v in sorted(self._current.items())]
        lines.append(json.dumps({"meta": self.meta}))
        name = f"v{self._manifest_version:05d}.json"
        write_small_text(self.spark, f"{self._manifest_dir()}/{name}", "\n".join(lines) + "\n")

    def commit(self) -> None:
        """Publish the current pointers and meta data (used inside a unit)."""
        self._save_manifest(force=True)

    class _Unit:
        def __init__(self, store: "TableStore"):
            self.store = store
            self.saved = None

        def __enter__(self):
            self.saved = (dict(self.store._current), dict(self.store.meta))
            self.store._deferred += 1
            return self.store

        def __exit__(self, exc_type, exc, tb):
            self.store._deferred -= 1
            if exc_type is None:
                if not self.store._deferred:
                    self.store._save_manifest()
            else:
                # nothing of the failed unit becomes visible
                self.store._current, self.store.meta = self.saved
            return False

    def unit(self) -> "_Unit":
        """Group several writes so they become visible together (one
        manifest version) or not at all, e.g. one streaming micro-batch."""
        return TableStore._Unit(self)

    # -- tables -----------------------------------------------------------
    def parts(self, name: str) -> list[str]:
        return list(self._current.get(name, []))

    def read(self, name: str) -> DataFrame:
        parts = self._current.get(name) or []
        if not parts:
            return empty_table(self.spark, name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(*parts)

    def read_state(self, name: str, schema: str) -> DataFrame:
        """Read a job's own state table (declared by a DDL schema string)."""
        parts = self._current.get(name) or []
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)

    def write_state(self, name: str, df: DataFrame) -> DataFrame:
        target = self._next_path(name)
        df.write.mode("errorifexists").parquet(target)
        self._current[name] = [target]
        self._save_manifest()
        return self.spark.read.parquet(target)

    def append_state(self, name: str, df: DataFrame) -> None:
        """Add ``df`` as a new part of a job's own state table."""
        target = self._next_path(name)
        df.write.mode("errorifexists").parquet(target)
        self._current[name] = self.parts(name) + [target]
        self._save_manifest()

    def remember(self, name: str, table: str) -> None:
        """Keep the current snapshot of ``table`` under another name; snapshots
        never change, so nothing is copied."""
        self._current[name] = self.parts(table)
        self._save_manifest()

    def read_parts(self, name: str) -> DataFrame | None:
        """All parts of a state table, or None when it has none yet."""
        parts = self.parts(name)
        return self.spark.read.parquet(*parts) if parts else None

    def _next_path(self, name: str) -> str:
        existing = [d for d in list_dirs(self.spark, f"{self.root}/{name}") if d.startswith("v")]
        nxt = max((int(d[1:]) for d in existing), default=0) + 1
        return f"{self.root}/{name}/v{nxt:05d}"

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the next snapshot of ``name`` and make it current."""
        target = self._next_path(name)
        cols = [f.name for f in SCHEMAS[name].fields] if name in SCHEMAS else df.columns
        writer = df.select(*cols).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._current[name] = [target]
        self._save_manifest()
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` as a new part of an append-only table."""
        target = self._next_path(name)
        rows.select(*[f.name for f in SCHEMAS[name].fields]).write.mode("errorifexists").parquet(target)
        self._current[name] = self.parts(name) + [target]
        self._save_manifest()
        return self.read(name)

    def scratch(self, purpose: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result below the store and read it back.

        Used to cut long lineages and to avoid recomputing an expensive
        frame that several outputs read; survives the loss of executors.
        """
        target = self._next_path(f"_work/{purpose}")
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def empty(self, name: str) -> DataFrame:
        """Write an empty snapshot of ``name`` with its declared schema."""
        return self.write(name, empty_table(self.spark, name))

    def next_id(self, name: str, column: str = "id") -> DataFrame:
        """One-row frame ``_base``: the largest id in use (0 when empty)."""
        return self.read(name).agg(F.coalesce(F.max(column), F.lit(0)).cast("long").alias("_base"))
