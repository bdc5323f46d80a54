"""Named tables on plain files, published whole or not at all.

A table ``name`` under ``root`` is a folder of immutable data parts plus a log
of commit records::

    <root>/<name>/part-<uuid>/        data written by Spark (Parquet or JSON lines)
    <root>/<name>/_log/<version>.json  {"version", "format", "schema", "parts", "meta"}

A write first stores a new part and then creates the next commit record; the
record holds the table's schema, so readers always apply the recorded schema
(vectors, arrays, ``bigint`` and microsecond timestamps survive JSON). Until
the record exists the new data is invisible, so a failed or interrupted write
leaves the previous version readable. Overwrite commits a version with only the
new part, append adds the new part to the previous list. Old parts are kept:
nothing is ever deleted, so a reader of an older version is never broken.
A commit record is written under a temporary name and then renamed without
overwriting: it exists whole or not at all, and of two writers racing for the
same version one fails instead of losing the other's data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# JSON keeps microseconds only with an explicit pattern.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
SUPPORTED_FORMATS = ("parquet", "json", "orc")


class MissingTableError(RuntimeError):
    """The named table has no data or no schema record."""


@dataclass
class Commit:
    version: int
    format: str
    schema: StructType
    parts: list[str]
    meta: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"version": self.version, "format": self.format,
                           "schema": json.loads(self.schema.json()),
                           "parts": self.parts, "meta": self.meta})

    @staticmethod
    def from_json(text: str) -> "Commit":
        doc = json.loads(text)
        return Commit(doc["version"], doc["format"], StructType.fromJson(doc["schema"]),
                      list(doc["parts"]), doc.get("meta", {}))


class _Files:
    """Small metadata reads and writes through Hadoop's FileSystem, so any
    file system Spark can reach (HDFS, object stores, local) works."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs(p).exists(p))

    def list_names(self, path: str) -> list[str]:
        p = self._path(path)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def read_text(self, path: str) -> str:
        p = self._path(path)
        stream = self._fs(p).open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Like :meth:`create_bytes`, for text."""
        self.create_bytes(path, text.encode("utf-8"))

    def create_bytes(self, path: str, data: bytes) -> None:
        """Create a new file holding ``data``, whole or not at all; an existing
        file stays as it is and gives a ``FileExistsError``."""
        draft = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        fs = self._fs(draft)
        draft, target = fs.makeQualified(draft), fs.makeQualified(self._path(path))
        out = fs.create(draft, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        try:
            hadoop.FileContext.getFileContext(target.toUri(), self._conf).rename(
                draft, target, self._gateway.new_array(hadoop.Options.Rename, 0))
        except Py4JJavaError as error:
            fs.delete(draft, False)
            if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
                raise FileExistsError(path) from error
            raise


class TableStore:
    """Named tables below ``root`` in a given storage format."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        if fmt not in SUPPORTED_FORMATS:
            raise ValueError(f"unsupported table format {fmt!r}; use one of {SUPPORTED_FORMATS}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = fmt
        self._files = _Files(spark)

    @property
    def files(self) -> "_Files":
        """Metadata file operations on the store's file system."""
        return self._files

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log_path(self, name: str) -> str:
        return f"{self.table_path(name)}/_log"

    def latest(self, name: str) -> Commit | None:
        versions = [int(n[:-5]) for n in self._files.list_names(self._log_path(name))
                    if n.endswith(".json") and n[:-5].isdigit()]
        if not versions:
            return None
        text = self._files.read_text(f"{self._log_path(name)}/{max(versions):020d}.json")
        return Commit.from_json(text)

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str, commit: Commit | None = None) -> DataFrame:
        """A committed version (by default the latest), under its recorded schema."""
        commit = commit or self.latest(name)
        if commit is None:
            if self._files.exists(self.table_path(name)):
                raise MissingTableError(f"table {name!r} has data but no schema record")
            raise MissingTableError(f"no table named {name!r} under {self.root}")
        return self._read_parts(name, commit)

    def _read_parts(self, name: str, commit: Commit) -> DataFrame:
        if not commit.parts:
            return self.spark.createDataFrame([], commit.schema)
        reader = self.spark.read.format(commit.format).schema(commit.schema)
        if commit.format == "json":
            reader = reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        return reader.load([f"{self.table_path(name)}/{p}" for p in commit.parts])

    def _write_part(self, name: str, df: DataFrame) -> str:
        part = f"part-{uuid.uuid4().hex}"
        writer = df.write.format(self.format).mode("errorifexists")
        if self.format == "json":
            writer = writer.option("timestampFormat", JSON_TIMESTAMP_FORMAT) \
                           .option("ignoreNullFields", "false")
        writer.save(f"{self.table_path(name)}/{part}")
        return part

    def _commit(self, name: str, parts: list[str], schema: StructType, meta: dict | None,
                previous: Commit | None) -> Commit:
        version = 0 if previous is None else previous.version + 1
        record = dict(meta or {})
        record["table"] = name
        commit = Commit(version, self.format, schema, parts, record)
        self._files.create_text(f"{self._log_path(name)}/{version:020d}.json", commit.to_json())
        return commit

    def overwrite(self, name: str, df: DataFrame, meta: dict | None = None) -> Commit:
        """Replace the table whole: the new version holds only ``df``."""
        previous = self.latest(name)
        part = self._write_part(name, df)
        return self._commit(name, [part], df.schema, meta, previous)

    def append(self, name: str, df: DataFrame, meta: dict | None = None) -> Commit:
        """Add ``df`` as a new part; stored rows stay as they were."""
        previous = self.latest(name)
        if previous is not None and previous.schema != df.schema:
            df = df.to(previous.schema)
        part = self._write_part(name, df)

        def with_part(latest: Commit | None):
            if latest is None:
                return [part], df.schema, meta
            return latest.parts + [part], latest.schema, latest.meta | (meta or {})
        return self._commit_next(name, with_part)

    def remove_parts(self, name: str, parts: Collection[str]) -> Commit:
        """Leave these parts out of the next version; parts that other writers
        add meanwhile stay."""
        return self._commit_next(name, lambda latest: (
            [p for p in latest.parts if p not in parts], latest.schema, latest.meta))

    def _commit_next(self, name: str, change: Callable) -> Commit:
        """Commit what ``change`` makes of the latest version, again whenever
        another writer took that version first."""
        while True:
            previous = self.latest(name)
            try:
                return self._commit(name, *change(previous), previous)
            except FileExistsError:
                continue

    def compact(self, name: str, partitions: int | None = None) -> Commit:
        """Rewrite the current rows of ``name`` as one new part (streams append
        many small ones). The new version keeps the commit metadata (ledgers,
        batch ids); readers of the previous version are not disturbed."""
        previous = self.latest(name)
        if previous is None:
            raise MissingTableError(f"no table named {name!r} under {self.root}")
        rows = self.read(name)
        if partitions:
            rows = rows.repartition(partitions)
        return self.replace_parts(name, previous, previous.parts, rows)

    def replace_parts(self, name: str, latest: Commit, parts: Collection[str], rows: DataFrame) -> Commit:
        """Put ``rows`` in the place of some parts of the ``latest`` version; the
        others stay as they are. Another write since then is an error."""
        part = self._write_part(name, rows)
        kept = [p for p in latest.parts if p not in parts]
        return self._commit(name, kept + [part], latest.schema, dict(latest.meta), latest)

    def append_with(self, name: str, df: DataFrame, sidecars: dict[str, DataFrame],
                    meta: dict | None = None, replace: bool = False) -> Commit:
        """Append ``df`` and, in the same commit, one part to each named side
        table (for example a ledger of the files a batch imported). With
        ``replace``, ``df`` takes the place of all stored rows."""
        previous = self.latest(name)
        if previous is not None and not replace and previous.schema != df.schema:
            df = df.to(previous.schema)
        record = dict(previous.meta if previous is not None else {})
        record.update(meta or {})
        sides = dict(record.get("sidecars", {}))
        for key, side in sidecars.items():
            entry = dict(sides.get(key, {"schema": json.loads(side.schema.json()), "parts": []}))
            entry["parts"] = list(entry["parts"]) + [self._write_part(name, side)]
            sides[key] = entry
        record["sidecars"] = sides
        part = self._write_part(name, df)
        parts = ([] if previous is None or replace else previous.parts) + [part]
        schema = df.schema if previous is None or replace else previous.schema
        return self._commit(name, parts, schema, record, previous)

    def read_sidecar(self, name: str, key: str) -> DataFrame | None:
        """The committed rows of side table ``key`` of table ``name``, if any."""
        commit = self.latest(name)
        entry = None if commit is None else commit.meta.get("sidecars", {}).get(key)
        if entry is None:
            return None
        schema = StructType.fromJson(entry["schema"])
        reader = self.spark.read.format(commit.format).schema(schema)
        if commit.format == "json":
            reader = reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        return reader.load([f"{self.table_path(name)}/{p}" for p in entry["parts"]])
