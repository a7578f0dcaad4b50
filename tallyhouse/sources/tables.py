"""Parquet tables that are replaced and appended to atomically.

Spark has no ``MERGE``, ``UPDATE`` or ``DELETE`` on plain Parquet, and
overwriting the folder a query reads destroys its input. So every table is a
folder of immutable pieces::

    <root>/<table>/g=00000002/s=000000/part-*.parquet   the generation's base
    <root>/<table>/g=00000002/s=000001/part-*.parquet   an appended segment
    <root>/<table>/g=00000002/commit-000000.json        written last, per piece

A replace writes a new generation next to the one being read; an append
adds a segment to the current generation. A piece becomes visible only when
its commit record exists, and that record is written after Spark's write job
has committed. A reader therefore sees the complete old table or the complete
new one, never a partial write; a stopped write leaves an uncommitted folder
that readers ignore and a rerun does not reuse. A commit record may carry
metadata (for example the last delivery a load applied), which commits
together with the data.

A table may be *seeded* from an existing Parquet path: until its first
replace, the seed is its base and appends add segments after it. Seeds are
only read, never written.

A job that runs many loads may call ``drop_superseded`` between them. It
removes the generations that the same store object wrote and has since
replaced, and nothing else: older ones are left to the operator's retention
policy.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; it appears whole or not at all."""
    fs, final = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not commit {path}: it already exists")


@dataclass(frozen=True)
class Version:
    generation: int
    segments: tuple[int, ...]
    meta: dict | None


class TableStore:
    """Named tables under one root folder, replaced and appended atomically."""

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self._written: set[tuple[str, int]] = set()

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _generations(self, name: str) -> list[int]:
        return sorted(
            int(c[2:]) for c in children(self.spark, self._table(name)) if c.startswith("g=")
        )

    def _commits(self, name: str, gen: int) -> list[int]:
        folder = f"{self._table(name)}/g={gen:08d}"
        return sorted(
            int(c[len("commit-") : -len(".json")])
            for c in children(self.spark, folder)
            if c.startswith("commit-") and c.endswith(".json")
        )

    def version(self, name: str) -> Version | None:
        """The committed state of a table, or None if it has none and no seed."""
        for gen in reversed(self._generations(name)):
            commits = self._commits(name, gen)
            if gen == 0 and name in self.seeds:
                commits = [0] + commits
            if commits and commits[0] == 0:
                return Version(gen, tuple(commits), self._meta(name, gen, commits[-1]))
        if name in self.seeds:
            return Version(0, (0,), None)
        return None

    def _meta(self, name: str, gen: int, seg: int) -> dict | None:
        if gen == 0 and seg == 0 and name in self.seeds:
            return None
        path = f"{self._table(name)}/g={gen:08d}/commit-{seg:06d}.json"
        return json.loads(_read_text(self.spark, path)).get("meta")

    def meta(self, name: str) -> dict | None:
        v = self.version(name)
        return v.meta if v else None

    def generations(self, name: str) -> list[tuple[str, dict | None]]:
        """The base and its metadata of every generation committed by a replace, oldest first."""
        found = [gen for gen in self._generations(name) if gen and 0 in self._commits(name, gen)]
        return [(f"{self._table(name)}/g={gen:08d}/s=000000", self._meta(name, gen, 0)) for gen in found]

    def has(self, name: str) -> bool:
        return self.version(name) is not None

    def paths(self, name: str) -> list[str]:
        v = self.version(name)
        if v is None:
            return []
        out = []
        for seg in v.segments:
            if v.generation == 0 and seg == 0 and name in self.seeds:
                out.append(self.seeds[name])
            else:
                out.append(f"{self._table(name)}/g={v.generation:08d}/s={seg:06d}")
        return out

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The committed table; empty with ``schema`` if it was never written."""
        paths = self.paths(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed data under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths)
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    def _write(self, name: str, gen: int, seg: int, df: DataFrame, meta: dict | None) -> None:
        folder = f"{self._table(name)}/g={gen:08d}/s={seg:06d}"
        df.write.mode("errorifexists").parquet(folder)
        record = json.dumps({"segment": seg, "meta": meta})
        _write_text_atomically(self.spark, f"{self._table(name)}/g={gen:08d}/commit-{seg:06d}.json", record)

    def replace(self, name: str, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Write ``df`` as the table's new content, next to the old one.

        ``df`` may read the table it replaces. Readers keep seeing the old
        content until the new generation is committed.
        """
        gens = self._generations(name)
        gen = max(gens + [0]) + 1
        self._written.add((name, gen))
        self._write(name, gen, 0, df, meta)
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Add ``df``'s rows to the table as one atomic segment."""
        v = self.version(name)
        if v is None:
            return self.replace(name, df, meta)
        folder = f"{self._table(name)}/g={v.generation:08d}"
        used = [int(c[2:]) for c in children(self.spark, folder) if c.startswith("s=")]
        seg = max(used + list(v.segments)) + 1
        self._write(name, v.generation, seg, df, meta)
        return self.read(name, df.schema)

    def drop_superseded(self) -> int:
        """Delete generations that this object wrote and has replaced; return how many.

        No frame read from them may be in use any more.
        """
        old = {(name, gen) for name, gen in self._written if gen < self.version(name).generation}
        for name, gen in old:
            fs, path = _hadoop_fs(self.spark, f"{self._table(name)}/g={gen:08d}")
            fs.delete(path, True)
        self._written -= old
        return len(old)


def parquet_tables(folder: str, names: list[str]) -> dict[str, str]:
    """Seeds for tables stored as ``<folder>/<name>.parquet``."""
    return {n: f"{folder.rstrip('/')}/{n}.parquet" for n in names}
