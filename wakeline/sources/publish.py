"""Versioned publication of result tables with a manifest written last.

A publication root holds::

    <root>/data/<version>/<attempt>/<part>/   Parquet (or text) folders
    <root>/_manifests/<version>~<micros>~<attempt>.json

A run writes every part of a version under a fresh attempt folder, then writes
the manifest to a hidden temporary name and renames it into place. The rename
is the commit: readers (and file streams watching ``_manifests``) only ever see
complete versions, and a run stopped part way leaves an attempt without a
manifest that nobody reads. Rerunning a version adds a newer attempt; older
versions stay readable. Nothing is deleted.

Filesystem calls go through Hadoop's ``FileSystem``, so the same code works on
a local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.timefn import parse_as_of

MANIFESTS = "_manifests"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: hidden temporary name, then rename."""
    fs, final = _fs(spark, path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".tmp-{uuid.uuid4().hex}")
    fs.mkdirs(final.getParent())
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


@dataclass(frozen=True)
class Version:
    """A committed version: its key, commit time and part locations."""

    key: str
    committed_us: int
    attempt: str
    parts: dict

    def path(self, part: str) -> str:
        return self.parts[part]["path"]

    def format(self, part: str) -> str:
        return self.parts[part].get("format", "parquet")


def version_key(as_of) -> str:
    """A version key that sorts in clock order, e.g. ``20241110T000000Z``."""
    return parse_as_of(as_of).strftime("%Y%m%dT%H%M%SZ")


def publication_key() -> str:
    """A version key that sorts in order of publication, for results that
    replace each other whatever run clock they are of."""
    return f"p{time.time_ns() // 1000:020d}"


def publish(spark: SparkSession, root: str, key: str, parts: dict,
            formats: dict[str, str] | None = None, stop_before_manifest: bool = False) -> Version:
    """Write ``parts`` as one new attempt of version ``key``, manifest last.

    ``parts`` maps part names, in writing order, to a DataFrame or to a
    function that takes the parts written so far (read back from their
    files) and returns the DataFrame to write, so a later part can derive
    from an earlier one without recomputing it.

    ``stop_before_manifest`` ends the run with an error just before the
    commit, leaving an uncommitted attempt (as a run stopped there would).
    """
    root = root.rstrip("/")
    attempt = uuid.uuid4().hex
    formats = formats or {}
    written, done = {}, {}
    for name, producer in parts.items():
        df = producer(done) if callable(producer) else producer
        path = f"{root}/data/{key}/{attempt}/{name}"
        fmt = formats.get(name, "parquet")
        df.write.mode("error").format(fmt).save(path)
        written[name] = {"path": path, "format": fmt}
        done[name] = spark.read.format(fmt).load(path)
    if stop_before_manifest:
        raise RuntimeError(f"run of version {key} stopped before its manifest")
    committed = time.time_ns() // 1000
    manifest = {"version": key, "committed_us": committed, "attempt": attempt, "parts": written}
    write_text_file(spark, f"{root}/{MANIFESTS}/{key}~{committed:020d}~{attempt}.json", json.dumps(manifest))
    return Version(key, committed, attempt, written)


def parse_manifest(text: str) -> Version:
    m = json.loads(text)
    return Version(m["version"], int(m["committed_us"]), m["attempt"], m["parts"])


def _manifest_names(spark: SparkSession, root: str) -> list[str]:
    """Manifest names, oldest first by (version key, commit time)."""
    names = (n for n in list_names(spark, f"{root.rstrip('/')}/{MANIFESTS}") if n.endswith(".json") and not n.startswith("."))
    return sorted(names, key=lambda n: n.split("~"))


def _read_manifest(spark: SparkSession, root: str, name: str) -> Version:
    return parse_manifest(read_text_file(spark, f"{root.rstrip('/')}/{MANIFESTS}/{name}"))


def committed_versions(spark: SparkSession, root: str) -> list[Version]:
    """Every committed attempt, oldest first by (version key, commit time)."""
    return [_read_manifest(spark, root, n) for n in _manifest_names(spark, root)]


def latest_version(spark: SparkSession, root: str) -> Version | None:
    """The newest committed version (latest attempt of the greatest key). Only its manifest is opened."""
    names = _manifest_names(spark, root)
    return _read_manifest(spark, root, names[-1]) if names else None


def read_part(spark: SparkSession, version: Version, part: str) -> DataFrame:
    return spark.read.format(version.format(part)).load(version.path(part))
