"""Versioned table snapshots: publish new data without touching what readers use.

Parquet folders cannot be updated in place and an overwrite deletes the old
files before the new ones exist.  A snapshot root instead holds one folder
per version::

    root/<version>/<attempt>/<table>/...    data written by that version
    root/<version>/_committed/<attempt>/    marker listing every table's data folders

A table of a version is the union of the data folders its marker lists.
Replacing a table lists only its new folder; appending lists the previous
folders plus the new one, so an append writes just the new rows.  A version
becomes visible only once its marker exists, so a job that changes several
tables publishes them together or not at all, and a failed run leaves the
previous version current.  Each attempt at a version has folders of its own, so one
that stopped half-way never blocks the next.  Nothing here deletes data.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_committed"
Writer = Callable[[str], None]
_MARKER_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("tables", T.StringType())]
)


def new_version() -> str:
    """A version name that sorts after every earlier one from this clock."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def parquet_writer(
    df: DataFrame, partition_by: list[str] | None = None, sort_within: list[str] | None = None
) -> Writer:
    """Write ``df`` as Parquet, optionally partitioned and sorted within each file."""

    def write(path: str) -> None:
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        w = out.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    return write


def _as_writer(w: Writer | DataFrame) -> Writer:
    return parquet_writer(w) if isinstance(w, DataFrame) else w


def manifest(spark: SparkSession, root: str, version: str | None = None) -> dict[str, list[str]]:
    """Data folders of every table in a version (default: the latest), empty if none."""
    markers = _markers(spark, root)
    if not markers:
        return {}
    version = version or max(markers)
    return markers[version]


def commit(
    spark: SparkSession,
    root: str,
    tables: dict[str, Writer | DataFrame] | None = None,
    appends: dict[str, Writer | DataFrame] | None = None,
    base: dict[str, list[str]] | None = None,
    version: str | None = None,
    carry: bool = True,
) -> str:
    """Publish a new version: ``tables`` replace, ``appends`` add to the previous data.

    Tables not named are carried over from the latest version (unless
    ``carry`` is false, when the version holds only what it writes).  ``base``
    gives the data folders of tables that have no version yet; they are
    appended to, or carried over as they are.
    Returns the new version's name.
    """
    version = version or new_version()
    attempt = uuid.uuid4().hex[:12]
    folder = f"{root.rstrip('/')}/{version}/{attempt}"
    parts = dict(manifest(spark, root)) if carry else {}
    for name, w in (tables or {}).items():
        _as_writer(w)(f"{folder}/{name}")
        parts[name] = [f"{folder}/{name}"]
    for name, w in (appends or {}).items():
        _as_writer(w)(f"{folder}/{name}")
        previous = parts.get(name) or (base or {}).get(name, [])
        parts[name] = list(previous) + [f"{folder}/{name}"]
    for name, paths in (base or {}).items():
        parts.setdefault(name, list(paths))
    marker = spark.createDataFrame([(version, json.dumps(parts, sort_keys=True))], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/{version}/{MARKER}/{attempt}")
    return version


def if_exists(read: Callable[[], Any]) -> Any:
    """What ``read`` returns, or None if the path it reads does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _markers(spark: SparkSession, root: str) -> dict[str, dict[str, list[str]]]:
    markers = if_exists(lambda: spark.read.schema(_MARKER_SCHEMA).json(f"{root.rstrip('/')}/*/{MARKER}/*").collect())
    # Should two attempts have finished, every reader takes the same one.
    return {r["version"]: json.loads(r["tables"]) for r in sorted(markers or [], reverse=True)}


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of all committed versions under ``root``, oldest first (one small row each)."""
    return sorted(_markers(spark, root))


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def is_committed(spark: SparkSession, root: str, version: str) -> bool:
    return version in _markers(spark, root)


def table_paths(spark: SparkSession, root: str, version: str, name: str) -> list[str]:
    """The data folders of table ``name`` in a version."""
    return manifest(spark, root, version)[name]


def read_table(
    spark: SparkSession, root: str, name: str, version: str | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Table ``name`` of the given (default: latest committed) version."""
    parts = manifest(spark, root, version).get(name)
    if not parts:
        raise FileNotFoundError(f"no committed table {name} under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*parts)
