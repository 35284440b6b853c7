"""A directory of named, versioned Parquet tables that supports resumable jobs.

A table consists of partitions, such as observation windows or load batches:

    <root>/<table>/part=<label>/version=<number>-<writer>/

Saving a partition always writes a new version and then publishes a commit marker in it. Readers use the latest
committed version of each partition, so partial writes are never visible, and overwriting a partition affects neither
other partitions nor readers of the previous version. Nothing is deleted here; `obsolete` lists what a retention job
may remove.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from itertools import count
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom import __version__
from clickloom.distributed.files import FileSystem
from clickloom.distributed.scratch import get_checkpoint_dir

STORE_CONF_KEY = "spark.clickloom.store"
DEFAULT_PARTITION = "all"

_COMMIT_MARKER = "_FINISHED"
_CLAIMS = "claims"
_CLAIMED_FILES = "claimed_files"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_log = logging.getLogger(__name__)


def numbered_part(number: int) -> str:
    """Return a zero-padded partition label, so that labels sort in numeric order."""
    return f"{number:010d}"


class StoreMismatch(ValueError):
    """Raised when a job would add to a table built from different input or settings."""


class TableStore:
    """A store of named tables under `root`, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)

    @classmethod
    def for_shop(cls, spark: SparkSession, data_dir: str) -> TableStore:
        """Open the store configured by `spark.clickloom.store`, which must not belong to another shop's directory.

        If that setting is absent, the store is placed in the shared checkpoint directory under a name derived from
        `data_dir`, so that later applications can reuse it.
        """
        source_path = FileSystem(spark, str(data_dir)).qualified(str(data_dir))
        root = spark.conf.get(STORE_CONF_KEY, None)
        store = cls(
            spark,
            root
            or f"{get_checkpoint_dir(spark)}/clickloom-{uuid5(NAMESPACE_URL, source_path).hex}",
        )
        if root:
            store.claim("source", {"folder": source_path})
        return store

    def section(self, name: str) -> TableStore:
        """Return a nested store with its own table namespace."""
        return TableStore(self.spark, f"{self.root}/{name}")

    def edition(self, name: str, input_paths: Mapping[str, str]) -> TableStore:
        """Return the latest numbered `section`, or start a new one if the inputs changed other than by adding files."""
        latest_number = len(self._files.glob(f"{self.root}/{name}-*")) or 1
        for number in count(latest_number):
            section = self.section(f"{name}-{number}")
            with suppress(StoreMismatch):
                for input_name, path in input_paths.items():
                    section.claim_files(input_name, path, may_go=False)
                return section

    def claim(self, name: str, metadata: Mapping) -> None:
        """Record the inputs or settings of `name`, or raise `StoreMismatch` if they differ from those recorded.

        This protects incremental tables, which cannot simply be rebuilt when their input changes.
        """
        if not self._current(_CLAIMS, name):
            self.save_document(_CLAIMS, metadata, name)
        elif (recorded := self.read_document(_CLAIMS, name)) != _normalize_json(
            metadata
        ):
            raise StoreMismatch(
                f"{self.root} has {name} {recorded}, not {_normalize_json(metadata)}; use another store"
            )

    def claim_files(self, name: str, path: str, may_go: bool = True) -> None:
        """Record `path` and its files, or raise `StoreMismatch` if the path or a recorded file has changed.

        New files are always allowed. Deleted files are allowed only if `may_go` is true.
        """
        fs = FileSystem(self.spark, path)
        self.claim(f"{name}.input", {"path": fs.qualified(path)})
        stamp = {"files": fs.fingerprint(path)}
        if self.is_current(_CLAIMED_FILES, name, stamp):
            return
        listing_df = fs.listing(path)
        if self._current(_CLAIMED_FILES, name):
            diff_df = self.read(_CLAIMED_FILES, name).subtract(listing_df)
            if changed_file := (
                diff_df.join(listing_df, "path", "left_semi") if may_go else diff_df
            ).first():
                raise StoreMismatch(
                    f"{changed_file.path} has changed since {name} read it; use another store"
                )
        self.save(_CLAIMED_FILES, listing_df, name, stamp=stamp)

    def save(
        self,
        name: str,
        df: DataFrame,
        partition: str = DEFAULT_PARTITION,
        *,
        stamp: Mapping | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write or overwrite a partition and return the stored data. `stamp` holds its lineage metadata."""
        version_dir = self._new_version(name, partition)
        df.write.parquet(version_dir, partitionBy=list(partition_by) or None)
        self._finish(version_dir, {"stamp": stamp, "schema": df.schema.jsonValue()})
        return self._scan(version_dir, df.schema)

    def ensure(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition: str = DEFAULT_PARTITION,
        *,
        stamp: Mapping,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the stored partition if it was committed with the same `stamp`; otherwise build and save it."""
        version_dir = self._current_with(name, partition, stamp)
        if version_dir is None:
            return self.save(
                name, build_fn(), partition, stamp=stamp, partition_by=partition_by
            )
        _log.info("reusing %s/%s", name, partition)
        return self._scan(version_dir, self._schema(version_dir))

    def save_document(
        self, name: str, document: Mapping, partition: str = DEFAULT_PARTITION
    ) -> None:
        """Write or overwrite a partition that holds a small JSON document, such as model weights, instead of rows."""
        self._finish(
            self._new_version(name, partition), {"stamp": None, "document": document}
        )

    def read_document(self, name: str, partition: str = DEFAULT_PARTITION) -> dict:
        return self._marker(self.location(name, partition))["document"]

    def read(self, name: str, partition: str = DEFAULT_PARTITION) -> DataFrame:
        """Read the latest committed version of a partition."""
        version_dir = self.location(name, partition)
        return self._scan(version_dir, self._schema(version_dir))

    def read_parts(
        self, name: str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read committed partitions (all by default) in one scan, with their label in a leading `part` column."""
        paths = (
            list(self._current(name).values())
            if partitions is None
            else [self.location(name, p) for p in partitions]
        )
        if not paths:
            raise FileNotFoundError(f"{self.root} holds no finished part of {name}")
        schema = self._schema(paths[-1])
        read_schema = (
            StructType(list(schema.fields))
            .add("part", "string")
            .add("version", "string")
        )
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*paths).selectExpr("part", *schema.names)

    def read_windows(self, name: str) -> DataFrame:
        """Read a table partitioned by `DateWindow.label`, with leading `window_start` and `window_end` columns."""
        return self.read_parts(name).selectExpr(
            "to_date(substring_index(part, '_', 1)) AS window_start",
            "to_date(substring_index(part, '_', -1)) AS window_end",
            "* EXCEPT (part)",
        )

    def parts(self, name: str) -> list[str]:
        """Return the sorted labels of a table's committed partitions."""
        return sorted(self._current(name))

    def location(self, name: str, partition: str = DEFAULT_PARTITION) -> str:
        """Return the directory of a partition's latest committed version."""
        latest_dirs = self._current(name, partition)
        if not latest_dirs:
            raise FileNotFoundError(
                f"{self.root} holds no finished part {partition} of {name}"
            )
        return latest_dirs[partition]

    def size(self, name: str, partition: str = DEFAULT_PARTITION) -> int:
        """Return the size of a committed partition in bytes."""
        return self._files.size(self.location(name, partition))

    def stamp(self, name: str, partition: str = DEFAULT_PARTITION) -> dict | None:
        """Return the lineage metadata saved with a committed partition, if any."""
        return self._marker(self.location(name, partition))["stamp"]

    def is_current(self, name: str, partition: str, stamp: Mapping) -> bool:
        """Return whether a partition was last committed with this `stamp` by the current library version."""
        return self._current_with(name, partition, stamp) is not None

    def obsolete(self) -> list[str]:
        """List the version directories, committed or not, superseded by a newer commit of the same partition."""
        latest_versions = dict(path.rsplit("/", 1) for path in self._finished("*", "*"))
        versions = (
            path.rsplit("/", 1)
            for path in self._files.glob(f"{self.root}/*/part=*/version=*")
        )
        return [
            f"{parent}/{version}"
            for parent, version in versions
            if version < latest_versions.get(parent, "")
        ]

    def _new_version(self, name: str, partition: str) -> str:
        if not _LABEL_PATTERN.fullmatch(name) or not _LABEL_PATTERN.fullmatch(
            partition
        ):
            raise ValueError(
                f"table and part names must match {_LABEL_PATTERN.pattern}, got {name!r} and {partition!r}"
            )
        prefix = f"{self.root}/{name}/part={partition}/version="
        existing_versions = [
            int(path.rsplit("=", 1)[1].split("-")[0])
            for path in self._files.glob(f"{prefix}*")
        ]
        return f"{prefix}{max(existing_versions, default=0) + 1:06d}-{uuid4().hex[:8]}"

    def _finish(self, version_dir: str, marker: Mapping) -> None:
        content = json.dumps({"library": __version__, **marker}, default=str)
        self._files.publish(f"{version_dir}/{_COMMIT_MARKER}", content.encode())
        _log.info("stored %s", version_dir)

    def _finished(self, name: str, partition: str) -> list[str]:
        marker_paths = self._files.glob(
            f"{self.root}/{name}/part={partition}/version=*/{_COMMIT_MARKER}"
        )
        return [path.rsplit("/", 1)[0] for path in marker_paths]

    def _current(self, name: str, partition: str = "*") -> dict[str, str]:
        return {
            path.split("/")[-2].removeprefix("part="): path
            for path in self._finished(name, partition)
        }

    def _current_with(self, name: str, partition: str, stamp: Mapping) -> str | None:
        path = self._current(name, partition).get(partition)
        marker = self._marker(path) if path else {}
        return (
            path
            if (marker.get("library"), marker.get("stamp"))
            == (__version__, _normalize_json(stamp))
            else None
        )

    def _marker(self, version_dir: str) -> dict:
        return json.loads(self._files.read_text(f"{version_dir}/{_COMMIT_MARKER}"))

    def _schema(self, version_dir: str) -> StructType:
        return StructType.fromJson(self._marker(version_dir)["schema"])

    def _scan(self, version_dir: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(version_dir)


def _normalize_json(document: Mapping) -> dict:
    return json.loads(json.dumps(document, default=str))
