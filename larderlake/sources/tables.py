"""Tables stored as plain folders of files, which any reader can open by path and format.

    silver/orders/key_range=.../part-....parquet
    silver/_writes/orders/0000000007.2024-04-08-run1.done

This module adds two things to Spark's own reads and writes. First, writes are staged: a job that
fails before committing leaves the table unchanged, and an interrupted commit is rolled forward by
the next reader or writer. Second, tagged writes are idempotent: each write leaves a commit marker
named after its ``tag``, and repeating a tag is a no-op, so a retried step takes effect once.

Existing rows are only ever replaced by Spark's overwrite. A concurrent writer fails without waiting.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Collection
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from larderlake.runtime import compressed_writer
from larderlake.sources.files import Folder
from larderlake.sources.lease import lease

log = logging.getLogger(__name__)

Partition = date | int | str | None

_STAGED = "staged"
_OVERWRITTEN = "_overwritten"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _CommitMarker:
    """Commit metadata: the table's layout and how to apply the staged rows.

    Staged partitions that replace existing ones are ``overwritten``; all others are ``added``.
    """

    types: dict[str, str]
    partition_by: str | None
    file_format: str
    replaces_all: bool = False
    added: list[str] = field(default_factory=list)
    overwritten: list[str] = field(default_factory=list)
    emptied: list[str] = field(default_factory=list)


class Table:
    """A table at ``path``, optionally partitioned by one date, integer or simple string column.

    ``file_format`` applies on create or overwrite; other operations use the recorded format.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        parent, name = posixpath.split(self.path)
        self.work_path = posixpath.join(parent, "_writes", name)
        self._root, self._work = Folder(spark, self.path), Folder(spark, self.work_path)

    def exists(self) -> bool:
        """Return whether any write has completed, including one by an external writer."""
        if self._last_marker():
            return self._root.exists()
        return self._root.last_name("{[^_.]*,*=*}") is not None

    def has(self, tag: str | None) -> bool:
        """Return whether a write with this tag has been committed."""
        return tag is not None and self.exists() and self._marker_of(tag) is not None

    def last_write(self, *, before: str | None = None) -> str | None:
        """Return the tag of the latest commit, or of the one preceding the commit tagged ``before``."""
        marker = self._last_marker()
        if self.has(before):
            marker = self._work.last_name(
                f"{_parse_marker_number(self._marker_of(before)) - 1:010d}.*.done"
            )
        return marker and marker.split(".")[1]

    def partition_column(self) -> str | None:
        """Return the table's partition column, if any."""
        return self._layout().partition_by

    def read(self, *, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        layout = self._layout()
        if partitions is not None:
            partitions = _partition_names(partitions) & _list_partitions(self._root)
        return _load_rows(self._reader(layout), self.path, layout, partitions)

    def sole_writer(self) -> AbstractContextManager[None]:
        """Hold the table's exclusive write lease for a read-modify-write block."""
        return lease(self._work)

    def overwrite(
        self, df: DataFrame, *, partition_by: str | None = None, tag: str | None = None
    ) -> int:
        """Overwrite the table with ``df``. All write methods return the number of rows written."""
        return self._write(df, partition_by, None, tag)

    def append(
        self, df: DataFrame, *, partition_by: str | None = None, tag: str | None = None
    ) -> int:
        """Append ``df``, creating the table if it does not exist."""
        return self._write(df, partition_by, (), tag)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        *,
        partition_by: str,
        tag: str | None = None,
    ) -> int:
        """Truncate ``partitions`` and append ``df``, which may span any partitions, in one commit."""
        return self._write(df, partition_by, partitions, tag)

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None,
        to_replace: Collection[Partition] | None,
        tag: str | None,
    ) -> int:
        commit_tag = _validate_tag(tag or f"write-{uuid.uuid4().hex[:16]}")
        with self.sole_writer():
            if self.has(tag):
                log.info("%s already holds the write tagged %s", self.path, tag)
                return 0
            exists = self.exists()
            commit = _CommitMarker(dict(df.dtypes), partition_by, self.file_format)
            if exists and to_replace is None:
                commit = replace(commit, replaces_all=True)
            elif exists:
                commit = self._fitting(commit)
            row_count = self._stage(df, commit)
            commit = self._with_destinations(commit, _partition_names(to_replace or ()))
            if partition_by and not row_count and (commit.replaces_all or not exists):
                # External readers need at least one file to infer the schema of an empty table.
                is_date = commit.types[partition_by] == "date"
                commit = replace(commit, emptied=["1970-01-01" if is_date else "0"])
            marker = f"{_parse_marker_number(self._last_marker()) + 1:010d}.{commit_tag}.switching"
            self._work.write_text(marker, json.dumps(asdict(commit)))
            self._switch(marker, commit)
            self._work.remove_own(_STAGED)
        log.info("wrote %d rows to %s", row_count, self.path)
        return row_count

    def _fitting(self, requested: _CommitMarker) -> _CommitMarker:
        """Return the existing layout, raising if the requested schema or partitioning differs."""
        existing = self._layout()
        if existing.types != requested.types:
            raise ValueError(
                f"{self.path} holds {existing.types}, not {requested.types}"
            )
        if existing.partition_by != requested.partition_by:
            raise ValueError(
                f"{self.path} is not partitioned by {requested.partition_by}"
            )
        return _CommitMarker(
            existing.types, existing.partition_by, existing.file_format
        )

    def _stage(self, df: DataFrame, commit: _CommitMarker) -> int:
        observation = Observation()
        aligned_df = df.select(*map(_quote_identifier, commit.types))
        observed_df = aligned_df.observe(observation, F.count("*").alias("rows"))
        _overwrite(observed_df, f"{self.work_path}/{_STAGED}", commit)
        return observation.get["rows"]

    def _with_destinations(
        self, commit: _CommitMarker, to_replace: set[str]
    ) -> _CommitMarker:
        staged_partitions = _list_partitions(self._work.child(_STAGED))
        to_replace = to_replace and to_replace & _list_partitions(self._root)
        return replace(
            commit,
            added=sorted(staged_partitions - to_replace),
            overwritten=sorted(staged_partitions & to_replace),
            emptied=sorted(to_replace - staged_partitions),
        )

    def _switch(self, marker: str, commit: _CommitMarker) -> None:
        """Commit the staged rows to the table. Each step is safe to retry after a crash."""
        staging = self._work.child(_STAGED)
        if commit.replaces_all:
            _overwrite(
                _load_rows(self._reader(commit), staging.path, commit, None),
                self.path,
                commit,
            )
        elif commit.partition_by is None:
            staging.move_into(self._root, staging.names("part-*"))
        else:
            if commit.overwritten:
                self._switch_overwritten(staging, commit)
            staging.move_into(
                self._root, [f"{commit.partition_by}={name}" for name in commit.added]
            )
        for name in commit.emptied:
            empty_df = self._reader(commit).load([]).drop(commit.partition_by)
            partition_path = f"{self.path}/{commit.partition_by}={name}"
            _overwrite(empty_df, partition_path, replace(commit, partition_by=None))
        self._work.move(marker, marker.removesuffix("switching") + "done")

    def _switch_overwritten(self, staging: Folder, commit: _CommitMarker) -> None:
        """Overwrite each replaced partition with its smallest staged file, then move in the rest.

        A flag file records the overwrite, as repeating it after a crash would delete the moved files.
        """
        smallest_files, remaining_files = [], {}
        for name in commit.overwritten:
            partition = f"{commit.partition_by}={name}"
            folder = staging.child(partition)
            files = sorted(folder.names("part-*"), key=folder.size)
            smallest_files.append(f"{name}/{files[0]}")
            remaining_files[partition] = files[1:]
        if not staging.exists(_OVERWRITTEN):
            df = _load_rows(self._reader(commit), staging.path, commit, smallest_files)
            _overwrite(df, self.path, commit, only_their_partitions=True)
            staging.touch(_OVERWRITTEN, may_exist=False)
        for partition, files in remaining_files.items():
            if files:
                staging.child(partition).move_into(self._root.child(partition), files)

    def _last_marker(self) -> str | None:
        """Return the latest commit marker, first rolling the commit forward if it was interrupted."""
        marker = self._work.last_name("*.{done,switching}")
        if marker is None or marker.endswith("done"):
            return marker
        with self.sole_writer():
            if self._work.exists(marker):
                log.warning("completing an interrupted write to %s", self.path)
                self._switch(marker, self._load(marker))
        return self._last_marker()

    def _marker_of(self, tag: str) -> str | None:
        return self._work.last_name(f"*.{_validate_tag(tag)}.done")

    def _load(self, marker: str) -> _CommitMarker:
        metadata = json.loads(self._work.read_text(marker))
        return _CommitMarker(
            **{f.name: metadata[f.name] for f in fields(_CommitMarker)}
        )

    def _layout(self) -> _CommitMarker:
        if marker := self._last_marker():
            return self._load(marker)
        types = dict(self.spark.read.load(self.path, self.file_format).dtypes)
        folder = self._root.last_name("*=*")
        return _CommitMarker(
            types, folder and folder.partition("=")[0], self.file_format
        )

    def _reader(self, layout: _CommitMarker) -> DataFrameReader:
        schema = ", ".join(
            f"{_quote_identifier(column)} {dtype}"
            for column, dtype in layout.types.items()
        )
        return self.spark.read.format(layout.file_format).schema(schema)


def _load_rows(
    reader: DataFrameReader,
    path: str,
    layout: _CommitMarker,
    partitions: Collection[str] | None,
) -> DataFrame:
    """Load all rows, or only ``partitions``: each a partition value, or ``value/file`` for one file."""
    paths = [path]
    if partitions is not None:
        paths = [f"{path}/{layout.partition_by}={name}" for name in sorted(partitions)]
    return (
        reader.option("basePath", path)
        .load(paths)
        .select(*map(_quote_identifier, layout.types))
    )


def _overwrite(
    df: DataFrame,
    path: str,
    layout: _CommitMarker,
    *,
    only_their_partitions: bool = False,
) -> None:
    mode = "dynamic" if only_their_partitions else "static"
    writer = compressed_writer(df, layout.file_format).option(
        "partitionOverwriteMode", mode
    )
    writer.save(path, layout.file_format, "overwrite", layout.partition_by)


def _list_partitions(folder: Folder) -> set[str]:
    return {name.partition("=")[2] for name in folder.names("*=*")}


def _partition_names(partitions: Collection[Partition]) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in partitions}


def _quote_identifier(column: str) -> str:
    return f"`{column}`"


def _parse_marker_number(marker: str | None) -> int:
    return int(marker.partition(".")[0]) if marker else 0


def _validate_tag(tag: str) -> str:
    if not re.fullmatch(r"[\w-]+", tag):
        raise ValueError(
            f"a tag is made of letters, digits, '_' and '-', unlike {tag!r}"
        )
    return tag
