"""Atomic directory commits backed by marker files.

Each write goes to a new subdirectory and is committed by creating an empty marker of the same name
in ``_commits/``. Readers only follow markers, so they never see partial output from a failed job,
and reruns never need to delete or overwrite data. This also holds on object stores.

A directory is read either as its latest commit (overwrite semantics) or as the union of all commits
(append semantics). Only one writer per directory is supported at a time.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnscore.runtime import create_small_dataframe
from txnscore.sources import filesystem

# Commits are named <number>-<label>-<random attempt ID>, so names sort in commit order.
_COMMIT_NUMBER_DIGITS = 8
_ATTEMPT_DIGITS = 8
_OUTPUT = "output"


@dataclass(frozen=True)
class Commit:
    """Metadata for a single write: its 1-based sequence number, label and data directory."""

    number: int
    label: str
    path: str


class CommitLog:
    """An ordered log of committed writes under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._markers = f"{self.root}/_commits"

    def commits(self, label: str = "*", last: int | None = None) -> list[Commit]:
        """List commits oldest first, optionally filtered by ``label`` and limited to the ``last`` N."""
        pattern = f"{'?' * _COMMIT_NUMBER_DIGITS}-{label}-{'?' * _ATTEMPT_DIGITS}"
        names = [
            path.rsplit("/", 1)[1]
            for path in filesystem.find(self.spark, f"{self._markers}/{pattern}", last)
        ]
        return [self._commit_named(name) for name in names]

    def latest(self) -> Commit | None:
        return next(iter(self.commits(last=1)), None)

    def add(self, label: str, write_fn: Callable[[Commit], object]) -> Commit:
        """Call ``write_fn`` to populate a new commit directory, then create its marker."""
        if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-', not {label!r}"
            )
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        name = f"{number:0{_COMMIT_NUMBER_DIGITS}d}-{label}-{uuid.uuid4().hex[:_ATTEMPT_DIGITS]}"
        commit = self._commit_named(name)
        write_fn(commit)
        filesystem.create_marker(self.spark, f"{self._markers}/{name}")
        return commit

    def add_once(self, label: str, write_fn: Callable[[Commit], object]) -> Commit:
        """Idempotent :meth:`add`: return the existing commit if ``label`` is already committed."""
        existing = self.commits(label)
        return existing[0] if existing else self.add(label, write_fn)

    def find(self, pattern: str) -> list[str]:
        """List paths matching a relative glob pattern within committed directories, oldest commit first."""
        commit_numbers = {
            commit.path.rsplit("/", 1)[1]: commit.number for commit in self.commits()
        }
        depth = pattern.count("/") + 2
        paths = filesystem.find(self.spark, f"{self.root}/*/{pattern}")
        matches = [
            (commit_numbers.get(path.split("/")[-depth]), path) for path in paths
        ]
        return [
            path
            for _, path in sorted(entry for entry in matches if entry[0] is not None)
        ]

    def read_all(self, ddl: str, subdir: str | None = None) -> DataFrame:
        """Read Parquet data from every commit, or from the given subdirectory of each."""
        paths = (
            self.find(subdir) if subdir else [commit.path for commit in self.commits()]
        )
        return read_parquet_dirs(self.spark, paths, ddl)

    def _commit_named(self, name: str) -> Commit:
        number, label = name.rsplit("-", 1)[0].split("-", 1)
        return Commit(int(number), label, f"{self.root}/{name}")


def read_parquet_dirs(
    spark: SparkSession, paths: Collection[str], ddl: str
) -> DataFrame:
    """Read Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(ddl).parquet(*paths)
        if paths
        else create_small_dataframe(spark, [], ddl)
    )


def publish_output(
    spark: SparkSession, root: str, write_fn: Callable[[str], object]
) -> str:
    """Write a new directory with ``write_fn``, commit it as the current output at ``root``, and return its path."""
    output_dir = (
        CommitLog(spark, root).add(_OUTPUT, lambda commit: write_fn(commit.path)).path
    )
    logging.getLogger(__name__).info(
        "the current output of %s is in %s", root, output_dir
    )
    return output_dir


def resolve_published_path(
    spark: SparkSession, path: str, subdir: str | None = None
) -> str:
    """Resolve ``path`` to its latest commit directory, or to the given subdirectory of that commit.

    A path with no commits is returned unchanged, so jobs also accept plain files and directories.
    """
    latest = CommitLog(spark, path).latest()
    if latest is None:
        return path
    return f"{latest.path}/{subdir}" if subdir else latest.path


def superseded(spark: SparkSession, output_path: str) -> list[str]:
    """List output directories superseded by a rerun. They are no longer read and can be deleted.

    Commits of append-only tables are never included.
    """
    return [
        commit.path for commit in CommitLog(spark, output_path).commits(_OUTPUT)[:-1]
    ]


def compute_input_fingerprint(
    spark: SparkSession, paths: Sequence[str], *settings: object
) -> int:
    """Compute an integer fingerprint of the current input files and the job settings."""
    payload = repr(
        [
            *(
                filesystem.compute_path_fingerprint(
                    spark, resolve_published_path(spark, path)
                )
                for path in paths
            ),
            *settings,
        ]
    )
    return int.from_bytes(hashlib.sha256(payload.encode()).digest()[:7])
