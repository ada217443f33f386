"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet folder that it is reading, and an interrupted overwrite loses the
table. Each write therefore goes to a new subfolder, which becomes visible only once it has a commit
marker. Nothing is renamed or deleted, so commits are also atomic on object stores.

Each write has a *tag* that identifies its source, such as a digest of the input files or a
streaming batch ID. A restarted job compares tags to skip writes that are already committed.
A table supports only one writer at a time.
"""

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalpanel.sources import folders

AuditCheck = Callable[[DataFrame], None]

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"(?P<number>\d+)-(?P<tag>.+)-[0-9a-f]{8}")


class Version(NamedTuple):
    number: int
    tag: str
    path: str


class VersionedFolder:
    """A folder with one numbered subfolder per version. Uncommitted versions are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first, from a single directory listing.

        A version number is allocated only after the previous one is committed, so the commit marker
        needs checking only for the highest number and for numbers with multiple write attempts.
        """
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            folders.list_child_names(self.spark, self.path),
        )
        attempts = [
            Version(int(match["number"]), match["tag"], f"{self.path}/{match.string}")
            for match in matches
            if match
        ]
        attempt_counts = Counter(version.number for version in attempts)
        for version in sorted(attempts, reverse=True):
            is_known_committed = (
                attempt_counts[version.number] == 1
                and version.number + 1 in attempt_counts
            )
            if is_known_committed or folders.exists(
                self.spark, f"{version.path}/{_COMMIT_MARKER}"
            ):
                yield version

    def newest(self) -> Version | None:
        return next(self.newest_first(), None)

    def ensure(self, tag: str, write_fn: Callable[[str], None]) -> Version:
        """Return the latest version if it has this tag; otherwise commit a new one via ``write_fn``."""
        latest_version = self.newest()
        if latest_version and latest_version.tag == tag:
            return latest_version
        next_number = latest_version.number + 1 if latest_version else 0
        path = f"{self.path}/{next_number:06d}-{tag}-{uuid.uuid4().hex[:8]}"
        write_fn(path)
        folders.make_empty_file(self.spark, f"{path}/{_COMMIT_MARKER}")
        return Version(next_number, tag, path)


class StoredTable:
    """A catalog table that is fully overwritten on each write."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self._versions = VersionedFolder(spark, folder)

    @property
    def tag(self) -> str | None:
        """The tag of the current version, or None before the first write."""
        latest_version = self._versions.newest()
        return latest_version.tag if latest_version else None

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        latest_version = self._versions.newest()
        if latest_version is None:
            raise FileNotFoundError(
                f"{self.name} has not been written to {self._versions.path}"
            )
        return self.spark.read.parquet(latest_version.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table regardless of its current tag and return the stored rows."""
        return self.ensure(uuid.uuid4().hex[:12], lambda: df)

    def ensure(
        self,
        tag: str,
        build_fn: Callable[[], DataFrame],
        check: AuditCheck | None = None,
    ) -> DataFrame:
        """Overwrite the table with the result of ``build_fn``, unless it already has this tag.

        ``check`` audits the written rows before they are published. If it raises, the table is
        left unchanged. Returns the stored rows.
        """
        written_df = None

        def write_and_audit(path: str) -> None:
            nonlocal written_df
            df = build_fn()
            df.write.parquet(path)
            written_df = self.spark.read.schema(df.schema).parquet(path)
            if check:
                check(written_df)

        version = self._versions.ensure(tag, write_and_audit)
        stored_df = self.read() if written_df is None else written_df
        register_external_table(self.spark, self.name, version.path, stored_df.schema)
        return stored_df


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register the Parquet files at a path as an external table, atomically where possible."""
    if _external_table_exists(spark, name) and spark.table(name).schema == schema:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            {"name": name, "path": path},
        )
    else:
        drop_table_if_exists(spark, name)
        spark.catalog.createTable(name, path, "parquet", schema)


def drop_table_if_exists(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog without deleting its files."""
    if _external_table_exists(spark, name):
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def _external_table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the name is taken. A managed table is someone else's, so finding one is an error."""
    if not spark.catalog.tableExists(name):
        return False
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is a managed table or a view; choose another database"
        )
    return True
