"""Output tables stored as Parquet directories with atomic commits.

Each commit is written to a hidden staging directory and then renamed into place, so readers never
see a partial commit. Writes are idempotent per commit name, which makes it safe to replay a
micro-batch or repeat a load. Files are never overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructField, StructType

from tickloom.functions.joins import lookup
from tickloom.functions.times import utc_date
from tickloom.session import BATCH_BYTES_SETTING, get_batch_limit
from tickloom.sources.folders import Folder

# Number of commits between compaction checks on a keyed table.
COMPACTION_INTERVAL = 16

# Flags a tombstone row, which records the deletion of its key.
_TOMBSTONE = "_deleted"


@dataclass
class _StoredTable:
    """Base table that conforms rows to `schema` by column name on write, dropping extra columns."""

    folder: Folder
    schema: StructType | str
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)
        fields = self.schema.toNullable()
        self.schema = StructType(
            [StructField(field.name, field.dataType) for field in fields]
        )

    def _staging_folder(self) -> Folder:
        return self.folder / f"_staging-{uuid.uuid4().hex}"

    def _write(
        self, df: DataFrame, target: Folder, deleted_keys: DataFrame | None = None
    ) -> None:
        df = df.to(self.schema)
        if deleted_keys is not None:
            df = df.unionByName(
                deleted_keys.withColumn(_TOMBSTONE, lit(True)), allowMissingColumns=True
            )
        if self.partition_by:
            # Rebalance to write few files per partition while still splitting skewed values across tasks.
            df = df.hint("rebalance", *self.partition_by)
        df.write.partitionBy(*self.partition_by).parquet(target.path)

    def _stored_schema(self) -> StructType:
        return (
            StructType(list(self.schema))
            .add(_TOMBSTONE, "boolean")
            .add("commit", "string")
        )

    def _read_commits(self, parent: Folder) -> DataFrame:
        return parent.spark.read.schema(self._stored_schema()).parquet(parent.path)

    def _no_rows(self) -> DataFrame:
        return self.folder.spark.createDataFrame([], self.schema).limit(0)


@dataclass
class AppendTable(_StoredTable):
    """An append-only table whose directory can be read by any Parquet reader."""

    def append(self, df: DataFrame, commit: str | None = None) -> None:
        """Append `df`, unless a commit with this name already exists."""
        target = self.folder / f"commit={commit or uuid.uuid4().hex}"
        if not target.exists():
            staging = self._staging_folder()
            self._write(df, staging)
            staging.rename(target)

    def append_new(
        self, df: DataFrame, dedup_keys: Sequence[str], commit: str | None = None
    ) -> None:
        """Append the distinct rows of `df` that do not match a stored row on `dedup_keys`.

        Duplicates share a timestamp, so only stored rows within the `ts` range of `df` are compared.
        """
        new_df = df.distinct()
        if self.folder.exists():
            bounds = df.agg(F.min(unix_micros("ts")), F.max(unix_micros("ts"))).first()
            if bounds[0] is None:
                return
            min_ts, max_ts = (timestamp_micros(lit(bound)) for bound in bounds)
            existing_df = self.read().filter(col("ts").between(min_ts, max_ts))
            if "trade_date" in self.partition_by:
                existing_df = existing_df.filter(
                    col("trade_date").between(utc_date(min_ts), utc_date(max_ts))
                )
            new_df = new_df.join(existing_df, list(dedup_keys), "anti")
        self.append(new_df, commit)

    def commits(self) -> list[str]:
        return [name.removeprefix("commit=") for name in self.folder.names("commit=")]

    def parts(self, commit: str) -> list[str]:
        """Return the paths of a commit's top-level partitions, relative to the table directory."""
        names = (self.folder / f"commit={commit}").names(f"{self.partition_by[0]}=")
        return [f"commit={commit}/{name}" for name in names]

    def read(self, commits: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given `commits` without listing other commit directories."""
        if commits is not None:
            return self.read_parts([f"commit={commit}" for commit in commits])
        if not self.folder.exists():
            return self._no_rows()
        return self._read_commits(self.folder).select(*self.schema.names)

    def read_parts(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._no_rows()
        reader = self.folder.spark.read.schema(self._stored_schema()).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*((self.folder / path).path for path in paths)).select(
            *self.schema.names
        )

    def stream(self) -> DataFrame:
        """Stream existing and future commits in micro-batches of bounded size."""
        self.folder.create()
        spark = self.folder.spark
        reader = spark.readStream.schema(self._stored_schema())
        df = reader.option(
            "maxBytesPerTrigger", get_batch_limit(spark, BATCH_BYTES_SETTING)
        ).parquet(self.folder.path)
        return df.select(*self.schema.names)


@dataclass
class KeyedTable(_StoredTable):
    """A single-writer table in which newer rows replace all older rows with the same `keys`.

    The highest `generation=` directory holds the current table. Its first commit is a full snapshot
    and later commits are deltas, so the cost of an upsert scales with the changed rows. Older
    generations are no longer read and can be expired.
    """

    keys: Sequence[str] = ()

    def exists(self) -> bool:
        return _generation_folder(self.folder).exists()

    def replace(self, df: DataFrame, commit: str | None = None) -> None:
        """Replace the table contents with `df`, unless the latest commit already has this name."""
        if self._is_latest(commit):
            return
        staging = self._staging_folder()
        self._write(df, staging / _commit_folder(0, commit))
        staging.rename(_generation_folder(self.folder, ahead=1))

    def upsert(
        self, df: DataFrame, commit: str | None = None, delete: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key, unless the latest commit already has this name.

        Keys in `delete` are removed in the same commit, unless they also appear in `df`.
        """
        if self._is_latest(commit):
            return
        generation = _generation_folder(self.folder)
        commits = generation.names("commit=")
        deleted_keys = None if delete is None else delete.select(*self.keys).distinct()
        if not commits:
            self.replace(df, commit)
        elif self._changes_outweigh_base(generation, commits):
            changed_keys = df.select(*self.keys)
            if deleted_keys is not None:
                changed_keys = changed_keys.unionByName(deleted_keys)
            unchanged_df = lookup(
                self.read(), changed_keys.distinct(), self.keys, "anti"
            )
            self.replace(
                unchanged_df.unionByName(df.select(*self.schema.names)), commit
            )
        else:
            staging = self._staging_folder()
            self._write(df, staging, deleted_keys)
            staging.rename(generation / _commit_folder(len(commits), commit))

    def read(self) -> DataFrame:
        generation = _generation_folder(self.folder)
        commits = generation.names("commit=")
        if not commits:
            return self._no_rows()
        df = self._read_commits(generation)
        if len(commits) > 1:
            if not self.keys:
                raise ValueError(
                    f"{self.folder.path} has upserts; name its keys to read it"
                )
            changes_df = df.filter(col("commit") > commits[0].removeprefix("commit="))
            latest_commits = changes_df.groupBy(*self.keys).agg(
                F.max("commit").alias("newest_commit")
            )
            df = lookup(df, latest_commits, self.keys, "left").filter(
                (col("commit") == coalesce("newest_commit", "commit"))
                & col(_TOMBSTONE).isNull()
            )
        return df.select(*self.schema.names)

    def _is_latest(self, commit: str | None) -> bool:
        commits = _generation_folder(self.folder).names("commit=") if commit else []
        return bool(commits) and commits[-1] == _commit_folder(len(commits) - 1, commit)

    @staticmethod
    def _changes_outweigh_base(generation: Folder, commits: list[str]) -> bool:
        is_check_due = len(commits) % COMPACTION_INTERVAL == 0
        return (
            is_check_due
            and generation.usage().size > 2 * (generation / commits[0]).usage().size
        )


def save(df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the table in `folder`, replacing any previous contents, and read it back."""
    table = KeyedTable(folder, df.schema, partition_by)
    table.replace(df)
    return table.read()


def load(folder: Folder, keys: Sequence[str] = ()) -> DataFrame:
    """Read the current rows of a keyed table. `keys` is required if the table has upserts."""
    stored_df = folder.spark.read.parquet(_generation_folder(folder).path).drop(
        "commit", _TOMBSTONE
    )
    return KeyedTable(folder, stored_df.schema, keys=keys).read()


def _generation_folder(table_folder: Folder, ahead: int = 0) -> Folder:
    names = table_folder.names("generation=")
    current_generation = int(names[-1].removeprefix("generation=")) if names else 0
    return table_folder / f"generation={current_generation + ahead:09d}"


def _commit_folder(number: int, commit: str | None) -> str:
    return f"commit={number:09d}-{commit or 'unnamed'}"
