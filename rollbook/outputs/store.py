"""Crash-safe output tables, stored as plain directories that any Spark reader can open.

Spark's overwrite mode deletes the old rows before the new ones exist. Here a write goes to a staging directory
next to the table and is committed by a single rename. The files are then moved into place; if the job fails in
between, the next job to open the table completes the move. Data from earlier runs is never deleted: it is
archived under ``_retired``, with retention managed externally. Only one job may use a table at a time.
"""

from __future__ import annotations

import json
import re
import threading
import time
import uuid
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.outputs.files import FileSystem

Options = Mapping[str, object] | None

# Options that preserve nulls, empty strings, whitespace, quotes, line breaks and microseconds on a round trip.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# With the default nullValue, the CSV reader would also parse a quoted empty string as null.
_READ_OPTIONS = {"csv": {"nullValue": "\0"}}

_SCHEMA_FILE = "_schema.json"
_COMMIT_MARKER_PREFIX = "committed-at-depth-"
_VISIBLE_GLOB = "/[^_]*"
_commit_lock = threading.RLock()


class Table:
    """A table stored in the directory ``path``. All writes must use the same ``partition_by`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        write_options: Options = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.write_options = dict(write_options or {})
        layer_path, _, name = path.rpartition("/")
        self._writes = f"{layer_path}/_writes/{name}"
        self._retired = f"{layer_path}/_retired/{name}"
        self._files = FileSystem(spark, path)
        self._own_files: set[str] = set()

    def exists(self) -> bool:
        self._complete_writes()
        return self._files.exists(f"{self.path}/{_SCHEMA_FILE}")

    def read(self) -> DataFrame:
        """Read the table. As with any file source, the DataFrame is only valid until the next write."""
        options = FORMAT_OPTIONS[self.file_format] | _READ_OPTIONS.get(
            self.file_format, {}
        )
        return self.spark.read.load(
            self.path, self.file_format, self._schema(), **options
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        self._write(df, partition_by, depth=0)

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(df, partition_by, depth=len(partition_by))

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows. New columns are merged into the schema and are null in existing rows, which are not rewritten."""
        self._write(df, partition_by, depth=len(partition_by) + 1)

    def retire(self) -> None:
        if self.exists():
            self._files.move(self.path, f"{self._retired}/{_generate_write_id()}")

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"there is no table in {self.path}")
        return StructType.fromJson(
            json.loads(self._files.read_text(f"{self.path}/{_SCHEMA_FILE}"))
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str], depth: int) -> None:
        """Stage and commit ``df``. ``depth`` is the directory level moved into place: table, partitions or files."""
        existing_schema = self._schema() if self.exists() and depth else None
        merged_schema = _merge_schemas(
            existing_schema or StructType(), df.schema.toNullable()
        )
        staging_dir = f"{self._writes}/{_generate_write_id()}"
        with self._files.new_folder(staging_dir) as cleanup:
            options = FORMAT_OPTIONS[self.file_format] | self.write_options
            df.write.save(
                f"{staging_dir}/draft",
                self.file_format,
                partitionBy=list(partition_by),
                **options,
            )
            if merged_schema != existing_schema:
                self._files.write_text(
                    f"{staging_dir}/draft/{_SCHEMA_FILE}", merged_schema.json()
                )
            self._own_files |= self._names(
                f"{staging_dir}/draft{_VISIBLE_GLOB * (len(partition_by) + 1)}"
            )
        self._files.move(
            f"{staging_dir}/draft",
            f"{staging_dir}/{_COMMIT_MARKER_PREFIX}{depth if existing_schema else 0}",
        )
        self._complete_writes()
        cleanup()

    def _complete_writes(self) -> None:
        with _commit_lock:
            for commit_dir in self._files.glob(
                f"{self._writes}/*/{_COMMIT_MARKER_PREFIX}*"
            ):
                staging_dir, _, depth = commit_dir.rpartition(
                    f"/{_COMMIT_MARKER_PREFIX}"
                )
                for pattern in (_VISIBLE_GLOB * int(depth), f"/{_SCHEMA_FILE}"):
                    for staged_path in self._files.glob(commit_dir + pattern):
                        self._put(
                            staged_path,
                            staged_path.removeprefix(commit_dir),
                            staging_dir,
                        )

    def _put(self, staged_path: str, relative_path: str, staging_dir: str) -> None:
        """Move a staged path into the table, archiving any existing target.

        A target that only contains files written by this instance is deleted with the staging directory
        instead, so that streaming jobs do not accumulate archived files.
        """
        target = self.path + relative_path
        if self._files.exists(target):
            replaced_files = self._names(target + _VISIBLE_GLOB)
            is_own_output = replaced_files and replaced_files <= self._own_files
            backup_dir = (
                f"{staging_dir}/replaced"
                if is_own_output
                else f"{self._retired}/{staging_dir.rpartition('/')[2]}"
            )
            self._files.move(target, backup_dir + relative_path)
            self._own_files -= replaced_files
        self._files.move(staged_path, target)

    def _names(self, pattern: str) -> set[str]:
        return {path.rpartition("/")[2] for path in self._files.glob(pattern)}


class Layer:
    """A directory of tables. Table names may come from the data, so they are escaped to prevent path traversal."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        write_options: Options = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.write_options = write_options

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{_encode_table_name(name)}",
            self.file_format,
            self.write_options,
        )

    def names(self) -> list[str]:
        folders = FileSystem(self.spark, self.path).glob(
            f"{self.path}/{{[^_]*,_writes/*}}"
        )
        names = {_decode_table_name(folder.rpartition("/")[2]) for folder in folders}
        return sorted(name for name in names if self.table(name).exists())

    def read(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        return {
            name: self.table(name).read()
            for name in (self.names() if names is None else names)
        }

    def retire_all(self, but: Collection[str] = ()) -> None:
        for name in set(self.names()).difference(but):
            self.table(name).retire()


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    for field in incoming:
        if (
            field.name in existing.names
            and existing[field.name].dataType != field.dataType
        ):
            raise TypeError(
                f"column {field.name} is stored as {existing[field.name].dataType}, not {field.dataType}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )


def _generate_write_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex}"


def _encode_table_name(name: str) -> str:
    """Percent-encode a name using ``@`` for ``%``, which Hadoop paths would re-encode. An empty name becomes ``@``."""
    return (
        re.sub("^_", "%5F", quote(name, safe="")).replace(".", "%2E").replace("%", "@")
        or "@"
    )


def _decode_table_name(folder: str) -> str:
    return unquote(folder.removesuffix("@").replace("@", "%"))
