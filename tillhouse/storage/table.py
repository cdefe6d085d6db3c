"""A versioned Parquet table with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are committed, and plain Parquet
has no MERGE. Here every write goes to a new folder and is then committed by a numbered manifest
that lists the table's files. A failed job therefore leaves the table unchanged, and readers get
snapshot isolation.
"""

import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from tillhouse.operators import merge
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import null_safe_join, anti_join_null_safe
from tillhouse.operators.keys import BlockedBloomFilter
from tillhouse.session import get_parquet_codec, run_concurrently
from tillhouse.storage.encoding import get_encoding_options
from tillhouse.storage.folder import Folder, RecordLog
from tillhouse.storage.ranges import (
    SMALL_FILE_COUNT,
    KeyRange,
    in_ranges,
    kept_in_ranges,
    build_range_aggregates,
    get_target_rows_per_file,
    sort_within_files,
)
from tillhouse.tasks import (
    one_file_per_task,
    limit_aggregation_task_size,
    limit_key_join_task_size,
    limit_task_size,
    temporarily,
)

# An append compacts small files once this many files are small or have no statistics yet.
MAX_SMALL_FILES = 8
# Keys compress so well that Spark would broadcast millions, at a hundred bytes of memory each.
MAX_BROADCAST_KEYS = 250_000
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class MissingTableError(LookupError):
    """Raised when the table has not been written yet."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` holds custom commit metadata from the writing job.

    ``files`` maps each file to its ``range_column`` statistics, or None until a write needs them.
    A large upsert splits the affected files: ``carried`` lists the files of rows copied unchanged,
    and ``lifted`` lists the files of existing rows staged for the merge, which are not in the table.
    """

    number: int = 0
    schema: dict | None = None
    files: Mapping[str, KeyRange | None] = field(default_factory=dict)
    range_column: str | None = None
    notes: dict = field(default_factory=dict)
    carried: Sequence[str] = ()
    lifted: Sequence[str] = ()


class Table:
    """A table stored in ``folder``. Supports concurrent readers but only one writer at a time."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._versions = RecordLog(folder / "_versions")
        self._range_rows = get_target_rows_per_file(folder.spark)

    def exists(self) -> bool:
        return self._versions.last_number() > 0

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest. Version 0 precedes the first write."""
        if number is None:
            number = self._versions.last_number()
        if number == 0:
            return TableVersion()
        manifest = self._versions.read(number)
        files = {
            name: stats and KeyRange(*stats)
            for name, stats in manifest["files"].items()
        }
        return TableVersion(**{**manifest, "files": files})

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table at the given version, or at the latest."""
        version = version or self.version()
        if not version.number:
            raise MissingTableError(f"no table has been written to {self.folder.path}")
        return self._scan(version.files, version.schema)

    def changes(
        self, old: TableVersion, new: TableVersion
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and added between two versions, reading only changed files.

        A row copied unchanged into a rewritten file appears in both results or in neither.
        """
        old_files = old.files.keys()
        new_files = new.files.keys()
        removed_files = old_files - new_files
        added_files = new_files - old_files
        if new.lifted and new.number == old.number + 1:
            removed_files = new.lifted
            added_files = added_files - set(new.carried)
        return self._scan(removed_files, new.schema), self._scan(
            added_files, new.schema
        )

    def replace(
        self,
        df: DataFrame,
        notes: dict | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with ``df``, unless ``verify`` raises on the uncommitted data."""
        pending_version = self._write(TableVersion(self._versions.last_number()), df)
        if verify:
            verify(self.read(pending_version))
        self._publish(pending_version, notes)

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        """Append ``df``, compacting small files so the file count grows with rows, not appends."""
        base, files_to_compact = self.version(), []
        if (
            sum(stats is None or self._is_small(stats) for stats in base.files.values())
            >= MAX_SMALL_FILES
        ):
            base = self._measured(base, base.range_column)
            files_to_compact = [
                name for name, stats in base.files.items() if self._is_small(stats)
            ]
        if base.number:
            num_files = (
                sum(base.files[name].rows for name in files_to_compact)
                / self._range_rows
            )
            compacted_df = self._scan(files_to_compact, base.schema).coalesce(
                max(math.ceil(num_files), 1)
            )
            df = merge.union_with_schema_evolution(compacted_df, df)
        self._publish(self._write(base, df, instead_of=files_to_compact), notes)

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        version_columns: Sequence[str] = (),
        notes: dict | None = None,
        removed: DataFrame | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        """Delete the keys in ``removed``, then merge ``df`` using ``merge.upsert``.

        Only files containing an affected key are rewritten, and they are split if they exceed the
        target size. Both DataFrames are read more than once and must not change between reads. New
        columns in ``df`` are added to the table, and columns missing from ``df`` are retained.

        When many files are affected, only rows that may match a key are shuffled and merged.
        """
        range_column, keys_df = key_columns[0], df.select(*key_columns)
        if removed is not None:
            keys_df = keys_df.union(removed.select(*key_columns))
        base, incoming_stats = run_concurrently(
            self.folder.spark,
            lambda: self._measured(self.version(), range_column),
            lambda: KeyRange(
                *keys_df.agg(*build_range_aggregates(keys_df, range_column)).first()
            ),
        )
        files_to_rewrite, bloom_filter = self._holding(base, keys_df, incoming_stats)
        files_to_rewrite = files_to_rewrite or self._with_room(base, incoming_stats)
        copied_files = []
        merge_input_files = []
        existing_count = sum(base.files[name].rows for name in files_to_rewrite)
        if bloom_filter and self._are_many(base, files_to_rewrite):
            copied_files, merge_input_files = self._divide(
                base, files_to_rewrite, bloom_filter
            )
        if base.number:
            existing_df = self._scan(merge_input_files or files_to_rewrite, base.schema)
            existing_count = (
                existing_df.count() if merge_input_files else existing_count
            )
            if removed is not None:
                existing_df = anti_join_null_safe(
                    _apply_join_hint(existing_df, incoming_stats), removed, key_columns
                )
            existing_df = (
                existing_df
                if version_columns
                else _apply_join_hint(existing_df, incoming_stats)
            )
            df = merge.upsert(existing_df, df, key_columns, version_columns)
        elif version_columns:
            df = merge.get_latest_records(df, key_columns, version_columns)
        partition_fn = in_ranges if base.number or version_columns else kept_in_ranges
        with limit_task_size(df), (
            limit_key_join_task_size(df.sparkSession) if base.number else nullcontext()
        ):
            df = sort_within_files(
                partition_fn(df, range_column, incoming_stats.rows + existing_count),
                sorted_by,
            )
            pending_version = self._write(base, df, instead_of=files_to_rewrite)
        files = {**pending_version.files, **dict.fromkeys(copied_files)}
        self._publish(
            replace(
                pending_version,
                files=files,
                carried=copied_files,
                lifted=merge_input_files,
            ),
            notes,
        )

    def superseded(self, keep_versions: int = 2) -> list[str]:
        """List folders and files that no recent version references, for a retention policy."""
        latest_number = self._versions.last_number()
        retained_numbers = range(
            max(latest_number - max(keep_versions, 1), 0) + 1, latest_number + 1
        )
        versions = [self.version(number) for number in retained_numbers]
        referenced_files = {name for version in versions for name in version.files}
        referenced_files |= {
            name for version in versions[1:] for name in version.lifted
        }
        unreferenced_paths = []
        for write_dir in self.folder.names():
            if (
                write_dir.startswith("write-")
                and int(write_dir.split("-")[1]) <= latest_number
            ):
                files = set(self._files_of(write_dir))
                unreferenced_paths += (
                    sorted(files - referenced_files)
                    if files & referenced_files
                    else [write_dir]
                )
        return [(self.folder / name).path for name in unreferenced_paths]

    def _measured(self, version: TableVersion, column: str | None) -> TableVersion:
        """Return ``version`` with key statistics per file, scanning only files that lack them."""
        same_column = version.range_column == column
        file_stats = {
            name: stats
            for name, stats in version.files.items()
            if stats and same_column
        }
        if files_without_stats := version.files.keys() - file_stats.keys():
            df = self._scan(files_without_stats, version.schema)
            stats_rows = (
                df.groupBy(_file_name())
                .agg(*build_range_aggregates(df, column))
                .collect()
            )
            file_stats |= {name: KeyRange(*stats) for name, *stats in stats_rows}
        return replace(version, files=file_stats, range_column=column)

    def _holding(
        self, version: TableVersion, keys_df: DataFrame, incoming_stats: KeyRange
    ) -> tuple[list[str], BlockedBloomFilter | None]:
        """Prune files by key range and, if several remain, return those with a matching key.

        Large scans are prefiltered with a Bloom filter of the keys, which is also returned.
        """
        candidate_files = [
            name for name, stats in version.files.items() if stats.meets(incoming_stats)
        ]
        if len(candidate_files) < 2:
            return candidate_files, None
        existing_df = self._scan(candidate_files, version.schema).select(
            *keys_df.columns, _file_name()
        )
        bloom_filter = None
        if self._are_many(version, candidate_files) and BlockedBloomFilter.suits(
            keys_df, existing_df
        ):
            bloom_filter = BlockedBloomFilter(keys_df, incoming_stats.rows)
            existing_df = bloom_filter.divide(existing_df).near
        matched_df = null_safe_join(
            _apply_join_hint(existing_df, incoming_stats),
            keys_df,
            keys_df.columns,
            "left_semi",
        )
        with limit_aggregation_task_size(matched_df), limit_key_join_task_size(
            matched_df.sparkSession
        ):
            return [
                name for (name,) in matched_df.select("_file").distinct().collect()
            ], bloom_filter

    def _divide(
        self, base: TableVersion, files: Sequence[str], bloom_filter: BlockedBloomFilter
    ) -> list[list[str]]:
        """Rewrite ``files`` into two sets of files: unchanged rows and merge candidates.

        Unchanged rows get one output file per input file, preserving their key range and order.
        All rows in small files are treated as merge candidates.
        """
        small_files = {name for name in files if self._is_small(base.files[name])}
        candidates_df, unchanged_df = bloom_filter.divide(
            self._scan(set(files) - small_files, base.schema)
        )
        merge_input_files = self._write_files(
            base, candidates_df.union(self._scan(small_files, base.schema))
        )
        with one_file_per_task(self.folder.spark):
            return [self._write_files(base, unchanged_df), merge_input_files]

    def _are_many(self, version: TableVersion, files: Sequence[str]) -> bool:
        return (
            sum(version.files[name].rows for name in files)
            > SMALL_FILE_COUNT * self._range_rows
        )

    def _with_room(self, version: TableVersion, incoming_stats: KeyRange) -> list[str]:
        """Return the newest small file, if any, to compact with an insert-only batch."""
        small_files = sorted(
            name for name, stats in version.files.items() if self._is_small(stats)
        )
        return small_files[-1:] if incoming_stats.rows else []

    def _is_small(self, stats: KeyRange) -> bool:
        return stats.rows < self._range_rows / 4

    def _scan(self, files: Collection[str], schema_json: dict) -> DataFrame:
        spark = self.folder.spark
        schema = StructType.fromJson(schema_json)
        if not files:
            return create_literal_df(spark, [], schema)
        paths = [(self.folder / name).path for name in sorted(files)]
        # By default Spark launches one listing task per path just to get the file size.
        with temporarily(
            spark, {LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
        ):
            return spark.read.schema(schema).parquet(*paths)

    def _write(
        self, base: TableVersion, df: DataFrame, instead_of: Sequence[str] = ()
    ) -> TableVersion:
        """Write ``df`` to files not yet visible to readers and return the uncommitted version."""
        retained_files = {
            name: base.files[name]
            for name in sorted(base.files.keys() - set(instead_of))
        }
        files = retained_files | dict.fromkeys(self._write_files(base, df))
        return TableVersion(
            base.number + 1, df.schema.jsonValue(), files, base.range_column
        )

    def _write_files(self, base: TableVersion, df: DataFrame) -> list[str]:
        write_dir = f"write-{base.number + 1:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.options(**get_encoding_options(df))
        writer = writer.option("maxRecordsPerFile", 2 * self._range_rows)
        writer.parquet(
            (self.folder / write_dir).path,
            compression=get_parquet_codec(self.folder.spark),
        )
        return self._files_of(write_dir)

    def _files_of(self, write_dir: str) -> list[str]:
        names = (self.folder / write_dir).names()
        return [f"{write_dir}/{name}" for name in names if name.startswith("part-")]

    def _publish(self, pending_version: TableVersion, notes: dict | None) -> None:
        self._versions.write(
            pending_version.number, {**vars(pending_version), "notes": notes or {}}
        )


def _apply_join_hint(existing_df: DataFrame, incoming_stats: KeyRange) -> DataFrame:
    """Hint a sort-merge join when the incoming batch has too many keys to broadcast."""
    return (
        existing_df.hint("merge")
        if incoming_stats.rows > MAX_BROADCAST_KEYS
        else existing_df
    )


def _file_name() -> Column:
    """Return each row's source file as the relative path used in the manifest."""
    return substring_index("_metadata.file_path", "/", -2).alias("_file")
