"""Parquet tables that batch and streaming jobs keep up to date."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.common.concurrency import run_concurrently
from gridtally.common.settings import preferring
from gridtally.common.sizing import estimate_partitions
from gridtally.common.storage import Storage, parent_folder, literal_pattern
from gridtally.functions.times import year_month
from gridtally.functions.values import hash_bucket
from gridtally.sources.delimited import create_empty_df

# A bucket may hold many files, so this does not limit a table's size or its parallelism.
KEY_BUCKETS = 16
# Maximum concurrent file writers per task before Spark falls back to sorting the remaining rows.
_MAX_OPEN_FILES = 96
# Target file size for small-file compaction.
_TARGET_FILE_BYTES = 128 * 1024 * 1024
# Upsert keys are hashed into this many buckets to bound the size of the broadcast.
_MARKS = 1 << 20
_CODEC = "zstd"


class BatchId(NamedTuple):
    """Identifies a batch, so that a replay can be distinguished from new data."""

    source: str
    number: int = 0


class StorageStats(NamedTuple):
    """A table's data file and row counts in storage, including superseded data."""

    files: int
    rows: int


@dataclass
class _Manifest:
    """The folders of each partition, and the last committed batch number for each source."""

    version: int = 0
    partitions: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def includes(self, batch_id: BatchId | None) -> bool:
        return (
            batch_id is not None
            and self.batches.get(batch_id.source, -1) >= batch_id.number
        )

    def put(self, folders: dict[str, str]) -> None:
        self.partitions |= {name: [folder] for name, folder in folders.items()}


class StoredTable:
    """A single-writer, partitioned Parquet table with atomic commits.

    Overwriting partitions in place can lose data if the job fails mid-write, and cannot detect a
    replayed batch. Instead, each write goes to a new folder, and a small manifest file, written
    last, records the folders of each partition and the batches that have been committed.

    ``partition_expr`` computes a row's partition value, which must be a plain token such as a date
    or number. With ``sort_cols``, files hold sorted runs of those columns, at the cost of sampling
    each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column | None = None,
        sort_cols: Sequence[str] = (),
    ):
        self._spark = spark
        self._storage = Storage(spark)
        self._path = self._storage.qualify(path)
        self._empty = create_empty_df(spark, schema)
        self._partition = F.coalesce(
            F.lit(partition_expr).cast("string"), F.lit("none")
        )
        self._order = sort_cols

    @classmethod
    def by_key(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        num_buckets: int = KEY_BUCKETS,
        month_of: str | None = None,
    ) -> Self:
        """Return a table hash-bucketed by ``key``. With more buckets, small updates rewrite less.

        With ``month_of``, the table is also partitioned by the month of that timestamp column, so
        a batch of recent rows does not rewrite earlier months even if it contains every key.
        """
        suffix = f"_of_{num_buckets}_monthly" if month_of else f"_of_{num_buckets}"
        bucket = F.concat(hash_bucket(key, num_buckets), F.lit(suffix))
        partition_expr = (
            F.concat_ws("_", year_month(month_of), bucket) if month_of else bucket
        )
        table = cls(spark, path, schema, partition_expr)
        if not all(name.endswith(suffix) for name in table.partitions()):
            raise ValueError(f"{path} was not written with {num_buckets} buckets")
        return table

    def partitions(self) -> dict[str, list[str]]:
        """Return the folders of each partition, relative to the table path."""
        return self._index().partitions

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [name for (name,) in rows.select(self._partition).distinct().collect()]

    def includes(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return self._index().includes(batch_id)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect it."""
        manifest = self._index()
        return self._read(
            manifest, manifest.partitions if partitions is None else partitions
        )

    def append(self, rows: DataFrame, batch_id: BatchId, gather: bool = True) -> None:
        """Append the rows, unless the batch has already been committed.

        With ``gather=False`` the rows are not repartitioned. This avoids a shuffle, but leaves one
        file per task and partition for ``compact`` to merge.
        """
        manifest = self._index()
        if not manifest.includes(batch_id):
            new_folders = (
                self._write(rows) if gather else self._write_in_place(self._typed(rows))
            )
            for name, folder in new_folders.items():
                manifest.partitions.setdefault(name, []).append(folder)
            self._commit(manifest, batch_id)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] = (),
        batch_id: BatchId | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others in ``partitions``."""
        self._replace(self._index(), rows, partitions, batch_id)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self.replace(rows, self.partitions())

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: BatchId | None = None,
    ) -> list[str]:
        """Rewrite the partitions affected by ``updates`` and return their names.

        ``merge_fn`` receives the union of their existing rows and the updates, and returns their
        new contents. ``updates`` is evaluated twice. Pass ``batch_id`` if the merge is not
        idempotent, as with sums.
        """
        manifest = self._index()
        affected_partitions = self.partitions_of(updates)
        if affected_partitions:
            existing = self._read(manifest, affected_partitions)
            merged = merge_fn(existing.union(updates.select(existing.columns)))
            self._replace(manifest, merged, affected_partitions, batch_id)
        return affected_partitions

    def upsert(self, updates: DataFrame, *order_by: Column) -> list[str]:
        """Upsert with the sort columns as the key, keeping the first row per key by ``order_by``.

        A single shuffle and sort handles both deduplication and file layout. Existing rows whose
        hash of partition and first sort column matches no update are copied without a shuffle.
        ``updates`` is evaluated four times.
        """
        manifest = self._index()
        update_counts = dict(updates.groupBy(self._partition).count().collect())
        if update_counts:
            existing = self._read(manifest, update_counts)
            keys = ("part", *self._order)
            num_tasks = estimate_partitions(
                self._spark, existing.count() + sum(update_counts.values())
            )
            row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
            target = self._typed(existing)
            source = self._typed(updates.select(existing.columns))
            key_hash = hash_bucket(F.struct(*keys[:2]), _MARKS)
            overlapping = source.filter(
                F.col("part").isin(*update_counts.keys() & manifest.partitions.keys())
            )
            update_hashes = F.broadcast(
                overlapping.select(key_hash.alias("_mark")).distinct()
            )
            matched, unmatched = (
                target.join(update_hashes, key_hash == F.col("_mark"), how)
                for how in ("semi", "anti")
            )
            candidates = matched.union(source)
            ranked = candidates.repartitionByRange(num_tasks, *keys).withColumn(
                "_place", row_num
            )
            deduped = ranked.filter("_place = 1").drop("_place")
            manifest.put(
                self._write_in_place(
                    deduped.sortWithinPartitions(*keys).union(unmatched)
                )
            )
            self._commit(manifest, None)
        return list(update_counts)

    def compact(self) -> None:
        """Compact each partition that has more files than it needs, preserving all rows.

        Partitions are rewritten independently, so no shuffle or sort is required.
        """
        manifest = self._index()
        while target_file_counts := self._scattered(manifest):
            folder = self._new_folder()

            def compact_partition(name: str, num_files: int) -> None:
                rows = self._read(manifest, [name]).coalesce(num_files)
                rows.write.parquet(f"{folder}/part={name}", compression=_CODEC)

            jobs = (
                partial(compact_partition, *item) for item in target_file_counts.items()
            )
            run_concurrently(
                self._spark, *jobs, at_once=self._spark.sparkContext.defaultParallelism
            )
            manifest.put(self._written(folder))
            self._commit(manifest, None)

    def remove_superseded(self) -> None:
        """Delete the superseded folders and manifests written by this process.

        DataFrames that still reference those folders will fail afterwards. Data written by other
        runs is never deleted: ``superseded_folders`` lists it for an external retention job.
        """
        in_use = {parent_folder(folder) for folder in self._live_folders()}
        unused = [folder for folder in self._paths("data/*") if folder not in in_use]
        for path in (
            *self.superseded_folders(),
            *unused,
            *self._paths("index/*.json")[:-1],
        ):
            self._storage.remove_own(path)

    def superseded_folders(self) -> list[str]:
        """Return the partition folders that the current manifest does not reference."""
        return sorted(set(self._paths("data/*/part=*")) - self._live_folders())

    def footprint(self) -> StorageStats:
        """Count all data files and rows in storage, whether or not the manifest references them."""
        folders = map(literal_pattern, self._paths("data/*/part=*"))
        row_count = (
            self._spark.read.schema(self._empty.schema).parquet(*folders).count()
        )
        return StorageStats(len(self._paths("data/*/part=*/*.parquet")), row_count)

    def _scattered(self, manifest: _Manifest) -> dict[str, int]:
        """Return the target file count for each partition with multiple folders or small files."""
        target_file_counts = {}
        for name, folders in manifest.partitions.items():
            paths = (literal_pattern(f"{self._path}/{folder}") for folder in folders)
            sizes = [
                entry.size
                for path in paths
                for entry in self._storage.match(f"{path}/*.parquet")
            ]
            if (
                len(folders) > 1
                or len(sizes) > 2 * sum(sizes) // _TARGET_FILE_BYTES + 1
            ):
                target_file_counts[name] = min(
                    sum(sizes) // _TARGET_FILE_BYTES + 1, len(sizes)
                )
        return target_file_counts

    def _live_folders(self) -> set[str]:
        return {
            f"{self._path}/{folder}"
            for folders in self.partitions().values()
            for folder in folders
        }

    def _read(self, manifest: _Manifest, partitions: Iterable[str]) -> DataFrame:
        folders = {
            folder
            for name in partitions
            for folder in manifest.partitions.get(name, [])
        }
        paths = [
            literal_pattern(f"{self._path}/{folder}") for folder in sorted(folders)
        ]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _replace(
        self,
        manifest: _Manifest,
        rows: DataFrame,
        partitions: Iterable[str],
        batch_id: BatchId | None,
    ) -> None:
        if not manifest.includes(batch_id):
            for name in partitions:
                manifest.partitions.pop(name, None)
            manifest.put(self._write(rows))
            self._commit(manifest, batch_id)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.to(self._empty.schema).withColumn("part", self._partition)

    def _new_folder(self) -> str:
        return self._storage.new_folder(f"{self._path}/data", "write")

    def _write(self, rows: DataFrame) -> dict[str, str]:
        typed_rows = self._typed(rows)
        if self._order:
            range_partitioned = typed_rows.repartitionByRange("part", *self._order)
            return self._save(
                range_partitioned.sortWithinPartitions("part", *self._order)
            )
        return self._save(typed_rows.hint("rebalance", "part"))

    def _write_in_place(self, typed_rows: DataFrame) -> dict[str, str]:
        max_writers_conf = "spark.sql.maxConcurrentOutputFileWriters"
        with preferring(typed_rows.sparkSession, max_writers_conf, _MAX_OPEN_FILES):
            return self._save(typed_rows)

    def _save(self, typed_rows: DataFrame) -> dict[str, str]:
        folder = self._new_folder()
        typed_rows.write.partitionBy("part").parquet(
            folder, mode="append", compression=_CODEC
        )
        return self._written(folder)

    def _written(self, folder: str) -> dict[str, str]:
        entries = self._storage.match(f"{literal_pattern(folder)}/part=*")
        relative_paths = (
            entry.path.removeprefix(f"{self._path}/") for entry in entries
        )
        return {path.rpartition("/part=")[2]: path for path in relative_paths}

    def _paths(self, pattern: str) -> list[str]:
        return [
            entry.path
            for entry in self._storage.match(f"{literal_pattern(self._path)}/{pattern}")
        ]

    def _index(self) -> _Manifest:
        latest_path = self._storage.last_match(
            f"{literal_pattern(self._path)}/index/*.json"
        )
        return (
            _Manifest(**json.loads(self._storage.read(latest_path)))
            if latest_path
            else _Manifest()
        )

    def _commit(self, manifest: _Manifest, batch_id: BatchId | None) -> None:
        """Write the next manifest version, failing if a concurrent writer has already done so."""
        manifest.version += 1
        if batch_id is not None:
            manifest.batches[batch_id.source] = batch_id.number
        path = f"{self._path}/index/{manifest.version:012d}.json"
        self._storage.create(path, json.dumps(asdict(manifest)).encode())
