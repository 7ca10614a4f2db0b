"""Write named text files without coalescing their rows to a single partition.

Spark writes part files in parallel to a hidden staging folder next to the target. The parts are
concatenated as bytes and the result replaces the target in one atomic rename, so readers see
either the old file or the new one, never a partial write.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.common.concatenation import concatenate_parts
from gridtally.common.storage import (
    FILE_ERRORS,
    FileInfo,
    Storage,
    parent_folder,
    literal_pattern,
)
from gridtally.layouts import Layout
from gridtally.sources.delimited import TAB, TAB_SEPARATED, Patterns, split_patterns
from gridtally.sources.mounted import bundle_data_lines, write_mounted

# Spark sizes partitions by bytes alone. Each header row is padded by this many bytes to model the
# cost of opening its file, so that many small files are not assigned to a single task.
_OPEN_COST_BYTES = 4096

# Gzip files are not splittable, so cap the records per file to keep reads parallel.
_COMPRESSED_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}


class StagedFile(NamedTuple):
    """The staging path of a completed file and the target path to publish it to."""

    staged: str
    target: str


def header_line(layout: Layout) -> str:
    """Return the TSV header line for a layout."""
    return TAB.join(layout.values())


def data_line(layout: Layout) -> Column:
    """Serialize a row as a TSV line, with nulls as empty fields and no quoting or trimming.

    A value containing a tab or a line break fails the job, because it would misalign the fields.
    """
    fields = [F.coalesce(F.col(column).cast("string"), F.lit("")) for column in layout]
    return _fail_on_delimiters(F.concat(*fields), F.concat_ws(TAB, *fields))


def _fail_on_delimiters(text: Column, result: Column) -> Column:
    has_delimiter = text.contains(TAB) | text.contains("\n") | text.contains("\r")
    return F.when(
        has_delimiter, F.raise_error("a field holds a tab or a line break")
    ).otherwise(result)


def staging_folder(
    spark: SparkSession, prefix: str, keep_on_error: bool = False
) -> AbstractContextManager[str]:
    """Return a context manager for a hidden temp folder on the same file system as ``prefix``."""
    return Storage(spark).temporary_folder(
        parent_folder(prefix), "_staging", keep_on_error
    )


def validate_target_outside_inputs(
    spark: SparkSession, inputs: Patterns, target: str
) -> None:
    """Raise if the target would overwrite an input or be read as input by the next run."""
    storage = Storage(spark)
    for pattern in split_patterns(inputs):
        if storage.would_read(pattern, target):
            raise ValueError(f"the target {target} lies among the inputs {pattern}")


def write_file(df: DataFrame, layout: Layout, target: str) -> None:
    """Write a DataFrame as a single TSV file with a header, overwriting any existing file."""
    with staging_folder(df.sparkSession, target) as staging_dir:
        publish(df.sparkSession, [stage_file(df, layout, target, staging_dir)])


def write_parts(
    df: DataFrame, layout: Layout, folder: str, compressed: bool = False
) -> None:
    """Write part files, each with a header, to a new folder, for outputs too large to concatenate.

    ``compressed`` files end in ``.csv.gz``; Spark's batch and streaming readers decompress them.
    """
    string_cols = {
        header: F.col(column).cast("string") for column, header in layout.items()
    }
    fields = [
        _fail_on_delimiters(col, col).alias(header)
        for header, col in string_cols.items()
    ]
    # The writer quotes lines starting with the comment character, so use a tab, which no field has.
    writer = df.select(fields).write.options(**TAB_SEPARATED, comment=TAB)
    writer.options(**(_COMPRESSED_WRITE_OPTIONS if compressed else {})).csv(
        folder,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_files(lines_df: DataFrame, headers: Mapping[str, str], prefix: str) -> None:
    """Write one file per entry of ``headers`` to ``prefix + name``; see ``stage_files``."""
    with staging_folder(lines_df.sparkSession, prefix) as staging_dir:
        publish(
            lines_df.sparkSession, stage_files(lines_df, headers, prefix, staging_dir)
        )


def publish(
    spark: SparkSession,
    staged_files: Sequence[StagedFile],
    on_published: Callable[[str], None] | None = None,
    max_workers: int = 1,
    on_failed: Callable[[str, Exception], None] | None = None,
) -> None:
    """Rename staged files to their targets in order, calling ``on_published`` for each target.

    Remote renames are I/O-bound, so up to ``max_workers`` run concurrently. The last file is always
    renamed after all others, so it can serve as a commit marker for the set. A failed rename
    raises, unless it is a file error and ``on_failed`` is provided to handle it.
    """
    storage = Storage(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        for batch in (*batched(staged_files[:-1], max_workers), staged_files[-1:]):
            futures = [
                (pool.submit(storage.move, *file), file.target) for file in batch
            ]
            for future, target in futures:
                if on_failed and isinstance(future.exception(), FILE_ERRORS):
                    on_failed(target, future.exception())
                    continue
                future.result()
                if on_published:
                    on_published(target)


def stage_file(
    df: DataFrame, layout: Layout, target: str, staging_dir: str
) -> StagedFile:
    """Stage a single TSV file, writing the existing partitions without a shuffle."""
    spark = df.sparkSession
    storage = Storage(spark)
    folder = f"{staging_dir}/{uuid.uuid4().hex}"
    df.select(data_line(layout)).write.text(folder, compression="none")
    header = f"{header_line(layout)}\n".encode()
    storage.create(f"{folder}/header", header)
    parts = storage.match(f"{literal_pattern(folder)}/part-*")
    merged_path = f"{folder}/whole"
    concatenate_parts(
        spark, {merged_path: [FileInfo(f"{folder}/header", len(header)), *parts]}
    )
    return StagedFile(merged_path, target)


def stage_files(
    lines_df: DataFrame,
    headers: Mapping[str, str],
    prefix: str,
    staging_dir: str,
    partitioned_lines_df: DataFrame | None = None,
) -> list[StagedFile]:
    """Stage multiple files in one pass over ``lines_df``, which has the columns name and line.

    ``headers`` maps each file name to its header line; a name with no data lines produces a
    header-only file. Spark coalesces small files into shared partitions and splits large ones.
    Additional lines that are already partitioned by file can be passed as
    ``partitioned_lines_df`` and are written without a shuffle.
    """
    if not headers:
        return []
    spark = lines_df.sparkSession
    folder = f"{staging_dir}/{uuid.uuid4().hex}"
    header_lines_df = spark.createDataFrame(
        pa.table({"name": list(headers), "line": list(headers.values())})
    )
    file_id_col, file_ids = _assign_file_ids(header_lines_df, len(headers))

    def with_file_id(df: DataFrame, is_data: bool = True) -> DataFrame:
        return df.select(file_id_col, F.lit(is_data).alias("is_data"), "line")

    headers_df = with_file_id(header_lines_df, is_data=False)
    unpartitioned_df = with_file_id(lines_df)
    partitioned_df = with_file_id(
        lines_df.limit(0) if partitioned_lines_df is None else partitioned_lines_df
    )
    if Storage(spark).mounted_path(folder):
        rebalanced_df = headers_df.union(bundle_data_lines(unpartitioned_df)).hint(
            "rebalance", "file"
        )
        sorted_df = rebalanced_df.sortWithinPartitions("file", "is_data")
        parts_by_file = write_mounted(sorted_df.union(partitioned_df), folder)
    else:
        headers_by_id = {file_ids[name]: header for name, header in headers.items()}
        parts_by_file = _write_remote(
            headers_df.union(unpartitioned_df), partitioned_df, headers_by_id, folder
        )
    if parts_by_file.keys() != set(file_ids.values()):
        raise ValueError("some lines name a file for which there is no header")

    staged_files, multipart_files = [], {}
    for name in headers:
        parts = parts_by_file[file_ids[name]]
        staged_path = parts[0].path
        if len(parts) > 1:
            staged_path = f"{parent_folder(staged_path)}/whole"
            multipart_files[staged_path] = parts
        staged_files.append(StagedFile(staged_path, prefix + name))
    concatenate_parts(spark, multipart_files)
    return staged_files


def _write_remote(
    unpartitioned_df: DataFrame,
    partitioned_df: DataFrame,
    headers: Mapping[int, str],
    folder: str,
) -> dict[int, list[FileInfo]]:
    """Write part files through Hadoop and return them by file ID, header part first."""
    padding = F.expr(
        f"transform(sequence(1, {_OPEN_COST_BYTES // 8}), i -> xxhash64(file, i))"
    )
    columns = "file", F.when(~F.col("is_data"), padding).alias("ballast"), "line"
    df = (
        unpartitioned_df.select(*columns)
        .hint("rebalance", "file")
        .union(partitioned_df.select(*columns))
    )
    sorted_df = df.sortWithinPartitions("file", F.isnull("ballast")).drop("ballast")
    sorted_df.write.partitionBy("file").text(folder, compression="none")

    storage = Storage(df.sparkSession)
    parts_by_file = defaultdict(list)
    for part in storage.match(f"{literal_pattern(folder)}/file=*/part-*"):
        parts_by_file[int(parent_folder(part.path).rpartition("=")[2])].append(part)
    for file_id, parts in parts_by_file.items():
        if len(parts) > 1 and file_id in headers:
            parts_by_file[file_id] = _sort_header_first(
                storage, parts, headers[file_id]
            )
    return parts_by_file


def _assign_file_ids(
    files_df: DataFrame, num_files: int
) -> tuple[Column, dict[str, int]]:
    """Return a collision-free file name hash and its name-to-ID map, for shuffles and paths."""
    for seed in count():
        file_id_col = F.xxhash64("name", F.lit(seed)).alias("file")
        file_ids = dict(files_df.select("name", file_id_col).collect())
        if len(set(file_ids.values())) == num_files:
            return file_id_col, file_ids


def _sort_header_first(
    storage: Storage, parts: list[FileInfo], header: str
) -> list[FileInfo]:
    header_bytes = f"{header}\n".encode()
    header_part = next(
        part
        for part in parts
        if storage.read(part.path, len(header_bytes)) == header_bytes
    )
    return sorted(parts, key=lambda part: part != header_part)
