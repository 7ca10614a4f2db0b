"""Concatenate part files into single files, using the best method the file system supports."""

import os
import shutil
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from gridtally.common.storage import FileInfo, Storage, to_arrow_uri

# Maps each target path to its ordered part files, which must be in the target's folder.
PartsByTarget = Mapping[str, Sequence[FileInfo]]


def concatenate_parts(spark: SparkSession, files: PartsByTarget) -> None:
    """Concatenate each target's parts, natively or on executors, and verify the resulting size."""
    storage = Storage(spark)
    if all(map(storage.joins_in_place, files)):
        for target, parts in files.items():
            storage.concatenate([part.path for part in parts if part.size], target)
    elif all(map(storage.mounted_path, files)):
        copy_by_part(spark, files)
    else:
        copy_by_file(spark, files)
    for target, parts in files.items():
        expected_size = sum(part.size for part in parts)
        if storage.size(target) != expected_size:
            raise OSError(
                f"{target} does not hold the {expected_size} bytes of its parts"
            )


def copy_by_part(spark: SparkSession, files: PartsByTarget) -> None:
    """Copy parts in parallel to their offsets in a mounted target file. Retries are idempotent."""

    def copy_part(part_path: str, target_path: str, offset: int) -> None:
        descriptor = os.open(target_path, os.O_WRONLY | os.O_CREAT, 0o666)
        with open(descriptor, "wb") as target_file, open(part_path, "rb") as part_file:
            target_file.seek(offset)
            shutil.copyfileobj(part_file, target_file)

    to_mounted_path = Storage(spark).mounted_path
    copy_args = [
        (to_mounted_path(part.path), to_mounted_path(target), end_offset - part.size)
        for target, parts in files.items()
        for part, end_offset in zip(
            parts, accumulate(part.size for part in parts), strict=True
        )
    ]
    _run_on_executors(spark, copy_part, copy_args)


def copy_by_file(spark: SparkSession, files: PartsByTarget) -> None:
    """Write each target from a single task, since object stores allow one writer per object."""

    def copy_parts(uri: str, part_names: list[str]) -> None:
        fs, path = FileSystem.from_uri(uri)
        with fs.open_output_stream(path) as target_file:
            for name in part_names:
                with fs.open_input_stream(
                    f"{os.path.dirname(path)}/{name}"
                ) as part_file:
                    shutil.copyfileobj(part_file, target_file)

    copy_args = [
        (to_arrow_uri(target), [os.path.basename(part.path) for part in parts])
        for target, parts in files.items()
    ]
    _run_on_executors(spark, copy_parts, copy_args)


def _run_on_executors(
    spark: SparkSession, function: Callable, calls: list[tuple]
) -> None:
    sc = spark.sparkContext
    calls_rdd = sc.parallelize(calls, min(len(calls), sc.defaultParallelism))
    calls_rdd.foreach(lambda args: function(*args))
