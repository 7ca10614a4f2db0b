"""Write part files for many text outputs to a file system mounted on every executor.

On such mounts, Hadoop may spawn several processes per file created, and Spark's writer requires
renaming and listing the files one by one afterwards. Here, tasks report the parts they wrote.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.common.storage import FileInfo, Storage


def bundle_data_lines(df: DataFrame) -> DataFrame:
    """Concatenate each Arrow batch's data lines into one (file, is_data, line) row per file.

    Shuffles and sorts have per-row overhead, so they run much faster on the concatenated rows.
    """

    def concat_lines_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("file")
            file_ids, starts = np.unique(
                sorted_batch["file"].to_numpy(), return_index=True
            )
            lines = pa.LargeListArray.from_arrays(
                np.append(starts, len(batch)), sorted_batch["line"]
            )
            joined_lines = pc.binary_join(
                lines, pa.scalar(b"\n", sorted_batch["line"].type)
            )
            yield pa.record_batch({"file": file_ids, "line": joined_lines})

    line = F.coalesce("line", F.lit("")).cast("binary").alias("line")
    bundled_df = df.select("file", line).mapInArrow(
        concat_lines_by_file, "file long, line binary"
    )
    return bundled_df.select(
        "file", F.lit(True).alias("is_data"), F.col("line").cast("string")
    )


def write_mounted(df: DataFrame, folder: str) -> dict[int, list[FileInfo]]:
    """Write (file, is_data, line) rows and return the part files by file ID, header part first.

    Within a partition, a file's header must precede its data lines. Each task attempt writes
    uniquely named parts, so output from failed attempts is never used.
    """
    root = Storage(df.sparkSession).mounted_path(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_name = f"part-{uuid.uuid4().hex}"
        bytes_written = Counter()
        ids_with_header = set()
        for batch in batches:
            ids_with_header.update(
                batch["file"].filter(pc.invert(batch["is_data"])).to_pylist()
            )
            sorted_batch = batch.sort_by("file")
            file_ids, starts = np.unique(
                sorted_batch["file"].to_numpy(), return_index=True
            )
            _, offsets_buffer, data_buffer = (
                sorted_batch["line"].cast(pa.large_binary()).buffers()
            )
            offsets = np.frombuffer(offsets_buffer, np.int64)[
                [*starts, len(batch)]
            ].tolist()
            for file_id, (start, end) in zip(
                file_ids.tolist(), pairwise(offsets), strict=True
            ):
                path = Path(root, f"file={file_id}", part_name)
                if file_id not in bytes_written:
                    path.parent.mkdir(parents=True, exist_ok=True)
                with path.open("ab") as stream:
                    bytes_written[file_id] += stream.write(data_buffer[start:end])
        if bytes_written:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file": file_id,
                        "part": part_name,
                        "size": size,
                        "has_header": file_id in ids_with_header,
                    }
                    for file_id, size in bytes_written.items()
                ]
            )

    line = (
        F.concat(F.coalesce("line", F.lit("")), F.lit("\n"))
        .cast("binary")
        .alias("line")
    )
    manifest_df = df.select("file", "is_data", line).mapInArrow(
        write_partition, "file long, part string, size long, has_header boolean"
    )
    parts_by_file = defaultdict(list)
    for file_id, part_name, size, _ in sorted(
        manifest_df.collect(), key=lambda row: not row.has_header
    ):
        parts_by_file[file_id].append(
            FileInfo(f"{folder}/file={file_id}/{part_name}", size)
        )
    return parts_by_file
