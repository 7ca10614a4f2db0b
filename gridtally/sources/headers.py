"""Read the header lines of many files without a full scan.

Spark's readers cannot stop early, so the tasks open the files through Arrow.
"""

import io

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.common.storage import to_arrow_uri


def input_file_path() -> Column:
    """Return the decoded full path of the input file; Spark reports a percent-encoded URI."""
    uri = F.col("_metadata.file_path")
    decoded_path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded_path).otherwise(uri)


def is_arrow_readable(root: str) -> bool:
    """Return whether ``read_first_line`` supports files under this fully qualified root."""
    try:
        FileSystem.from_uri(to_arrow_uri(root))
    except (OSError, ValueError):
        return False
    return True


def read_first_line(root: str, relative_path: Column) -> Column:
    """Read the first line of a file under ``root``, without its line break or byte order mark."""
    uri = to_arrow_uri(root)

    def read_first_lines(paths: pd.Series) -> pd.Series:
        filesystem, base_path = FileSystem.from_uri(uri)

        def read_line(path: str) -> str:
            stream = filesystem.open_input_stream(f"{base_path.rstrip('/')}/{path}")
            with io.TextIOWrapper(stream, "utf-8-sig", errors="replace") as reader:
                return reader.readline().rstrip("\n")

        return paths.map(read_line)

    return F.pandas_udf(read_first_lines, "string")(relative_path)
