"""Write binary files named by DataFrame columns, never overwriting.

Each task writes its rows through the Arrow file-system layer (local,
HDFS or object stores alike): to a temporary name first, then moved into
place only when the target does not exist yet, so a retried task cannot
leave a half-written file under the final name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_REPORT = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("written", T.BooleanType()),
    ]
)


def _writer(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        for batch in batches:
            written = []
            for folder, name, content in zip(batch["folder"], batch["file_name"], batch["content"]):
                directory = f"{base}/{folder}".rstrip("/")
                target = f"{directory}/{name}"
                if filesystem.get_file_info(target).type != pafs.FileType.NotFound:
                    written.append(False)
                    continue
                filesystem.create_dir(directory, recursive=True)
                temp = f"{directory}/.{name}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(temp) as out:
                    out.write(bytes(content))
                if filesystem.get_file_info(target).type != pafs.FileType.NotFound:
                    filesystem.delete_file(temp)
                    written.append(False)
                    continue
                filesystem.move(temp, target)
                written.append(True)
            yield pd.DataFrame({"folder": batch["folder"], "file_name": batch["file_name"], "written": written})

    return write


def write_files(df: DataFrame, root: str, folder: str, name: str, content: str = "content") -> DataFrame:
    """Plan the writing of ``content`` to ``<root>/<folder>/<name>`` for each
    row; existing files are left alone.  Returns a lazy report of
    (folder, file_name, written); running it performs the writes."""
    rows = df.select(F.col(folder).alias("folder"), F.col(name).alias("file_name"), F.col(content).alias("content"))
    return rows.mapInPandas(_writer(root), WRITE_REPORT)
