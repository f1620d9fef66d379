"""List the files in a directory as a DataFrame, without opening them.

Spark's built-in readers collect the full listing on the driver and skip empty files, whose names
are needed here. Instead, the executors traverse the directory tree breadth-first, and each level
is materialized as the input to the next.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tandemhours.files import Folder
from tandemhours.session import get_shuffle_partitions
from tandemhours.sinks.writing import create_empty_df
from tandemhours.workspace import materialize, create_scratch_folder

PAGE_ENTRIES = 50_000

_FILE_SCHEMA = "folder string, file_name string, size bigint"
_HIDDEN_PREFIXES = ("_", ".")


def list_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Return ``folder``, ``file_name`` and ``size`` for each file in ``path``, which may not exist.

    Partition directories (``NAME=VALUE``) are always traversed, other subdirectories only with
    ``recursive``. ``folder`` is relative to ``path``, and is either empty or ends in a slash. As in
    Spark's readers, names starting with a dot or an underscore are skipped.
    """
    root = Folder(spark, path)
    if not root.exists():
        return create_empty_df(spark, StructType.fromDDL(_FILE_SCHEMA))
    uri = _get_arrow_uri(root)
    if uri is None:
        return _list_files_paginated(spark, root, recursive)

    should_traverse = col("is_folder") & (
        col("file_name").contains("=") | lit(recursive)
    )
    folders = spark.range(1, numPartitions=1).select(lit("").alias("folder"))
    file_dfs = []
    while True:
        entries = materialize(_list_folder_entries(folders, uri))
        file_dfs.append(entries.filter("NOT is_folder").drop("is_folder"))
        subfolders = entries.filter(should_traverse).selectExpr(
            "concat(folder, file_name, '/') AS folder"
        )
        if subfolders.isEmpty():
            return reduce(DataFrame.union, file_dfs)
        # Each row is tiny but slow to list, so these partitions must not be coalesced by size.
        folders = subfolders.repartition(get_shuffle_partitions(spark), "folder")


def _get_arrow_uri(root: Folder) -> str | None:
    """Return the directory's Arrow filesystem URI, or None if Arrow cannot access it."""
    scheme, _, location = root.uri().partition(":")
    uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    try:
        fs, path = FileSystem.from_uri(uri)
        return uri if fs.get_file_info(path).type == FileType.Directory else None
    except (OSError, pa.ArrowException):
        return None


def _list_folder_entries(folders: DataFrame, uri: str) -> DataFrame:
    # A nested function is pickled by value, so the executors need Arrow but not this package.
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        entries = (
            {
                "folder": folder,
                "file_name": entry.base_name,
                "size": entry.size or 0,
                "is_folder": entry.type == FileType.Directory,
            }
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for entry in fs.get_file_info(FileSelector(f"{path}/{folder}"))
            if not entry.base_name.startswith(_HIDDEN_PREFIXES)
        )
        while page := list(islice(entries, PAGE_ENTRIES)):
            yield pa.RecordBatch.from_pylist(page)

    return folders.mapInArrow(list_folders, f"{_FILE_SCHEMA}, is_folder boolean")


def _list_files_paginated(
    spark: SparkSession, root: Folder, recursive: bool
) -> DataFrame:
    """List storage that only Spark can access, writing the listing to scratch page by page."""

    def iter_file_records(folder: str) -> Iterator[str]:
        for name, size, is_folder in root.entries(folder):
            if name.startswith(_HIDDEN_PREFIXES):
                continue
            if not is_folder:
                yield json.dumps({"folder": folder, "file_name": name, "size": size})
            elif recursive or "=" in name:
                yield from iter_file_records(f"{folder}{name}/")

    scratch_folder = create_scratch_folder(spark)
    records = iter_file_records("")
    for page_number in count():
        page = list(islice(records, PAGE_ENTRIES))
        scratch_folder.create_text(f"page-{page_number}.json", "\n".join(page))
        if len(page) < PAGE_ENTRIES:
            return spark.read.schema(_FILE_SCHEMA).json(scratch_folder.path)
