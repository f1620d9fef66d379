"""Listing, renaming and small-file I/O on any Hadoop-compatible file system."""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import SparkSession

# On file systems with this capability, a file only becomes visible once it is fully written.
_ATOMIC_WRITE_CAPABILITY = "fs.capability.outputstream.abortable"


class Folder:
    """A folder at any path that Spark supports, such as a local path, ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme Spark would use."""
        fs, path = self._locate("")
        return fs.makeQualified(path).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the entry ``name`` inside it, exists."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to the folder."""
        fs, path = self._locate(pattern)
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(entry.split("/")[-depth:]) for entry in matches)

    def entries(self, name: str = "") -> Iterator[tuple[str, int, bool]]:
        """Lazily yield ``(name, size, is_directory)`` for each entry in a folder."""
        fs, path = self._locate(name)
        listing = fs.listStatusIterator(path)
        while listing.hasNext():
            status = listing.next()
            yield status.getPath().getName(), status.getLen(), status.isDirectory()

    def last_number(self, format_name: Callable[[int], str]) -> int:
        """Return the highest number among files numbered consecutively from 1, or 0 if none exist.

        Uses exponential search because listing is slow once a stream has written millions of files.
        """

        def is_unused(number: int) -> bool:
            return not self.exists(format_name(number))

        upper_bound = next(filter(is_unused, (2**exponent for exponent in count())))
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        fs, path = self._locate(name)
        if fs.exists(path):
            raise FileExistsError(self / name)
        temp_path = self._write_aside(fs, content)
        fs.mkdirs(path.getParent())
        if not fs.rename(temp_path, path):
            raise FileExistsError(self / name)

    def _write_aside(self, fs, content: bytes):
        _, temp_path = self._locate(f".{uuid.uuid4().hex}.unfinished")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(content)
        return temp_path

    def _locate(self, name: str):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self / name)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


class OutputFolder(Folder):
    """A folder whose entries have fixed names and are replaced in full by renaming.

    New content is staged in ``_drafts``. Replaced content is retained in ``_superseded``.
    """

    def draft(self, name: str) -> str:
        """Return the relative staging path for ``name``."""
        return f"_drafts/{name}"

    @contextmanager
    def drafting(self, name: str | None = None) -> Iterator[str]:
        """Yield a new staging path. On success, delete anything the caller has not moved out."""
        staging_name = self.draft(name or uuid.uuid4().hex)
        fs, path = self._locate(staging_name)
        if fs.exists(path):
            raise FileExistsError(self / staging_name)
        yield staging_name
        fs.delete(path, True)

    def put_text(self, name: str, text: str) -> None:
        """Atomically overwrite a small file, so readers never find it missing or incomplete."""
        fs, path = self._locate(name)
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        fs.mkdirs(path.getParent())
        if fs.hasPathCapability(path, _ATOMIC_WRITE_CAPABILITY):
            with closing(fs.create(path, True)) as stream:
                stream.write(text.encode())
        elif fs.getScheme() == "file":
            # Use the raw file system to avoid a checksum file, which would need a second rename.
            raw_fs = hadoop.RawLocalFileSystem()
            raw_fs.initialize(fs.getUri(), fs.getConf())
            if not raw_fs.rename(self._write_aside(raw_fs, text.encode()), path):
                raise OSError(f"Could not replace {self / name}")
        else:
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(self._write_aside(fs, text.encode()), path, options)

    def replace(self, name: str, staging_name: str) -> None:
        """Move ``staging_name`` to ``name``, superseding any existing entry."""
        self.supersede(name)
        self.move(staging_name, name)

    def supersede(self, name: str) -> None:
        """Move an entry to ``_superseded`` if it exists."""
        if self.exists(name):
            version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            self.move(name, f"_superseded/{version_id}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the target already exists."""
        (fs, source), (_, target) = self._locate(name), self._locate(new_name)
        if fs.exists(target):
            raise FileExistsError(self / new_name)
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"Could not move {self / name} to {self / new_name}")


class TempFolder(Folder):
    """A temporary folder inside ``parent``, uniquely named so that it is safe to delete."""

    def __init__(self, parent: Folder):
        super().__init__(
            parent._spark, parent / f"tandemhours-scratch-{uuid.uuid4().hex}"
        )

    def remove(self) -> None:
        """Recursively delete the folder."""
        fs, path = self._locate("")
        fs.delete(path, True)
