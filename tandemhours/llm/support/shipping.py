"""Make this package importable on executors where it is not installed."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tandemhours.workspace import shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[2]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to executors via the shared folder, once per SparkContext.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    folder = shared_folder(spark)
    filename = f"tandemhours-{uuid.uuid4().hex}.zip"
    folder.create_file(filename, buffer.getvalue())
    context.addPyFile(f"{folder.uri()}/{filename}")
    _shipped_contexts.add(context)
