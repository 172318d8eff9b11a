"""Distribute this package to a cluster's Python workers."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from filinghouse.scratch import new_scratch_folder
from filinghouse.sources.paths import write_bytes

_PACKAGE_DIR = Path(__file__).parent
_DISTRIBUTION_LOCK = threading.Lock()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, unless it runs from an archive."""
    with _DISTRIBUTION_LOCK:
        if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                entry_name = source_file.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(entry_name, source_file.read_bytes())
        zip_path = f"{new_scratch_folder(spark)}.zip"
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_package.add(spark.sparkContext)
