"""Distribute the library to executors so it does not need to be installed on them."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from millrace.sources.filesystem import write_bytes
from millrace.workspace import new_run_folder

_shipped_app_ids: set[str] = set()
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Send the library to the executors through the shared folder, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIPPING_LOCK:
        # If the library was imported from an archive, --py-files has already distributed it.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{new_run_folder(spark, 'code')}.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
