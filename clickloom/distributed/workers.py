"""Distribution of this library to the executors' Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import clickloom
from clickloom.distributed.files import FileSystem
from clickloom.distributed.scratch import new_scratch_path

_shipped_applications: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(clickloom.__file__).parent
    # If the package is not a directory, it was imported from a --py-files archive that the executors already have.
    if sc.applicationId in _shipped_applications or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark)}.zip"
    fs = FileSystem(spark, zip_path)
    fs.publish(zip_path, buffer.getvalue())
    sc.addPyFile(fs.qualified(zip_path))
    _shipped_applications.add(sc.applicationId)
