"""Distribute this library to the executors so Spark tasks can import it."""

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import fleettrail
from fleettrail.runtime.files import ScratchFolder
from fleettrail.runtime.scratch import get_checkpoint_root

_distributed_app_ids: set[str] = set()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, unless supplied via ``--py-files``."""
    sc = spark.sparkContext
    package_dir = Path(fleettrail.__file__).parent
    if sc.applicationId in _distributed_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    archive_name = f"library-{uuid.uuid4().hex}"
    zip_path = (
        ScratchFolder(spark, f"{get_checkpoint_root(spark)}/{archive_name}")
        / f"{archive_name}.zip"
    )
    zip_path.write(zip_buffer.getvalue())
    sc.addPyFile(str(zip_path))
    _distributed_app_ids.add(sc.applicationId)
