"""Distribute this package to the executors for jobs that run Python code on them."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

import tallywatch
from tallywatch.sources import files
from tallywatch.sources.scratch import new_scratch_path

CODE_ARCHIVE = "tallywatch-code.zip"

_ship_code_lock = Lock()


def ship_code(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it without installing it."""
    package_dir = Path(tallywatch.__file__).parent
    with _ship_code_lock:
        is_shipped = any(
            path.endswith(CODE_ARCHIVE) for path in spark.sparkContext.listFiles
        )
        if is_shipped or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark, 'code')}/{CODE_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
