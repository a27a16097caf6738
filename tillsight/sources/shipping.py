"""Making the package importable inside Python tasks.

The k-means and silhouette passes run NumPy code inside tasks, so Python
workers must be able to import this package. On a cluster it is installed
on the executors or passed with ``--py-files``; on a local session that
has neither, a zip of the package is added to the session once.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="tillsight-pkg-")
    archive = os.path.join(folder, "tillsight.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
