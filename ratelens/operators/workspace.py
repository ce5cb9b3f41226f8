"""Where jobs keep intermediate and stored tables.

Jobs that cut lineage, keep stored tables or checkpoint streams use the shared
folder the cluster names in ``spark.checkpoint.dir``. The setting is read from
the session and never invented here.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    local-mode session without one gets a fresh temporary folder, since there
    driver and executors share one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for stored state")
        import tempfile

        root = tempfile.mkdtemp(prefix="ratelens-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``df.checkpoint()`` use the configured folder and return that folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "ratelens", f"{purpose}-{uuid.uuid4().hex}")


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs that run Python on executors (``mapInPandas``) call this; the package
    is zipped into the shared checkpoint folder and added with ``addPyFile``,
    so workers import the same code as the driver from any working directory.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    from ratelens.operators.files import filesystem

    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = scratch_dir(spark, "pyfiles") + "/ratelens.zip"
    fs, path = filesystem(target)
    fs.create_dir(os.path.dirname(path), recursive=True)
    with fs.open_output_stream(path, compression=None) as out:
        out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
