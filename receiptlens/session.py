"""Spark session settings the jobs are written for.

The jobs assume UTC session time, adaptive execution (partition coalescing and
skew-join splitting) and Arrow for the few Python stages.  On a cluster these
come from the submit configuration; ``build_session`` sets the same values for
local runs and tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "receiptlens",
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(JOB_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder named by ``spark.checkpoint.dir`` is used as is.  Only when the
    setting is missing (a local run or a test) a fresh folder is created and
    registered, so that ``checkpoint()`` and staged tables have a home.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = tempfile.mkdtemp(prefix="receiptlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for staged intermediate tables."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, *parts) if "://" not in base else "/".join([base.rstrip("/"), *parts])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``receiptlens`` importable in Python workers (for ``mapInPandas`` stages).

    A deployed job passes the package with ``--py-files``; when the shared
    checkpoint folder is a plain file-system path, the package is also zipped
    there once per application and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    base = ensure_checkpoint_dir(spark)
    if "://" in base and not base.startswith("file:"):
        return
    import io
    import zipfile
    from pathlib import Path

    pkg = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(pkg.rglob("*")):
            if f.is_file() and "__pycache__" not in f.parts:
                zf.write(f, f.relative_to(pkg.parent).as_posix())
    local = base[len("file:"):] if base.startswith("file:") else base
    folder = os.path.join(local, "receiptlens-pyfiles", app)
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "receiptlens.zip")
    with open(target, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(target)
