"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "lustra", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects.

    On a cluster, build the session as usual; the library only relies on
    adaptive execution being on and on ``spark.checkpoint.dir`` naming a
    shared folder for the jobs that cut lineage or keep state.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs and state.

    ``spark.checkpoint.dir`` when set; otherwise a folder under the SQL
    warehouse, which a cluster also places on shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_lustra_work")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's outputs."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def materialize(df, purpose: str):
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Cuts lineage before a result is reused by several passes, and survives
    executor loss (unlike a local checkpoint or a cache).
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable on Python workers, once per application.

    Zips the package (by default this one) into the shared folder and adds it
    with ``addPyFile``. Deployments that install the package on every node
    need none of this; it keeps ``mapInPandas`` stages working when the job
    is started from any working directory.
    """
    import zipfile

    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    name = os.path.basename(package_dir.rstrip("/"))
    key = (spark.sparkContext.applicationId, name)
    if key in _SHIPPED:
        return
    folder = scratch_path(spark, f"py-{name}")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" in local:
        _SHIPPED.add(key)
        return
    os.makedirs(local, exist_ok=False)
    target = os.path.join(local, f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, names in os.walk(package_dir):
            if "__pycache__" in root:
                continue
            for n in names:
                if n.endswith(".py") or n.endswith(".sql"):
                    full = os.path.join(root, n)
                    z.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
