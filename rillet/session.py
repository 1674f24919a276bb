"""Session settings, table loading and per-run working folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL options every job relies on: UTC wall-clock for text formats and
# adaptive execution so shuffle partition counts and skewed joins are re-planned
# from real sizes at run time.
_RUNTIME_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the jobs rely on, and ship this package to executors."""
    for key, value in _RUNTIME_OPTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``rillet`` importable in Python workers (user aggregates, stateful operators).

    The package is zipped once per application into the run folder and added with
    ``addPyFile``, as ``--py-files`` would; executors that already have it
    installed are unaffected.
    """
    app = spark.conf.get("spark.app.id", None) or str(id(spark))
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = local_path(run_folder(spark, "py"))
    if folder is None:
        folder = tempfile.mkdtemp(prefix="rillet-py-")
    os.makedirs(folder, exist_ok=True)
    # A name of its own, so it never clashes with a rillet.zip given to --py-files.
    archive = os.path.join(folder, f"rillet-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # Spark Connect sessions have no SparkContext
    if context is not None:
        context.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(app)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system Spark reaches it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    # Local sessions without a setting get a private folder of their own.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.checkpoint.dir", root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass  # Spark Connect: the server reads spark.checkpoint.dir
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the session's checkpoint directory for one job run.

    Stream checkpoints, sink tables and lineage cuts go here, so they live on
    the shared storage the cluster names and never on a machine-local disk.
    """
    return f"{_checkpoint_root(spark)}/rillet/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog table or view name of this run's own, so no existing name is replaced."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The POSIX path of a ``file:`` URI or plain path; None for remote stores."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return path


def ensure_local_dir(path: str) -> None:
    """Create a local folder for a path that is on the local file system."""
    p = local_path(path)
    if p is not None:
        os.makedirs(p, exist_ok=True)
