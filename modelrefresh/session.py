"""Spark session helpers and the shared working folder of the jobs."""

from __future__ import annotations

import functools
import hashlib
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

APP_DIR = "modelrefresh"
# Session setting naming a sub-folder that keeps one environment's jobs apart from another's.
NAMESPACE_CONF = "modelrefresh.namespace"


def build_session(master: str | None = None, app_name: str = "modelrefresh",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI.

    On a cluster pass ``master=None`` and let the launcher decide; the
    shuffle partition count should then be sized so a partition holds a few
    hundred MB (AQE coalesces the rest).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Stream state (de-duplication within the lateness, per-wave buffers) grows
               # with the data; RocksDB keeps it off the JVM heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their plans, catalogs and stream checkpoints below it, so it
    must be visible to every executor. In local mode an unset folder is
    replaced by a fresh temporary one; on a cluster an unset folder is an
    error, since a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="modelrefresh-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


@functools.cache
def definition_fingerprint() -> str:
    """A hash of the package's code, so a changed job never reuses old output."""
    h = hashlib.sha1()
    pkg = Path(__file__).parent
    for f in sorted(list(pkg.rglob("*.py")) + list(pkg.rglob("*.sql"))):
        h.update(str(f.relative_to(pkg)).encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A folder for one job and one set of inputs and parameters.

    The same job definition over the same inputs with the same parameters
    always gets the same folder, which is what makes reruns find their
    earlier output. The session setting ``modelrefresh.namespace`` (default
    ``default``) separates environments sharing one checkpoint folder.
    """
    return state_dir(spark, job, definition_fingerprint(), *key_parts)


def state_dir(spark: SparkSession, job: str, *key_parts: object) -> str:
    """As :func:`job_dir`, for records that later versions of the code go on reading."""
    digest = hashlib.sha1("\x1f".join(str(p) for p in key_parts).encode()).hexdigest()[:20]
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    return f"{checkpoint_root(spark)}/{APP_DIR}/{namespace}/{job}/{digest}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A folder for intermediate tables of this application, in the shared checkpoint folder."""
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/{APP_DIR}/{namespace}/scratch/{app}/{purpose}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs that run Python on executors (pandas functions, stateful streams)
    call this. When the package is installed in the executors' environment
    it is found there; otherwise it is zipped on the driver and distributed
    with ``addPyFile``, as ``--py-files`` would.
    """
    import sys
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = Path(__file__).parent
    if "site-packages" in str(pkg) or "dist-packages" in str(pkg):
        _SHIPPED.add(app)
        return
    staging = Path(tempfile.mkdtemp(prefix="modelrefresh-lib-")) / f"modelrefresh-{definition_fingerprint()}.zip"
    with zipfile.ZipFile(staging, "w") as zf:
        for f in sorted(pkg.rglob("*")):
            if f.suffix in (".py", ".sql"):
                zf.write(f, str(Path("modelrefresh") / f.relative_to(pkg)))
    sc.addPyFile(str(staging))
    if str(staging) not in sys.path:
        sys.path.append(str(staging))
    _SHIPPED.add(app)
