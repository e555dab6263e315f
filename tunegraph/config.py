"""Session-level settings shared by the jobs.

Jobs that cut lineage or write intermediate tables do so under the shared folder
the cluster names in ``spark.checkpoint.dir``.  On a local session without that
setting a fresh scratch folder is created once per session; on a cluster the
setting is required, because a machine-local folder is not visible to other
executors and does not survive their loss.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# The current year used by the graph query's age rule when a person has no death.
DEFAULT_AS_OF_YEAR = 2026


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a scratch one on local sessions.

    The folder comes from ``SparkContext.getCheckpointDir()`` (set from
    ``spark.checkpoint.dir`` at start-up or by ``setCheckpointDir``), then from
    the session conf.  Only a local session without either gets a new folder
    under the system temp directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return (sc.getCheckpointDir() or conf_dir).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a shared folder visible to every executor"
        )
    scratch = tempfile.mkdtemp(prefix="tunegraph-")
    sc.setCheckpointDir(scratch)
    return (sc.getCheckpointDir() or scratch).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path pieces with '/', keeping URI schemes such as hdfs:// intact."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def local_path(path: str) -> str:
    """Strip a file: scheme so a local path can be listed with os functions."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    Operators that run Python inside tasks call this before building their
    plan; the package is zipped once per application and added with
    ``addPyFile``, which serves it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    fd, archive = tempfile.mkstemp(prefix="tunegraph-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w") as z:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
