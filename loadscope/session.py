"""Session helpers: building a session for local runs and finding shared storage."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings that the jobs are tuned for. AQE re-plans joins and coalesces
# shuffle partitions at run time; skew-join handling splits hot partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "loadscope",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is applied only when the cluster names none, so a
    shared folder configured by the cluster always wins.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It comes from ``spark.checkpoint.dir``; every executor and the driver
    must see it. A job never falls back to a machine-local folder.
    """
    root = _configured_checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that write tables"
        )
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/loadscope/{job}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder where ``job`` keeps its state for the tables in ``source``.

    It is the same in every run, so a stopped job resumes and a finished one
    finds what it has.
    """
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/loadscope/{job}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the finished tables ``v000001``, ``v000002``, ... in a folder."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = [status.getPath() for status in fs.listStatus(root)]
    return sorted(
        int(p.getName()[1:]) for p in found
        if p.getName()[:1] == "v" and p.getName()[1:].isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Jobs that run NumPy code inside tasks need the package on every
    executor. It is zipped into the shared folder and added with
    ``addPyFile``, which distributes it to the executors.
    """
    sc = spark.sparkContext
    if getattr(sc, "_loadscope_shipped", False):
        return
    import io
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{run_dir(spark, 'pyfiles')}/loadscope.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._loadscope_shipped = True
