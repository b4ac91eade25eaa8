"""Where jobs keep their tables, stream checkpoints and published results.

All output lives under one root folder on shared storage, read from the
session: ``spark.shopfloor.output.dir`` if set, else a ``shopfloor`` folder
inside the cluster's checkpoint directory (``spark.checkpoint.dir``). Only a
local-mode session with neither setting gets a fresh temporary folder, which
it then also registers as its checkpoint directory.

Tables are written append-only, as versions: each write goes to a new folder
and readers take the newest complete one. Nothing here ever deletes such a folder,
so a lost executor or a stopped job can at worst leave an unused, incomplete
version behind, which readers skip.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.shopfloor.output.dir"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """The shared folder holding this library's tables and checkpoints."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if ckpt is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "no shared folder for results: set spark.checkpoint.dir "
                f"(or {OUTPUT_DIR_KEY}) to a folder every executor can reach"
            )
        ckpt = tempfile.mkdtemp(prefix="shopfloor-")
        spark.sparkContext.setCheckpointDir(ckpt)
        ckpt = _checkpoint_dir(spark) or ckpt
    root = ckpt.rstrip("/") + "/shopfloor"
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def location(spark: SparkSession, *parts: str) -> str:
    """A path under the output root."""
    return "/".join([output_root(spark), *parts])


def input_tag(*paths: str) -> str:
    """Short stable name for a set of inputs, to keep their outputs apart."""
    return hashlib.sha1("\n".join(paths).encode()).hexdigest()[:12]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file atomically enough for a commit marker."""
    fs, p = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream)
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def new_version_name() -> str:
    return f"v{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return its path.

    The version folder is new, so the write never touches earlier versions; a
    failed write leaves no ``_SUCCESS`` file and readers ignore it.
    """
    path = f"{table_dir}/{new_version_name()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return it reread from there, so that several results share one computation.

    The folder goes when the session's JVM ends.
    """
    path = location(df.sparkSession, "scratch", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    fs, folder = _hadoop_fs(df.sparkSession, path)
    fs.deleteOnExit(folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version of a table, or None."""
    for name in reversed(list_dirs(spark, table_dir)):
        if name.startswith("v") and exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            return f"{table_dir}/{name}"
    return None


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version of {table_dir}")
    return spark.read.format(fmt).load(path)


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly inside ``path``; empty if it does not exist."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName() for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith((".", "_"))
    )


class ChangeLog:
    """Append-only table of batches, each visible once its commit marker exists.

    A batch's rows go to ``data/batch_id=<id>/attempt=<uuid>`` and its marker
    to ``commits/<id>__<uuid>``. A batch replayed after a failure writes a new
    attempt; readers take one committed attempt per batch (replays produce the
    same rows), and unmarked attempts stay invisible. Batch ids sort in commit
    order.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.dir = table_dir.rstrip("/")

    def append(self, df: DataFrame, batch_id: str, partition_by: list[str] | None = None) -> None:
        attempt = uuid.uuid4().hex[:12]
        path = f"{self.dir}/data/batch_id={batch_id}/attempt={attempt}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        write_marker(self.spark, f"{self.dir}/commits/{batch_id}__{attempt}", batch_id)

    def committed(self) -> dict[str, str]:
        """Committed batch id -> attempt."""
        out: dict[str, str] = {}
        for name in list_files(self.spark, f"{self.dir}/commits"):
            if "__" in name:
                b, a = name.split("__", 1)
                out[b] = max(out.get(b, a), a)
        return out

    def read(self, schema=None) -> DataFrame | None:
        """Rows of all committed batches with their ``batch_id``; None when there are none."""
        done = self.committed()
        if not done:
            return None
        paths = [f"{self.dir}/data/batch_id={b}/attempt={a}" for b, a in sorted(done.items())]
        reader = self.spark.read.option("basePath", f"{self.dir}/data")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths).drop("attempt")
