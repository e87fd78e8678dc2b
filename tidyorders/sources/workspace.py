"""Where stages, tables and checkpoints live.

A job writes its stages and tables into a *workspace*, a folder on storage that
every executor can reach. Its root comes from the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster sets to shared storage. Only a
local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, making sure checkpoints go there.

    Raises on a cluster session without ``spark.checkpoint.dir``: a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage all executors share"
            )
        base = tempfile.mkdtemp(prefix="tidyorders-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file by renaming a new one over it, so that readers never see half of it."""
    sc = spark.sparkContext
    hadoop, conf = sc._jvm.org.apache.hadoop.fs, sc._jsc.hadoopConfiguration()
    target, fresh = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    out = fresh.getFileSystem(conf).create(fresh, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(fresh.getFileSystem(conf).getUri(), conf)
    files.rename(fresh, target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


class Workspace:
    """A folder of named Parquet stages and tables owned by one job.

    ``save`` writes a new version of a stage and then points its name at it. So the name always
    leads to the latest version, a stage that is being written is never seen, and results of an
    earlier run stay readable. The returned DataFrame reads the written files, which cuts the
    lineage, so later steps and retries never recompute the stage.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, source: str | None = None) -> "Workspace":
        """The workspace of a named job inside the session's shared folder.

        With ``source`` (the job's input location) each input gets its own
        sub-folder, so stages, ledgers and stream checkpoints of one input are
        never reused for another.
        """
        root = f"{shared_folder(spark)}/tidyorders/{job}"
        if source is not None:
            root += "/" + hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name))

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        version = f"version-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").partitionBy(*partition_by or []).parquet(self.path(f"{name}/{version}"))
        write_text(self.spark, self.path(f"{name}/CURRENT"), version)
        return self.spark.read.parquet(self.path(f"{name}/{version}"))

    def save_grouped(self, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Save a stage so that rows with equal ``keys`` lie in one bucket and later meet without a shuffle.

        Only a table of the catalog can tell Spark about buckets. So the files are written as an
        external table, whose entry goes again as soon as they are read; the files stay.
        """
        version = f"version-{uuid.uuid4().hex}"
        path = self.path(f"{name}/{version}")
        table = f"tidyorders_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.format("parquet").option("compression", "zstd").option("path", path).bucketBy(buckets, *keys).saveAsTable(table)
        saved = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        write_text(self.spark, self.path(f"{name}/CURRENT"), version)
        return saved

    def load(self, name: str) -> DataFrame:
        """The latest version of a stage, or a table that was written without versions."""
        version = read_text(self.spark, self.path(f"{name}/CURRENT"))
        return self.spark.read.parquet(self.path(f"{name}/{version}" if version else name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def names(self, folder: str) -> list[str]:
        """Names of the entries of a folder."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(folder))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath().getName() for status in fs.listStatus(hpath)]
