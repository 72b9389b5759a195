"""File-system steps that Spark's DataFrame API does not offer: listing, renaming, removing.

They go through Hadoop's FileSystem, so the same code works on local disks,
HDFS and object stores.  A rename of a folder is atomic on HDFS and local
disks, which is what publishing relies on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_own(spark: SparkSession, path: str, made_here: set[str]) -> None:
    """Remove ``path`` only if this process created it (it is in ``made_here``)."""
    if path in made_here:
        fs, p = _fs(spark, path)
        fs.delete(p, True)
        made_here.discard(path)


class FolderPublisher:
    """Replace a folder's content as a whole: write elsewhere, then swap by renames.

    Readers see the old folder, then briefly no folder, then the new one, and
    never a mix of two writes.  Superseded folders that this publisher wrote
    are removed; anything it did not write is left in place, renamed aside.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: set[str] = set()

    def publish(self, staging: str, final: str, token: str) -> None:
        self.made.add(staging)
        old = f"{final}.old-{token}"
        had_old = exists(self.spark, final)
        if had_old:
            if not rename(self.spark, final, old):
                raise RuntimeError(f"could not move {final} aside")
            if final in self.made:
                self.made.add(old)
        if not rename(self.spark, staging, final):
            raise RuntimeError(f"could not publish {staging} as {final}")
        self.made.discard(staging)
        self.made.add(final)
        if had_old:
            remove_own(self.spark, old, self.made)
