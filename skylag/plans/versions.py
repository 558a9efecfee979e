"""Outputs that later runs replace without deleting anything.

Each replacement is written to a new numbered folder and becomes current once
it is complete, so readers never find the output missing, and a run never
removes what another one wrote.  Superseded folders may be removed by the
storage's own lifecycle rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_PREFIX, _READY = "version=", "_READY"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it names it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def children(spark: SparkSession, path: str) -> list[str]:
    """Sorted names inside a folder; none when it does not exist."""
    files, folder = hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def next_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version of ``path``; folders with other content are refused."""
    names = children(spark, path)
    if any(not name.startswith(_PREFIX) for name in names):
        raise FileExistsError(f"{path} holds other data than versions of an output; choose a new path")
    number = int(names[-1].removeprefix(_PREFIX)) + 1 if names else 1
    return f"{path}/{_PREFIX}{number:08d}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written version the current one."""
    files, marker = hadoop_path(spark, f"{version}/{_READY}")
    files.mkdirs(marker)


def latest_version(spark: SparkSession, path: str) -> str:
    """The newest complete version of ``path``."""
    for name in reversed(children(spark, path)):
        files, marker = hadoop_path(spark, f"{path}/{name}/{_READY}")
        if name.startswith(_PREFIX) and files.exists(marker):
            return f"{path}/{name}"
    raise FileNotFoundError(f"no complete version at {path}")


class Manifests:
    """Numbered texts, of which the newest counts; each appears whole, or not at all.

    They lie in folders of a thousand, so finding the newest lists few names
    however many there are.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _file(self, number: int) -> str:
        return f"{self.path}/{number // 1000:06d}/{number:09d}"

    def latest(self) -> int:
        """Number of the newest manifest; 0 when there is none."""
        for group in reversed(children(self.spark, self.path)):
            numbers = [int(name) for name in children(self.spark, f"{self.path}/{group}") if name.isdigit()]
            if numbers:
                return max(numbers)
        return 0

    def read(self, number: int | None = None) -> str:
        """The newest text, or the one with a number; empty when there is none."""
        number = self.latest() if number is None else number
        if not number:
            return ""
        files, path = hadoop_path(self.spark, self._file(number))
        stream = files.open(path)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def add(self, number: int, text: str) -> None:
        """Publish a manifest under its number; fails when another process was first."""
        files, draft = hadoop_path(self.spark, f"{self._file(number)}.{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        _, target = hadoop_path(self.spark, self._file(number))
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"{self.path}: another process changed the table; read it again and retry")
