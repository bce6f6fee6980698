"""Small file operations on any Hadoop file system (local, HDFS, S3A, ...).

Used for the few things a DataFrame write does not cover: listing version
folders, writing a small commit file that only one writer can create, and
removing folders a job created itself.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list_names(self, path: str) -> list[str]:
        """Names of the entries directly under ``path`` (empty if it is missing)."""
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path)))

    def delete(self, path: str) -> bool:
        return bool(self._fs(path).delete(self._path(path), True))

    def write_new_text(self, path: str, text: str) -> bool:
        """Write ``text`` to ``path`` only if nothing is there yet.

        The text goes to a hidden file of this call's own first, so readers see
        the whole file or none. It then takes its name in one step that fails
        when the name is taken: a hard link on a local or mounted file system,
        a rename on HDFS. Returns False when another writer got there first.
        Object stores rename by copying and give no such guarantee; keep to one
        writer at a time there.
        """
        fs = self._fs(path)
        target = fs.makeQualified(self._path(path))
        tmp = self._path(f"{target.getParent().toString()}/._tmp_{target.getName()}_{uuid.uuid4().hex}")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.getUri().getScheme() == "file":
            created = self._link(tmp, target)
        else:
            created = not fs.exists(target) and bool(fs.rename(tmp, target))
        if fs.exists(tmp):
            fs.delete(tmp, False)
        return created

    def _link(self, source, target) -> bool:
        nio = self._jvm.java.nio.file
        try:
            nio.Files.createLink(nio.Paths.get(target.toUri()), nio.Paths.get(source.toUri()))
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
                return False
            raise
        return True

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
