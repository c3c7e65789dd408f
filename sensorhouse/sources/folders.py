"""Folder operations on any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._location = JavaClass(
            "org.apache.hadoop.fs.Path", spark._jvm._gateway_client
        )(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        return self._files.makeQualified(self._location).toString()

    def inner_path(self) -> str:
        """Return the absolute path without the URI scheme and authority."""
        return self._files.makeQualified(self._location).toUri().getPath()

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._location.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def create(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this folder, or return None if it does not exist."""
        text_file = self.child(name)
        if not text_file.exists():
            return None
        with closing(self._files.open(text_file._location)) as stream:
            return stream.readAllBytes().decode()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create or overwrite a small text file."""
        temp_file = self.child(f"{name}.{uuid4().hex}")
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        with closing(self._files.create(temp_file._location)) as stream:
            stream.write(text.encode())
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(temp_file._location, self.child(name)._location, rename_options)

    def move_to(self, target: "Folder") -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_content_to(self, target: "Folder") -> None:
        """Move this folder's data files into ``target``, merging subfolders recursively. Safe to retry."""
        self._merge(self._location, target._location)

    def _merge(self, source, target) -> None:
        for entry in self._files.listStatus(source):
            source_path = entry.getPath()
            name = source_path.getName()
            if name.startswith("_"):
                continue
            target_path = target.suffix(f"/{name}")
            if entry.isDirectory() and self._files.exists(target_path):
                self._merge(source_path, target_path)
            elif not self._files.rename(source_path, target_path):
                raise OSError(f"could not move {source_path} to {target_path}")


class TemporaryFolder(Folder):
    """A folder whose name was generated by this process. Only temporary folders support deletion."""

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
