"""File system helpers for the cluster's shared scratch area and small control files.

All access uses the Hadoop FileSystem API, so a path may point to any store that Spark can write
to. This module never deletes files, and only the `replace_` methods overwrite them.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and set it as the checkpoint directory if unset.

    Only a local-mode session may leave `spark.checkpoint.dir` unset; it falls back to a temporary
    folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="commonpot-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return `folder` if given, otherwise a unique path under the shared folder."""
    return folder or f"{get_shared_folder(spark)}/commonpot-{uuid4().hex}"


class Folder:
    """A folder that holds small control files or table folders. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_file(self, name: str) -> bool:
        """Return whether an entry exists and is a file."""
        return self._files.isFile(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small text file atomically.

        Raises:
            FileExistsError: The target already exists.
        """
        temp_path = self._child(f"_pending-{uuid4().hex}")
        target_path = self._child(name)
        self._write(temp_path, text)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def replace_text(self, name: str, text: str) -> None:
        """Write a small text file, overwriting any existing file."""
        self._write(self._child(name), text)

    def replace_with_copy(self, name: str, source: "Folder", source_name: str) -> None:
        """Copy a file from another folder, overwriting any existing file."""
        self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
            source._files.open(source._child(source_name)),
            self._files.create(self._child(name), True),
            self._files.getConf(),
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def _write(self, path, text: str) -> None:
        stream = self._files.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
