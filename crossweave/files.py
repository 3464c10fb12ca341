"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


class FileSystemPath:
    """A path on the file system selected by its URI scheme, such as HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")(str(path))
        self._fs = self._path.getFileSystem(self._conf)

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.{class_name}")

    def _array(self, class_name: str, values: list):
        array = self._spark.sparkContext._gateway.new_array(
            self._hadoop(class_name), len(values)
        )
        for index, value in enumerate(values):
            array[index] = value
        return array

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def holds(self, other: FileSystemPath) -> bool:
        """Return whether `other` is this path or one of its descendants."""
        return f"{other}/".startswith(f"{str(self).rstrip('/')}/")

    def data_files(self, hidden: bool = False) -> Iterator[str]:
        """Recursively list the files Spark reads at this path or, if `hidden` is set, those it ignores by name."""
        root = str(self)
        listing = self._fs.listFiles(self._path, True)
        while listing.hasNext():
            path = listing.next().getPath().toString()
            if hidden == any(
                name.startswith(("_", "."))
                for name in path.removeprefix(root).split("/")
            ):
                yield path

    def part_files(self) -> list[str]:
        """Return the part files of a single Spark write to this directory, in partition order."""
        return sorted(self.data_files(), key=lambda part: (len(part), part))

    def check_replaceable(self) -> None:
        """Raise `FileExistsError` if this path contains data files other than Spark part files."""
        for path in self.data_files() if self.exists() else ():
            if not path.rsplit("/", 1)[1].startswith("part-"):
                raise FileExistsError(
                    f"Not replacing {self}, which holds {path} and so is no earlier output."
                )

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with self._replacement() as stream:
            stream.write(text.encode())

    def write_joined(self, header: str, part_paths: list[str]) -> None:
        """Write `header`, then stream each part file into this file through a fixed-size buffer."""
        with self._replacement() as stream:
            stream.write(header.encode())
            for part in (FileSystemPath(self._spark, path) for path in part_paths):
                with closing(part._fs.open(part._path)) as source:
                    source.transferTo(stream)

    def can_concat(self) -> bool:
        """Return whether the file system supports native concatenation, as HDFS does."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def write_concatenated(
        self, header: str, write_parts: Callable[[str], None]
    ) -> None:
        """Natively concatenate `header` and the part files that `write_parts` writes to a sibling staging directory."""
        staging_dir = FileSystemPath(
            self._spark, self._fs.makeQualified(self._path).getParent()
        ).new_temporary_folder(".draft")
        try:
            parts_dir = FileSystemPath(self._spark, f"{staging_dir}/parts")
            write_parts(str(parts_dir))
            # The concat target starts empty because some file systems overwrite it while others append to it.
            header_file, merged_file = (
                FileSystemPath(self._spark, f"{parts_dir}/{name}")
                for name in ("_head", "_joined")
            )
            header_file.write_text(header)
            merged_file.write_text("")
            part_paths = parts_dir.part_files()
            # HDFS can only concatenate non-empty files in the same directory.
            parts = [
                part
                for part in (
                    header_file,
                    *(FileSystemPath(self._spark, path) for path in part_paths),
                )
                if part.size()
            ]
            if not parts or merged_file._concat(parts):
                self._replace_with(merged_file._path)
            else:
                self.write_joined(header, part_paths)
        finally:
            staging_dir.remove()

    def _concat(self, parts: list[FileSystemPath]) -> bool:
        """Move `parts` to the end of this file. Return False if that is rejected, as in an HDFS encryption zone."""
        try:
            self._fs.concat(
                self._path, self._array("fs.Path", [part._path for part in parts])
            )
        except (Py4JJavaError, PySparkException):
            return False
        return True

    @contextmanager
    def _replacement(self):
        """Yield a stream to a temporary file that replaces this file only after the write succeeds."""
        temp_path = self._hadoop("fs.Path")(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_path, False)) as stream:
            yield stream
        self._replace_with(temp_path)

    def _replace_with(self, source_path) -> None:
        overwrite = self._array(
            "fs.Options$Rename", [self._hadoop("fs.Options$Rename").OVERWRITE]
        )
        context = self._hadoop("fs.FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(source_path, self._path, overwrite)

    def new_temporary_folder(self, prefix: str) -> TemporaryFolder:
        return TemporaryFolder(self._spark, self, prefix)


class TemporaryFolder(FileSystemPath):
    """A uniquely named temporary directory that is deleted on exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: FileSystemPath, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def remove_temp_subfolder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for paths that this run named and created in a `TemporaryFolder`."""
    directory = FileSystemPath(spark, path)
    directory._fs.delete(directory._path, True)
