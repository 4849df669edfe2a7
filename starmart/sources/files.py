"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import json
import shutil
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Table data folders created and written by this process. Folders from other runs are never deleted.
_written_here: set[str] = set()


class Folder:
    """A folder on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        file_system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._is_mounted = file_system.getUri().getScheme() == "file"
        # Bypass the checksum layer on mounted disks to avoid creating .crc files.
        self._fs = file_system.getRawFileSystem() if self._is_mounted else file_system

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._at("")).toString()

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in sorted order, skipping those that Spark ignores (prefixed with ``_`` or ``.``)."""
        if not self.exists(subfolder):
            return []
        statuses = self._fs.listStatus(self._at(subfolder))
        # Join the paths in the JVM, because one Py4J call per entry is slow on large folders.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self, name: str) -> int:
        return self._fs.getFileStatus(self._at(name)).getLen()

    def total_size(self, subfolder: str) -> int:
        return self._fs.getContentSummary(self._at(subfolder)).getLength()

    def stamp(self, name: str) -> list[int] | None:
        """Return a file's size and modification time for change detection, or ``None`` if it does not exist."""
        if not self.exists(name):
            return None
        status = self._fs.getFileStatus(self._at(name))
        return [status.getLen(), status.getModificationTime()]

    def read_json(self, name: str, default: Any = None) -> Any:
        """Read a small JSON file, or return ``default`` if it does not exist."""
        if not self.exists(name):
            return default
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, document: Any) -> None:
        self.publish_text(name, json.dumps(document, indent=1))

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically rename a completed file to its final name, overwriting any existing file."""
        # On a mounted disk a plain rename replaces atomically, whereas the overwrite option deletes the target first.
        if not self._is_mounted and self.exists(name):
            rename_option = self._java("org.apache.hadoop.fs.Options$Rename")
            overwrite = self._java_array(rename_option, [rename_option.OVERWRITE])
            self._java("org.apache.hadoop.fs.FileUtil").rename(
                self._fs, self._at(temp_name), self._at(name), overwrite
            )
        elif not self._fs.rename(self._at(temp_name), self._at(name)):
            raise OSError(f"could not publish {self / name}")

    def can_concatenate(self) -> bool:
        """Return whether ``concatenate`` is supported: true on HDFS and mounted disks, false on object stores."""
        return self._is_mounted or self._fs.hasPathCapability(
            self._at(""), "fs.capability.paths.concat"
        )

    def concatenate(self, files: Mapping[str, Sequence[str]]) -> None:
        """Build each target file from part files in the same folder, without passing data through the driver.

        HDFS links the parts' blocks. On a mounted disk, one task per part copies it to its offset in the target file.
        """
        copy_tasks = []
        for name, parts in files.items():
            self._fs.create(self._at(name), False).close()
            if self._is_mounted:
                offsets = accumulate(map(self.size, parts), initial=0)
                copy_tasks += [
                    (self._on_disk(part), self._on_disk(name), offset)
                    for part, offset in zip(parts, offsets)
                ]
            else:
                self._fs.concat(
                    self._at(name),
                    self._java_array(
                        self._new_path, [self._at(part) for part in parts]
                    ),
                )

        def copy_part(task: tuple[str, str, int]) -> None:
            source, target, offset = task
            with open(source, "rb") as source_file, open(target, "r+b") as target_file:
                target_file.seek(offset)
                shutil.copyfileobj(source_file, target_file)

        if copy_tasks:
            self.spark.sparkContext.parallelize(copy_tasks, len(copy_tasks)).foreach(
                copy_part
            )

    def new_workspace(self) -> Workspace:
        """Create a hidden subfolder for intermediate files."""
        return Workspace(self)

    @contextmanager
    def writing(self, prefix: str) -> Iterator[str]:
        """Yield a unique subfolder name to write to. ``remove_own`` accepts it after the block exits, even on error."""
        name = f"{prefix}-{uuid4().hex[:8]}"
        if self.exists(name):
            raise FileExistsError(self / name)
        try:
            yield name
        finally:
            _written_here.add(self / name)

    def is_own(self, name: str) -> bool:
        """Return whether the entry is, or is inside, a subfolder whose ``writing`` block has exited in this process."""
        return self / name.partition("/")[0] in _written_here

    def remove_own(self, name: str) -> None:
        if not self.is_own(name):
            raise PermissionError(f"{self / name} was not written by this run")
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._new_path(self / name)

    def _on_disk(self, name: str) -> str:
        return self._fs.pathToFile(self._at(name)).getAbsolutePath()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _java_array(self, element_class, elements: Sequence):
        array = self.spark.sparkContext._gateway.new_array(element_class, len(elements))
        for index, element in enumerate(elements):
            array[index] = element
        return array


class Workspace:
    """A uniquely named subfolder created by this process for intermediate files.

    It is deleted when its ``with`` block exits, or otherwise at application shutdown.
    """

    def __init__(self, parent: Folder):
        self.name = f"_work-{uuid4().hex}"
        self.path = parent / self.name
        self._fs, self._own_path = parent._fs, parent._at(self.name)
        self._fs.mkdirs(self._own_path)
        self._fs.deleteOnExit(self._own_path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._own_path, True)
        self._fs.cancelDeleteOnExit(self._own_path)
