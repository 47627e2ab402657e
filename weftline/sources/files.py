"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any path that Spark can read.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from contextlib import closing
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException, UnsupportedOperationException
from pyspark.sql import SparkSession

from weftline.errors import OutputExistsError

_log = logging.getLogger(__name__)


class Files:
    """Hadoop FileSystem wrapper for directory listings, renames and small metadata files."""

    def __init__(self, spark: SparkSession):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require_absent(self, *paths: str) -> None:
        """Raise if any output path already exists, so a job can fail before doing any work."""
        for path in paths:
            if self.exists(path):
                raise OutputExistsError(f"output path already exists: {path}")

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def on_file_system(self, uri: str, path: str) -> str:
        """Qualify ``path`` against the file system at ``uri``, unless it already has a scheme."""
        if self._path(path).toUri().getScheme():
            return path
        fs, _ = self._locate(uri)
        return fs.makeQualified(self._path(path)).toString()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not exist."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        self.rename(temp_path, path)

    def can_concat(self, path: str) -> bool:
        """Return whether the file system of ``path`` supports native concat, as HDFS does."""
        fs, hadoop_path = self._locate(path)
        return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def join_parts(
        self, directory: ManagedDirectory, names: Sequence[str], target: str
    ) -> None:
        """Concatenate the named files in ``directory`` into a new file. May delete the sources.

        If ``can_concat(target)``, this uses native concat, and ``directory`` must be on the same
        file system. If that is unsupported or fails, the files are streamed through the driver.
        """
        sources = [f"{directory.path}/{name}" for name in names]
        source_dir = sources[0].rpartition("/")[0] if sources else directory.path
        temp_path = f"{source_dir}/_{uuid4().hex}.draft"
        if self.can_concat(target) and self._concat_in_storage(sources, temp_path):
            self.rename(temp_path, target)
        else:
            self.concatenate(sources, target)

    def _concat_in_storage(self, sources: Sequence[str], target: str) -> bool:
        fs, hadoop_path = self._locate(target)
        # HDFS concat requires non-empty source files in the same directory as the target.
        non_empty_parts = [
            part for part in map(self._path, sources) if fs.getFileStatus(part).getLen()
        ]
        parts_array = self._gateway.new_array(self._path, len(non_empty_parts))
        for index, part in enumerate(non_empty_parts):
            parts_array[index] = part
        fs.create(hadoop_path, False).close()
        try:
            if non_empty_parts:
                fs.concat(hadoop_path, parts_array)
        except (
            Py4JJavaError,
            IllegalArgumentException,
            UnsupportedOperationException,
        ) as error:
            _log.warning(
                "the storage did not join the parts, so they are copied: %s", error
            )
            return False
        return True

    def concatenate(self, sources: Iterable[str], target: str) -> None:
        """Stream ``sources`` in order into a temporary file and atomically rename it to ``target``."""
        target_dir, _, name = target.rpartition("/")
        temp_path = f"{target_dir}/_{name}.{uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as output_stream:
            for source_fs, source_path in map(self._locate, sources):
                with closing(source_fs.open(source_path)) as input_stream:
                    input_stream.transferTo(output_stream)
        self.rename(temp_path, target)

    def new_folder(self, parent: str, prefix: str) -> ManagedDirectory:
        """Generate a unique directory path under ``parent`` without creating the directory."""
        name = f"{prefix}-{uuid4().hex}"
        path = f"{parent.rstrip('/')}/{name}"
        return ManagedDirectory(name, path, *self._locate(path))


class ManagedDirectory:
    """A uniquely named directory owned by this run. The library can delete only these."""

    def __init__(self, name: str, path: str, fs, hadoop_path):
        self.name = name
        self.path = path
        self._system = fs
        self._location = hadoop_path

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
