"""File operations built on the Hadoop FileSystem API, so that they work on any path Spark can read."""

import re
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_VERSION_PATTERN = re.compile(r"v[0-9]{8}")


class Storage:
    """File system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        # Join the paths in the JVM: one Py4J call per entry would take longer than the listing itself.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_file(self, path: str, text: str) -> None:
        """Write a small file atomically by writing to a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.replace_file(temp_path, path)

    def replace_file(self, temp_path: str, path: str) -> None:
        """Atomically rename a fully written file to ``path``, overwriting any existing file."""
        self._rename(temp_path, path, "OVERWRITE")

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not exist."""
        self._rename(source, target, "NONE")

    def finish_moves(self, root: str, moves: Sequence[Sequence[str]]) -> None:
        """Apply ``moves`` in order, resuming any interrupted attempt. Paths are relative to ``root``."""
        if moves and self.exists(f"{root}/{moves[-1][0]}"):
            for source, target in moves:
                try:
                    self.move(f"{root}/{source}", f"{root}/{target}")
                except Py4JJavaError:
                    if not self.exists(f"{root}/{target}"):
                        raise

    def discard(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created during this run."""
        fs, hadoop_path = self._locate(directory)
        fs.delete(hadoop_path, True)

    def versions(self, directory: str) -> list[str]:
        """List all version names in ``directory``, oldest first, including incomplete versions."""
        return sorted(filter(_VERSION_PATTERN.fullmatch, self.names(directory)))

    def next_version(self, directory: str) -> str:
        """Return the name of the next version in ``directory``."""
        latest_version = max(self.versions(directory), default="v0")
        return f"v{int(latest_version[1:]) + 1:08d}"

    def newest_version(self, directory: str, marker_file: str) -> str | None:
        """Return the name of the latest version that contains ``marker_file``, or None if there is none."""
        committed_versions = (
            name
            for name in reversed(self.versions(directory))
            if self.exists(f"{directory}/{name}/{marker_file}")
        )
        return next(committed_versions, None)

    def _rename(self, source: str, target: str, rename_option: str) -> None:
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = getattr(rename_enum, rename_option)
        self._java("org.apache.hadoop.fs.FileUtil").rename(
            fs, self._path(source), hadoop_path, options
        )

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)
