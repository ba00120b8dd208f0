"""Utilities for the cluster's shared file system, using the same Hadoop FileSystem API as Spark."""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crossfoot.session import is_single_process

CHECKPOINT_DIR = "spark.checkpoint.dir"

_REPLACING = "_replacing"
_SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class Folder:
    """A path accessible to all executors."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isFile()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def uri(self) -> str:
        """Return the fully qualified, encoded URI, resolving symlinks and mount points."""
        return self._file_system.resolvePath(self._hadoop_path).toUri().toASCIIString()

    def parquet_columns(self) -> set[str]:
        """Return a Parquet file's top-level column names. Reads only the footer, with the same reader as Spark."""
        parquet = self.spark._jvm.org.apache.parquet
        schema_only = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        footer = parquet.hadoop.ParquetFileReader.readFooter(
            hadoop_conf, self._hadoop_path, schema_only
        )
        return {
            field.getName()
            for field in footer.getFileMetaData().getSchema().getFields()
        }

    def local_path(self) -> str | None:
        """Return the local OS path, or None if the path is not on the local file system."""
        uri = self._file_system.makeQualified(self._hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """List the folder's entry names, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        ]

    def matches(self, pattern: str) -> list[list[str]]:
        """Return the glob matches under this folder, each as a list of relative path components."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path)
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        # Fetch all paths as a single "{a,b}" string to avoid several Py4J calls per entry.
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        prefix = f",{self._file_system.makeQualified(self._hadoop_path).toString()}/"
        return [path.split("/") for path in f",{listing[1:-1]}".split(prefix)[1:]]

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new UTF-8 file at this path."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new staging path in this folder, hidden from readers. Unpublished data is deleted on exit."""
        self._settle_replacements()
        staging_dir = self / f"_staging-{uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._hadoop_path, True)

    def publish(
        self, staging_dir: "Folder", name: str, *, replace: bool = False
    ) -> None:
        """Commit a staged folder by renaming it to ``name``. With ``replace``, archive any existing version.

        Replacement takes two renames. If it is interrupted between them, the next writer restores the previous version.
        """
        target = self / name
        if not target.exists():
            staging_dir._rename(target)
            return
        if not replace:
            raise FileExistsError(target.path)
        (self / _REPLACING).create()
        target._rename(self / _REPLACING / name)
        try:
            staging_dir._rename(target)
        finally:
            self._settle_replacements()

    def _settle_replacements(self) -> None:
        for name in (self / _REPLACING).names():
            if (self / name).exists():
                self.set_aside(f"{_REPLACING}/{name}")
            else:
                (self / _REPLACING / name)._rename(self / name)

    def set_aside(self, path: str) -> None:
        """Archive an entry in ``_superseded``, where it is hidden from readers and kept as an audit trail.

        The archived name starts with the entry's modification date so that retention rules can match by prefix.
        """
        entry = self / path
        archive_dir = self / _SUPERSEDED
        modified_time = datetime.fromtimestamp(entry.modified_at() / 1_000, UTC)
        archive_dir.create()
        entry._rename(
            archive_dir
            / f"{modified_time:%Y%m%d}-{path.rpartition('/')[2]}-{uuid4().hex}"
        )

    def _remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)

    def _rename(self, target: "Folder") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")


def _get_checkpoint_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root is None:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crossfoot-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root) / "crossfoot"


def resolve_job_folder(spark: SparkSession, output_dir: str | None = None) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new path under ``spark.checkpoint.dir``."""
    return (
        Folder(spark, str(output_dir))
        if output_dir
        else _get_checkpoint_root(spark) / uuid4().hex
    )


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    scratch_dir = resolve_job_folder(spark)
    scratch_dir.create()
    scratch_dir._remove_on_exit()
    return scratch_dir


def materialise(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to shared storage, where it survives executor loss.

    Unlike a checkpoint, a Parquet table gives Spark accurate size statistics for planning the next join.
    Each call writes a new table, which is deleted when the application exits.
    """
    scratch_dir = resolve_job_folder(frame.sparkSession)
    frame.write.parquet(scratch_dir.path)
    scratch_dir._remove_on_exit()
    return scratch_dir.spark.read.schema(frame.schema).parquet(scratch_dir.path)
