"""Folders on any file system that Spark can reach, and the shared place for intermediate tables."""

import hashlib
import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.session import small_tasks

log = logging.getLogger(__name__)

CHECKPOINT_DIR = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A folder that need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The absolute path, with the scheme of its file system."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Whether a folder is there. Any failure other than its absence is raised."""
        return self._file_system.isDirectory(self._location)

    def create(self) -> None:
        """Make the folder and its parents, if missing."""
        if not self._file_system.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def names(self, prefix: str = "") -> list[str]:
        """The sorted names of the entries that start with `prefix`; none if the folder is missing."""
        if not self._file_system.exists(self._location):
            return []
        if not self.exists():
            raise NotADirectoryError(self.path)
        found = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in found if name.startswith(prefix))

    def size(self) -> int:
        """The bytes in all files below the folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def has_file(self, name: str) -> bool:
        """Whether the folder has a file of this name."""
        return self._file_system.isFile((self / name)._location)

    def read_text(self, name: str) -> str:
        """The content of a small file in the folder."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Add a small file to the folder. An existing file is never overwritten."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, write: Callable[["Folder"], None]) -> "Folder":
        """Let `write` fill a hidden folder, then give it its name in one rename.

        Readers see all of the new folder or none of it, wherever the job stops.
        """
        draft = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        write(draft)
        if target.exists():
            raise FileExistsError(f"another job has written {target.path}")
        if not self._file_system.rename(draft._location, target._location):
            raise OSError(f"cannot publish {target.path}")
        return target


def to_storage_name(name: str) -> str:
    """A name that any file system and SQL catalog accepts: the name itself, or else its plain part and a hash."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", name):
        return name
    plain = re.sub(r"[^a-z0-9]+", "_", name.lower()).lstrip("_0123456789")[:80]
    return f"{plain or 'x'}_{hashlib.sha256(name.encode()).hexdigest()[:16]}"


@cache
def _local_shared_dir() -> str:
    return tempfile.mkdtemp(prefix="macroledger-")


def _shared_dir(spark: SparkSession) -> str:
    configured = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _local_shared_dir()
    raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors can reach")


def resolve_work_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """The folder at `path`, or else a new one under the cluster's `spark.checkpoint.dir`."""
    return Folder(spark, path or f"{_shared_dir(spark)}/macroledger-{uuid.uuid4().hex}")


def keeps_files(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give a job a new shared folder unless its caller names one, and tell the caller which it was.

    The folder is logged, and the job's result has it as the attribute `output_dir`.
    """

    @wraps(job)
    def run(
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        *args,
        **options,
    ) -> DataFrame:
        path = resolve_work_folder(spark, output_dir).path
        log.info("%s keeps its files in %s", job.__name__, path)
        result = job(spark, data_dir, path, *args, **options)
        result.output_dir = path
        return result

    return run


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write rows to a new shared folder and read them back: computed once, and safe from executor loss."""
    path = (folder or resolve_work_folder(rows.sparkSession)).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """The same rows. If their input needs `small_tasks` they are computed now, since a later action would lack them."""
    with small_tasks(rows) as needed:
        return materialize(rows) if needed else rows


def materialize_by(rows: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Like `materialize` for the rows with these texts in a column, so that a filter on it reads only their files."""
    texts = F.lit(list(values)).cast("array<string>")
    # Folders are numbered, since not every text can name one.
    numbered = rows.withColumn(
        "_number", F.array_position(texts, F.col(column)).cast("int")
    ).drop(column)
    path = resolve_work_folder(rows.sparkSession).path
    numbered.where(F.col("_number") > 0).write.partitionBy("_number").parquet(path)
    written = rows.sparkSession.read.schema(numbered.schema).parquet(path)
    return written.withColumn(column, F.get(texts, F.col("_number") - 1)).select(
        *rows.columns
    )
