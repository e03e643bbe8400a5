"""Directory operations and scratch space on storage shared by all executors."""

from __future__ import annotations

import atexit
import logging
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache

from pyarrow import ArrowException, fs
from pyspark.sql import DataFrame, SparkSession

from tallyway.session import is_single_process, overridden

log = logging.getLogger(__name__)

_URI = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
# Map Spark URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` as Spark would, returning the file system (local, HDFS or object store) and the path in it."""
    uri = _URI.fullmatch(path)
    fs_uri = uri or _URI.fullmatch(spark.sql("SET fs.defaultFS").first().value)
    fs_path = uri["path"] if uri else path
    if fs_uri["scheme"] == "file":
        return fs.LocalFileSystem(), os.path.abspath(fs_path)
    scheme = _ARROW_SCHEMES.get(fs_uri["scheme"], fs_uri["scheme"])
    file_system, bucket = fs.FileSystem.from_uri(
        f"{scheme}://{fs_uri['authority'] or ''}/"
    )
    return file_system, f"{bucket.rstrip('/')}/{fs_path.lstrip('/')}"


@lru_cache(maxsize=1)
def _arrow_can_access(spark: SparkSession, root: str) -> bool:
    """Return whether Arrow has the connector and credentials needed to access ``root``."""
    try:
        file_system, folder = _resolve_filesystem(spark, root)
        file_system.get_file_info(folder)
    except (OSError, ArrowException) as error:
        log.warning(
            "scratch folders under %s will outlive this application: %s", root, error
        )
        return False
    return True


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, folder = _resolve_filesystem(spark, path)
    file_system.create_dir(folder)


def rename_folder(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder of files to ``new_path``, which must not exist. Object stores move one file at a time."""
    file_system, folder = _resolve_filesystem(spark, path)
    _, target = _resolve_filesystem(spark, new_path)
    if file_system.get_file_info(target).type != fs.FileType.NotFound:
        raise FileExistsError(new_path)
    if file_system.type_name in ("local", "hdfs"):
        file_system.move(folder, target)
        return
    for entry in file_system.get_file_info(fs.FileSelector(folder)):
        file_system.move(entry.path, f"{target}/{entry.base_name}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``path``, or an empty list if it does not exist."""
    file_system, folder = _resolve_filesystem(spark, path)
    entries = file_system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return sorted(
        entry.base_name for entry in entries if entry.type == fs.FileType.Directory
    )


def checkpoint_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A cluster has to name that shared folder. Only a local session may fall back on a temporary one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="tallyway-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits.

    If only Spark can access the storage, the folder is created on first write and must be cleaned up externally.
    """
    root = checkpoint_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex}"
    if not _arrow_can_access(spark, root):
        return path
    file_system, folder = _resolve_filesystem(spark, path)
    file_system.create_dir(folder)

    @atexit.register
    def delete_folder() -> None:
        with suppress(FileNotFoundError):
            file_system.delete_dir(folder)

    return path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch folder that is cleaned up after the block, for data too large to keep until shutdown."""
    path = create_scratch_folder(spark, label)
    try:
        yield path
    finally:
        if _arrow_can_access(spark, checkpoint_root(spark)):
            file_system, folder = _resolve_filesystem(spark, path)
            file_system.delete_dir(folder)
        else:
            # Spark has no delete API, so overwrite the folder with an empty table to free the space.
            spark.range(0).write.mode("overwrite").parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a ``temporary_folder`` for running a chain of ``staged`` steps with low disk usage.

    Inside the block, shuffle files are deleted as soon as their action completes instead of at a later garbage
    collection. This is safe because the next step reads from a materialized table.
    """
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with temporary_folder(spark, label) as folder, overridden(
        spark, shuffle_cleanup_conf
    ):
        yield folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize the rows and truncate their lineage with a reliable checkpoint that survives executor loss."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the rows as Parquet under ``folder`` (a new scratch folder by default) and read them back.

    Unlike a checkpoint, this allows column pruning in later scans and gives Spark accurate size
    statistics when it decides whether to broadcast the table.
    """
    path = f"{folder or create_scratch_folder(rows.sparkSession, 'staged')}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
