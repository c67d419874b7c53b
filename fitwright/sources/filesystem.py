"""File system helpers for operations that DataFrame readers and writers do not support."""

import uuid
from collections.abc import Callable, Iterable
from contextlib import closing, suppress

from pyarrow import NativeFile
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so that it resolves identically on every node."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file rather than a folder."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.isFile(path)


def content_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the number of files at or under a location and their total size in bytes."""
    filesystem, path = hadoop_path(spark, location)
    summary = filesystem.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def _is_shared(spark: SparkSession, location: str) -> bool:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    local_fs_shared = (
        spark.sparkContext.master.startswith("local")
        or checkpoint_dir
        and qualify_uri(spark, checkpoint_dir).startswith("file:")
    )
    return bool(local_fs_shared) or not qualify_uri(spark, location).startswith("file:")


def prepare_task_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it does not exist, and return the URI that tasks use to access it.

    On a cluster, a ``file:`` location refers to each node's local disk unless it is on a shared mount. A shared mount
    is assumed when ``spark.checkpoint.dir`` is also a ``file:`` location.
    """
    if not _is_shared(spark, location):
        raise ValueError(f"Executors do not share the local folder {location}.")
    filesystem, path = hadoop_path(spark, location)
    if not filesystem.exists(path):
        filesystem.mkdirs(path)
    return qualify_uri(spark, location)


def modified_millis(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.getFileStatus(path).getModificationTime()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small folder, or return an empty list if it does not exist."""
    filesystem, path = hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file. Fails if it already exists."""
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_task_filesystem(folder_uri: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, _, path = folder_uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def tasks_can_open(spark: SparkSession, folder: str) -> bool:
    """Return whether Python tasks can access a folder. Some file systems and credentials work only in Spark readers."""
    try:
        filesystem, path = _get_task_filesystem(qualify_uri(spark, folder))
        return filesystem.get_file_info(
            path
        ).type == arrow_fs.FileType.Directory and _is_shared(spark, folder)
    except (OSError, ValueError, NotImplementedError):
        return False


def list_from_task(folder_uri: str) -> Iterable[tuple[str, int]]:
    """List a folder's files on an executor as ``(name, modified_millis)``, skipping those Spark treats as hidden."""
    filesystem, folder = _get_task_filesystem(folder_uri)
    for entry in filesystem.get_file_info(arrow_fs.FileSelector(folder)):
        if entry.is_file and not entry.base_name.startswith((".", "_")):
            yield entry.base_name, entry.mtime_ns // 10**6


def task_opener(folder_uri: str) -> Callable[[str], NativeFile]:
    """Return a function that opens a file in the folder by name, for random-access reads on an executor."""
    filesystem, folder = _get_task_filesystem(folder_uri)
    return lambda file_name: filesystem.open_input_file(f"{folder}/{file_name}")


def read_from_task(
    folder_uri: str, file_names: Iterable[str]
) -> Iterable[bytes | None]:
    """Read files one at a time on an executor, yielding None for missing or empty files."""
    open_file = task_opener(folder_uri)
    for file_name in file_names:
        content = None
        with suppress(FileNotFoundError), open_file(file_name) as stream:
            content = stream.read()
        yield content or None


def write_from_task(folder_uri: str, file_name: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically from an executor, so that task retries and speculative execution are safe."""
    filesystem, folder = _get_task_filesystem(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        filesystem.move(temp_path, f"{folder}/{file_name}")
    except OSError:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
