"""Shared storage for intermediate results that must survive executor loss."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from presstally.session import is_local

# Cleanup callbacks to run when the innermost active job exits.
_JOB_CLEANUP: ContextVar[ExitStack | None] = ContextVar("job_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else one under `spark.sql.warehouse.dir`.

    On a cluster, a warehouse on the disk of one machine will not do.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse.rstrip('/')}/presstally-work"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path in the shared directory."""
    return f"{get_shared_folder(spark)}/presstally-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back to truncate their lineage.

    Storing them as Parquet enables column pruning and gives Spark accurate size statistics for
    choosing a join strategy. The scratch directory is deleted when the enclosing `frees_scratch`
    job ends, or at application exit if there is none.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if cleanup := _JOB_CLEANUP.get():
        cleanup.callback(fs.delete, hadoop_path, True)
    rows.write.parquet(path)
    if not cleanup:
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def frees_scratch[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate `job` to materialize its result and then delete its intermediate scratch data."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with ExitStack() as cleanup:
            token = _JOB_CLEANUP.set(cleanup)
            try:
                result = job(*args, **kwargs)
            finally:
                _JOB_CLEANUP.reset(token)
            return result if result.isLocal() else materialize(result)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists. Supports any file system that Spark can read."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path that includes its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_leaf_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list files and empty directories under `folder`, including those Spark skips.

    Each level of the tree is fetched from the JVM as a single string.
    """
    fs, _ = _get_fs_and_path(spark, folder)
    hadoop = spark._jvm.org.apache.hadoop
    pattern = escape_glob(qualify_path(spark, folder))
    leaf_paths = set()
    while True:
        pattern += "/*"
        paths = hadoop.fs.FileUtil.stat2Paths(fs.globStatus(hadoop.fs.Path(pattern)))
        if not paths:
            return sorted(leaf_paths)
        level_paths = hadoop.util.StringUtils.join(
            "\0", _as_java_list(spark, paths)
        ).split("\0")
        leaf_paths = leaf_paths - {
            path.rpartition("/")[0] for path in level_paths
        } | set(level_paths)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None for a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(path))


def _as_java_list(spark: SparkSession, array):
    # Py4J resolves a method that takes `Object[]` only for an array of exactly that type.
    java = spark._jvm.java
    gateway = spark.sparkContext._gateway
    object_array = gateway.new_array(java.lang.Object, len(array))
    java.lang.System.arraycopy(array, 0, object_array, 0, len(array))
    return java.util.Arrays.asList(object_array)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
