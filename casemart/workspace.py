"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from casemart.folders import TemporaryFolder
from casemart.session import with_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_workspaces_by_root: dict[str, TemporaryFolder] = {}
_workspaces_lock = Lock()
_scoped_workspace: ContextVar[TemporaryFolder | None] = ContextVar(
    "workspace", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the current workspace.

    The default workspace is a per-application directory under the shared root, which is deleted
    when the application exits.
    """
    workspace = _scoped_workspace.get() or _get_application_workspace(spark)
    return f"{workspace.path}/{purpose}-{uuid4().hex}"


@contextmanager
def short_lived_workspace(spark: SparkSession) -> Iterator[None]:
    """Use a thread-local workspace that is deleted on exit, so temp files do not accumulate."""
    workspace = TemporaryFolder(spark, get_shared_root(spark))
    token = _scoped_workspace.set(workspace)
    try:
        yield
    finally:
        _scoped_workspace.reset(token)
        workspace.remove()


def stage(
    frame: DataFrame,
    compression: str | None = None,
    dictionary: bool = True,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize a DataFrame as Parquet in the workspace and read it back.

    This truncates the lineage and gives downstream reads column pruning and accurate size
    statistics. Disable ``dictionary`` encoding for hash columns, where it only adds overhead.
    Spark ``settings`` apply to this job only.
    """
    path = new_temp_path(frame.sparkSession, "stage")
    return _stage_at(path, frame, compression, dictionary, settings)


def leaves_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to stage its result and then delete its intermediate tables."""

    @wraps(job)
    def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_temp_path(frame.sparkSession, "stage")
        with short_lived_workspace(frame.sparkSession):
            return _stage_at(path, job(frame, *args, **kwargs))

    return wrapper


def _stage_at(
    path: str,
    frame: DataFrame,
    compression: str | None = None,
    dictionary: bool = True,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    output_df = with_settings(frame, settings) if settings else frame
    writer = output_df.write.option("parquet.enable.dictionary", dictionary)
    writer.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_application_workspace(spark: SparkSession) -> TemporaryFolder:
    root = get_shared_root(spark)
    with _workspaces_lock:
        if root not in _workspaces_by_root:
            _workspaces_by_root[root] = TemporaryFolder(spark, root)
        return _workspaces_by_root[root]
