"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from dimwright.session import session_setting
from dimwright.sources.filesystem import UniqueFolder

_SCOPE: ContextVar[list[UniqueFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_FOLDERS: WeakKeyDictionary[DataFrame, UniqueFolder] = WeakKeyDictionary()
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Arguments = ParamSpec("_Arguments")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dimwright-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """Return a unique scratch folder for this application under the checkpoint directory."""
    return UniqueFolder(
        spark,
        f"{shared_folder(spark)}/dimwright-{spark.sparkContext.applicationId}",
        prefix,
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this scope on exit.

    Use it as a context manager or decorator around code that writes out its results.
    """
    folders: list[UniqueFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, truncate its lineage and clean up its shuffle files immediately.

    The result is written as Parquet rather than checkpointed, which gives downstream reads column pruning and
    accurate size statistics for join planning. Dictionary encoding is not worth its cost for such short-lived files.
    """
    return _materialize(rows, _SCOPE.get())


def _materialize(rows: DataFrame, scope: list[UniqueFolder] | None) -> DataFrame:
    spark = rows.sparkSession
    folder = scratch_folder(spark, "pinned")
    if scope is not None:
        scope.append(folder)
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.option("parquet.enable.dictionary", "false").parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _FOLDERS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if (folder := _FOLDERS.pop(df, None)) is not None:
            folder.discard()


def materializes_result(
    compute: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to materialize its result and then delete the intermediate tables it materialized."""

    @wraps(compute)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        outer_scope = _SCOPE.get()
        with scratch_scope():
            return _materialize(compute(*args, **kwargs), outer_scope)

    return wrapper


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the values of the given global aggregates."""
    materialized_df = materialize(rows)
    (metrics,) = materialized_df.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).collect()
    return materialized_df, metrics.asDict()
