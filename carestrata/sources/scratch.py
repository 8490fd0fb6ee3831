"""Materialize intermediate results in the shared checkpoint folder to survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce, wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from carestrata.session import is_local, setting
from carestrata.sources.folders import TemporaryFolder

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A cluster must set it. A local session that does not gets a folder in its warehouse.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder under the scratch root."""
    return TemporaryFolder(spark, get_scratch_root(spark))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data materialized within a block or decorated function when it exits."""
    with ExitStack() as stack:
        stack.callback(_scratch_scope.reset, _scratch_scope.set(stack))
        yield


def materialize(frame: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    The result is valid until the enclosing ``scratch_scope`` or the application ends.

    Unlike ``checkpoint()``, this takes a single pass, supports column pruning, and gives the
    optimizer the size statistics it needs to choose a broadcast join. The ``partition_by`` columns
    enable partition pruning and should have low cardinality.
    """
    return _write_and_reload(
        frame,
        _create_scoped_folder(_scratch_scope.get(), frame.sparkSession),
        partition_by=partition_by,
    )


def materialize_with_metric(
    frame: DataFrame, metric: Column, partition_by: list[str] | None = None
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, metric.alias("value")), partition_by
    )
    return materialized_df, observation.get["value"]


def materialize_with_count(
    frame: DataFrame,
    condition: Column | None = None,
    partition_by: list[str] | None = None,
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count all rows, or those matching ``condition``, in one pass."""
    count = F.count("*") if condition is None else count_if(condition)
    return materialize_with_metric(frame, count, partition_by)


def materialized(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch data."""

    @wraps(compute)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        outer_scope = _scratch_scope.get()
        with scratch_scope():
            result = compute(*args, **kwargs)
            return _write_and_reload(
                result, _create_scoped_folder(outer_scope, result.sparkSession)
            )

    return wrapper


def materialized_in_waves(
    compute: Callable[..., Iterator[DataFrame]],
) -> Callable[..., DataFrame]:
    """Like ``materialized``, for a function that yields a large result in batches (waves).

    Each wave is written with zstd compression, and its shuffle files are deleted before the next
    wave starts.
    """

    @wraps(compute)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        outer_scope = _scratch_scope.get()
        with scratch_scope():
            waves = compute(*args, **kwargs)
            materialized_dfs = [
                _write_and_reload(
                    wave, _create_scoped_folder(outer_scope, wave.sparkSession), "zstd"
                )
                for wave in waves
            ]
        return reduce(DataFrame.unionByName, materialized_dfs)

    return wrapper


class Backlog(TemporaryFolder):
    """Pending rows partitioned by wave. Each partition is deleted once it has been processed."""

    def __init__(self, spark: SparkSession, schema: str, num_waves: int) -> None:
        super().__init__(spark, get_scratch_root(spark))
        self._schema = schema
        self._waves = [(self / f"wave={wave}").create() for wave in range(num_waves)]

    def add(self, df: DataFrame, wave_index: Column) -> None:
        """Append rows, partitioned by the zero-based ``wave_index``."""
        with _shuffle_cleanup_enabled(self.spark):
            df.withColumn("wave", wave_index).write.parquet(
                self.path, "append", partitionBy="wave"
            )

    def drain(self) -> Iterator[DataFrame]:
        """Yield each wave in order, deleting its files when the next wave is requested."""
        for folder in self._waves:
            yield self.spark.read.schema(self._schema).parquet(folder.path)
            self._files.delete(self._hadoop_path(folder.path), True)


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def advance(self, state: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Checkpoint the next state and return it with the count of rows matching ``condition``."""
        folder = _create_scoped_folder(_scratch_scope.get(), state.sparkSession)
        observation = Observation()
        materialized_df = _write_and_reload(
            state.observe(observation, count_if(condition).alias("rows")), folder
        )
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return materialized_df, observation.get["rows"]


def _create_scoped_folder(
    scope: ExitStack | None, spark: SparkSession
) -> TemporaryFolder:
    folder = create_scratch_folder(spark)
    return scope.enter_context(folder) if scope else folder


def _shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    # Upstream shuffle files are no longer needed once the output is written.
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _write_and_reload(
    frame: DataFrame,
    folder: TemporaryFolder,
    compression: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    spark = frame.sparkSession
    path = f"{folder.path}/rows"
    with _shuffle_cleanup_enabled(spark):
        frame.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)
