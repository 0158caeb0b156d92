"""Store intermediate results in the cluster's shared directory, where they survive executor loss."""

import io
import math
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattmill.errors import WattmillError
from wattmill.sources import filesystem
from wattmill.sources.filesystem import TemporaryFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
HELD_ROWS_PER_TASK = 400_000

_shared_folder_lock = threading.Lock()
_ship_package_lock = threading.Lock()
_shipped_app_ids: set[str] = set()
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all machines can reach.

    Only a session on a single machine may leave it unset; that gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise WattmillError(
                    f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach."
                )
            folder = tempfile.mkdtemp(prefix="wattmill-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return filesystem.join(
        get_shared_folder(spark), "wattmill", f"{label}-{uuid4().hex}"
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors where it is not installed."""
    package_path = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_package_lock:
        # If the package is not a directory, it is an archive that was submitted with the application.
        if package_path.is_dir() and sc.applicationId not in _shipped_app_ids:
            zip_buffer = io.BytesIO()
            with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for module in package_path.rglob("*.py"):
                    archive.write(module, module.relative_to(package_path.parent))
            zip_path = filesystem.join(
                _create_scratch_folder(spark).path, f"wattmill-{uuid4().hex}.zip"
            )
            filesystem.write_chunks(spark, zip_path, [zip_buffer.getvalue()])
            sc.addPyFile(filesystem.qualify_path(spark, zip_path))
            _shipped_app_ids.add(sc.applicationId)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to compute them once and truncate their lineage. Suits aggregates that are reread in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table, kept until the scratch scope or application ends.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size
    statistics: Spark broadcasts it in a join if, and only if, it is below the broadcast threshold.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is deleted when the scratch scope or application ends."""
    folder = _create_scratch_folder(spark)
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(folder.release)
    return filesystem.join(folder.path, "rows")


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized within the block on exit, so long-running jobs do not leak storage.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it outlives the block.
    """
    outer_context = copy_context()
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield lambda rows: outer_context.copy().run(materialized, rows)


def create_small_table(
    spark: SparkSession, records: Iterable[Sequence], columns: StructType | str
) -> DataFrame:
    """Create a small DataFrame with a size known to the planner; ``columns`` may be a DDL string."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    record_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    )


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from its input size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def partition_count(
    spark: SparkSession, row_count: int, fewest_rows: int, most_rows: int
) -> int:
    """Return a partition count of one per core, adjusted to avoid too few or too many rows per partition."""
    parallelism = min(
        math.ceil(row_count / fewest_rows), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(row_count / most_rows), 1)


def required_task_count(rows: DataFrame, row_count: int | None = None) -> int | None:
    """Return the task count needed to sort or hash all rows in memory, or None if they fit in one task.

    Spark sizes tasks by compressed bytes, but a narrow row is ten times larger in memory.
    Pass ``row_count``, if known, to avoid an extra scan.
    """
    row_count = rows.count() if row_count is None else row_count
    if row_count <= HELD_ROWS_PER_TASK:
        return None
    return partition_count(
        rows.sparkSession, row_count, HELD_ROWS_PER_TASK // 8, HELD_ROWS_PER_TASK
    )


def repartition_for_grouping(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition rows before grouping by nearly unique keys, to limit the number of groups per task.

    Otherwise Spark would run a partial aggregation before the shuffle, which only widens rows and causes spills.
    """
    num_partitions = required_task_count(rows, row_count)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(
        spark, filesystem.join(get_shared_folder(spark), "wattmill", "scratch")
    )
