"""Write files directly from tasks, because Spark's writers do not support custom file names.

Tasks use Arrow's file systems: a shared mount, HDFS or an object store.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from wattmill.sources import filesystem
from wattmill.sources.workspace import ship_package, default_task_count

_BUFFER_BYTES = 1 << 16


def resolve_arrow_path(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a result of :func:`filesystem.qualify_path`."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", qualified_path), safe=":/@")
    )


@contextmanager
def whole_file(qualified_path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file and rename it to the target path on success, so task retries are safe."""
    fs, path = resolve_arrow_path(qualified_path)
    folder = path.rpartition("/")[0]
    temp_path = filesystem.join(folder, f".{uuid4().hex}")
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        yield stream
    fs.move(temp_path, path)


def write_files(chunks_df: DataFrame, folder: str) -> None:
    """Write one file per ``name`` by concatenating ``text`` in ``piece_no`` order, overwriting any existing file."""
    spark = chunks_df.sparkSession
    ship_package(spark)
    output_root = filesystem.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch["name"].to_pylist(), batch["text"].to_pylist())
            for batch in batches
        )
        for name, chunks in groupby(rows, itemgetter(0)):
            with whole_file(filesystem.join(output_root, name)) as stream:
                stream.writelines(map(itemgetter(1), chunks))
        yield from ()

    sorted_df = chunks_df.repartition(
        default_task_count(spark), "name"
    ).sortWithinPartitions("name", "piece_no")
    write_df = sorted_df.selectExpr("name", "binary(text) AS text").mapInArrow(
        write_partition, "name string"
    )
    write_df.write.format("noop").mode("append").save()
    filesystem.write_text(spark, filesystem.join(folder, "_SUCCESS"))
