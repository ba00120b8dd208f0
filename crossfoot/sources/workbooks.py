"""Read XLSX workbooks into a DataFrame. Workbooks are not splittable, so they are balanced across tasks by size."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from crossfoot.session import get_parallelism
from crossfoot.sources import xlsx

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 10_000


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition files so that the total size of ``file_bytes`` is roughly equal across partitions.

    Each scan task assigns its files, largest first, to the partition it has sent the fewest bytes, and each task starts
    at a different offset. This avoids a second scan, and a recomputed task produces the same assignment.
    """
    num_partitions = get_parallelism(files.sparkSession)
    size = F.length("file_bytes")

    @arrow_udf("int")
    def assign_partitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = TaskContext.get().partitionId()
        load_heap = [(0, index) for index in range(num_partitions)]

        def assign_to_least_loaded(length: int) -> int:
            load, index = load_heap[0]
            heapq.heapreplace(load_heap, (load + length + 1, index))
            return (offset + index) % num_partitions

        return (
            pa.array(map(assign_to_least_loaded, lengths.to_pylist()), pa.int32())
            for lengths in batches
        )

    sorted_files = files.sortWithinPartitions(size.desc(), "file_path")
    assigned_files = sorted_files.withColumn(
        "task", assign_partitions.asNondeterministic()(size)
    )
    return assigned_files.repartitionById(num_partitions, "task").drop("task")


def read_sheet_records(
    files: DataFrame, columns: Sequence[str], sheet_name: str | None = None
) -> DataFrame:
    """Read the named sheet (by default the first) of each workbook in ``file_bytes`` as string columns.

    Row 1 is the header; missing columns and empty cells are null. The result also includes
    ``file_path``, the sheet's ``row_no`` and ``problem``. A workbook that fails with ``unreadable`` or
    ``no_sheet`` yields a single row with that problem and a null row number.
    """
    schema = pa.schema(
        {"file_path": pa.string(), "row_no": pa.int32(), "problem": pa.string()}
        | dict.fromkeys(columns, pa.string())
    )

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row | {"file_path": path}
            for batch in batches
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            )
            for row in xlsx.read_sheet(content.as_py(), sheet_name, columns)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    return repartition_by_size(files.select("file_path", "file_bytes")).mapInArrow(
        parse_workbooks, from_arrow_schema(schema)
    )
