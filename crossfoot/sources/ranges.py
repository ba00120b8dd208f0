"""Parse CSV files of any size in parallel, even when they contain multiline quoted fields.

Spark's CSV source reads such a file in one task, since it cannot tell whether a byte range starts inside quotes.
Here the text source splits files into byte ranges, which are divided into *chunks* of whole lines. Each chunk is
scanned twice, assuming it starts outside and then inside a quoted field. A running aggregate over these small summaries
then gives each chunk's actual quote state and the number of preceding records.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crossfoot.folders import materialise
from crossfoot.operators.joins import lookup
from crossfoot.session import spread
from crossfoot.sources.delimited import (
    RECORD_PATTERN,
    extract_named_fields,
    with_header_layout,
)
from crossfoot.sources.listing import input_file_path

CHUNK_LINES = 2_048

# Matches lines in which every quoted field is closed. A quote in the middle of an unquoted field is a literal.
_BALANCED_QUOTES_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+[,\r\n])*+\z'
_RANGE_KEYS = ["file_path", "range"]
_CHUNK_KEYS = [*_RANGE_KEYS, "chunk"]
_SUMMARY_COLUMNS = ["ends_inside", "begun"]
_RANGE_DIGEST_SCHEMA = pa.schema(
    {"file_path": pa.string(), "range": pa.int64(), "digest": pa.string()}
)


def _concat_ordered(text: Column, *order_by: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(*order_by, text.alias("text"))))["text"], ""
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each line's ``text`` with its ``file_path``, file ``size`` and the start offset of its byte ``range``.

    Files excluded by a filter on path or size are not opened. Line order is only preserved by row order, so
    do not shuffle the result before passing it on.
    """
    return spark.read.text(paths, lineSep="\n").select(
        input_file_path().alias("file_path"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("range"),
        concat("value", lit("\n")).alias("text"),
    )


def _chunks(lines_df: DataFrame, chunk_lines: int) -> DataFrame:
    """Group lines into chunks of ``text``. ``head`` is the length of the prefix that would continue an open record.

    The ``ends_inside`` (ends inside quotes) and ``begun`` (records started) arrays each hold one value for starting
    outside quotes and one for starting inside. The latter is simulated by prepending an opening quote.
    """
    lines_df = lines_df.select(
        *_RANGE_KEYS, monotonically_increasing_id().alias("line"), "text"
    )
    lines_df = spread(
        lines_df.withColumn("chunk", expr(f"line DIV {chunk_lines:d}")), *_CHUNK_KEYS
    )
    chunks_df = lines_df.groupBy(_CHUNK_KEYS).agg(
        _concat_ordered(col("text"), "line").alias("text")
    )

    variants = array("text", concat(lit('"'), "text"))
    balanced = zip_with(
        variants,
        "ends_inside",
        lambda text, is_open: concat(text, repeat(lit('"'), is_open)),
    )
    return (
        chunks_df.withColumn(
            "ends_inside",
            transform(
                variants,
                lambda text: (~text.rlike(_BALANCED_QUOTES_PATTERN)).cast("int"),
            ),
        )
        .withColumn("closed", balanced)
        .withColumn(
            "begun",
            transform(
                "closed",
                lambda text, in_quotes: regexp_count(text, lit(RECORD_PATTERN))
                - in_quotes,
            ),
        )
        .withColumn(
            "head", length(regexp_extract(col("closed")[1], RECORD_PATTERN, 0)) - 1
        )
        .drop("closed")
    )


def _compute_chunk_states(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's initial quote state (``inside``), records started (``begun``) and record offset (``before``).

    A chunk either preserves the quote state, flips it, or resets it to a fixed value. The initial state is therefore
    the value set by the last reset, toggled once for every flip since.
    """
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("range", "chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_outside = col("ends_inside")[0]
    from_inside = col("ends_inside")[1]
    last_reset = last(
        when(from_outside == from_inside, from_outside + col("flips")), ignorenulls=True
    )
    return (
        chunks_df.select(*_CHUNK_KEYS, *_SUMMARY_COLUMNS)
        .withColumn("flips", count_if(from_outside > from_inside).over(preceding))
        .withColumn(
            "inside",
            ((zeroifnull(last_reset.over(preceding)) + col("flips")) % 2).cast("int"),
        )
        .withColumn("begun", col("begun")[col("inside")])
        .select(
            *_CHUNK_KEYS,
            "inside",
            "begun",
            zeroifnull(F.sum("begun").over(preceding)).alias("before"),
        )
    )


def split_records(
    lines_df: DataFrame, columns: Sequence[str], chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Parse :func:`read_lines` output into the same records as :func:`~crossfoot.sources.delimited.parse_csv_records`.

    A task holds at most one chunk plus the remainder of its last record. After an unterminated quote, that remainder
    is the rest of the file.
    """
    chunks_df = materialise(_chunks(lines_df, chunk_lines))
    texts_df = chunks_df.drop(*_SUMMARY_COLUMNS)
    states_df = materialise(_compute_chunk_states(chunks_df))

    continuations = texts_df.join(states_df.where("inside = 1"), _CHUNK_KEYS).groupBy(
        "file_path", col("before").alias("until")
    )
    tails_df = continuations.agg(
        _concat_ordered(left("text", "head"), "range", "chunk").alias("tail")
    )
    start_chunks_df = states_df.where("begun > 0").selectExpr(
        "*", "before + begun AS until"
    )
    start_chunks_df = start_chunks_df.join(tails_df, ["file_path", "until"], "left")
    complete_records = concat_ws("", substr("text", expr("inside * head + 1")), "tail")
    split_df = texts_df.join(start_chunks_df, _CHUNK_KEYS).withColumn(
        "records", regexp_extract_all(complete_records, lit(RECORD_PATTERN), 0)
    )

    layouts_df = with_header_layout(split_df.where("before = 0"), columns).select(
        "file_path", "width", "places"
    )
    records_df = split_df.selectExpr(
        "file_path", "before", "posexplode_outer(records) AS (place, record)"
    )
    records_df = records_df.withColumn("record_no", expr("before + place")).where(
        "record_no > 0"
    )
    return extract_named_fields(lookup(records_df, layouts_df, ["file_path"]), columns)


def compute_file_digests(lines_df: DataFrame) -> DataFrame:
    """Compute a ``digest`` per file in :func:`read_lines` output. Equal-sized files match only if byte-identical.

    Each task hashes the ranges that it reads, so no text is shuffled, and a file's digest is the hash of its range
    digests. One scan splits equal-sized files at the same offsets; digests from different scans are not comparable.
    """

    def hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = defaultdict(hashlib.sha256)
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by(_RANGE_KEYS, use_threads=False)
                .aggregate([("bytes", "list")])
            )
            range_keys = zip(*(grouped[name].to_pylist() for name in _RANGE_KEYS))
            for range_key, content in zip(
                range_keys, pc.binary_join(grouped["bytes_list"], b"")
            ):
                hashers[range_key].update(content.as_buffer())
        digests = [
            (*range_key, hasher.hexdigest()) for range_key, hasher in hashers.items()
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(digests, pa.struct(_RANGE_DIGEST_SCHEMA))
        )

    bytes_df = lines_df.select(*_RANGE_KEYS, col("text").cast("binary").alias("bytes"))
    ranges_df = bytes_df.mapInArrow(
        hash_ranges, from_arrow_schema(_RANGE_DIGEST_SCHEMA)
    )
    return ranges_df.groupBy("file_path").agg(
        sha2(_concat_ordered(col("digest"), "range"), 256).alias("digest")
    )
