"""Near-duplicate clustering using an exact similarity join on the documents' word shingles."""

import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct

from crossfoot.folders import materialise
from crossfoot.llm.frames import unpack_document
from crossfoot.llm.jaccard.neighbourhoods import (
    broadcast_hot_shingles,
    assign_neighbourhoods,
)
from crossfoot.llm.jaccard.regions import SHINGLES_PER_TASK, metric_join
from crossfoot.llm.jaccard.sets import search_sorted, shingle_sets
from crossfoot.llm.staging import join_by_row, stage_bucketed, bucketed_join_scope
from crossfoot.llm.texts import text_or_empty
from crossfoot.operators.graphs import connected_components
from crossfoot.operators.joins import lookup


def _summarise_shingles(text: Column, hot_bc: Broadcast, width: int) -> Column:
    """Return a struct with the ``digest``, size and hot shingle count of the text's shingle set."""

    @arrow_udf("digest binary, n_shingles long, n_hot long")
    def summarise(texts: pa.Array) -> pa.Array:
        summaries = [
            (
                xxhash.xxh3_128_digest(hashes.tobytes()),
                len(hashes),
                search_sorted(hot_bc.value, hashes)[1].sum(),
            )
            for hashes in shingle_sets(texts, width)
        ]
        return pa.array(
            summaries,
            pa.struct(
                {"digest": pa.binary(), "n_shingles": pa.int64(), "n_hot": pa.int64()}
            ),
        )

    return summarise(text)


def _packed_shingles(text: Column, width: int) -> Column:
    @arrow_udf("binary")
    def pack_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.tobytes() for hashes in shingle_sets(texts, width)], pa.binary()
        )

    return pack_shingles(text)


def _summarise_components(sets: DataFrame, matches: DataFrame) -> DataFrame:
    """For each linked ``digest``, return its per-document ``n_links`` and the ``first`` document of its component."""
    components = connected_components(
        matches.select("row", "anchor")
    ).withColumnRenamed("node", "row")
    link_counts = matches.groupBy("row").agg(F.sum("links").alias("links"))
    linked = (
        sets.join(link_counts, "row", "left")
        .join(components, "row", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(component, row) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    linked = linked.filter("n_links > 0")
    return lookup(
        linked.drop("first"),
        linked.groupBy("component").agg(F.min("first").alias("first")),
        ["component"],
    )


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    task_shingles: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Adds ``n_shingles``, ``n_links`` (the number of linked documents), ``component_id`` (the minimum ``doc_id`` in
    the connected component) and ``is_first``, which flags one row with that id per component. Texts without words
    are never linked. Duplicate rows are linked like any other identical texts. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. There are no false negatives, barring a
    collision of 64-bit shingle hashes.

    Identical shingle sets are deduplicated before the join. The distinct sets are partitioned into neighbourhoods
    and then into Voronoi regions; see the ``neighbourhoods`` and ``regions`` modules.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "percent must be above 0 and at most 100, and width at least 1"
        )
    hot_bc = broadcast_hot_shingles(docs, width)
    staged = stage_bucketed(
        docs, summary=_summarise_shingles(text_or_empty(), hot_bc, width)
    ).select("*", "summary.*")

    doc_id = col("document.doc_id")
    sort_key = struct(doc_id.isNull().alias("lacks_id"), doc_id.alias("doc_id"), "row")
    sets = staged.filter("n_shingles > 0").groupBy("digest", "n_shingles", "n_hot")
    sets = materialise(
        sets.agg(count("*").alias("copies"), F.min(sort_key).alias("first")).select(
            "*", "first.row"
        )
    )

    excluded_rows = staged.select("row").join(sets, "row", "left_anti")
    with bucketed_join_scope(docs.sparkSession):
        texts = join_by_row(staged, excluded_rows, "left_anti").select(
            "row", "document.text"
        )
        assigned = assign_neighbourhoods(sets, texts, hot_bc, width, percent).join(
            sets.select("row", "copies"), "row"
        )
        candidates = join_by_row(staged, assigned).withColumn(
            "shingles", _packed_shingles(col("document.text"), width)
        )
        matches = materialise(metric_join(candidates, percent, task_shingles))
    components = _summarise_components(sets, matches)

    linked = lookup(
        staged.select("row", "digest"), components, ["digest"], "inner"
    ).selectExpr(
        "row", "n_links", "first.doc_id AS component_id", "row = first.row AS is_first"
    )
    result = join_by_row(staged, linked, "left").fillna(
        {"n_links": 0, "is_first": True}
    )
    result = result.withColumn("component_id", coalesce("component_id", doc_id))
    return unpack_document(result, "n_shingles", "component_id", "n_links", "is_first")
