"""A trie of conversations, with one node per distinct prefix.

Turns in a prefix shared by several conversations only need to be stored, encoded or attended to once. The trie shows
where conversations diverge and how much prefix sharing saves. Texts are hashed during the scan and never shuffled.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    shiftright,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from crossfoot.folders import materialise
from crossfoot.llm.frames import with_offset
from crossfoot.llm.texts import text_digest, text_or_empty
from crossfoot.llm.trie.contraction import subtree_totals, with_children
from crossfoot.operators.joins import lookup

# Turn numbers and conversation ids that differ only in this many low bits are sorted together as one range.
_TURN_RANGE_BITS = 12
_DIGESTS_PER_BATCH = 10_000
_PREFIX_KEY = ["depth", "key"]
_CONVERSATION_PARTITIONING = {"within": ["conv_id"], "pieces": ["stretch"]}


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, chunks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(chunks)[1].encode())
            for _, ids in chunks:
                digest.update(f",{ids}".encode())
            yield node, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), ["node", "ends_sha256"])


@dataclass(frozen=True)
class Trie:
    """A trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    A node represents the first ``depth`` turns of ``conv_id``, the smallest id among the ``n_convs`` conversations
    that share the prefix. It also has ``parent_conv_id``, ``n_children`` and the ``tokens`` of its last turn. Over its
    subtree, ``n_leaves`` counts the leaves and ``saved_tokens`` the tokens saved by deduplicating shared turns. The
    ``node`` and ``parent`` ids are only valid within one trie.
    """

    nodes: DataFrame
    ends: DataFrame

    def _end_digests(self) -> DataFrame:
        """Hash the ids of the conversations that end at each node.

        Ids are sorted and serialised in parallel. SHA-256 is sequential, so one task streams all of a node's chunks.
        """
        ids = concat_ws(
            ",", sort_array(collect_list("conv_id")).cast("array<string>")
        ).alias("ids")
        chunks = self.ends.groupBy(
            "node", shiftright("conv_id", _TURN_RANGE_BITS).alias("stretch")
        ).agg(ids)
        sorted_chunks = chunks.repartition("node").sortWithinPartitions(
            "node", "stretch"
        )
        return sorted_chunks.mapInArrow(
            _stream_digests, "node long, ends_sha256 string"
        )

    def report(self) -> DataFrame:
        """Return each node with the SHA-256 of the sorted, comma-separated ids of the conversations that end there."""
        digest = coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256")
        return self.nodes.join(self._end_digests(), "node", "left").select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            digest,
        )


def with_turn_offset(turns: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add each turn's ``offset`` in its conversation, ordered by ``turn`` (nulls first), then by ``tiebreakers``.

    Each range of turn numbers (``stretch``) is sorted separately, so a very long conversation is spread across tasks.
    """
    range_id = coalesce(
        shiftright(col("turn").cast("long"), _TURN_RANGE_BITS), lit(-(2**63))
    )
    return with_offset(
        turns.withColumn("stretch", range_id),
        lit(1),
        order=["turn", *tiebreakers],
        **_CONVERSATION_PARTITIONING,
    )


def _with_prefix_keys(turns: DataFrame) -> DataFrame:
    """Return each turn with its ``depth``, the ``key`` of the prefix that ends with it, and the ``parent_key``.

    A key is the running sum of 93-bit hashes of each turn and its position. Unlike a hash chain, a running sum can be
    computed in chunks, so no single task has to process all of a very long conversation.
    """
    ordered = with_turn_offset(turns, "role", "digest")
    high, low = (xxhash64(lit(seed), "offset", "role", "digest") for seed in range(2))
    turn_hash = shiftrightunsigned(high, 1).cast(
        "decimal(19)"
    ) * 2**30 + shiftrightunsigned(low, 34)
    depth = (col("offset") + 1).alias("depth")
    hashed = materialise(
        ordered.select(
            "conv_id",
            "stretch",
            "tokens",
            depth,
            turn_hash.cast("decimal(28)").alias("mark"),
        )
    )
    running_sums = with_offset(
        hashed, col("mark"), order=["depth"], **_CONVERSATION_PARTITIONING
    )
    return running_sums.selectExpr(
        "conv_id", "depth", "offset + mark AS key", "offset AS parent_key", "tokens"
    )


def _build_nodes(prefixes: DataFrame) -> DataFrame:
    """Return one row per distinct prefix, with a unique ``node`` id and a reference to its parent."""
    distinct_prefixes = prefixes.groupBy(*_PREFIX_KEY, "parent_key", "tokens")
    distinct_prefixes = distinct_prefixes.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    nodes = materialise(
        distinct_prefixes.withColumn("node", monotonically_increasing_id())
    )
    parents = nodes.selectExpr(
        "depth + 1 AS depth",
        "key AS parent_key",
        "node AS parent",
        "conv_id AS parent_conv_id",
    )
    return materialise(
        lookup(nodes, parents, ["depth", "parent_key"]).drop("parent_key")
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Callable[[Column], Column] = length,
) -> Trie:
    """Build a prefix trie from ``turns``, which have an integer ``conv_id`` and ``turn``, a ``role`` and a ``text``.

    ``conversations`` may list additional ``conv_id`` values; those without turns end at the root. ``tokens`` computes
    a text's length, in code points by default. Texts are compared without truncation, and extra columns are ignored.

    Every row counts as a turn, including duplicates. Turns are ordered by number (nulls first), then by role and text
    digest. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. If there are no
    conversations, the trie is empty and has no root.
    """
    conv_id = col("conv_id").cast("long")
    text = text_or_empty()
    role = coalesce("role", lit("")).alias("role")
    size = tokens(text).cast("long").alias("tokens")
    hashed = turns.filter(conv_id.isNotNull()).select(
        conv_id, "turn", role, text_digest(text).alias("digest"), size
    )
    hashed = materialise(hashed)
    conv_ids = hashed.select(conv_id)
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id).dropna())
    roots = conv_ids.distinct().selectExpr(
        "conv_id", "0L AS depth", "0 AS key", "0L AS tokens"
    )
    prefixes = materialise(
        _with_prefix_keys(hashed).unionByName(roots, allowMissingColumns=True)
    )

    weights = {
        "n_leaves": expr("CAST(children = 0 AS long)"),
        "saved_tokens": expr("(n_convs - 1) * tokens"),
    }
    tree = materialise(with_children(_build_nodes(prefixes)).withColumns(weights))
    nodes = tree.drop(*weights, "key", "child").join(
        subtree_totals(tree, list(weights)), "node"
    )
    end_keys = prefixes.groupBy("conv_id").agg(
        F.max("depth").alias("depth"), max_by("key", "depth").alias("key")
    )
    ends = lookup(end_keys, tree.select(*_PREFIX_KEY, "node"), _PREFIX_KEY).select(
        "conv_id", "node"
    )
    return Trie(nodes.withColumnRenamed("children", "n_children"), ends)
