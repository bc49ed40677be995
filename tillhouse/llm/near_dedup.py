"""Near-duplicate detection: SetSketch LSH banding, likelihood estimation and exact verification.

To avoid expanding a large cluster of similar texts into all its pairs, the search has three steps:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's leader, its most central member. This takes
   linear time and connects nearly all of a near-duplicate cluster.
3. Buckets that still span several components are split into bounded-size tiles (pairs of blocks),
   in which the remaining sketches are compared.

Exact verification is tiled too. Documents with the same leader are partitioned into bounded-size
*home* blocks, and a text is shuffled once to each home block in which it has candidates, regardless
of how many. Each tile emits only its verified edges, contracted to star graphs. The result is the
connected components of all matching pairs that share a bucket; bucket size is never capped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import label_components
from tillhouse.llm.columns import apply_text_udf, expand_struct
from tillhouse.llm.shingles import SimilarityConfig
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_aware_join, salted_join
from tillhouse.operators.latest import get_first_per_key
from tillhouse.operators.reuse import materialize
from tillhouse.operators.screening import apply_bloom_filter, bloom_filtered_join

# Approximate limits on the members of any block, and on the shingles of a home block.
MAX_BLOCK_MEMBERS = 256
SHINGLES_PER_BLOCK = 500_000
EDGES_PER_TASK = 1_000_000

_PAIR_SCHEMA = "one long, other long"
_CANDIDATES_SCHEMA = "doc_id long, home long, partners array<long>"
_BAND_BITS = 8


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
    size forms a single shingle. Each component is identified by its smallest id, and that document
    is kept. Rows with no words or a null id never match and are always kept. Duplicate input rows
    are preserved in the output. If different texts share an id, a match on any of them counts.

    :param block_members: the number of documents per side of a tile. Does not affect the result.
    """
    if config.bands > 1 << _BAND_BITS:
        raise ValueError(f"A sketch can have at most {1 << _BAND_BITS} bands.")
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketch_schema = "n_shingles long, digest binary, registers binary"
    sketched = expand_struct(
        texts, apply_text_udf(config.sketch, sketch_schema, col("text"))
    )
    sketches = materialize(sketched.drop("text"), "sketches")
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    unique_sketches = materialize(
        get_first_per_key(sketches.filter(is_eligible), ["digest"], ["doc_id"]), "sets"
    )

    members = _find_candidate_buckets(unique_sketches, config)
    doc_leaders = _assign_bucket_leaders(members)
    home_blocks = _assign_home_blocks(unique_sketches, doc_leaders, block_members)
    roots = _find_component_roots(
        _verify_candidates(
            _assign_leader_tiles(doc_leaders, home_blocks, config), texts, config
        )
    )
    tiles = _build_unresolved_tiles(
        _with_component(members, roots), home_blocks, block_members
    )
    extra_edges = _verify_candidates(
        _assign_candidate_tiles(tiles, config), texts, config
    )
    if not extra_edges.isEmpty():
        roots = _find_component_roots(extra_edges.union(roots))

    components = _with_component(unique_sketches, roots).select("digest", "component")
    component_id = when(is_eligible, col("component")).otherwise(col("doc_id"))
    return sketches.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, config).filter(~col("kept")).select("doc_id")
    )
    return bloom_filtered_join(
        docs, materialize(duplicate_ids, "dropped"), ["doc_id"], "left_anti"
    )


def _find_candidate_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of each LSH bucket with more than one document.

    ``company`` measures a document's centrality as the total size of those buckets it belongs to.
    """
    width = config.band_bytes
    bands = [substring("registers", i * width + 1, width) for i in range(config.bands)]
    bucket_keys = [
        shiftleft(xxhash64(band), _BAND_BITS) + i for i, band in enumerate(bands)
    ]
    banded = sketches.select("doc_id", explode(array(*bucket_keys)).alias("bucket"))
    shared_buckets = materialize(
        banded.groupBy("bucket").count().filter(col("count") > 1), "buckets"
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    members = bloom_filtered_join(banded, shared_buckets, ["bucket"], "inner")
    return materialize(members.select("bucket", "doc_id", centrality), "members")


def _assign_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair each document with each distinct bucket ``leader``, a struct of centrality and id."""
    leaders = members.groupBy("bucket").agg(
        F.max(struct("company", "doc_id")).alias("leader")
    )
    doc_leaders = skew_aware_join(members, leaders, ["bucket"], "inner").select(
        "doc_id", "leader"
    )
    return materialize(doc_leaders.distinct(), "leaders")


def _assign_home_blocks(
    sketches: DataFrame, doc_leaders: DataFrame, block_members: int
) -> DataFrame:
    """Group member sketches by their most central leader and split each group into home blocks."""
    top_leaders = doc_leaders.groupBy("doc_id").agg(
        F.max("leader")["doc_id"].alias("chief")
    )
    members = apply_bloom_filter(sketches, doc_leaders, ["doc_id"]).join(
        top_leaders, "doc_id"
    )
    blocks_needed = greatest(
        count("*") / block_members, F.sum("n_shingles") / SHINGLES_PER_BLOCK
    )
    block_counts = members.groupBy("chief").agg(ceil(blocks_needed).alias("homes"))
    home_block = xxhash64("chief", _hash_range_block(col("homes"))).alias("home")
    with_counts = skew_aware_join(members, block_counts, ["chief"], "inner")
    return materialize(
        with_counts.select("doc_id", "n_shingles", "registers", home_block), "homes"
    )


def _assign_leader_tiles(
    doc_leaders: DataFrame, home_blocks: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign tiles pairing each leader, as a singleton block, with its candidates by home block."""
    sketch = struct("n_shingles", "registers")
    pairs = doc_leaders.select("doc_id", col("leader.doc_id").alias("leader")).filter(
        "leader != doc_id"
    )
    leaders = home_blocks.select(
        col("doc_id").alias("leader"), sketch.alias("leader_sketch")
    )
    is_candidate = arrow_udf(config.may_be_linked, "boolean")(sketch, "leader_sketch")
    sketch_pairs = salted_join(pairs, leaders, ["leader"], "doc_id").join(
        home_blocks, "doc_id"
    )
    leader_block = xxhash64("leader")
    home_block = col("home")
    assignments = array(
        struct("doc_id", _tile_assignment(home_block, leader_block).alias("seat")),
        struct(
            col("leader").alias("doc_id"),
            _tile_assignment(leader_block, home_block).alias("seat"),
        ),
    )
    return sketch_pairs.filter(is_candidate).select(inline(assignments)).distinct()


def _build_unresolved_tiles(
    members: DataFrame, home_blocks: DataFrame, block_members: int
) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except those within its largest component."""
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("main"),
        ceil(F.max("count") / block_members).alias("main_blocks"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    unresolved = skew_aware_join(
        members, bucket_stats.filter(col("strays") > 0), ["bucket"], "inner"
    )

    # Minority-component blocks come first and pair with every block; main blocks pair only with them.
    is_minority = col("component") != col("main")
    minority_blocks = ceil(col("strays") / block_members)
    main_blocks = col("main_blocks")
    block = when(is_minority, _hash_range_block(minority_blocks)).otherwise(
        minority_blocks + _hash_range_block(main_blocks)
    )
    num_paired_blocks = minority_blocks + when(is_minority, main_blocks).otherwise(0)
    assignments = (
        unresolved.join(home_blocks, "doc_id")
        .withColumn("met", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumn("seat", _tile_assignment(block, col("met")))
    )
    tiles = _group_into_tiles(
        assignments, ["component", "home", "n_shingles", "registers"], within=["bucket"]
    )
    return tiles.withColumn("band", col("bucket").bitwiseAND((1 << _BAND_BITS) - 1))


def _assign_candidate_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    candidates = tiles.mapInArrow(config.shortlist_tiles, _CANDIDATES_SCHEMA)
    candidate_blocks = array_distinct(flatten(collect_list("partners")))
    block_pairs = candidates.groupBy("doc_id", "home").agg(
        explode(candidate_blocks).alias("met")
    )
    return block_pairs.select(
        "doc_id", _tile_assignment(col("home"), col("met")).alias("seat")
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    assignments = materialize(assignments, "seats")
    tiles = _group_into_tiles(
        bloom_filtered_join(texts, assignments, ["doc_id"], "inner"),
        ["text"],
        within=[],
    )
    return materialize(tiles.mapInArrow(config.verify_tiles, _PAIR_SCHEMA), "links")


def _hash_range_block(num_blocks: Column) -> Column:
    """Assign a block by hash range, so partitionings with different block counts stay aligned."""
    return floor(shiftrightunsigned(xxhash64("doc_id"), 24) / 2.0**40 * num_blocks)


def _tile_assignment(block: Column, other_block: Column) -> Column:
    """Build a struct of the tile key for a pair of blocks and the member's own ``block``."""
    tile_key = least(block, other_block).alias("low"), greatest(
        block, other_block
    ).alias("high")
    return struct(*tile_key, block.alias("block"))


def _group_into_tiles(
    assignments: DataFrame, columns: list[str], within: list[str]
) -> DataFrame:
    members = sort_array(collect_list(struct("seat.block", "doc_id", *columns)))
    tiles = assignments.groupBy(*within, "seat.low", "seat.high").agg(
        members.alias("members")
    )
    return tiles.filter(size("members") > 1)


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return with_roots.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Find component roots, contracting each partition to stars first to avoid most global passes."""
    partitioned = edges.repartition(1 + edges.count() // EDGES_PER_TASK)
    return connected_components(
        partitioned.mapInArrow(_contract_to_stars, _PAIR_SCHEMA), "one", "other"
    )


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.array([batch["one"], batch["other"]]) for batch in batches]:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = label_components(endpoints.reshape(2, -1), len(nodes))
        yield pa.record_batch({"one": nodes, "other": nodes[roots]})
