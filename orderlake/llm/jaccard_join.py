"""Exact Jaccard similarity self-join of a corpus, using adaptive multi-match prefix filtering.

1. :mod:`~orderlake.llm.shingle_sets` sorts each document's shingles by corpus frequency and
   selects its prefix. Documents with identical shingle sets are collapsed into one set.
2. Each prefix shingle is assigned a *leader* from the sets containing it, and shingles with the
   same leader form a *canopy*. Similar sets share a prefix shingle and therefore a canopy, but a
   set is shuffled once per canopy rather than once per shingle.
3. Every member is compared with its leader and linked to it if they meet the threshold, so a
   near-duplicate cluster of any size needs only one comparison per member.
4. Members outside their canopy's largest connected component are joined with the whole canopy, in
   tiles of bounded size. Only sets that pass the filters but remain unconnected cost quadratic work.

Each comparison first checks for the required number of prefix matches. Candidate pairs are never
materialized as rows, and there are no false negatives. Shingles are compared by 64-bit hashes, and
whole sets by 128-bit hashes.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderlake.llm.documents import KEY, deduplicate_excluding
from orderlake.llm.expressions import index_range
from orderlake.llm.link_graph import find_components
from orderlake.llm.shingle_sets import SimilarityConfig, build_shingle_sets
from orderlake.llm.tile_join import TilePair
from orderlake.llm.workspace import Workspace, materialize
from orderlake.operators.joins import lookup

_SET_COLUMNS = ["size", "shared", "prefix", "matches"]
_SIZE_CLASSES_PER_DOUBLING = 8


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the row's connected component. Null ids sort last, so it
    is null only if every id in the component is null.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with too few words becomes a
    single shingle. A null or blank text has no shingles and is never linked. Repeated rows are
    treated like any other duplicates. Long texts are not truncated, the threshold is inclusive,
    other columns are ignored, and empty input produces empty output.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. This
    requires comparing near-duplicates pairwise even if they are already connected.
    """
    return _assign_components(docs, similarity, count_links).drop(
        "text_hash", "is_first"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, per :func:`cluster_similar_documents` cluster."""
    return deduplicate_excluding(
        docs, _assign_components(docs, similarity, False).filter(~col("is_first"))
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        shingled_docs = build_shingle_sets(docs, similarity, workspace)
        linkable = shingled_docs.filter(col("set_id").isNotNull())
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), *KEY)
        sets = workspace.save(
            linkable.groupBy("set_id").agg(
                count("*").alias("copies"),
                F.min(sort_key).alias("first"),
                *(first(column).alias(column) for column in _SET_COLUMNS),
            )
        )
        members = workspace.save(_canopy_members(sets, similarity))
        links = _find_spanning_links(members, similarity, workspace)
        labels = find_components(links, similarity.shard_links, workspace)
        clusters = _min_doc_per_component(sets, labels, workspace)
        if count_links:
            clusters = clusters.join(
                _count_links(sets, members, similarity, workspace), "set_id"
            )

        singletons = shingled_docs.filter(col("set_id").isNull()).withColumn(
            "first", sort_key
        )
        all_docs = lookup(linkable, clusters, ["set_id"]).unionByName(
            singletons, allowMissingColumns=True
        )
        return materialize(
            all_docs.select(
                *KEY,
                col("size").alias("n_shingles"),
                col("first.doc_id").alias("component_id"),
                (col("first") == sort_key).alias("is_first"),
                *([zeroifnull("n_links").alias("n_links")] if count_links else []),
            )
        )


def _canopy_members(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign sets to canopies, returning one row per set and ``leader``.

    ``places`` holds the prefix positions that map to that leader, and ``linked`` indicates whether
    the set and the leader meet the similarity threshold.
    """
    single_match_prefix = F.slice(
        "shared", 1, (col("prefix") - col("matches") + 1).cast("int")
    )
    postings = sets.select(
        "set_id",
        "size",
        size("shared").alias("n_shared"),
        posexplode(single_match_prefix).alias("place", "shingle"),
    ).withColumn("left", (col("n_shared") - col("place")).cast("long"))

    # Positional filter: a pair is found through its rarest common shingle, so enough shingles must
    # remain from that position onward to reach the required overlap.
    candidates = lookup(
        postings, _select_leaders(postings), ["shingle"], "inner"
    ).filter(similarity.reached(col("left"), col("size"), col("smallest")))
    memberships = candidates.groupBy("set_id", "leader").agg(
        collect_list("place").alias("places")
    )

    leaders = sets.select(
        col("set_id").alias("leader"), struct(*_SET_COLUMNS).alias("leading")
    )
    members = memberships.join(sets.select("set_id", "copies", *_SET_COLUMNS), "set_id")
    is_linked = _are_linked(struct(*_SET_COLUMNS), col("leading"), similarity)
    compared = lookup(members, leaders, ["leader"], "inner").withColumn(
        "linked", is_linked
    )
    return compared.drop("leading")


def _select_leaders(postings: DataFrame) -> DataFrame:
    """Return the ``leader`` and ``smallest`` set size for each shingle found in multiple prefixes.

    The leader comes from the most common size class, which excludes excerpts of a heavily
    duplicated text. Within that class it has the lowest fraction of rarer shingles, which makes it
    central among its near-duplicates.
    """
    size_class = floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING)
    size_class_stats = postings.groupBy("shingle", size_class).agg(
        count("*").alias("sets"),
        F.min("size").alias("smallest"),
        F.max(struct(col("left") / col("size"), "set_id")).alias("central"),
    )
    shingle_stats = size_class_stats.groupBy("shingle").agg(
        F.sum("sets").alias("sets"),
        F.min("smallest").alias("smallest"),
        F.max(struct("sets", "central"))["central"]["set_id"].alias("leader"),
    )
    return shingle_stats.filter("sets > 1").drop("sets")


def _are_linked(a: Column, b: Column, similarity: SimilarityConfig) -> Column:
    prefixes = (
        F.slice(side["shared"], 1, side["prefix"].cast("int")) for side in (a, b)
    )
    is_candidate = size(array_intersect(*prefixes)) >= least(a["matches"], b["matches"])
    overlap = size(array_intersect(a["shared"], b["shared"])).cast("long")
    return is_candidate & similarity.reached(overlap, a["size"], b["size"])


def _find_spanning_links(
    members: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return links (``a``, ``b``) with the same connected components as the full similarity graph."""

    def join_tiles(table: pa.Table) -> pa.Table:
        return TilePair(table, similarity).spanning_links()

    leader_links = members.filter("linked").selectExpr("set_id AS a", "leader AS b")
    initial_components = find_components(
        leader_links, similarity.shard_links, workspace
    ).toDF("set_id", "group")
    labelled_members = members.drop("places").join(
        workspace.save(initial_components), "set_id", "left"
    )
    tile_pairs = _tile_pairs(labelled_members, similarity, workspace)
    tile_links = tile_pairs.applyInArrow(join_tiles, "a binary, b binary")
    return workspace.save(leader_links.unionByName(tile_links))


def _count_links(
    sets: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    def count_tile_links(table: pa.Table) -> pa.Table:
        return TilePair(table, similarity).link_counts()

    unlabelled_members = members.withColumn("group", lit(None).cast("binary"))
    tile_pairs = _tile_pairs(unlabelled_members, similarity, workspace)
    near_dup_counts = tile_pairs.applyInArrow(
        count_tile_links, "set_id binary, n_links long"
    )
    exact_dup_counts = sets.select("set_id", (col("copies") - 1).alias("n_links"))
    return (
        near_dup_counts.unionByName(exact_dup_counts)
        .groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _tile_pairs(
    members: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> GroupedData:
    """Partition each canopy into tiles and group its members by tile pair.

    A pair is skipped if both tiles belong to the canopy's largest connected component (``group``).
    Tiles holding the remaining members (``loose_tiles``) are numbered first.
    """
    capacity = similarity.tile_shingles
    min_weight = -(-capacity // similarity.tile_sets)
    weight = least(greatest(size("shared"), lit(min_weight)), lit(capacity))
    component_weights = members.groupBy("leader", "group").agg(
        F.sum(weight).alias("weight")
    )
    largest_component = F.max(when(col("group").isNotNull(), struct("weight", "group")))
    largest_weight = zeroifnull(largest_component["weight"])
    tile_counts = component_weights.groupBy("leader").agg(
        largest_component["group"].alias("largest"),
        ceil((F.sum("weight") - largest_weight) / capacity).alias("loose_tiles"),
        ceil(largest_weight / capacity).alias("other_tiles"),
    )

    in_largest = col("group") == col("largest")
    loose_tiles = col("loose_tiles")
    largest_tiles = col("other_tiles")
    hash_bucket = partial(pmod, xxhash64("set_id"))
    tile = when(in_largest, loose_tiles + hash_bucket(largest_tiles)).otherwise(
        hash_bucket(loose_tiles)
    )
    partner_tiles = index_range(
        when(in_largest, loose_tiles).otherwise(loose_tiles + largest_tiles)
    )
    return (
        lookup(
            members,
            workspace.save(tile_counts.filter(loose_tiles > 0)),
            ["leader"],
            "inner",
        )
        .withColumn("tile", tile)
        .withColumn("partner", explode(partner_tiles))
        .withColumns(
            {
                "low": least("tile", "partner"),
                "high": greatest("tile", "partner"),
                "probes": col("tile") <= col("partner"),
                "indexed": col("tile") >= col("partner"),
            }
        )
        .groupBy("leader", "low", "high")
    )


def _min_doc_per_component(
    sets: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Map each ``set_id`` to the minimum document key (``first``) in its connected component."""
    labelled_sets = workspace.save(
        sets.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "set_id", "first", coalesce("component", "set_id").alias("component")
        )
    )
    min_docs = labelled_sets.groupBy("component").agg(F.min("first").alias("first"))
    return lookup(labelled_sets.drop("first"), min_docs, ["component"]).drop(
        "component"
    )
