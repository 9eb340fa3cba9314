"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate identical shingle sets, so exact copies add no further cost.
2. Index each set under one key (coordinate and value) per coordinate, then apply prefix filtering:
   with keys sorted rarest first, two sets that reach the match threshold share a key in both
   *prefixes*. Most sets have only unique keys in their prefix and are pruned here.
3. Assign each remaining set to an anchor, the most central set in its prefix posting lists, and
   split the anchor groups into blocks of bounded size. Each block counts collisions by merging
   posting lists and skipping the long ones (Li, Lu and Lu, "Efficient Merging and Filtering
   Algorithms for Approximate String Searches", 2008), then verifies candidate pairs above the
   threshold against their full shingle sets.
4. Where a posting list still spans several components, sets from the lower-ranked components probe
   the other blocks in that list. This finds all the cross-block edges that step 3 missed.

Candidate pairs are never materialized as rows, and sets already known to be connected are not
compared, so the work for a near-duplicate group scales with its size and is distributed over its
blocks. Cross-block probes are only needed for similar sets that remain unconnected and cannot be
pruned by their shingle overlap bound.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gridlake.llm.arrays import list_array, struct_array
from gridlake.llm.batches import Batches, map_batches, apply_text_udf, sanitize_text
from gridlake.llm.minhash import IndexBlock, ShingleSet, MinHash
from gridlake.operators.components import connected_components
from gridlake.operators.joins import skew_join_aggregate
from gridlake.operators.reduce import first_per_key
from gridlake.session import overridden_settings
from gridlake.storage import materialize, materialize_result

# Target number of shingles and keys per block, at eight bytes each.
BLOCK_WEIGHT = 250_000

# Approximate number of sets replicated to every block of a split anchor group to connect them.
_BRIDGE_SET_COUNT = 8
_EDGES_PER_BATCH = 50_000
_SPARK_CONF = {
    # Every step is materialized, so its shuffle files can be removed as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split long posting lists and large components across tasks, regardless of session config.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def _text_hash() -> Column:
    """Hash the text to distinguish different texts that share an id."""
    return xxhash64(sanitize_text())


def _sketch_texts(scheme: MinHash, texts: pa.StringArray) -> pa.StructArray:
    shingles, offsets = scheme.shingle_sets(texts)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
        for start, end in pairwise(offsets.tolist())
    ]
    return struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        signature=list_array(*scheme.signatures(shingles, offsets)),
    )


def _compute_signatures_and_shingles(
    scheme: MinHash, texts: pa.StringArray
) -> pa.StructArray:
    shingles, offsets = scheme.shingle_sets(texts)
    return struct_array(
        signature=list_array(*scheme.signatures(shingles, offsets)),
        shingles=list_array(shingles.view(np.int64), offsets),
    )


def _sketch_documents(documents: DataFrame, scheme: MinHash) -> DataFrame:
    """Compute each row's shingle count, digest and signature. Unmatchable rows have no digest."""
    return_type = "n_shingles long, digest binary, signature array<long>"
    sketch = apply_text_udf(partial(_sketch_texts, scheme), return_type)
    return (
        documents.select(
            "doc_id", _text_hash().alias("text_hash"), sketch.alias("sketch")
        )
        .select("doc_id", "text_hash", "sketch.*")
        .withColumn("digest", when(col("doc_id").isNotNull(), col("digest")))
    )


def _compute_prefixes(sets: DataFrame, scheme: MinHash) -> DataFrame:
    """Compute each set's shared prefix keys and centrality (sum of its posting list lengths)."""

    def explode_postings(df: DataFrame) -> DataFrame:
        return df.select("set_id", explode("signature").alias("key"))

    # One shuffle of all postings yields both the shared lists and each set's singleton key count.
    is_singleton = col("length") == 1
    length = count("*").alias("length")
    min_set_id = F.min("set_id").alias("one")
    key_stats = explode_postings(sets).groupBy("key").agg(length, min_set_id)
    counts = materialize(
        key_stats.groupBy(
            when(~is_singleton, col("key")).alias("key"),
            when(is_singleton, col("one")).alias("set_id"),
        ).agg(F.sum("length").alias("length")),
        "tallies",
    )
    max_mismatches = scheme.coordinates - scheme.match_threshold
    pruned_sets = counts.filter(
        col("set_id").isNotNull() & (col("length") > max_mismatches)
    )
    shared_keys = counts.filter(col("key").isNotNull()).select("key", "length")
    keys_by_frequency = sort_array(collect_list(struct("length", "key")))["key"]
    prefix_length = (count("*") - scheme.match_threshold + 1).cast("int")
    return (
        explode_postings(sets.join(pruned_sets, "set_id", "left_anti"))
        .join(shared_keys, "key")
        .groupBy("set_id")
        .agg(
            F.slice(keys_by_frequency, 1, prefix_length).alias("prefix"),
            F.sum("length").alias("centrality"),
        )
    )


def _assign_anchors(prefixes: DataFrame, sets: DataFrame) -> DataFrame:
    """Anchor each set that shares a prefix key to the most central set in its lists (``home``)."""
    priority = struct("centrality", "set_id").alias("standing")
    postings = prefixes.select("set_id", priority, explode("prefix").alias("key"))
    hubs = postings.groupBy("key").agg(
        F.max("standing").alias("hub"), count("*").alias("posted")
    )
    return (
        skew_join_aggregate(postings, hubs.filter(col("posted") > 1), ["key"])
        .groupBy("set_id")
        .agg(
            F.max("hub")["set_id"].alias("home"),
            F.max("standing").alias("standing"),
            collect_list("key").alias("prefix"),
        )
        .join(sets.select("set_id", "doc_id", "text_hash", "n_shingles"), "set_id")
    )


def _num_splits(scheme: MinHash, block_weight: int) -> Column:
    """Return a group's split count, capped so no split is much smaller than the bridge count."""
    splits_by_weight = F.sum(col("n_shingles") + scheme.coordinates) / block_weight
    return ceil(least(splits_by_weight, count("*") / _BRIDGE_SET_COUNT))


def _build_block_members(
    anchored_sets: DataFrame, documents: DataFrame, scheme: MinHash, block_weight: int
) -> DataFrame:
    """Assign each anchored set to a block within its anchor group and attach its shingles."""
    anchor_stats = anchored_sets.groupBy("home").agg(
        _num_splits(scheme, block_weight).alias("parts"),
        count("*").alias("size"),
        F.max("standing")["set_id"].alias("head"),
    )
    is_sampled = pmod(xxhash64("home", "set_id"), col("size")) < _BRIDGE_SET_COUNT
    assignments = skew_join_aggregate(anchored_sets, anchor_stats, ["home"]).select(
        *("set_id", "doc_id", "text_hash", "n_shingles", "prefix", "home", "parts"),
        pmod(xxhash64("set_id"), col("parts")).alias("part"),
        (is_sampled | (col("set_id") == col("head"))).alias("is_bridge"),
    )
    texts = documents.select(
        "doc_id", _text_hash().alias("text_hash"), sanitize_text().alias("text")
    )
    features = apply_text_udf(
        partial(_compute_signatures_and_shingles, scheme),
        "signature array<long>, shingles array<long>",
    )
    return (
        texts.join(assignments, ["doc_id", "text_hash"])
        .dropDuplicates(["doc_id", "text_hash"])
        .withColumns({"full": features, "block": xxhash64("home", "part")})
        .select(
            "set_id",
            "n_shingles",
            "prefix",
            "home",
            "parts",
            "is_bridge",
            "block",
            "full.*",
        )
    )


def _iter_tile_rows(batches: Batches) -> Iterator[tuple[int, bool, ShingleSet]]:
    def to_numpy_arrays(column: pa.ListArray) -> list[np.ndarray]:
        values = column.values.to_numpy()
        return [
            values[start:end] for start, end in pairwise(column.offsets.to_pylist())
        ]

    for batch in batches:
        columns = (
            to_numpy_arrays(batch[name]) for name in ("prefix", "signature", "shingles")
        )
        members = map(ShingleSet, batch["component"].to_pylist(), *columns)
        yield from zip(
            batch["tile"].to_pylist(), batch["visits"].to_pylist(), members, strict=True
        )


def _tile_links(scheme: MinHash, batches: Batches) -> Iterator[tuple[int, int]]:
    """Yield enough edges to connect all components that have similar sets within a tile."""
    for _, group in groupby(_iter_tile_rows(batches), itemgetter(0)):
        indexed_sets, probes = [], []
        for _, is_probe, member in group:
            (probes if is_probe else indexed_sets).append(member)
        block = IndexBlock(scheme, indexed_sets)
        if not probes:
            yield from block.resident_links()
        for probe in probes:
            yield from block.visitor_links(probe)


def _merges(tiles: DataFrame, scheme: MinHash) -> DataFrame:
    """Map each ``component`` connected to a smaller id to the smallest such id, as ``merged``.

    A tile holds a block's indexed sets, either alone for a self-join or with probes to match.
    """

    def find_edges(batches: Batches) -> Batches:
        edges = (edge for edge in _tile_links(scheme, batches) if edge[0] != edge[1])
        while chunk := list(islice(edges, _EDGES_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk, strict=True))), ["a", "b"]
            )

    partitioned = tiles.select("tile", "visits", *ShingleSet._fields).repartition(
        "tile"
    )
    edges = map_batches(
        partitioned.sortWithinPartitions("tile"), find_edges, "a long, b long"
    )
    return connected_components(edges).toDF("component", "merged")


def _apply_component_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with its merged id, if it has one."""
    joined = rows.join(merges, "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _build_anchor_tiles(members: DataFrame) -> DataFrame:
    all_splits = sequence(lit(0).cast("long"), col("parts") - 1)
    all_blocks = transform(all_splits, lambda split: xxhash64("home", split))
    blocks = when(col("is_bridge"), all_blocks).otherwise(array("block"))
    return members.withColumns({"tile": explode(blocks), "visits": lit(False)})


def _find_unresolved_members(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Return members that share a prefix key with another component, with their component rank."""
    labelled = materialize(
        _apply_component_merges(
            members.select("set_id", "component", "prefix"), merges
        ),
        "labels",
    )
    postings = labelled.select("set_id", "component", explode("prefix").alias("key"))
    spans_components = (F.min("component") < F.max("component")).alias("is_mixed")
    shared_keys = postings.groupBy("key").agg(spans_components).filter("is_mixed")
    unresolved = (
        skew_join_aggregate(postings, shared_keys, ["key"], "left_semi")
        .drop("key")
        .distinct()
    )
    merge_counts = merges.groupBy(col("merged").alias("component")).agg(
        count("*").alias("absorbed")
    )
    rank = struct(coalesce("absorbed", lit(0)).alias("absorbed"), "component")
    ranked = skew_join_aggregate(unresolved, merge_counts, ["component"], "left")
    return members.drop("component").join(
        ranked.select("set_id", "component", rank.alias("rank")), "set_id"
    )


def _with_overlap_bound(unresolved: DataFrame) -> DataFrame:
    """Add ``reach``, an overlap upper bound: the count of shingles shared with other components."""
    shingles = unresolved.select(
        "set_id", "component", explode("shingles").alias("shingle")
    )
    spans_components = (F.min("component") < F.max("component")).alias("is_mixed")
    shared_shingles = (
        shingles.groupBy("shingle").agg(spans_components).filter("is_mixed")
    )
    shared_postings = skew_join_aggregate(
        shingles.drop("component"), shared_shingles, ["shingle"], "left_semi"
    )
    overlap_bounds = shared_postings.groupBy("set_id").agg(count("*").alias("reach"))
    return unresolved.select("set_id", "rank", "block", "n_shingles", "prefix").join(
        overlap_bounds, "set_id"
    )


def _salted_join(probes: DataFrame, targets: DataFrame, num_salts: Column) -> DataFrame:
    """Join on ``key``, salting each key's probes into ``num_salts`` buckets.

    The join is many-to-many, so its output can be far larger than its input. Adaptive query
    execution only sees input sizes and cannot detect this skew.
    """
    salt_counts = probes.groupBy("key").agg(num_salts.alias("salts"))
    probe_salt = pmod(xxhash64("set_id"), col("salts"))
    all_salts = explode(sequence(lit(0).cast("long"), col("salts") - 1))
    salted, replicated = (
        skew_join_aggregate(side, salt_counts, ["key"])
        .withColumn("salt", salt)
        .drop("salts")
        for side, salt in ((probes, probe_salt), (targets, all_salts))
    )
    return salted.join(replicated, ["key", "salt"])


def _assign_probes(
    candidates: DataFrame, scheme: MinHash, block_weight: int
) -> DataFrame:
    """Pair sets with the ``host`` blocks to probe. Lower-ranked components probe higher ones."""
    postings = candidates.withColumn("key", explode("prefix")).drop("prefix")
    bound_aggs = [
        F.max("rank").alias("top_rank"),
        F.min("n_shingles").alias("least_size"),
        F.max("reach").alias("top_reach"),
    ]
    may_match = (col("rank") < col("top_rank")) & scheme.suffices(
        least("reach", "top_reach"), col("n_shingles"), col("least_size")
    )
    key_bounds = postings.groupBy("key").agg(*bound_aggs)
    probes = (
        skew_join_aggregate(postings, key_bounds, ["key"])
        .filter(may_match)
        .select(*postings.columns)
    )
    targets = postings.groupBy("key", col("block").alias("host")).agg(*bound_aggs)
    return (
        _salted_join(
            materialize(probes, "travellers"),
            targets,
            _num_splits(scheme, block_weight),
        )
        .filter(may_match & (col("host") != col("block")))
        .select("set_id", "n_shingles", "host")
        .distinct()
    )


def _build_probe_tiles(
    unresolved: DataFrame, visits: DataFrame, scheme: MinHash, block_weight: int
) -> DataFrame:
    """Replicate each probed block once per bounded-size split of its probes."""
    split_counts = visits.groupBy("host").agg(
        _num_splits(scheme, block_weight).alias("shifts")
    )
    all_splits = sequence(lit(0).cast("long"), col("shifts") - 1)
    indexed_sets = unresolved.join(
        split_counts, col("block") == col("host")
    ).withColumns({"shift": explode(all_splits), "visits": lit(False)})
    probes = (
        skew_join_aggregate(visits.drop("n_shingles"), split_counts, ["host"])
        .join(unresolved, "set_id")
        .withColumns(
            {"shift": pmod(xxhash64("set_id"), col("shifts")), "visits": lit(True)}
        )
    )
    return indexed_sets.unionByName(probes).withColumn(
        "tile", xxhash64("host", "shift")
    )


def _find_connected_components(
    sets: DataFrame, documents: DataFrame, scheme: MinHash, block_weight: int
) -> DataFrame:
    """Return the ``digest``, minimum ``doc_id`` and ``component`` of each distinct shingle set."""
    prefixes = materialize(_compute_prefixes(sets, scheme), "prefixes")
    anchored_sets = materialize(_assign_anchors(prefixes, sets), "homes")
    members = materialize(
        _build_block_members(anchored_sets, documents, scheme, block_weight), "members"
    )
    members = members.withColumn("component", col("set_id"))
    anchor_merges = _merges(_build_anchor_tiles(members), scheme)

    unresolved = materialize(
        _find_unresolved_members(members, anchor_merges), "undecided"
    )
    candidates = materialize(_with_overlap_bound(unresolved), "reach")
    probes = materialize(_assign_probes(candidates, scheme, block_weight), "visits")
    probe_merges = _merges(
        _build_probe_tiles(unresolved, probes, scheme, block_weight), scheme
    )

    singletons = sets.select("digest", "doc_id", col("set_id").alias("component"))
    return materialize(
        _apply_component_merges(
            _apply_component_merges(singletons, anchor_merges), probe_merges
        ),
        "components",
    )


def _assign_duplicate_groups(
    documents: DataFrame, scheme: MinHash, block_weight: int
) -> DataFrame:
    def compute_groups() -> DataFrame:
        sketches = materialize(_sketch_documents(documents, scheme), "sketches")
        deduplicated = first_per_key(
            sketches.dropna(subset="digest"), ["digest"], ["doc_id"]
        )
        sets = materialize(
            deduplicated.withColumn("set_id", monotonically_increasing_id()), "sets"
        )
        components = _find_connected_components(sets, documents, scheme, block_weight)
        canonical_ids = components.groupBy("component").agg(
            F.min("doc_id").alias("leader")
        )
        canonical_by_digest = skew_join_aggregate(
            components, canonical_ids, ["component"]
        ).select("digest", "leader")
        return sketches.join(canonical_by_digest, "digest", "left").select(
            "doc_id",
            "text_hash",
            "n_shingles",
            coalesce("leader", "doc_id").alias("component_id"),
        )

    with overridden_settings(documents.sparkSession, _SPARK_CONF):
        groups = materialize_result(documents.sparkSession, "groups", compute_groups)
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def find_near_duplicate_groups(
    documents: DataFrame, scheme: MinHash = MinHash(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, and A-Z are lowercased. ``component_id`` is the minimum id
    among transitively similar texts, and the document with that id is marked ``kept``.
    ``block_weight`` only controls task size and does not affect the result.

    A text with fewer words than a shingle counts as one shingle. Null texts, texts with no words
    and rows with a null id never match and are kept. Duplicate rows produce duplicate results,
    different texts with the same id are grouped independently, and empty input returns no rows.
    Long texts are not truncated.
    """
    return _assign_duplicate_groups(documents, scheme, block_weight).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHash = MinHash(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    hash_col = f"text_hash_{uuid4().hex}"
    duplicates = _assign_duplicate_groups(documents, scheme, block_weight).filter(
        ~col("kept")
    )
    join_keys = ["doc_id", hash_col]
    deduplicated = documents.withColumn(hash_col, _text_hash()).dropDuplicates(
        join_keys
    )
    duplicate_keys = duplicates.select("doc_id", "text_hash").toDF(*join_keys)
    join_condition = [deduplicated[name] == duplicate_keys[name] for name in join_keys]
    return deduplicated.join(duplicate_keys, join_condition, "left_anti").drop(hash_col)
