"""Near-duplicate clustering using LSH on SetSketch registers, with exact verification.

1. Exact duplicates are linked to their first copy, and only that copy is processed further.
2. Registers are split into 64 bands of 8. Documents that match on a band share an LSH *bucket*.
3. Candidates are partitioned into *blocks* of bounded size, and each block is linked in one task.
   The blocks of a large group overlap slightly, so a group of near duplicates merges into one
   connected component in linear time.
4. In buckets that still span several components, documents outside the largest (flagged `stray`)
   are compared with all other members, one *tile* (pair of blocks) at a time. Every pair in a
   bucket is therefore either connected or checked. When there are many such documents, as with
   templated pages, two exact bounds are applied first. One prunes documents that cannot reach the
   threshold; the other compares only compact bitmaps, in much larger blocks.

Each task skips already connected pairs, estimates similarity for the rest from their registers,
verifies likely matches on their full shingle sets, and returns a spanning forest, never all pairs.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    octet_length,
    posexplode,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from cabtrace.llm.bitmaps import find_similarity_candidates, sizes_and_bitmaps
from cabtrace.llm.blocks import (
    Block,
    lengths_to_offsets,
    map_text_blocks,
    concat_ranges,
    sums,
    sanitize_utf8,
)
from cabtrace.llm.corpus import find_duplicate_keys, exclude_documents
from cabtrace.llm.set_sketch import (
    NUM_REGISTERS,
    may_reach_threshold,
    build_shingle_sets,
    compute_sketches,
)
from cabtrace.operators.components import connected_components
from cabtrace.operators.skew import size_aware_join
from cabtrace.sources.scratch import (
    materialize,
    materialize_only,
    release,
    replace_materialized,
)

BANDS = NUM_REGISTERS // 8

# Per-document overhead added to the text or bitmap size, which caps the documents per block.
_DOCUMENT_BYTES = 2048
_BITMAP_ROW_BYTES = 128
_BLOCK_OVERLAP_INTERVAL = 8


class _Settings(NamedTuple):
    shingle_words: int
    min_percent: int
    block_bytes: int


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each (doc_id, text) row.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. Two documents are linked if
    their shingle sets have a Jaccard similarity of at least `min_percent`. component_id is the
    lowest doc_id in the connected component, and that document is the one kept. There are no false
    positive links. The LSH false negative rate is below 1 in 100,000 at 80% similarity and below
    1 in 100 million at 85%, but is 2% at 70%.

    Rows with no words or a null doc_id are never linked and always kept. Rows that share a doc_id
    are treated as one document with the links of all their texts. A task needs about 30 bytes of
    memory per byte of its longest text.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    settings = _Settings(shingle_words, min_percent, block_bytes)
    return materialize_only(
        partial(_cluster_texts, texts, settings), "duplicate-classes"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the first document of each cluster with all its columns, deduplicating repeated rows."""
    clusters = cluster_near_duplicates(documents, shingle_words, min_percent)
    id_counts = clusters.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    duplicates = materialize(
        id_counts.filter("NOT kept OR count > 1"), "dropped-or-repeated"
    )
    unique_docs = exclude_documents(documents, duplicates)
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = size_aware_join(documents, repeated_ids, ["doc_id"], "left_semi")
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _cluster_texts(texts: DataFrame, settings: _Settings) -> DataFrame:
    summarise = partial(_compute_sketches, width=settings.shingle_words)
    summary = map_text_blocks(
        "text", summarise, "n_shingles long, bands array<long>"
    ).alias("summary")
    summaries = texts.select(
        "doc_id", unhex(sha2("text", 256)).alias("digest"), summary
    )
    sketches = materialize(
        summaries.select("doc_id", "digest", "summary.*"), "sketches"
    )
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    exact_duplicates = _filter_shared_keys(
        linkable.select("doc_id", "digest"), "digest"
    ).filter("doc_id != first_id")
    originals = size_aware_join(
        linkable, exact_duplicates.drop("first_id"), ["doc_id", "digest"], "left_anti"
    )
    bands = originals.select("doc_id", posexplode("bands"))
    members = _filter_shared_keys(
        bands.select("doc_id", xxhash64("pos", "col").alias("bucket")), "bucket"
    )

    edges = _link_lsh_candidates(members, texts, settings).union(
        exact_duplicates.select("doc_id", "first_id")
    )
    return size_aware_join(
        sketches, _min_id_per_component(edges), ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "coalesce(first_id = doc_id, true) AS kept",
    )


def _compute_sketches(block: Block, width: int) -> list:
    sets = build_shingle_sets(block, width)
    bands = compute_sketches(sets).view(np.int64).ravel()
    return [
        np.diff(sets.bounds),
        pa.ListArray.from_arrays(range(0, bands.size + 1, BANDS), bands),
    ]


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs in multiple documents, adding its lowest doc_id as `first_id`."""
    shared_keys = find_duplicate_keys(df, key, "doc_id")
    members = materialize(
        size_aware_join(df, shared_keys, [key], spread_by=["doc_id"]), f"{key}-members"
    )
    release(shared_keys)
    return members


def _min_id_per_component(edges: DataFrame) -> DataFrame:
    labels = materialize(
        connected_components(edges).toDF("doc_id", "component"), "components"
    )
    return _filter_shared_keys(labels, "component").drop("component")


def _link_lsh_candidates(
    members: DataFrame, texts: DataFrame, settings: _Settings
) -> DataFrame:
    """Return edges (a, b) that give the same components as all similar pairs sharing a bucket."""
    # Near duplicates almost always share the lowest doc_id in their buckets, so it keys the family.
    families = materialize(
        members.groupBy("doc_id").agg(F.min("first_id").alias("family")), "kin"
    )
    weighted = texts.withColumn("weight", octet_length("text") + _DOCUMENT_BYTES)
    candidates = materialize(
        size_aware_join(weighted, families, ["doc_id"]), "suspects"
    )
    if candidates.count() > families.count():
        candidates = replace_materialized(candidates, candidates.distinct(), "suspects")

    intra_block_edges = _link_tiles(
        _build_overlapping_tiles(candidates, settings.block_bytes), settings
    )
    labels = materialize(
        connected_components(intra_block_edges).toDF("doc_id", "component"), "labels"
    )
    assignments = _assign_blocks_by_component(candidates, labels, settings.block_bytes)
    unresolved = _find_multi_component_buckets(
        size_aware_join(members, assignments, ["doc_id"])
    )
    max_minority_count = unresolved.agg(F.max("strays")).first()[0]
    if max_minority_count is None:
        return labels.toDF("a", "b")
    if max_minority_count * _DOCUMENT_BYTES > settings.block_bytes:
        unresolved = materialize(
            _within_reach(unresolved, candidates, settings), "within-reach"
        )
        probes = _prefilter_block_probes(unresolved, candidates, settings)
    else:
        probes = _build_block_probes(unresolved)
    tiles = _probes_to_tiles(
        probes.join(candidates, "doc_id"), col("block"), col("host"), "text"
    )
    return _link_tiles(tiles, settings).union(labels)


def _assign_group_parts(
    documents: DataFrame, group_cols: Sequence[str], block_bytes: int
) -> DataFrame:
    """Add each group's partition count (`parts`) and each document's hash partition (`part`)."""
    part_counts = documents.groupBy(*group_cols).agg(
        ceil(F.sum("weight") / block_bytes).alias("parts")
    )
    large_groups = materialize(part_counts.filter("parts > 1"), "large-groups")
    with_counts = size_aware_join(
        documents, large_groups, group_cols, "left", ["doc_id"]
    )
    return with_counts.fillna(1, ["parts"]).withColumn(
        "part", expr("pmod(xxhash64(doc_id), parts)")
    )


def _build_overlapping_tiles(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Build one tile per block, replicating some documents so that blocks overlap.

    A family's first document is copied to all its blocks, and a sample of the rest to the next one.
    """
    target_parts = expr(f"""
        CASE WHEN doc_id = family THEN sequence(0, parts - 1)
             WHEN parts > 1 AND pmod(hash(doc_id), {_BLOCK_OVERLAP_INTERVAL}) = 0
                 THEN array(part, (part + 1) % parts)
             ELSE array(part) END""")
    replicated = _assign_group_parts(candidates, ["family"], block_bytes).withColumn(
        "part", explode(target_parts)
    )
    block = xxhash64("family", "part")
    return _probes_to_tiles(
        replicated.withColumn("component", col("doc_id")), block, block, "text"
    )


def _assign_blocks_by_component(
    candidates: DataFrame, labels: DataFrame, block_bytes: int
) -> DataFrame:
    """Return each document's component and new block assignment.

    Large components get dedicated blocks while a family's small components share blocks, so a few
    unmatched documents next to a huge cluster add only a few tiles.
    """
    labelled = size_aware_join(candidates, labels, ["doc_id"], "left").selectExpr(
        "doc_id", "family", "weight", "coalesce(component, doc_id) AS component"
    )
    labelled = materialize(labelled, "labelled")
    grouped = _assign_group_parts(labelled, ["component"], block_bytes // 4).selectExpr(
        *labelled.columns, "if(parts > 1, xxhash64(component), family) AS group"
    )
    block = xxhash64("group", "part").alias("block")
    assignments = _assign_group_parts(grouped, ["group"], block_bytes).select(
        "doc_id", "component", block
    )
    return materialize(assignments, "placed")


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with `stray` set outside the largest component."""
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    minority_count = (F.sum("count") - F.max("count")).alias("strays")
    mixed_buckets = materialize(
        component_sizes.agg(largest, minority_count).filter("strays > 0"),
        "mixed-buckets",
    )
    unresolved = size_aware_join(
        members, mixed_buckets, ["bucket"], spread_by=["doc_id"]
    )
    return materialize(
        unresolved.withColumn("stray", expr("component != largest")), "contested"
    )


def _within_reach(
    unresolved: DataFrame, candidates: DataFrame, settings: _Settings
) -> DataFrame:
    """Keep members that could still match a document of another component in their bucket.

    A shingle found in only one of these components is `private` and lowers the similarity of every
    such pair. The upper bound assumes that a document shares all its other shingles with the bucket
    member that has the fewest private ones. In any similar pair, at least one document is
    `central`: it would also meet the threshold against a document with as many private shingles as
    its own. If a bucket has fewer central than `stray` documents, they are flagged `stray` instead.
    """

    def hash_shingles(block: Block) -> list:
        sets = build_shingle_sets(block, settings.shingle_words)
        return [
            pa.ListArray.from_arrays(
                sets.bounds, sets.hash_of_id[sets.ids].view(np.int64)
            )
        ]

    texts = (
        unresolved.select("doc_id", "component").distinct().join(candidates, "doc_id")
    )
    shingle = explode(
        map_text_blocks("text", hash_shingles, "all array<long>")["all"]
    ).alias("shingle")
    version = xxhash64("text").alias("version")
    shingles = materialize(
        texts.select("doc_id", "component", version, shingle), "shingles"
    )
    shared_shingles = find_duplicate_keys(shingles, "shingle", "component")
    counts = (
        size_aware_join(shingles, shared_shingles, ["shingle"], "left", ["doc_id"])
        .groupBy("doc_id", "version")
        .agg(
            count("first_id").alias("common"),
            expr("count_if(first_id IS NULL) AS private"),
        )
        .groupBy("doc_id")
        .agg(F.max("common").alias("common"), F.min("private").alias("private"))
    )

    def can_meet_threshold(private_col: str) -> Column:
        return expr(
            f"100 * common >= {settings.min_percent} * (common + private + {private_col})"
        )

    counts = counts.withColumn("central", can_meet_threshold("private"))
    with_counts = materialize(unresolved.join(counts, "doc_id"), "private-counts")
    bucket_stats = with_counts.groupBy("bucket").agg(
        F.min("private").alias("fewest"), count_if("central").alias("centrals")
    )
    return (
        size_aware_join(with_counts, bucket_stats, ["bucket"], spread_by=["doc_id"])
        .filter(can_meet_threshold("fewest"))
        .withColumn("stray", expr("if(centrals < strays, central, stray)"))
        .select(unresolved.columns)
    )


def _prefilter_block_probes(
    members: DataFrame, candidates: DataFrame, settings: _Settings
) -> DataFrame:
    """Return the `_build_block_probes` rows that may yield an edge, comparing bitmaps, not texts."""
    summarise = partial(sizes_and_bitmaps, width=settings.shingle_words)
    documents = (
        members.selectExpr("doc_id", "block AS home")
        .distinct()
        .join(candidates, "doc_id")
    )
    summary = map_text_blocks("text", summarise, "size long, bitmap binary").alias(
        "summary"
    )
    bitmaps = materialize(
        documents.select("doc_id", "home", "family", summary), "bitmaps"
    )
    weighted = bitmaps.withColumn(
        "weight", length("summary.bitmap") + _BITMAP_ROW_BYTES
    )
    parts = _assign_group_parts(weighted, ["family"], settings.block_bytes)
    assignments = parts.select(
        "doc_id", xxhash64("family", "part").alias("block")
    ).distinct()
    reassigned = size_aware_join(
        members.drop("block"), materialize(assignments, "placed"), ["doc_id"]
    )
    probes = _build_block_probes(reassigned).join(bitmaps, "doc_id")

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        sizes, source_blocks, *group_keys = (
            tile[n].to_numpy() for n in ("size", "home", "component", "block")
        )
        group_keys = group_keys[:1] if tile["low"][0] == tile["high"][0] else group_keys
        matches = find_similarity_candidates(
            sizes, tile["bitmap"].to_pylist(), settings.min_percent, *group_keys
        )
        pairs = [
            (row, target)
            for row, matched_rows in matches
            for target in np.unique(source_blocks[matched_rows])
        ]
        rows, target_blocks = np.array(pairs, np.int64).reshape(-1, 2).T
        probe_docs = tile.select(["doc_id", "component", "home"]).take(rows)
        return probe_docs.append_column("host", pa.array(target_blocks))

    filtered_probes = (
        _probes_to_tiles(probes, col("block"), col("host"), "home", "summary.*")
        .groupBy("low", "high")
        .applyInArrow(
            prefilter_tile, "doc_id long, component long, home long, host long"
        )
    )
    return materialize(
        filtered_probes.withColumnRenamed("home", "block").distinct(), "visits"
    )


def _build_block_probes(members: DataFrame) -> DataFrame:
    """Return the target blocks (`host`) needed to compare each `stray` row with its whole bucket.

    A document is sent only to blocks that contain the other side of such a comparison.
    """
    targets = members.groupBy("bucket", col("block").alias("host"))
    targets = materialize(
        targets.agg(F.max("stray").alias("hosts_stray")), "bucket-blocks"
    )
    minority_targets = targets.filter("hosts_stray")
    probes = size_aware_join(
        members.filter("stray"), targets, ["bucket"], spread_by=["doc_id"]
    ).union(
        size_aware_join(
            members.filter("NOT stray"),
            minority_targets,
            ["bucket"],
            spread_by=["doc_id"],
        )
    )
    # Repartition by doc_id so that deduplication and the downstream join share one shuffle.
    return (
        probes.select("doc_id", "component", "block", "host")
        .repartition("doc_id")
        .distinct()
    )


def _probes_to_tiles(
    probes: DataFrame, block: Column, target: Column, *extra_cols: str
) -> DataFrame:
    low = least(block, target).alias("low")
    high = greatest(block, target).alias("high")
    return probes.select(
        low, high, block.alias("block"), "doc_id", "component", *extra_cols
    )


def _link_tiles(tiles: DataFrame, settings: _Settings) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        before = tile["component"].to_numpy()
        after = _merge_similar(tile, settings.shingle_words, settings.min_percent)
        return pa.table({"a": before[before != after], "b": after[before != after]})

    edges = tiles.groupBy("low", "high").applyInArrow(link_tile, "a long, b long")
    # Materialize the edges, or the next step would need a second Python worker in the same task.
    return materialize(edges, "links")


def _merge_similar(tile: pa.Table, width: int, min_percent: int) -> np.ndarray:
    """Return component labels after merging matches across a tile's two blocks, or within one."""
    components = tile["component"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    is_single_block = tile["low"][0] == tile["high"][0]
    sets = build_shingle_sets(Block.of(tile["text"].combine_chunks()), width)
    sizes = np.diff(sets.bounds)
    registers = compute_sketches(sets)
    bands = registers.view(np.int64)
    in_current_set = np.zeros(len(sets.hash_of_id), bool)

    for row in range(1, len(components)):
        is_comparable = (blocks[:row] != blocks[row]) | is_single_block
        candidates = np.flatnonzero(
            is_comparable & (components[:row] != components[row])
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        shingle_ids = sets.ids[sets.bounds[row] : sets.bounds[row + 1]]
        size = sizes[row]
        may_match = may_reach_threshold(
            registers[row],
            size,
            registers[candidates],
            sizes[candidates],
            min_percent / 100,
        )
        candidates, in_current_set[shingle_ids], batch_size = (
            candidates[may_match],
            True,
            1,
        )
        # One edge to a component is enough, so verify candidates in batches of increasing size.
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            is_shared = in_current_set[
                sets.ids[concat_ranges(sets.bounds[batch], sizes[batch])]
            ]
            overlap = sums(is_shared, lengths_to_offsets(sizes[batch]))
            matches = batch[
                100 * overlap >= min_percent * (size + sizes[batch] - overlap)
            ]
            components[np.isin(components, components[matches])] = components[row]
            candidates = candidates[components[candidates] != components[row]]
        in_current_set[shingle_ids] = False
    return components
