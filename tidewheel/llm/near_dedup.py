"""MinHash near-duplicate detection using an inverted index join on signature coordinates.

1. Compute a signature of ``K`` coordinates for each text. Texts with identical shingle sets collapse into one node.
2. Index each node by its ``K`` coordinate-value pairs and compute the length of each posting list.
3. Apply prefix filtering: two nodes that collide in ``T`` lists must share a list in their prefixes, the ``K - T + 1``
   shortest lists of each. Only prefix lists generate candidates. Long lists, caused by boilerplate, are only probed.
4. Verify pairs with at least ``T`` collisions against their full shingle sets.

Near-duplicates co-occur in dozens of lists, so heavily overlapping lists are joined as one *family*. A family too large
for one task is split into blocks, and each block is self-joined first. This connects a large group of near-duplicates
in linear time. Only members that are still disconnected are then compared across blocks, so no size cap is needed and
no edge is lost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.hashing import row_hash
from tidewheel.llm.batches import (
    Batches,
    Columns,
    binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
    iter_group_batches,
    sanitize_text,
    with_computed_columns,
)
from tidewheel.llm.components import connected_components
from tidewheel.llm.layout import broadcast_if_small
from tidewheel.llm.lookups import SkewSalts, look_up
from tidewheel.llm.minhash import (
    COORDINATE_BITS,
    ELSEWHERE,
    HERE,
    NOT_POSTED,
    MinHashSettings,
    filter_colliding_pairs,
    verify_candidate_pairs,
    shingle_sets,
    compute_signatures,
)
from tidewheel.operators.ranking import first_per_key
from tidewheel.session import materialize, get_default_task_count

BLOCK_NODES = 256
BLOCK_SHINGLES = 2_000_000
COORDINATE_MASK = (1 << COORDINATE_BITS) - 1


def find_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_hash`` (a hash of the id and text) per row.
    ``component_id`` is the smallest id in the component, and ``kept`` is true when it equals the row's id.

    Words are compared with A-Z lowercased. A text that is null or has no words has no shingles and matches nothing.
    Rows are grouped by text only, so ids may be duplicated or null; ``component_id`` is null only if every id in the
    component is null. Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        row_hash([id_col, text_col]).alias("row_hash"),
        sanitize_text(text_col).alias("text"),
    )
    sketches = materialize(
        _compute_sketches(texts, settings).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "sketches",
    )
    exact_duplicates = broadcast_if_small(_find_exact_duplicates(sketches))
    nodes = (
        sketches.where("n_shingles > 0")
        .join(exact_duplicates, "row", "left_anti")
        .withColumnRenamed("row", "node")
    )
    component_mappings = _InvertedIndexJoin(
        nodes, texts, settings, block_nodes
    ).groups()

    rows = sketches.join(exact_duplicates, "row", "left").withColumn(
        "node", F.coalesce("node", "row")
    )
    rows = _with_group(rows, component_mappings, "row").select(
        "row", "doc_id", "n_shingles", "row_hash", "group"
    )
    group_labels = (
        rows.groupBy("group")
        .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("size"))
        .where("size > 1")
    )
    component_id = F.coalesce("smallest", "doc_id")
    return look_up(
        rows,
        materialize(group_labels, "group-names"),
        "group",
        "row",
        "left",
        size_col="size",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "row_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns, deduplicated by id and text."""
    labeled = find_near_duplicates(docs, settings, id_col, text_col)
    duplicate_keys = (
        labeled.groupBy("doc_id", "row_hash", "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    duplicate_keys = materialize(
        duplicate_keys.toDF("of_id", "of_hash", "kept", "count"), "affected-rows"
    )
    rows = docs.select(id_col, row_hash([id_col, text_col]), F.struct("*")).toDF(
        "id", "hash", "row"
    )
    join_condition = F.expr("id <=> of_id AND hash = of_hash")
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys), join_condition, "left_anti"
    )
    if not duplicate_keys.where("kept").isEmpty():
        duplicate_rows = rows.join(
            broadcast_if_small(duplicate_keys.where("kept")),
            join_condition,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(duplicate_rows, ["id", "hash"], [F.col("row").cast("string")])
        )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(batch, settings.shingle_words)
        shingle_counts = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        entries = compute_signatures(shingles, offsets, settings).ravel()
        return (
            shingle_counts,
            digests,
            list_array(
                entries, lengths_to_offsets(shingle_counts > 0) * settings.coordinates
            ),
        )

    schema = "n_shingles bigint, digest binary, signature array<bigint>"
    return with_computed_columns(texts, F.col("text"), sketch_batch, schema).drop(
        "text"
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each ``row`` that duplicates an earlier row's shingle set to its ``node``, the first row with that set."""
    digests = sketches.where("n_shingles > 0").select("digest", "row")
    canonical_rows = (
        digests.groupBy("digest")
        .agg(F.min("row").alias("node"), F.count("*").alias("size"))
        .where("size > 1")
    )
    duplicates = look_up(
        digests,
        materialize(canonical_rows, "repeated-sets"),
        "digest",
        "row",
        size_col="size",
    )
    return materialize(
        duplicates.where("row != node").select("row", "node"), "exact-copies"
    )


def _with_group(
    df: DataFrame, component_mappings: list[DataFrame], salt_by: str
) -> DataFrame:
    """Add a ``group`` column by resolving each row's node through the component mappings in order."""
    df = df.withColumn("group", F.col("node"))
    for mapping in component_mappings:
        joined = look_up(
            df, mapping.toDF("group", "component"), "group", salt_by, "left"
        )
        df = joined.withColumn("group", F.coalesce("component", "group")).drop(
            "component"
        )
    return df


class _InvertedIndexJoin:
    """Self-joins the nodes in each family of prefix posting lists, one tile at a time.

    A tile is a bounded subset of one family's members. Within a tile, every probe-side member (``probes``) is compared
    with every target-side member (``target``) that has a lower ``rank``.
    """

    def __init__(
        self,
        nodes: DataFrame,
        texts: DataFrame,
        settings: MinHashSettings,
        block_nodes: int,
    ) -> None:
        self._settings = settings
        self._block_nodes = block_nodes
        postings = self._families(self._prefixes(nodes))
        self._postings = self._with_blocks(postings)
        indexed_coordinates = postings.groupBy("node").agg(
            F.flatten(F.collect_list("here")).alias("posted")
        )
        indexed_nodes = nodes.join(
            broadcast_if_small(materialize(indexed_coordinates, "posted")), "node"
        )
        signature_hashes = F.transform("signature", lambda entry: F.hash(entry)).alias(
            "values"
        )
        members = indexed_nodes.select(
            "node", "doc_id", "row_hash", "n_shingles", "posted", signature_hashes
        )
        self._members = materialize(members, "members")
        self._sets = materialize(self._full_sets(texts), "shingle-sets")

    def groups(self) -> list[DataFrame]:
        """Return the component mapping for within-block edges and, if needed, one that merges those across blocks."""
        block_components = connected_components(
            self._links(self._tiles_within_blocks())
        )
        multi_block_postings = self._postings.where("n_blocks > 1")
        if multi_block_postings.isEmpty():
            return [block_components]
        tiles = materialize(
            self._tiles_across_blocks(
                _with_group(multi_block_postings, [block_components], "family")
            ),
            "tiles",
        )
        return (
            [block_components]
            if tiles.isEmpty()
            else [block_components, connected_components(self._links(tiles))]
        )

    def _prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return the postings in each node's prefix, excluding singleton posting lists."""
        min_matches = self._settings.min_matches
        postings = nodes.select("node", F.explode("signature").alias("entry"))
        list_stats = postings.groupBy("entry").agg(
            F.count("*").alias("n"), F.min("node").alias("node")
        )
        # Compute the length of each shared list and the number of singleton lists per node in a single pass.
        counts = list_stats.groupBy(
            F.expr("n > 1 AS is_shared"), F.expr("IF(n > 1, entry, node) AS key")
        )
        counts = materialize(counts.agg(F.sum("n").alias("n")), "list-lengths")
        has_unshared_prefix = ~F.col("is_shared") & (
            F.col("n") > self._settings.coordinates - min_matches
        )
        isolated_nodes = counts.where(has_unshared_prefix).select(
            F.col("key").alias("node")
        )
        list_lengths = counts.where("is_shared").select(
            F.col("key").alias("entry"), "n"
        )

        candidates = nodes.join(broadcast_if_small(isolated_nodes), "node", "left_anti")
        candidates = candidates.select(
            "node", "n_shingles", F.explode("signature").alias("entry")
        )
        shared_postings = look_up(
            candidates, list_lengths, "entry", "node", size_col="n"
        )
        entries_by_length = F.sort_array(F.collect_list(F.struct("n", "entry")))[
            "entry"
        ].alias("entries")
        prefix = F.slice("entries", 1, F.size("entries") - min_matches + 1)
        prefixes = shared_postings.groupBy("node", "n_shingles").agg(entries_by_length)
        n_shared = F.size("entries").alias("n_shared")
        entry = F.explode(prefix).alias("entry")
        return materialize(
            prefixes.select("node", "n_shingles", n_shared, entry), "prefixes"
        )

    def _families(self, postings: DataFrame) -> DataFrame:
        """Return one row per ``family`` and member; ``here`` holds the coordinates of its postings in that family.

        A list's ``anchor`` is its member with the most shared coordinates, which is likely to be in related lists too.
        Lists with the same anchor are merged into one family if that does not increase the number of pairs. Any other
        list with two or more members forms its own family.
        """
        anchor = F.max(F.struct("n_shared", "node"))["node"].alias("anchor")
        list_stats = (
            postings.groupBy("entry")
            .agg(F.count("*").alias("n"), anchor)
            .where("n > 1")
        )
        anchor_members = materialize(
            look_up(
                postings,
                materialize(list_stats, "lists"),
                "entry",
                "node",
                size_col="n",
            )
            .groupBy("anchor", "node", "n_shingles")
            .agg(F.collect_list("entry").alias("entries"), F.sum("n").alias("n_met")),
            "anchored",
        )
        should_merge = F.expr("pow(count(*), 2) <= sum(double(n_met)) AS unites")
        merge_decisions = materialize(
            anchor_members.groupBy("anchor").agg(should_merge, F.count("*").alias("n")),
            "unions",
        )
        unmerged_entries = F.transform("entries", lambda entry: F.array(entry))
        family_entries = F.explode(
            F.when(F.col("unites"), F.array("entries")).otherwise(unmerged_entries)
        )
        members = look_up(
            anchor_members, merge_decisions, "anchor", "node", size_col="n"
        ).withColumn("part", family_entries)
        family = F.expr("IF(unites, anchor, part[0]) AS family")
        coordinates = F.transform("part", _coordinate).alias("here")
        return materialize(
            members.select(family, "anchor", "node", "n_shingles", coordinates),
            "families",
        )

    def _with_blocks(self, postings: DataFrame) -> DataFrame:
        n_blocks = self._blocks_for(F.count("*"), F.sum("n_shingles")).alias("n_blocks")
        family_sizes = postings.groupBy("family").agg(n_blocks, F.count("*").alias("n"))
        large_families = materialize(
            family_sizes.where("n_blocks > 1"), "large-families"
        )
        return (
            look_up(postings, large_families, "family", "node", "left", size_col="n")
            .drop("n")
            .fillna({"n_blocks": 1})
        )

    def _blocks_for(self, n_nodes: Column, n_shingles: Column) -> Column:
        return F.ceil(
            F.greatest(n_nodes / self._block_nodes, n_shingles / BLOCK_SHINGLES)
        )

    def _full_sets(self, texts: DataFrame) -> DataFrame:
        """Recompute shingle sets for the indexed nodes, since storing every set would double the corpus size."""
        member_keys = self._members.select(
            "node", F.col("doc_id").alias("of_id"), F.col("row_hash").alias("of_hash")
        )
        member_texts = texts.join(
            broadcast_if_small(member_keys),
            F.expr("doc_id <=> of_id AND row_hash = of_hash"),
        )
        shingle_words = self._settings.shingle_words
        return with_computed_columns(
            first_per_key(member_texts.select("node", "text"), ["node"], ["node"]),
            F.col("text"),
            lambda batch: [binary_array(*shingle_sets(batch, shingle_words))],
            "shingles binary",
        ).drop("text")

    def _tiles_within_blocks(self) -> DataFrame:
        """Build one tile per block, replicating the family's anchor to each to connect near-duplicates across blocks."""
        all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
        blocks = F.when(F.col("node") == F.col("anchor"), all_blocks).otherwise(
            F.array(_block_id("n_blocks"))
        )
        return self._postings.withColumn("block", F.explode(blocks)).selectExpr(
            "xxhash64(family, block) AS tile",
            "here",
            "node",
            "node AS group",
            "node AS rank",
            "true AS probes",
            "true AS target",
        )

    def _tiles_across_blocks(self, postings: DataFrame) -> DataFrame:
        """Build tiles that pair each member outside its family's largest group with all other family members."""
        group_sizes = postings.groupBy("family", "group").agg(
            F.count("*").alias("n"), F.sum("n_shingles").alias("weight")
        )
        largest_group = F.max(F.struct("n", "weight", "group"))
        n_bands = self._blocks_for(
            F.sum("n") - largest_group["n"], F.sum("weight") - largest_group["weight"]
        )
        family_stats = group_sizes.groupBy("family").agg(
            largest_group["group"].alias("largest"), n_bands.alias("n_bands")
        )
        members = look_up(
            postings,
            materialize(family_stats.where("n_bands > 0"), "divided-families"),
            "family",
            "node",
        )
        members = members.withColumn("rank", F.expr("IF(group = largest, -1, group)"))

        # Assign rows to tiles by hash-partitioning on one axis of the band/block grid and replicating along the other.
        def deal(
            df: DataFrame, partition_axis: str, replication_axis: str, probes: bool
        ) -> DataFrame:
            df = df.withColumn(partition_axis, _block_id(f"n_{partition_axis}s"))
            df = df.withColumn(
                replication_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replication_axis}s") - 1)),
            )
            role_cols = F.lit(probes).alias("probes"), F.lit(not probes).alias("target")
            tile = F.xxhash64("family", "band", "block").alias("tile")
            return df.select(tile, "here", "node", "group", "rank", *role_cols)

        probes = deal(members.where("group != largest"), "band", "block", probes=True)
        return probes.unionByName(deal(members, "block", "band", probes=False))

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return verified edges between groups. Shingle sets are shuffled once per tile, not per candidate pair."""
        settings = self._settings
        salts = SkewSalts(tiles.groupBy("node").count())
        candidates = map_batches(
            _repartition_by_tile(
                salts.join(tiles, self._members.drop("doc_id", "row_hash"), "tile")
            ),
            lambda batches: _count_collisions(batches, settings),
            "tile bigint, node bigint, group bigint, partners array<int>",
        )
        with_shingles = _repartition_by_tile(salts.join(candidates, self._sets, "tile"))
        return map_batches(
            with_shingles,
            lambda batches: _verify_candidates(batches, settings),
            "one bigint, other bigint",
        )


def _coordinate(entry: Column) -> Column:
    return entry.bitwiseAND(COORDINATE_MASK).cast("smallint")


def _block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("family", "node"), F.col(n_blocks_col))


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    # Use a fixed partition count because tiles are compute-heavy relative to their data size.
    return df.repartition(
        get_default_task_count(df.sparkSession), "tile"
    ).sortWithinPartitions("tile", "node")


def _count_collisions(batches: Batches, settings: MinHashSettings) -> Iterator[Columns]:
    """For each tile, yield the nodes in pairs that meet the match threshold, with partners as indices into them."""
    min_matches = settings.min_matches
    for tile in iter_group_batches(batches, "tile"):
        node_ids, group_ids, ranks, sizes, is_probe, is_target = (
            tile[name].to_numpy(zero_copy_only=False)
            for name in ("node", "group", "rank", "n_shingles", "probes", "target")
        )
        size_mask = np.minimum.outer(
            sizes, sizes
        ) + 1 > settings.similarity * np.maximum.outer(sizes, sizes)
        pairs = np.nonzero(
            np.outer(is_probe, is_target) & np.greater.outer(ranks, ranks) & size_mask
        )
        signature_hashes = tile["values"].flatten().to_numpy().reshape(len(tile), -1)
        posting_status = np.full(signature_hashes.shape, NOT_POSTED, np.int8)
        for coordinates, status in ((tile["posted"], ELSEWHERE), (tile["here"], HERE)):
            posting_status[
                offsets_to_segment_ids(coordinates.offsets.to_numpy()),
                coordinates.flatten().to_numpy(),
            ] = status
        probe_idx, target_idx = filter_colliding_pairs(
            signature_hashes, posting_status, *pairs, min_matches
        )
        if len(probe_idx):
            candidate_ids = np.union1d(node_ids[probe_idx], node_ids[target_idx])
            candidate_idx = np.searchsorted(candidate_ids, node_ids)
            n_partners = np.bincount(
                candidate_idx[probe_idx], minlength=len(candidate_ids)
            )
            partners = list_array(
                candidate_idx[target_idx].astype(np.int32),
                lengths_to_offsets(n_partners),
            )
            yield tile["tile"][: len(candidate_ids)], candidate_ids, group_ids[
                np.searchsorted(node_ids, candidate_ids)
            ], partners


def _verify_candidates(
    batches: Batches, settings: MinHashSettings
) -> Iterator[Columns]:
    edges = []
    for tile in iter_group_batches(batches, "tile"):
        shingle_bytes, byte_offsets = get_bytes_and_offsets(tile["shingles"])
        partners = tile["partners"].to_numpy(zero_copy_only=False)
        group_ids = tile["group"].to_numpy()
        edges += verify_candidate_pairs(
            shingle_bytes.view(np.uint64),
            byte_offsets // 8,
            partners,
            group_ids,
            settings.similarity,
        )
    if edges:
        yield list(zip(*edges))
