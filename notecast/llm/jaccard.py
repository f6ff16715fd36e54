"""Exact Jaccard similarity self-join on word n-grams, using blocked sparse matrix multiplication.

If A is the document-shingle incidence matrix, A times its transpose gives all intersection sizes.
Sets of sizes a and b can be linked at threshold t only if they share at least ``t * max(a, b)``
shingles. This bound prunes nearly all blocks of the product with no false negatives:

1. Overlap filter: drop a row if too many of its shingles occur in no other row.
2. Prefix filter: linked rows share several of their rarest shingles. Rows connected by such
   shingles form a candidate group (``family``), and no link can cross two groups.
3. Length filter: each group is sorted by size bin and split into *tiles* of bounded size. Two tiles
   are multiplied only if their set sizes are close enough. Each product yields link counts and a
   spanning forest.

Only link counting requires all of these products. To find components, overlapping tiles are first
multiplied with themselves. A group that still has several partial components is then re-tiled with
connected rows adjacent, and every block between two partial components is multiplied. Components
remain exact, while the cost of a large cluster of near-duplicates is linear in its size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from notecast.llm.components import connected_components
from notecast.llm.kernels.arrays import (
    to_binary_array,
    slices_by_bytes,
    flatten_bytes,
    run_start_mask,
)
from notecast.llm.kernels.shingles import (
    ShingleSets,
    find_component_roots,
    count_shared_shingles,
    shingle_sets,
)
from notecast.llm.prefix_sums import with_prefix_sums
from notecast.llm.steps import (
    hint_shuffle_hash,
    pack_columns,
    store,
    materialize_and_sum,
    stored_step,
    unpack_columns,
)
from notecast.session import get_shuffle_partitions

TEXT_BYTES_PER_BATCH = 2 << 20
COLUMN_BLOCK_ENTRIES = 1 << 21
MIN_COLUMN_BLOCKS = 64
TILE_ROWS = 1024
SIZE_BINS_PER_DOUBLING = 4
# Rows with more shingles than this occupy multiple slots in a tile.
SHINGLES_PER_SLOT = 512
SIZE_BLOCKS_PER_GROUP = 64
# Each level of overlapping tiles samples one in this many rows from the previous level.
LEVEL_RATIO = 16
# A tile with many partners is first replicated to lanes, to spread the fan-out across tasks.
PARTNERS_PER_LANE = 64


def _add_text_keys(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and add ``text_hash`` and a non-null ``owner`` id."""
    texts = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    return texts.withColumn("owner", coalesce("doc_id", "text_hash"))


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    for batch in batches:
        for chunk in slices_by_bytes(batch["text"], TEXT_BYTES_PER_BATCH):
            yield batch[chunk].drop_columns("text"), shingle_sets(
                batch["text"][chunk], width
            )


def _build_shingle_sets(texts: DataFrame, width: int, with_shingles: bool) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a ``set_key`` digest and optionally ``shingles``."""

    def add_shingle_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, sets in _iter_shingle_batches(batches, width):
            digests = map(xxh3_128_digest, np.split(sets.shingles, sets.offsets[1:-1]))
            batch = batch.append_column("n_shingles", pa.array(sets.sizes))
            batch = batch.append_column("set_key", pa.array(digests, pa.binary()))
            if with_shingles:
                shingle_lists = pa.ListArray.from_arrays(sets.offsets, sets.shingles)
                batch = batch.append_column("shingles", shingle_lists)
            yield batch

    schema = f"{texts.drop('text').schema.toDDL()}, n_shingles long, set_key binary"
    return texts.mapInArrow(
        add_shingle_columns, schema + ", shingles array<long>" * with_shingles
    )


def _count_unshared_shingles(texts: DataFrame, width: int, blocks: int) -> DataFrame:
    """Return ``private``, a lower bound per ``owner`` on shingles that occur in only one row.

    The matrix is shuffled as packed column blocks. Each batch emits a shingle at most twice, which
    is enough to mark it as shared and prevents very frequent shingles from skewing a block.
    """

    def pack_column_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, sets in _iter_shingle_batches(batches, width):
            order = np.argsort(sets.shingles)
            sorted_shingles = sets.shingles[order]
            emit_mask = np.ones(len(order), bool)
            emit_mask[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = False
            shingles = sets.shingles[emit_mask]
            owners = np.repeat(batch["owner"].to_numpy(), sets.sizes)[emit_mask]
            block_ids = ((shingles >> 32) % blocks).astype(np.min_scalar_type(blocks))
            order = np.argsort(block_ids, kind="stable")
            block_starts = np.flatnonzero(run_start_mask(block_ids[order]))
            offsets = np.append(block_starts, len(order))
            # A 32-bit hash collision makes columns look shared, which only retains extra rows.
            columns = to_binary_array(shingles.astype(np.uint32)[order], offsets)
            unique_block_ids = block_ids[order[block_starts]].astype(np.int32)
            packed = [
                unique_block_ids,
                columns,
                to_binary_array(owners[order], offsets),
            ]
            yield pa.record_batch(packed, ["block", "columns", "owners"])

    def count_unshared(block: pa.Table) -> pa.Table:
        columns = flatten_bytes(block["columns"].combine_chunks())[0].view(np.uint32)
        owners = flatten_bytes(block["owners"].combine_chunks())[0].view(np.int64)
        order = np.argsort(columns)
        is_run_start = run_start_mask(columns[order])
        unshared = order[is_run_start & np.append(is_run_start[1:], True)]
        return pa.table(
            list(np.unique(owners[unshared], return_counts=True)), ["owner", "private"]
        )

    return (
        texts.select("owner", "text")
        .mapInArrow(pack_column_blocks, "block int, columns binary, owners binary")
        .groupBy("block")
        .applyInArrow(count_unshared, "owner long, private long")
        .groupBy("owner")
        .agg(F.sum("private").alias("private"))
    )


def _meets_threshold(part: Column, whole: Column, threshold: Fraction) -> Column:
    return part * threshold.denominator >= whole * threshold.numerator


@stored_step
def _select_candidate_nodes(
    texts: DataFrame, members: DataFrame, entries: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return one ``node`` per distinct shingle set with enough shared shingles to be linked."""
    num_blocks = max(entries // COLUMN_BLOCK_ENTRIES, MIN_COLUMN_BLOCKS)
    non_empty = members.filter("n_shingles > 0")
    # Rows with the same owner are kept or filtered out together.
    sizes = non_empty.groupBy("owner").agg(
        F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("least")
    )
    candidate_owners = sizes.join(
        _count_unshared_shingles(texts, width, num_blocks), "owner", "left"
    ).filter(
        _meets_threshold(col("total") - zeroifnull("private"), col("least"), threshold)
    )
    distinct_sets = non_empty.groupBy("set_key").agg(
        F.min("owner").alias("owner"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
    )
    candidate_sets = store(distinct_sets.join(candidate_owners, "owner", "left_semi"))
    candidate_texts = texts.select("owner", "text").join(
        hint_shuffle_hash(candidate_sets), "owner", "left_semi"
    )
    return (
        _build_shingle_sets(candidate_texts, width, True)
        .drop("owner")
        .dropDuplicates(["set_key"])
        .join(candidate_sets.drop("owner"), "set_key")
        .withColumn("node", monotonically_increasing_id())
    )


@stored_step
def _build_candidate_groups(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node``, ``n_shingles`` and ``family`` for each row that passes the prefix filter.

    Two linked rows overlap by more than ``t / 8`` of the larger set size within the rarest
    ``1 - 7 t / 8`` of their shingles. Each can therefore skip ``t / 16`` of its own size, and both
    still connect to the leader (minimum node id) of some shingle. A row skips the leaders it
    overlaps least, so that coincidentally shared phrases do not chain all groups into one.
    """
    entries = rows.select("node", "n_shingles", explode("shingles").alias("shingle"))
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("uses"), F.min("node").alias("leader")
    )
    # Shingles are ordered by frequency, then by leader. Remaining ties do not matter.
    shared_counts = (
        entries.join(store(shingle_stats.filter("uses > 1")), "shingle")
        .groupBy("node", "n_shingles", "uses", "leader")
        .count()
    )
    node_window = Window.partitionBy("node")
    size = col("n_shingles")
    frequency_window = node_window.orderBy(desc("uses"), desc("leader"))
    prefix_edges = store(
        shared_counts.withColumn("remaining", F.sum("count").over(frequency_window))
        .withColumn("in_all", F.sum("count").over(node_window))
        .filter(_meets_threshold(col("in_all"), size, threshold))
        .filter(_meets_threshold(col("remaining"), size, threshold * 7 / 8))
        .groupBy("node", "n_shingles", "leader")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "so_far", F.sum("count").over(node_window.orderBy("count", "leader"))
        )
        .filter(_meets_threshold(col("so_far"), size, threshold / 16))
        .select("node", "n_shingles", "leader")
    )
    roots = connected_components(prefix_edges.select("node", "leader"))
    nodes = prefix_edges.drop("leader").distinct().join(roots, "node", "left")
    return nodes.select("node", "n_shingles", coalesce("root", "node").alias("family"))


def _add_slot_counts(families: DataFrame) -> DataFrame:
    return families.withColumn("places", ceil(col("n_shingles") / SHINGLES_PER_SLOT))


def _add_slot_offsets_by_size(df: DataFrame, key: str, size: Column) -> DataFrame:
    """Add ``places_before`` and ``places_total``, ordering each candidate group by ``size`` bin."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    size_bin = floor(SIZE_BINS_PER_DOUBLING * log2(size))
    block = size_bin * num_partitions + pmod(xxhash64(key), num_partitions)
    return with_prefix_sums(
        df, block, [key], ["places"], ["family"], SIZE_BLOCKS_PER_GROUP
    )


def _assign_tiles(
    df: DataFrame, slot_expr: str, first_partner_expr: str, tile_rows: int
) -> DataFrame:
    """Compute each node's ``tile`` and ``first``/``last`` partner tiles from SQL slot expressions."""
    return df.selectExpr(
        "node",
        "part",
        "family",
        f"({slot_expr}) DIV {tile_rows} AS tile",
        f"({first_partner_expr}) DIV {tile_rows} AS first",
        f"(places_total - 1) DIV {tile_rows} AS last",
    )


def _assign_tiles_by_size(families: DataFrame, tile_rows: int) -> DataFrame:
    """Assign tiles to compare all row pairs in a group, with each row as its own ``part``."""
    with_offsets = _add_slot_offsets_by_size(
        _add_slot_counts(families), "node", col("n_shingles")
    )
    with_offsets = with_offsets.withColumn("part", col("node"))
    return _assign_tiles(with_offsets, "places_before", "places_before", tile_rows)


def _assign_tiles_by_component(members: DataFrame, tile_rows: int) -> DataFrame:
    """Assign tiles to compare each component (``part``) only with later ones in its group."""
    components = members.groupBy("family", "part").agg(
        F.sum("places").alias("places"), F.min("n_shingles").alias("n_shingles")
    )
    # Sort multi-tile components last, since only the left tile of a block is replicated to lanes.
    sort_size = when(col("places") > tile_rows, 1 << 32).otherwise(col("n_shingles"))
    component_offsets = store(_add_slot_offsets_by_size(components, "part", sort_size))
    return _assign_tiles(
        members.select("node", "part").join(component_offsets, "part"),
        "places_before + pmod(xxhash64(node), places)",
        "nullif(places_before + places, places_total)",
        tile_rows,
    )


def _collect_tile(name: str) -> Column:
    """Collect a tile's rows sorted by column ``name``, so the minimum linked id is the root."""
    return sort_array(
        collect_list(struct(col(name).alias("node"), "copies", "shingles"))
    )


def _build_overlapping_tiles(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Build diagonal blocks that connect the dense clusters in ``members``.

    Level 0 hash-partitions all rows of a candidate group into ``tiles`` tiles. Each subsequent level
    samples the previous one and reduces the tile count by the same ratio, down to a single tile.
    """
    uniform_hash = (pmod(xxhash64("node"), 1 << 50) + 1) / (1 << 50)
    ratio = float(LEVEL_RATIO)
    max_level = least(floor(-log(ratio, uniform_hash)), ceil(log(ratio, "tiles")))
    num_tiles = ceil(col("tiles") / F.pow(ratio, "level"))
    return (
        rows.join(members.select("node", "family", "tiles"), "node")
        .withColumn("level", explode(sequence(lit(0), max_level)))
        .withColumn("tile", pmod(xxhash64("node", "level"), num_tiles))
        .repartition(
            get_shuffle_partitions(rows.sparkSession), "family", "level", "tile"
        )
        .groupBy("family", "level", "tile")
        .agg(_collect_tile("node").alias("left"))
        .selectExpr("left", "if(false, left, NULL) AS right")
    )


def _build_tile_pairs(
    rows: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build the ``left`` and ``right`` tiles of each block from the output of ``_assign_tiles``.

    ``right`` is null for diagonal blocks. Rows are identified by their ``part`` id.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    tiles = store(
        rows.join(assignments, "node")
        .groupBy("family", "tile")
        .agg(
            _collect_tile("part").alias("rows"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    partner_sizes = tiles.selectExpr(
        "family", "tile AS other", "smallest AS least", "largest AS most"
    )
    off_diagonal = (
        tiles.withColumn("other", explode(sequence("first", "last")))
        .filter("tile < other")
        .join(partner_sizes, ["family", "other"])
        .filter(
            _meets_threshold(
                least("largest", "most"), greatest("smallest", "least"), threshold
            )
        )
        .groupBy("family", "tile", expr(f"other DIV {PARTNERS_PER_LANE} AS lane"))
        .agg(collect_list("other").alias("others"))
        .join(tiles.selectExpr("family", "tile", "rows AS left"), ["family", "tile"])
        .repartition(num_partitions, "family", "tile", "lane")
        .select("family", "tile", explode("others").alias("other"), "left")
        .join(
            tiles.selectExpr("family", "tile AS other", "rows AS right"),
            ["family", "other"],
        )
    )
    diagonal = tiles.filter("first = tile")
    diagonal = diagonal.selectExpr("family", "tile", "tile AS other", "rows AS left")
    pairs = diagonal.unionByName(off_diagonal, allowMissingColumns=True)
    return pairs.repartition(num_partitions, "family", "tile", "other").select(
        "left", "right"
    )


def _multiply(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Multiply tile pairs to get each linked ``node``'s ``root`` and ``links`` count per block."""

    def unpack_tile(tile: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, ShingleSets]:
        nodes, copies, shingle_lists = tile.values.flatten()
        offsets = shingle_lists.offsets.to_numpy().astype(np.int64)
        sets = ShingleSets(shingle_lists.flatten().to_numpy(), offsets - offsets[0])
        return nodes.to_numpy(), copies.to_numpy(), sets

    def find_block_links(left: pa.ListScalar, right: pa.ListScalar) -> np.ndarray:
        nodes, copies, left_sets = unpack_tile(left)
        right_sets, right_offset = left_sets, 0
        if right.is_valid:
            right_nodes, right_copies, right_sets = unpack_tile(right)
            right_offset = len(nodes)
            nodes = np.append(nodes, right_nodes)
            copies = np.append(copies, right_copies)
        intersection = count_shared_shingles(left_sets, right_sets)
        union = left_sets.sizes[:, None] + right_sets.sizes - intersection
        is_linked = intersection * threshold.denominator >= union * threshold.numerator
        src, dst = np.nonzero(is_linked if right.is_valid else np.triu(is_linked, 1))
        dst += right_offset
        link_counts = np.zeros_like(copies)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        return np.stack(
            [nodes, nodes[find_component_roots(len(nodes), src, dst)], link_counts]
        )[:, link_counts > 0]

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_links = np.hstack(
                list(map(find_block_links, batch["left"], batch["right"]))
            )
            yield pa.record_batch(list(block_links), ["node", "root", "links"])

    return pairs.mapInArrow(multiply_batches, "node long, root long, links long")


def _count_node_links(
    rows: DataFrame, families: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Return each linked ``node`` with its ``links`` count and ``root`` (null for root nodes)."""
    pairs = _build_tile_pairs(
        rows, _assign_tiles_by_size(families, tile_rows), threshold
    )
    block_links = store(_multiply(pairs, threshold))
    link_counts = block_links.groupBy("node").agg(F.sum("links").alias("links"))
    return link_counts.join(
        connected_components(block_links.select("node", "root")), "node", "left"
    )


def _find_component_roots(
    rows: DataFrame, families: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Map each linked ``node`` to its ``root`` using few blocks. Root nodes may be omitted."""
    with_slots = _add_slot_counts(families)
    num_tiles = ceil(F.sum("places") / tile_rows).alias("tiles")
    is_multi_tile = col("tiles") > 1
    tile_counts, num_multi_tile_groups = materialize_and_sum(
        with_slots.groupBy("family").agg(num_tiles), is_multi_tile
    )
    members = with_slots.join(tile_counts, "family")
    forests = _multiply(_build_overlapping_tiles(rows, members), threshold)
    roots = connected_components(forests.select("node", "root"))
    if not num_multi_tile_groups:
        return roots
    members = members.filter(is_multi_tile).join(roots, "node", "left")
    members = members.withColumn("part", coalesce("root", "node"))
    members, num_components = materialize_and_sum(members, isnull("root"))
    if num_components == num_multi_tile_groups:
        return roots
    cross_links = _multiply(
        _build_tile_pairs(
            rows, _assign_tiles_by_component(members, tile_rows), threshold
        ),
        threshold,
    )
    merged = connected_components(cross_links.select("node", "root")).toDF(
        "part", "merged"
    )
    multi_tile_roots = members.join(merged, "part", "left").select(
        "node", coalesce("merged", "part")
    )
    return roots.join(members, "node", "left_anti").union(multi_tile_roots)


@stored_step
def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, tile_rows: int, count_links: bool
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, join results and component key ``group``."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = _add_text_keys(docs)
    members, total_shingles = materialize_and_sum(
        _build_shingle_sets(texts, width, False), col("n_shingles")
    )
    candidates = _select_candidate_nodes(
        texts, members, total_shingles, width, min_similarity
    )
    link_nodes = _count_node_links if count_links else _find_component_roots
    nodes = store(
        candidates.select("node", "set_key", "first_id", "copies")
        .join(
            link_nodes(
                candidates,
                _build_candidate_groups(candidates, min_similarity),
                min_similarity,
                tile_rows,
            ),
            "node",
            "left",
        )
        .withColumn("group", coalesce("root", "node"))
    )
    component_ids = store(
        nodes.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    n_links = zeroifnull("links") + zeroifnull(col("copies") - 1)
    return members.join(nodes.join(component_ids, "group"), "set_key", "left").select(
        "doc_id",
        "text_hash",
        "group",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        *([n_links.alias("n_links")] if count_links else []),
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_rows: int = TILE_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Its shingle set contains the distinct
    n-grams of ``width`` words, or a single shingle of all words if the text is shorter. Two rows are
    linked if the Jaccard similarity of their sets is at least ``threshold``. ``component_id`` is the
    minimum id in the row's connected component, including its own. Counting links is quadratic in
    the size of a cluster of distinct near-duplicates; ``count_links=False`` returns the same
    components without ``n_links``.

    Null, empty or blank text has an empty set and no links. Duplicate rows link to each other.
    Rows with a null id are linked normally, and a component of only such rows has a null id.
    Long texts are never truncated. Empty input returns no rows, other columns are ignored, and
    ``tile_rows`` does not affect the result.
    """
    return _cluster_documents(docs, width, threshold, tile_rows, count_links).drop(
        "text_hash", "group"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``jaccard_join`` component, preserving all columns.

    The row with the minimum id is kept, with nulls ordered last. Rows with identical id and text
    are kept at most once, even if they contain no words.
    """
    key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    clusters = _cluster_documents(docs, width, threshold, TILE_ROWS, False).select(
        "group", key.alias("key")
    )
    canonical_keys = store(clusters.groupBy("group").agg(F.min("key").alias("keeper")))
    cluster_flags = clusters.join(canonical_keys, "group").selectExpr(
        "key", "key != keeper AS dropped"
    )
    drop_flags = cluster_flags.union(
        clusters.filter(isnull("group")).select("key", lit(False))
    )
    duplicate_keys = store(
        drop_flags.groupBy("key", "dropped").count().filter("dropped OR count > 1")
    )
    rows = pack_columns(
        docs, col("doc_id").cast("long"), xxhash64("text").alias("text_hash")
    )
    rows = rows.select("row", key.alias("key"))
    deduplicated = rows.join(duplicate_keys, "key", "left_anti")
    repeated_keys = duplicate_keys.filter("NOT dropped")
    if not repeated_keys.isEmpty():
        # Only exact duplicates have their text sorted, and each task shuffles one row per key.
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        numbered = rows.join(repeated_keys, "key", "left_semi").withColumn(
            "copy", row_number
        )
        deduplicated = deduplicated.unionByName(
            numbered.filter("copy = 1").drop("copy")
        )
    return unpack_columns(deduplicated)
