"""An exact self-join of texts on the Jaccard similarity of their word shingles, reduced to connected components.

1. Prune texts with at least as many unshared segments as units to allocate; they cannot match. This drops most texts.
2. Build an inverted index of the remaining segments and their one-deletion neighbourhoods (see ``pigeonholes``).
3. Allocate each text's units to the segments with the shortest posting lists, and probe only those lists.
4. Verify each text against one *hub* from its lists. Texts that match the same hub are already connected, so a large
   cluster of near-duplicates costs one comparison per text. All other candidates are verified in blocks.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftleft,
    some,
    struct,
    unhex,
    when,
    xxhash64,
)

from gaugewell.llm.batches import (
    Columns,
    apply_to_slices,
    map_batches,
    map_slices,
    sanitize_text,
)
from gaugewell.llm.pigeonholes import (
    FILLED_SEGMENTS_SCHEMA,
    INDEX_ENTRIES_SCHEMA,
    BAND_REQUIREMENTS_SCHEMA,
    PigeonholeScheme,
)
from gaugewell.llm.steps import split_groups_into_blocks, materialize_and_clean_shuffle
from gaugewell.operators.components import connected_components
from gaugewell.operators.joins import FEW_SALTS, lookup_join, salted_join

BLOCK_TEXTS = 256

_BLOCK_BYTES = 512 * 1024
# Two blocks must fit in one batch slice.
_MAX_BLOCK_TEXTS = 1024
# A set id's high bits encode how much of the set is unshared, so a posting list's lowest id is its most typical member.
_RARITY_LEVELS = 127
_RARITY_SHIFT = 56


def _find_candidate_texts(
    texts: DataFrame, text_stats: DataFrame, scheme: PigeonholeScheme
) -> DataFrame:
    """Return the ``fingerprint`` and ``oddness`` (unshared segments per unit) of the texts that cannot be pruned."""
    unshared_counts = (
        map_slices(
            texts.select("fingerprint", "text"),
            scheme.filled_segments,
            FILLED_SEGMENTS_SCHEMA,
        )
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .count()
    )
    return (
        text_stats.select("fingerprint", inline("needs"))
        .distinct()
        .withColumn("owner", col("fingerprint").bitwiseXOR(col("band")))
        .join(unshared_counts, "owner", "left")
        .groupBy("fingerprint")
        .agg(F.min(coalesce("count", lit(0)) / col("units")).alias("oddness"))
        .filter(col("oddness") < 1)
    )


def _distinct_shingle_sets(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    rarity_level = floor(col("oddness") * _RARITY_LEVELS)
    return (
        lookup_join(texts, candidates, ["fingerprint"])
        .groupBy("digest", "text", "oddness")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn(
            "set_id",
            shiftleft(rarity_level, _RARITY_SHIFT) + monotonically_increasing_id(),
        )
    )


def _find_shared_index_entries(sets: DataFrame, scheme: PigeonholeScheme) -> DataFrame:
    """Return the index entries that match another entry, with their signature's two posting list lengths and hub."""
    entries = map_slices(
        sets.select("set_id", "text"), scheme.index_entries, INDEX_ENTRIES_SCHEMA
    )
    posting_stats = entries.groupBy("signature").agg(
        count_if(~col("deleted")).alias("n_whole"),
        count_if("deleted").alias("n_deleted"),
        F.min("set_id").alias("hub"),
    )
    shared_signatures = posting_stats.filter(
        (col("n_whole") > 0) & (col("n_whole") + col("n_deleted") > 1)
    )
    return salted_join(entries, shared_signatures, ["signature"], salts=FEW_SALTS)


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Return the posting lists each set must probe after dropping its most expensive spare units.

    A segment's first unit probes for identical segments. Its second probes for segments that differ by one shingle
    and is only valid together with the first, so it is assigned at least the same cost.
    """
    is_whole = (~col("deleted")).cast("int")

    def build_probe(unit: Column, is_deletion: bool, cost: Column) -> Column:
        return struct(
            unit.alias("unit"), lit(is_deletion).alias("deleted"), cost.alias("cost")
        )

    probes = array(
        build_probe(2 - is_whole, False, col("n_whole") - is_whole),
        build_probe(lit(2), True, col("n_deleted") * is_whole),
    )
    segment_window = Window.partitionBy("set_id", "band", "segment")
    first_cost, second_cost = (
        F.sum(when(col("unit") == n, col("cost")).otherwise(0)).over(segment_window)
        for n in (1, 2)
    )
    cost_desc_window = Window.partitionBy("set_id", "band").orderBy(
        desc("price"), desc("unit"), "segment"
    )
    return (
        entries.repartition("set_id")
        .select(
            "set_id", "band", "segment", "spare", "signature", "hub", inline(probes)
        )
        .withColumn(
            "price",
            when(col("unit") == 1, first_cost).otherwise(
                greatest(first_cost, second_cost)
            ),
        )
        .withColumn("withheld", dense_rank().over(cost_desc_window) <= col("spare"))
        .filter(~col("withheld") & (col("cost") > 0))
        .select("set_id", "signature", "deleted", "hub")
    )


def _find_spanning_edges(
    left: pa.StructArray, right: pa.StructArray, scheme: PigeonholeScheme
) -> Iterator[tuple[int, int]]:
    """Yield edges that connect all similar pairs between two blocks, or within ``left`` if ``right`` is empty.

    Hashes are only a prefilter. Remaining pairs are verified on the actual shingles, or skipped if already connected.
    """
    ids, texts = pa.concat_arrays([left, right]).flatten()

    @cache
    def get_shingles(index: int) -> set[tuple[bytes, ...]]:
        return scheme.shingle_set(texts[index].as_py())

    is_candidate = np.triu(
        (
            scheme.look_similar(texts)
            if len(texts) > 2
            else np.ones((len(texts),) * 2, bool)
        ),
        1,
    )
    if len(right):
        is_candidate[len(left) :] = is_candidate[:, : len(left)] = False
    components = np.arange(len(texts))
    for i in np.flatnonzero(is_candidate.any(axis=1)).tolist():
        for j in np.flatnonzero(
            is_candidate[i] & (components != components[i])
        ).tolist():
            if components[i] != components[j]:
                intersection = len(get_shingles(i) & get_shingles(j))
                union = len(get_shingles(i) | get_shingles(j))
                if 100 * intersection >= scheme.percent * union:
                    components[components == components[j]] = components[i]
                    yield ids[i].as_py(), ids[j].as_py()


def _verify_block_pairs(block_pairs: DataFrame, scheme: PigeonholeScheme) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            blocks = zip(batch["left"], batch["right"])
            edges = [
                edge
                for left, right in blocks
                for edge in _find_spanning_edges(left.values, right.values, scheme)
            ]
            yield {
                "set_id": [src for src, _ in edges],
                "other": [dst for _, dst in edges],
            }

    return map_batches(
        block_pairs.select("left", "right"),
        verify_batches,
        "set_id bigint, other bigint",
    )


def _find_hub_edges(
    hubs: DataFrame, sets: DataFrame, scheme: PigeonholeScheme
) -> DataFrame:
    singletons = sets.select("set_id", array(struct("set_id", "text")))
    spokes = hubs.filter(col("set_id") != col("hub"))
    hub_blocks = singletons.toDF("hub", "right").join(
        spokes.select("hub").distinct(), "hub"
    )
    pairs = salted_join(
        spokes.join(singletons.toDF("set_id", "left"), "set_id"),
        hub_blocks,
        ["hub"],
        salts=FEW_SALTS,
    )
    return _verify_block_pairs(pairs, scheme)


def _find_candidate_cell_pairs(
    cells: DataFrame, probes: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the cell pairs with candidates in both directions, since similar sets always find each other."""
    join_keys = ["signature", "deleted"]
    probe_cells, index_cells = (
        df.join(cells, "set_id").select(*join_keys, "cell").distinct()
        for df in (probes, entries)
    )
    return (
        probe_cells.join(index_cells.withColumnRenamed("cell", "found"), join_keys)
        .filter((col("cell") != col("found")) | (col("cell") < 0))
        .groupBy(
            least("cell", "found").alias("low"), greatest("cell", "found").alias("high")
        )
        .agg(
            (
                some(col("cell") <= col("found")) & some(col("cell") >= col("found"))
            ).alias("mutual")
        )
        .filter("mutual")
        .drop("mutual")
    )


def _find_cells(
    sets: DataFrame, scheme: PigeonholeScheme
) -> tuple[DataFrame, DataFrame]:
    """Return the ``cell`` of each set that has candidates, and the cell pairs (``low``, ``high``) left to compare.

    A hub's *cell* holds the sets that match it. Sets assigned to it that do not match form a cell with a negative id.
    """
    entries = materialize_and_clean_shuffle(_find_shared_index_entries(sets, scheme))
    probes = materialize_and_clean_shuffle(_allocate_probes(entries))
    hubs = probes.groupBy("set_id").agg(F.min("hub").alias("hub"))
    matches_hub = coalesce("other", "set_id") == col("hub")
    cell = when(matches_hub, col("hub")).otherwise(bitwise_not("hub")).alias("cell")
    cells = materialize_and_clean_shuffle(
        hubs.join(_find_hub_edges(hubs, sets, scheme), "set_id", "left").select(
            "set_id", cell
        )
    )
    return cells, materialize_and_clean_shuffle(
        _find_candidate_cell_pairs(cells, probes, entries)
    )


def _build_block_pairs(
    members: DataFrame, cells: DataFrame, cell_pairs: DataFrame, block_texts: int
) -> DataFrame:
    """Split each cell pair's ``members`` into ``left`` and ``right`` blocks. ``right`` is empty for a self-pair."""
    paired_cells = lookup_join(
        cells,
        cell_pairs.select(explode(array("low", "high")).alias("cell")).distinct(),
        ["cell"],
    )
    block_fraction = greatest(
        octet_length("text") / _BLOCK_BYTES, lit(1 / min(block_texts, _MAX_BLOCK_TEXTS))
    )
    blocks = split_groups_into_blocks(
        materialize_and_clean_shuffle(members.join(paired_cells, "set_id")),
        ["cell"],
        block_fraction,
    )
    same_cell = col("low") == col("high")
    same_block = same_cell & (col("part") == col("other_part"))
    return (
        cell_pairs.join(blocks.toDF("low", "part", "left"), "low")
        .join(blocks.toDF("high", "other_part", "right"), "high")
        .filter(~same_cell | (col("part") <= col("other_part")))
        .withColumn("right", when(same_block, array()).otherwise(col("right")))
        .repartition("low", "high", "part", "other_part")
    )


def _find_similarity_edges(
    sets: DataFrame,
    cells: DataFrame,
    cell_pairs: DataFrame,
    scheme: PigeonholeScheme,
    block_texts: int,
) -> DataFrame:
    """Return verified edges that connect every similar pair of ``sets``."""
    block_pairs = _build_block_pairs(
        sets.select("set_id", "text"), cells, cell_pairs, block_texts
    )
    return cells.filter(col("cell") >= 0).union(
        _verify_block_pairs(block_pairs, scheme)
    )


def _count_matches(
    sets: DataFrame,
    cells: DataFrame,
    cell_pairs: DataFrame,
    scheme: PigeonholeScheme,
    block_texts: int,
) -> DataFrame:
    """Return the ``digest`` of each set that has candidates, with its ``matches`` count among rows with other texts."""

    def count_block_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for left, right in (
            blocks for batch in batches for blocks in zip(*batch.columns)
        ):
            ids, texts, copies = pa.concat_arrays([left.values, right.values]).flatten()
            side = (
                np.arange(len(ids)) < len(left) if len(right) else np.arange(len(ids))
            )
            yield {
                "set_id": ids,
                "matches": (scheme.are_similar(texts) & (side[:, None] != side))
                @ copies.to_numpy(),
            }

    self_pairs = cells.filter(col("cell") >= 0).select("cell", "cell").distinct()
    block_pairs = _build_block_pairs(
        sets.select("set_id", "text", "copies"),
        cells,
        cell_pairs.union(self_pairs),
        block_texts,
    )
    partial_counts = map_batches(
        block_pairs.select("left", "right"),
        count_block_matches,
        "set_id bigint, matches bigint",
    )
    totals = partial_counts.groupBy("set_id").agg(F.sum("matches").alias("matches"))
    return totals.join(sets, "set_id").select("digest", "matches")


def _find_representatives(
    text_stats: DataFrame, sets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Map each text's ``digest`` to its cluster representative, ``leader``: the minimum id, ties broken by digest."""
    representative = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("leader")
    roots = connected_components(edges).withColumnRenamed("node", "set_id")
    members = sets.join(roots, "set_id", "left").select(
        "digest", "doc_id", coalesce("root", "set_id").alias("root")
    )
    connected = salted_join(
        members, members.groupBy("root").agg(representative), ["root"], salts=FEW_SALTS
    )
    candidates = (
        text_stats.groupBy("digest")
        .agg(representative)
        .union(connected.select("digest", "leader"))
    )
    return candidates.groupBy("digest").agg(F.min("leader").alias("leader"))


def _text_digest() -> Column:
    return unhex(F.left(sha2(sanitize_text(), 256), lit(32))).alias("digest")


def _assign_clusters(
    documents: DataFrame,
    scheme: PigeonholeScheme,
    block_texts: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``n_shingles`` and ``leader`` (its representative's id and digest)."""
    texts = documents.select("doc_id", sanitize_text().alias("text"), _text_digest())
    texts = texts.withColumn("fingerprint", xxhash64("text"))
    text_stats = texts.withColumn(
        "set", apply_to_slices(col("text"), scheme.needs, BAND_REQUIREMENTS_SCHEMA)
    )
    text_stats = materialize_and_clean_shuffle(
        text_stats.select("doc_id", "digest", "fingerprint", "set.*")
    )
    sets = materialize_and_clean_shuffle(
        _distinct_shingle_sets(
            texts,
            materialize_and_clean_shuffle(
                _find_candidate_texts(texts, text_stats, scheme)
            ),
        )
    )
    cells, cell_pairs = _find_cells(sets, scheme)
    assignments = _find_representatives(
        text_stats,
        sets,
        _find_similarity_edges(sets, cells, cell_pairs, scheme, block_texts),
    )
    if count_links:
        exact_matches = text_stats.select(
            "digest", (col("n_shingles") > 0).cast("bigint").alias("matches")
        )
        matches = exact_matches.union(
            _count_matches(sets, cells, cell_pairs, scheme, block_texts)
        ).groupBy("digest")
        assignments = assignments.join(
            matches.agg(greatest(F.sum("matches") - 1, lit(0)).alias("n_links")),
            "digest",
        )
    rows = salted_join(
        text_stats.select("doc_id", "digest", "n_shingles"),
        assignments,
        ["digest"],
        salts=FEW_SALTS,
    )
    representative_key = struct("leader.doc_id", "leader.digest")
    doc_key = struct("doc_id", "digest")
    return rows.withColumn(
        "leader", when(col("n_shingles") > 0, representative_key).otherwise(doc_key)
    )


def cluster_similar_documents(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_texts: int = BLOCK_TEXTS,
    count_links: bool = False,
) -> DataFrame:
    """Return each ``doc_id`` with its shingle set size, ``n_shingles``, and minimum connected id, ``component_id``.

    Words are split on ASCII whitespace, with A to Z lowercased. Shingles are the distinct ``width``-word n-grams; a
    shorter text is a single shingle. Two texts match if their Jaccard similarity is at least ``percent`` percent.

    ``count_links`` adds ``n_links``, the number of other rows that a row matches directly. This also requires comparing
    texts already known to be connected, so the cost is quadratic in the size of a near-duplicate cluster.

    Returns one row per input row. A text that is null or has no words has an empty set and matches nothing. Rows that
    share an id are still separate documents. Null ids match normally but sort last. Other columns are ignored, and
    empty input gives empty output. The result does not depend on ``block_texts``.
    """
    clustered = _assign_clusters(
        documents, PigeonholeScheme(width, percent), block_texts, count_links
    )
    count_cols = ["n_links"] if count_links else []
    return clustered.select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id"), *count_cols
    )


def deduplicate_similar_documents(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each cluster (see ``cluster_similar_documents``), with all columns.

    Texts without words match nothing, so all are kept. Rows with the same id and text are deduplicated to one, and
    ties between similar texts with the same id are broken by their hashes.
    """
    clustered = _assign_clusters(
        documents, PigeonholeScheme(width, percent), BLOCK_TEXTS
    )
    doc_key = struct("doc_id", "digest")
    key_counts = clustered.groupBy(
        doc_key.alias("identity"), (doc_key == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize_and_clean_shuffle(
        key_counts.filter(~col("leads") | (col("count") > 1))
    )
    rows = documents.select(
        struct("doc_id", _text_digest()).alias("identity"), struct("*").alias("row")
    )
    unique_docs = (
        lookup_join(rows, duplicate_keys, ["identity"], "left")
        .filter(isnull("leads"))
        .select("row.*")
    )
    repeated_representatives = duplicate_keys.filter("leads")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        lookup_join(rows, repeated_representatives, ["identity"])
        .dropDuplicates(["identity"])
        .select("row.*")
    )
