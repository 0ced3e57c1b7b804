"""SimHash near-duplicate clustering, using anchor-point covering to find similar pairs.

The anchors are the codewords of the length-31 Hamming code, which covers all 31-bit values with
radius one. Fingerprints within Hamming distance d differ in at most d // 2 bits in one of their
halves. Each half is therefore replicated to every anchor within 1 + d // 2 bits, so two similar
fingerprints are co-located at the anchor that covers one of them. At distance three a fingerprint
averages 31 replicas across 134 million anchors; one Hamming code over all bits needs about 10,000.

Based on Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce" (2014).
"""

import math
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import or_, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode, expr, struct, xxhash64
from xxhash import xxh64_intdigest

from lienhouse.errors import InvalidInputError
from lienhouse.llm.ordering import array_literal
from lienhouse.llm.tasks import Batches, map_batches, map_bytes, rebatch_by_key
from lienhouse.operators.components import connected_components
from lienhouse.operators.joins import lookup_join
from lienhouse.session import checkpoint

SEED = 42
MAX_DISTANCE = 7

# Skewed anchors are split into tiles of about this many fingerprints.
TILE_SIZE = 1024
# Skewed anchors are detected by sampling, which affects partitioning but never the result.
SAMPLE_ONE_IN = 32
MAX_SPLIT_ANCHORS = 100_000
LINKS_PER_TASK = 500_000

_CODE_LENGTH = 31
_CHECK_BITS = 5
_EDGE_DDL = "node bigint, root bigint"


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    A-Z are lowercased, and each shingle of `shingle_words` consecutive words is joined with spaces
    and hashed with XXH64; a shorter text forms a single shingle. A bit is set if it is set in more
    than half of the hashes, so a null or blank text returns zero.
    """
    if shingle_words < 1:
        raise InvalidInputError("A shingle needs at least one word")
    return map_bytes(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster `(doc_id, text)` rows and return `(doc_id, fingerprint, component_id)`.

    Documents are connected when their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Null and blank texts have
    fingerprint zero and are clustered like any other. Rows that share an id are all returned, each
    grouped by its own text. Rows with a null id are dropped and other columns are ignored. Empty
    input returns an empty result.
    """
    members = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").alias("member"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    return cluster_fingerprints(members, max_distance).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group as defined by `find_near_duplicate_groups`.

    The row with the smallest id is kept; ties within a group are broken arbitrarily.
    """
    row_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    rows = documents.filter("doc_id IS NOT NULL").select(
        row_key.alias("member"), struct("*").alias("row")
    )
    members = rows.select(
        "member", fingerprint("row.text", shingle_words).alias("fingerprint")
    )
    duplicates = checkpoint(
        cluster_fingerprints(members, max_distance)
        .groupBy("member")
        .agg(expr("bool_and(member = leader) AS leads"), expr("count(*) AS repeats"))
        .filter("NOT leads OR repeats > 1")
    )
    flagged = lookup_join(rows, duplicates, ["member"], salt_by=["member"])
    deduplicated = flagged.filter("leads IS NULL")
    if not duplicates.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("leads").dropDuplicates(["member"])
        )
    return deduplicated.select("row.*")


def cluster_fingerprints(members: DataFrame, max_distance: int) -> DataFrame:
    """Add `leader`, the smallest member of the connected component, to `(member, fingerprint)` rows.

    Exact duplicates are connected by their shared fingerprint, so only distinct ones are compared.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise InvalidInputError(
            f"The distance must be between 0 and {MAX_DISTANCE} bits"
        )
    members = checkpoint(members)
    distinct = checkpoint(
        members.groupBy("fingerprint").agg(
            expr("min(member) AS first"), expr("count(*) AS copies")
        )
    )
    roots = _find_component_roots(
        _build_edges(distinct.select("fingerprint"), max_distance)
    )
    duplicates = checkpoint(
        distinct.join(roots, "fingerprint", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    leaders = checkpoint(duplicates.groupBy("root").agg(expr("min(first) AS leader")))
    leader_lookup = lookup_join(duplicates, leaders, ["root"], salt_by=["fingerprint"])
    leader_lookup = checkpoint(leader_lookup.select("fingerprint", "leader"))
    return lookup_join(
        members, leader_lookup, ["fingerprint"], salt_by=["member"]
    ).selectExpr("member", "fingerprint", "coalesce(leader, member) AS leader")


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return `(anchor, fingerprint, covered)` for each anchor near either half of a fingerprint.

    `covered` flags the single anchor per half that lies within the covering radius.
    """
    offsets = array_literal(
        _offsets_by_syndrome(1 + max_distance // 2), "array<array<int>>"
    )
    halves = fingerprints.selectExpr(
        "fingerprint", "explode(array(0, 32)) AS shift"
    ).withColumn(
        "half", expr(f"shiftright(fingerprint, shift) & {2**_CODE_LENGTH - 1}")
    )
    return halves.withColumn("flips", explode(offsets[_syndrome("half")])).selectExpr(
        "shiftleft(CAST(shift AS BIGINT), 32) | (half ^ flips) AS anchor",
        "fingerprint",
        "bit_count(flips) <= 1 AS covered",
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _syndrome(column: str) -> Column:
    """Return the Hamming syndrome, the XOR of the 1-based set bit positions; zero for an anchor."""
    parities = []
    for check_bit in range(_CHECK_BITS):
        mask = sum(
            1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> check_bit & 1
        )
        parities.append(f"shiftleft(bit_count({column} & {mask}) & 1, {check_bit})")
    return expr(" | ".join(parities))


def _offsets_by_syndrome(radius: int) -> list[list[int]]:
    """Return, per syndrome, all XOR masks with at most `radius` set bits that yield an anchor."""
    offsets: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for num_flips in range(radius + 1):
        for bits in combinations(range(_CODE_LENGTH), num_flips):
            syndrome = reduce(xor, (bit + 1 for bit in bits), 0)
            offsets[syndrome].append(reduce(or_, (1 << bit for bit in bits), 0))
    return offsets


def _build_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connected components as all pairs within `max_distance`.

    Comparisons run per cell: an anchor or, for a skewed anchor, a pair of its tiles.
    """
    sample = fingerprints.filter(f"pmod(xxhash64(fingerprint), {SAMPLE_ONE_IN}) = 0")
    skewed_anchors = (
        replicate_to_anchors(sample, max_distance)
        .groupBy("anchor")
        .agg(expr(f"ceil(count(*) * {SAMPLE_ONE_IN} / {TILE_SIZE}) AS tiles"))
        .filter("tiles > 2")
        .orderBy(desc("tiles"), "anchor")
        .limit(MAX_SPLIT_ANCHORS)
    )
    cells = (
        replicate_to_anchors(fingerprints, max_distance)
        .join(broadcast(skewed_anchors), "anchor", "left")
        .withColumn("own", expr("pmod(hash(fingerprint), tiles)"))
        .withColumn("other", expr("explode_outer(sequence(0, tiles - 1))"))
        .withColumn(
            "pair", expr("xxhash64(anchor, least(own, other), greatest(own, other))")
        )
        .selectExpr("nvl2(tiles, pair, anchor) AS cell", "fingerprint", "covered")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return map_batches(
        cells, partial(_compare_in_cells, max_distance=max_distance), _EDGE_DDL
    )


def _compare_in_cells(batches: Batches, max_distance: int) -> Batches:
    """Within each cell, sort covered fingerprints first and compare each with all later ones."""
    for table in rebatch_by_key(batches, "cell"):
        cell_ids = table["cell"].to_numpy()
        is_covered = table["covered"].to_numpy()
        order = np.lexsort((~is_covered, cell_ids))
        values = table["fingerprint"].to_numpy()[order]
        cell_ends = np.searchsorted(cell_ids, cell_ids, side="right")
        left = np.flatnonzero(is_covered[order])
        offset = 1
        pairs = []
        while len(left := left[left + offset < cell_ends[left]]):
            diff_bits = (values[left] ^ values[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(diff_bits) <= max_distance]
            pairs.append(np.stack([values[matches], values[matches + offset]]))
            offset += 1
        yield from _to_star_edges(pairs)


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Return `(fingerprint, root)` for every fingerprint with an edge, including the roots.

    Each task first contracts a bounded subset of the edges, which avoids most global iterations.
    """
    edges = checkpoint(edges)
    coalesced = edges.coalesce(max(math.ceil(edges.count() / LINKS_PER_TASK), 1))
    roots = connected_components(map_batches(coalesced, _contract_edges, _EDGE_DDL))
    return roots.union(roots.selectExpr("root AS node", "root").distinct()).toDF(
        "fingerprint", "root"
    )


def _contract_edges(batches: Batches) -> Batches:
    return _to_star_edges(
        [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches]
    )


def _to_star_edges(pairs: list[np.ndarray]) -> Batches:
    """Reduce pairs to a single edge from each node to the smallest node in its component."""
    if not pairs:
        return
    nodes, edges = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
    is_leaf = nodes[root] != nodes
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[root][is_leaf]})
