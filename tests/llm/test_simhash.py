"""Compare SimHash clustering with a brute-force pairwise reference implementation."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from lienhouse.errors import InvalidInputError
from lienhouse.llm import queries, simhash
from lienhouse.sources.tables import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import read_table_rows, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = (
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    )
    return int("0" + "".join(bits), 2)


def reference_cluster_ids(
    members: list[tuple[int, int]], max_distance: int
) -> list[int]:
    clusters = {fingerprint: {fingerprint} for _, fingerprint in members}
    for left in clusters:
        for right in clusters:
            if (left ^ right).bit_count() <= max_distance and right not in clusters[
                left
            ]:
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        min(i for i, other in members if other in clusters[fingerprint])
        for _, fingerprint in members
    ]


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >> 63)


def test_sample_document_clusters_match_brute_force(spark, sample_tables):
    rows = read_table_rows(sample_tables, "documents")
    members = [(row["doc_id"], reference_fingerprint(row["text"])) for row in rows]
    cluster_ids = reference_cluster_ids(members, 3)
    assert len(set(cluster_ids)) < len(members)
    assert collect_tuples(queries.simhash_groups(spark, sample_tables)) == sorted(
        (i, f"{fingerprint:016x}", cluster_id)
        for (i, fingerprint), cluster_id in zip(members, cluster_ids, strict=True)
    )


def test_handles_edge_cases_and_duplicate_rows(spark):
    long_text = prose(1, 70_000)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a b c d", "ONE", long_text, long_text + " more"], -3
        )
    ]
    rows += [
        (50, "Same words here"),
        (50, "Same words here"),
        (50, "another text altogether"),
    ]
    members = [(i, reference_fingerprint(text)) for i, text in rows]
    docs_df = documents(
        spark, [*rows, (None, "no id")], ["fingerprint", "member", "component_id"]
    )
    assert collect_tuples(simhash.find_near_duplicate_groups(docs_df)) == sorted(
        (i, to_signed_int64(fingerprint), cluster_id)
        for (i, fingerprint), cluster_id in zip(
            members, reference_cluster_ids(members, 3), strict=True
        )
    )


@pytest.mark.parametrize("distance", [3, 4])
def test_transitive_chains_and_skewed_anchors_match_brute_force(
    spark, as_if_large, small_batches, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 16)
    monkeypatch.setattr(simhash, "SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 500)
    rng = random.Random(distance)

    def flip_bits(value: int, count: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    centre = rng.getrandbits(64)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(400):
        fingerprints.append(
            flip_bits(fingerprints[-1], distance + (rng.random() < 0.3))
        )
    fingerprints += [flip_bits(centre, 6, bit_width=24) for _ in range(150)] + [
        centre
    ] * 200
    members = list(
        zip(rng.sample(range(10_000), len(fingerprints)), fingerprints, strict=True)
    )
    fingerprints_df = create_small_dataframe(
        spark,
        [(i, to_signed_int64(v)) for i, v in members],
        "member long, fingerprint long",
    )
    assert collect_tuples(
        simhash.cluster_fingerprints(fingerprints_df, distance), "member", "leader"
    ) == sorted(
        zip(
            (i for i, _ in members),
            reference_cluster_ids(members, distance),
            strict=True,
        )
    )


def test_each_fingerprint_half_has_one_covering_anchor_and_at_most_sixteen_replicas(
    spark,
):
    fingerprints_df = spark.range(300).selectExpr("xxhash64(id) AS fingerprint")
    replicas = simhash.replicate_to_anchors(fingerprints_df, 3).collect()
    halves = [(row.fingerprint, row.anchor >> 32, row.covered) for row in replicas]
    assert set(Counter(half[:2] for half in halves).values()) == {1, 16}
    assert list(Counter(half for half in halves if half[2]).values()) == [1] * 600


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text, other_text = prose(1, 3000), prose(2, 40)
    rows = [
        (5, text),
        (3, text + " end"),
        (9, text),
        (7, other_text),
        (7, other_text),
        (1, None),
        (2, ""),
    ]
    docs_df = documents(
        spark, [*rows, (9, "same id"), (None, "no id")], ["row", "member", "leads"]
    )
    expected = [(1, None), (3, text + " end"), (7, other_text), (9, "same id")]
    assert collect_tuples(simhash.drop_near_duplicates(docs_df)) == [
        (*row, "row", "member", "leads") for row in expected
    ]


def test_rejects_invalid_parameters(spark):
    with pytest.raises(InvalidInputError):
        simhash.find_near_duplicate_groups(documents(spark, []), max_distance=8)
    with pytest.raises(InvalidInputError):
        simhash.fingerprint("text", shingle_words=0)
