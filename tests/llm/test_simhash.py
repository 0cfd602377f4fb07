import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_prose
from tests.support import collect_sorted_rows
from tillhouse.llm import simhash
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)

UINT64_MASK = 2**64 - 1


def signed(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[at : at + 3] for at in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    ones = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in ones))


def reference_components(nodes, edges):
    """Each node's set of reachable nodes."""
    found = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        found.update(dict.fromkeys(merged := found[left] | found[right], merged))
    return found


def reference_near_pairs(fingerprints, radius=3):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]


def make_clustered_fingerprints():
    """Chains of near fingerprints, a dense cluster, and strays."""
    draw = random.Random(1)
    found = [0, UINT64_MASK, 2**63, *(draw.getrandbits(64) for _ in range(150))]
    for _ in range(350):
        flipped = draw.sample(range(64), draw.randint(1, 5))
        found.append(draw.choice(found) ^ sum(1 << bit for bit in flipped))
    found += [found[5] ^ draw.getrandbits(14) << 40 for _ in range(250)]
    return list(map(signed, found))


def test_fingerprints_match_brute_force_and_sparks_own_hash(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c a b c",
        generate_prose(1, 300),
        generate_prose(2, 40_000),
    ]
    docs = frame(enumerate(texts), DOCS_SCHEMA).withColumn("bits", fingerprint("text"))
    assert collect_sorted_rows(docs, "doc_id", "bits") == list(
        enumerate(map(plain_fingerprint, texts))
    )
    assert collect_sorted_rows(docs.filter("bits = xxhash64('one two')"), "text") == [
        ("One two",)
    ]


@pytest.mark.parametrize(
    ("radius", "shard_rows"), [(3, 10_000), (3, 16), (0, 16), (5, 100)]
)
def test_links_connect_exactly_what_brute_force_connects(frame, radius, shard_rows):
    fingerprints = make_clustered_fingerprints()
    rows = frame([(bits,) for bits in fingerprints], "fingerprint bigint")
    links = simhash.build_fingerprint_edges(rows, radius, shard_rows).collect()
    assert reference_components(fingerprints, links) == reference_components(
        fingerprints, reference_near_pairs(fingerprints, radius)
    )


def test_tiles_stay_small_and_distant_population_counts_never_meet(frame):
    rows = frame(
        [(bits,) for bits in set(make_clustered_fingerprints())], "fingerprint bigint"
    )
    tiles = simhash.partition_into_tiles(
        rows, simhash.build_shard_masks(rows.count(), 3, 8), shard_rows=8
    )
    assert tiles.agg(F.max(F.size("members"))).first()[0] <= 16
    apart = simhash.find_candidate_tile_pairs(tiles, 3).selectExpr(
        "bit_count(members[0]) - bit_count(visitors[0])"
    )
    assert collect_sorted_rows(apart.distinct()) == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize("size", [0, 10**4, 10**8, 10**9, 10**11])
def test_any_three_differing_bits_leave_one_mask_intact(size):
    masks = simhash.build_shard_masks(size, 3, simhash.ROWS_PER_SHARD)
    assert len(masks) <= 10
    assert all(size >> mask.bit_count() <= simhash.ROWS_PER_SHARD for mask in masks)
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_groups_and_survivors_match_brute_force(frame, many_partitions):
    original = generate_prose(1, 3000)
    texts = [
        *(generate_prose(n, 50) for n in range(2, 12)),
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
    ]
    texts += [f"{original} {generate_prose(n, n)}" for n in range(1, 40, 3)]
    bits = list(map(plain_fingerprint, texts))
    reach = reference_components(bits, reference_near_pairs(bits))
    expected = [
        (n, own, min(map(bits.index, reach[own]))) for n, own in enumerate(bits)
    ]
    docs = frame(enumerate(texts), DOCS_SCHEMA)
    assert max(map(len, reach.values())) > 2
    assert collect_sorted_rows(find_near_duplicate_groups(docs)) == expected
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (n, texts[n]) for n, _, id in expected if n == id
    ]


def test_repeats_null_ids_and_clashing_columns(frame):
    rows = [(None, "a b"), (7, "A B"), (7, "A B"), (7, "other words"), (None, "alone")]
    docs = frame(
        [(*row, 1, 2) for row in rows], f"{DOCS_SCHEMA}, _key int, fingerprint int"
    )
    components = collect_sorted_rows(
        find_near_duplicate_groups(docs), "doc_id", "component_id"
    )
    assert components == [(None, None), (None, 7), (7, 7), (7, 7), (7, 7)]
    kept = [(None, "alone", 1, 2), (7, "A B", 1, 2), (7, "other words", 1, 2)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == kept


def test_an_empty_table(frame):
    assert find_near_duplicate_groups(frame([], DOCS_SCHEMA)).isEmpty()
