"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import xxhash

from pitchyard.llm.components import connected_components
from pitchyard.llm.near_duplicates import (
    close_pairs,
    drop_near_duplicates,
    fingerprint_links,
    majority_bits,
    near_duplicate_groups,
)


def groups_of(nodes, linked):
    """Smallest member of every node's component, by repeated relabelling."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_majority_bits_of_long_texts():
    numbers = random.Random(1)
    hashes = [numbers.getrandbits(64) & numbers.getrandbits(64) | 5 for _ in range(70_000)]
    hashes += [(1 << 64) - 1] * 35_000
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert majority_bits(hashes) == expected
    assert majority_bits([]) == 0


def test_close_pairs_equal_brute_force():
    numbers = np.random.default_rng(3)
    values = numbers.integers(0, 1 << 16, 90) & 0x0FF3
    groups = np.sort(numbers.integers(0, 4, 90))
    for radius in (0, 1, 2, 3, 5):
        expected = {
            (i, j)
            for i in range(90)
            for j in range(i + 1, 90)
            if groups[i] == groups[j] and int(values[i] ^ values[j]).bit_count() <= radius
        }
        assert set(close_pairs(values, groups, 16, radius)) == expected


def test_links_connect_all_close_fingerprints(spark):
    numbers = random.Random(5)
    marks = {0, -1}
    for _ in range(60):
        mark = numbers.getrandbits(64)
        for _ in range(numbers.randrange(12)):
            marks.add(mark - (1 << 64) if mark >> 63 else mark)
            for _ in range(numbers.choice([1, 2, 2, 3])):
                mark ^= 1 << numbers.randrange(64)
    marks = sorted(marks)
    close = [(a, b) for a in marks for b in marks if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    links = fingerprint_links(spark.createDataFrame([(m,) for m in marks], "fingerprint long")).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links)
    assert groups_of(marks, links) == groups_of(marks, close)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    edges = chain + star + [(5000, 5000), (None, 3), (7, None), (1, 0)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    rows = found.collect()
    assert len(rows) == 301 + 200
    assert len({row["root"] for row in rows if row["node"] <= 300}) == 1
    assert len({row["root"] for row in rows}) == 2
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_groups_of_odd_texts(spark):
    words = [f"w{i}" for i in range(400)]
    edited = [*words[:200], "other", *words[201:]]
    rows = [
        (5, " ".join(words)), (3, "\t".join(words).upper()), (9, " ".join(edited)), (7, None), (8, ""), (2, " \n\x0b"),
        (11, "one two"), (12, "One  TWO"), (13, "Été a b c"), (14, "été a b c"), (5, " ".join(words)), (None, "one two"),
        (20, "long " * 100_000),
    ]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, fingerprint string, component_id int")
    marks = [plain_fingerprint(t) for _, t in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 2]
    roots = groups_of(range(len(rows)), linked)
    smallest = {root: min(rows[i][0] for i in roots if roots[i] == root and rows[i][0] is not None) for root in roots.values()}
    expected = sorted((str(rows[i][0]), marks[i], smallest[roots[i]]) for i in range(len(rows)))
    found = near_duplicate_groups(docs).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"] % (1 << 64), r["component_id"]) for r in found) == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {smallest[root] for root in smallest} | {None}
    assert near_duplicate_groups(docs.limit(0)).count() == 0
