"""Fingerprints against plain counting and groups against all pairs."""

import random

import pytest
import xxhash

from curvelab.llm.components import connected_components
from curvelab.llm.near_duplicates import fingerprint_links, near_duplicate_groups, one_per_group


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(items, linked):
    """item -> smallest id over links, by plain search."""
    label = dict(items)
    changed = True
    while changed:
        changed = False
        for a, _ in items:
            for b, _ in items:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("long_list", [2048, 2])
def test_groups(spark, long_list):
    rng = random.Random(5)
    word = lambda: rng.choice(["alpha", "Beta", "gamma", "d", "épsilon", "zeta", "eta", "theta"]) + str(rng.randint(0, 40))
    rows = []
    for base in range(12):
        text = [word() for _ in range(200)]
        for _ in range(6):
            rows.append((len(rows) + 3, " ".join(text)))
            text = [*text]
            text[rng.randrange(200)] = word()
    rows += [(900, None), (2, "   "), (901, "two words"), (902, "TWO\twords"), (903, "x " * 20_000), (3, rows[0][1]), (904, "one")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), long_list=long_list).collect()
    prints = {}
    for i, text in rows:
        prints[plain_fingerprint(text)] = min(i, prints.get(plain_fingerprint(text), i))
    label = smallest_reachable(list(prints.items()), lambda a, b: (a ^ b).bit_count() <= 2)
    want = sorted((i, f"{plain_fingerprint(t):016x}", label[plain_fingerprint(t)]) for i, t in rows)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == want
    assert len({r.component_id for r in got}) < len(prints)


@pytest.mark.parametrize("bits", [0, 1, 2])
@pytest.mark.parametrize("long_list", [2048, 1])
def test_links_connect_what_is_near(spark, bits, long_list):
    rng = random.Random(bits)
    base = [rng.getrandbits(64) for _ in range(10)]
    values = sorted({b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(12)})
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint bigint")
    found = {r.node: r.component for r in connected_components(fingerprint_links(prints, bits, long_list)).collect()}
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= bits
    label = smallest_reachable([(signed(v), signed(v)) for v in values], near)
    assert {signed(v): found.get(signed(v), signed(v)) for v in values} == label


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 100), (7, 3), (200, 199)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {200: 199}


def test_one_document_of_each_group_stays(spark):
    rows = [
        (5, "a b c d", 1), (2, "a b c d", 2), (2, "a b c d", 2), (None, "a b c d", 3), (None, "q r s t u", 4), (None, "Q r s t u", 4),
        (None, "v w x y z", 5), (9, "other words in here", 6), (9, "and quite different ones", 7), (10, None, 8), (11, "", 9),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fingerprint for r in kept.collect()) == [2, 4, 5, 6, 7, 8]
    assert one_per_group(docs.where("false")).collect() == []
    assert near_duplicate_groups(docs.where("false")).collect() == []
