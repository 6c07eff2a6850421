import random
import re

import numpy as np
import xxhash

from orderstar.llm import simhash
from orderstar.llm.components import components
from tests.llm.texts import ODD, frame, prose


def print_by_hand(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints, most):
    root = list(range(len(prints)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= most:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_fingerprints_and_components_equal_a_plain_search(spark):
    texts = [*ODD, *(prose(i, 200) for i in range(20)), *(prose(i, 200).replace(".", "", i % 3) for i in range(20)), prose(3, 200), "ÀB c d e F"]
    rows = sorted(simhash.near_duplicates(frame(spark, texts, 100)).collect())
    prints = [print_by_hand(t) for t in texts]
    assert [r.fingerprint % 2**64 for r in rows] == prints
    assert [r.component_id for r in rows] == [100 + g for g in groups_by_hand(prints, 4)]


def test_joining_keeps_earlier_links():
    root = np.array([0, 1, 2, 3, 4, 5, 3])
    simhash.join_up(root, np.array([6, 2, 6, 4]), np.array([2, 1, 4, 0]))
    while (root[root] != root).any():
        root = root[root]
    assert root.tolist() == [0, 0, 0, 0, 0, 5, 0]


def test_every_link_among_many_points(spark):
    draw = random.Random(5)
    points = [draw.getrandbits(64) for _ in range(1500)]
    for _ in range(6):
        points += [p ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 5))) for p in draw.sample(points, 150)]
    dense = draw.getrandbits(64)
    points = list(dict.fromkeys(points + [dense ^ draw.getrandbits(12) for _ in range(900)]))
    signed = [(p - 2**64 if p >> 63 else p,) for p in points]
    for leaf in (10, 50_000):
        found = components(simhash.links(spark.createDataFrame(signed, "fingerprint long"), 4, leaf)).collect()
        root = {r.node % 2**64: r.root % 2**64 for r in found}
        own, expected = {}, groups_by_hand(points, 4)
        for p, group in zip(points, expected):
            own.setdefault(group, set()).add(root.get(p, p))
        assert all(len(roots) == 1 for roots in own.values())
        assert len({r for roots in own.values() for r in roots}) == len(own)


def test_null_ids_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e", 1), (7, "a b c d e", 1), (7, "a b c d e", 2), (None, "x", 3)], "doc_id long, text string, fingerprint int")
    out = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in out) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash.near_duplicates(frame(spark, [])).count() == 0
