"""Compare the equi-join-based pair-finding operators with a brute-force reference."""

import random
from itertools import combinations, product

from orthoweave.operators.intervals import find_overlapping_pairs
from orthoweave.operators.near_matches import join_within_one_edit
from tests.comparison import assert_same_rows


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_overlapping_pairs_match_brute_force_for_varied_lengths(spark, at_scale):
    rng = random.Random(0)
    spans = [
        (-(2**63), 2**63 - 1),
        (0, 0),
        (0, 0),
        (0, 16),
        (16, 17),
        (9, 3),
        (None, 5),
        (5, None),
    ]
    for _ in range(200):
        start = rng.randint(-3000, 3000) + rng.choice([0, 2**40])
        spans.append((start, start + rng.choice([0, 3, 15, 16, 63, 64, 1000, 2**41])))
    tracks = ["1"] * 8 + rng.choices(["1", "1", "2", None], k=200)
    rows = [(index, tracks[index], *span) for index, span in enumerate(spans)]
    valid_rows = [row for row in rows if None not in row and row[2] <= row[3]]
    expected = [
        (a[0], b[0])
        for a, b in combinations(valid_rows, 2)
        if a[1] == b[1] and max(a[2], b[2]) <= min(a[3], b[3])
    ]

    df = spark.createDataFrame(rows, "id long, track string, start long, stop long")
    pairs = find_overlapping_pairs(df, "id", "track", "start", "stop")
    assert_same_rows(
        pairs.selectExpr("least(id_a, id_b)", "greatest(id_a, id_b)"), expected
    )


def test_fuzzy_join_matches_strings_one_code_point_edit_apart(spark, at_scale):
    texts = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("aé𝒜", repeat=size)
    ]
    long_text = "abc" * 400
    left = [("x", text) for text in [*texts, long_text]]
    right = [
        ("x", text) for text in [*texts[::2], long_text + "z", long_text[:-2] + "cb"]
    ]
    expected = [(a, b) for _, a in left for _, b in right if is_one_edit_apart(a, b)]

    pairs = join_within_one_edit(
        spark.createDataFrame(left, "kind string, a string"),
        "a",
        spark.createDataFrame([*right, ("y", "aa")], "kind string, b string"),
        "b",
        within=["kind"],
    )
    assert (long_text, long_text + "z") in expected
    assert_same_rows(pairs.select("a", "b"), expected)
