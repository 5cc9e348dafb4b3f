"""Test near-duplicate text detection against a brute-force pairwise comparison."""

import random
from functools import cache
from itertools import combinations

from courtledger.operators.frames import create_small_dataframe
from courtledger.operators.similarity import near_duplicates
from tests.support import assert_rows_equal


@cache
def within(a: str, b: str, max_edits: int) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and max_edits):
        return max(len(a), len(b)) <= max_edits
    return any(
        within(x, y, max_edits - 1) for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def misspell(text: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        position = rng.randrange(len(text) + 1)
        inserted, n_deleted = rng.choice([("\U0001f3be", 0), ("", 1), ("ø", 1)])
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def test_finds_exactly_the_pairs_within_two_edits(spark):
    rng = random.Random(9)
    rows = []
    blocking_keys = ["crowded"] * 19 + ["sparse"]
    for length in (0, 1, 3, 9, 29, 30, 31, 32, 33, 34, 35, 47, 400):
        for _ in range(3):
            text = "".join(rng.choices("abcdé ", k=length))
            variants = [
                misspell(text, edits, rng) for edits in (0, 0, 1, 1, *[2] * 12, 3)
            ]
            rows += [
                (rng.randrange(500), variant, rng.choice(blocking_keys))
                for variant in variants
            ]

    expected: dict = {}
    for (id_a, a, block_a), (id_b, b, block_b) in combinations(sorted(rows), 2):
        if (
            id_a != id_b
            and block_a == block_b
            and abs(len(a) - len(b)) <= 2
            and within(a, b, 2)
        ):
            distance = min(edits for edits in range(3) if within(a, b, edits))
            expected[id_a, id_b] = min(distance, expected.get((id_a, id_b), 2))

    rows += [
        (None, "a", "sparse"),
        (900, None, "sparse"),
        (901, "a", None),
        (902, "a", None),
    ]
    df = create_small_dataframe(spark, rows, "id int, name string, country string")
    pairs_df = near_duplicates(df, "id", "name", ["country"])
    assert_rows_equal(
        pairs_df, [(*pair, distance) for pair, distance in expected.items()]
    )
