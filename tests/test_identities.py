"""Similar names against a comparison of all pairs, on names made up for the test."""

from __future__ import annotations

import random
from fundlens.operators.identities import similar_names, supplier_identities
from tests.builders import table


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_no_similar_pair_is_lost(spark):
    rng = random.Random(4)
    names = {"", "a", "ab"}
    for size in (8, 9, 10, 11, 18, 19, 20, 21, 29, 30, 31, 45):
        for _ in range(4):
            name = "".join(rng.choices("abç ", k=size))
            names.add(name)
            for edits in (1, 1, 2, 3, 4, 5):
                other = list(name)
                for _ in range(edits):
                    at = rng.randrange(len(other))
                    other[at : at + rng.randint(0, 1)] = rng.choices("abç ", k=rng.randint(0, 1))
                names.add("".join(other))
    wanted = {(a, b, e) for a in names for b in names if a != b and 10 * (e := _edits(a, b)) <= max(len(a), len(b))}
    got = similar_names(spark.createDataFrame([(n,) for n in names], "name string"))
    rows = [tuple(r) for r in got.collect()]
    assert len(wanted) > 100 and set(rows) == wanted and len(rows) == len(wanted)


def test_ids_and_names_count_each_twin_once(spark):
    names = ["Casa  Azul Buffet", "casa azul buffet", "Casa Azul Bufet", "Foto", "foto", " ", "", "Outra"]
    company = ["A-1", "a1", None, "-", "", None, None, "A 1"]
    person = ["9", "9", "9", None, None, "7", "7", None]
    rows = [{"supplier_id": i, "supplier_name": n, "company_tax_id": c, "person_tax_id": p} for i, (n, c, p) in enumerate(zip(names, company, person, strict=True))]
    got = {r[0]: tuple(r)[2:] for r in supplier_identities(table(spark, "suppliers", rows)).collect()}
    assert got == {
        0: (3, 1, True, 0), 1: (3, 0, True, 0), 2: (2, 0, True, 1), 3: (1, 4, False, 0),
        4: (1, 3, False, 0), 5: (1, 6, True, 0), 6: (1, 5, True, 0), 7: (2, 0, True, _edits("outra", "casa azul buffet")),
    }
