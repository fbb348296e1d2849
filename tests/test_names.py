"""Region names against a comparison of every spelling with every other."""

import os
import random
from collections import Counter, defaultdict

import pytest

from seismiq.operators.names import standard_names
from seismiq.plans import catalog


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def compared(spellings, norm_of):
    weights, names = Counter(), defaultdict(list)
    for name, rows in spellings.items():
        weights[norm_of[name]] += rows
        names[norm_of[name]].append((-rows, name.encode()))
    corrections = {}
    for a, w in weights.items():
        right = [(-v, b.encode()) for b, v in weights.items() if v >= 10 * w and abs(len(a) - len(b)) <= max(len(a), len(b)) // 8
                 and distance(a, b) <= max(len(a), len(b)) // 8]
        if right:
            corrections[a] = min(right)[1].decode()
    found = {}
    for name in spellings:
        end = norm_of[name]
        while end in corrections:
            end = corrections[end]
        found[name] = min(names[end])[1].decode()
    return found


def check(rows):
    spellings = {r.country: r.rows for r in rows}
    assert len(spellings) == len(rows)
    assert {r.country: r.standard_name for r in rows} == compared(spellings, {c: c.strip().lower() for c in spellings})


def test_made_up_misspellings(spark):
    rng, places = random.Random(6), []
    for name, rows in (("Norøy Mountains Ridge", 1200), ("Norøy Mountain Ridges", 110), ("Halvard Rise", 400), ("Short", 300), ("x" * 120 + "abcdefg" * 20, 40)):
        places += [name] * rows
        for _ in range(25):
            letters = list(name)
            for _ in range(rng.randint(1, 1 + len(name) // 8)):
                at = rng.randrange(len(letters))
                rng.choice([lambda: letters.insert(at, rng.choice("aø ")), lambda: letters.pop(at), lambda: letters.__setitem__(at, "q")])()
            places += ["".join(letters)] * rng.choice([1, 1, 3, 12])
    places += [None, "", " ", "halvard rise ", "HALVARD RISE"]
    rows = standard_names(spark.createDataFrame([(p,) for p in places], "place string")).collect()
    check(rows)
    assert len({r.standard_name for r in rows}) < len(rows) * 0.7


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog(spark, data_root, folder):
    check(catalog.standardize_region_names(spark, os.path.join(data_root, folder)).collect())
