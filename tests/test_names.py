import itertools
import random

from codetrawl.operators.names import near_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, before = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(before[j + 1] + 1, row[j] + 1, before[j] + (x != y)))
    return row[-1]


def test_pairs_equal_comparing_all(spark):
    rng = random.Random(6)
    names = {"", " ", "a", "PYTHON_UDF", "python_udf", " Python_UDF\n", "PYTHON UDF", "é", "É", "ß", "SS", "x" * 3000, "x" * 3001}
    while len(names) < 260:
        name = list(rng.choice(sorted(names))[:12])
        for _ in range(rng.randint(1, 4)):
            name[rng.randint(0, len(name)):rng.randint(0, len(name))] = rng.choices("abé_😀X", k=rng.randint(0, 2))
        names.add("".join(name))
    fold = lambda s: "".join(c.upper() if "a" <= c <= "z" else c for c in s.strip(" \t\r\n"))
    want = {(a, b, edits(fold(a), fold(b)), len(a), len(b)) for a, b in itertools.combinations(sorted(names), 2)
            if abs(len(fold(a)) - len(fold(b))) < 3 and edits(fold(a), fold(b)) <= 2}
    table = spark.createDataFrame([(n, len(n)) for n in names], "name string, mentions int")
    got = near_names(table).collect()
    assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want
    assert near_names(table.limit(0)).count() == 0
