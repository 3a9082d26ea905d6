"""The dataset manifest against a tree that plain Python builds."""

from __future__ import annotations

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from fieldpulse.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + fanout])) for i in range(0, len(levels[-1]), fanout)])
    return levels


def proof(levels: list[list[str]], i: int, fanout: int) -> list[tuple[str, str]]:
    steps = []
    for level in levels[:-1]:
        first = i - i % fanout
        steps.append(("".join(level[first:i]), "".join(level[i + 1 : first + fanout])))
        i //= fanout
    return steps


def expected(rows: list[tuple], fanout: int) -> collections.Counter:
    """(id, leaf, proof, subroot, root) of rows (id, group, leaf)."""
    groups = collections.defaultdict(list)
    for id_, group, leaf in rows:
        groups[group].append((id_, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf in sorted(groups[g])], fanout) for g in names}
    top = tree([trees[g][-1][0] for g in names], fanout)
    return collections.Counter(
        (id_, leaf, tuple(proof(trees[g], i, fanout) + proof(top, k, fanout)), trees[g][-1][0], top[-1][0])
        for k, g in enumerate(names)
        for i, (id_, leaf) in enumerate(sorted(groups[g]))
    )


def test_row_digest_tells_nulls_and_column_borders_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")], "x string, y string")
    found = [r[0] for r in rows.select(merkle.row_digest("x", "y")).collect()]
    assert found == [digest(t) for t in ("2:ab1:c", "1:a2:bc", "-1:-", "1:--", "2:é0:")]


@pytest.mark.parametrize(("fanout", "block"), [(2, 8), (3, 256)])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    sizes = {"wheat": 83, None: 7, "Rye": 1, "ähre": 2, "": 9, "oats": 16}
    rows = [(k, group, digest(f"{group}{k}")) for group, n in sizes.items() for k in range(n)]
    rows += [(3, "wheat", digest("wheat3")), (3, "wheat", digest("other")), (3, "wheat", digest("wheat3"))]  # repeated rows and ids
    leaves = spark.createDataFrame([(*r, "x", 1.5) for r in rows], "id long, name string, leaf string, steps string, root double")
    found = merkle.manifest(leaves, "name", "id", fanout=fanout)
    assert found.columns == ["id", "name", "leaf", "steps", "proof", "subroot", "root"]
    got = collections.Counter((r["id"], r["leaf"], tuple(map(tuple, r["proof"])), r["subroot"], r["root"]) for r in found.collect())
    assert got == expected(rows, fanout)
    assert found.where((merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")) | (F.col("steps") != "x")).isEmpty()
    assert found.where(merkle.fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).isEmpty()


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(None, None, digest("only"))], "id long, name string, leaf string")
    assert [tuple(r) for r in merkle.manifest(one, "name", "id").collect()] == [(None, None, digest("only"), [], digest("only"), digest("only"))]
    assert merkle.manifest(one.limit(0), "name", "id").count() == 0
