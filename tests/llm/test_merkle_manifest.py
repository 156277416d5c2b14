"""The manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from entitywatch.llm.merkle_manifest import FANOUT, merkle_manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, leaf string, position string"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars, *_ = row
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some nodes and, for each node, the joined siblings before and after it on every level."""
    ways: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + FANOUT, len(nodes))) for i in range(0, len(nodes), FANOUT)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    ways[i].append(("".join(nodes[run.start : k]), "".join(nodes[k + 1 : run.stop])))
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [sha(*nodes[run.start : run.stop]) for run in runs]
    return nodes[0], ways


def test_equals_plain_trees(spark):
    sizes = {None: 9, "": 1, "a": 70, "b": 8, "é": 2}  # several heights, and a group that is a single leaf
    rows = [
        (1000 * g + i if i else None, None if i % 5 == 0 else f"Text {i % 4} É", lang, "s" if i % 2 else None, i, "x", "y")
        for g, (lang, size) in enumerate(sizes.items())
        for i in range(size)
    ]
    rows += [rows[20]] * 2  # repeated rows are leaves of their own
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA), F.col("n_chars") % 3 == 0).collect()

    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0)):
        groups.setdefault(row[2], []).append(row)
    trees = {lang: tree([leaf(r, r[1]) for r in members]) for lang, members in groups.items()}
    root, tops = tree([subroot for subroot, _ in trees.values()])
    expected = []
    for top, (lang, members) in zip(tops, groups.items()):
        subroot, ways = trees[lang]
        for row, way in zip(members, ways):
            folded = leaf(row, row[1] and row[1].replace("T", "t")) if row[4] % 3 == 0 else leaf(row, row[1])
            for before, after in way + top:
                folded = sha(before, folded, after)
            expected.append((row[0], leaf(row, row[1]), subroot, root, "".join(b + a for b, a in way + top), folded, folded == root))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert 0 < sum(not r["verified"] for r in found) < len(rows)


def test_one_row_and_none(spark):
    one = merkle_manifest(spark.createDataFrame([(1, None, None, None, None, "", "")], SCHEMA)).collect()
    assert [(r["leaf"] == r["subroot"] == r["root"] == r["folded_root"], r["siblings"], r["verified"]) for r in one] == [(True, "", True)]
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
