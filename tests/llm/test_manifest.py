"""Merkle manifest against a tree built node by node."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(*fields):
    return h("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """Root and every leaf's siblings, level by level."""
    paths, homes = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        paths = [p + "".join(nodes[i] for i in range(q - q % 3, min(q - q % 3 + 3, len(nodes))) if i != q) for p, q in zip(paths, homes, strict=True)]
        nodes = [h("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        homes = [q // 3 for q in homes]
    return nodes[0], paths


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], record(*r)))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [tree([record(*r) for r in g]) for g in groups]
    root, upper = tree([t[0] for t in trees])
    return [
        (r[0], record(*r), subroot, root, h(path + up))
        for g, (subroot, paths), up in zip(groups, trees, upper, strict=True)
        for r, path in zip(g, paths, strict=True)
    ]


@pytest.mark.parametrize("block", [9, 729])
def test_equals_a_tree_built_node_by_node(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "DEPTH", {9: 2, 729: 6}[block])
    monkeypatch.setattr(manifest, "BLOCK", block)
    rows = [(i, "hot", f"text {i}\n") for i in range(100)] + [(200 + i, None, None) for i in range(4)]
    rows += [(300, "", ""), (301, "é", "é\n"), (302, "z", None), (303, "Z", "same"), (303, "Z", "same"), (304, "Z", "same")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    df = df.withColumn("leaf", manifest.digest_of("doc_id", "source", "text")).withColumn("path", F.lit("kept")).drop("text")
    got = manifest.prove(df, leaf="leaf", group="source", order="doc_id")
    checked = got.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn("other", manifest.fold(F.sha2("leaf", 256), F.col("proof")))
    rows_got = checked.withColumn("digest", manifest.proof_digest(F.col("proof"))).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.digest) for r in rows_got) == sorted(expected(rows))
    assert all(r.folded == r.root and r.other != r.root and r.path == "kept" for r in rows_got)


def test_lone_record_and_empty_table(spark):
    df = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, leaf string")
    row = manifest.prove(df, "leaf", "source", "doc_id").first()
    assert (row.root, row.subroot, row.proof) == ("x", "x", [])
    assert manifest.prove(df.limit(0), "leaf", "source", "doc_id").count() == 0
