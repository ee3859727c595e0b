"""The manifest against a plain in-memory tree, on small rows with nulls, repeats and odd names."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from marketlens.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and per digest the siblings on its way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            run = at // 16 * 16
            paths[leaf].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])))
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_manifest_equals_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 16, "a": 17, "Z": 257, "é": 2, "z": 700} | {f"s{i:02}": 1 for i in range(15)}
    rows = [(s, i * 7 % 1009 if i else None, f"text {i % 50}") for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows + rows[-3:], "source string, doc_id long, `top` string").repartition(5)
    table = table.withColumn("leaf", merkle.digest(F.col("source"), F.col("doc_id"), F.col("top")))
    got = merkle.manifest(table, levels=levels).withColumn("folded", merkle.folded(F.col("row.leaf"), F.col("witness"))).collect()
    assert len(got) == len(rows) + 3 and all(r.folded == r.root for r in got)

    def key(r):
        return (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[3])
    want, groups = [], [list(g) for _, g in groupby(sorted(map(tuple, table.collect()), key=key), lambda r: r[0])]
    subtrees = [tree([r[3] for r in g]) for g in groups]
    root, upper = tree([s for s, _ in subtrees])
    for group, (subroot, paths), rest in zip(groups, subtrees, upper):
        want += [(*r, subroot, root, tuple(path + rest)) for r, path in zip(group, paths)]
    found = [(*r.row, r.subroot, r.root, tuple((s.before, s.after) for s in r.witness)) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_digest_tells_nulls_and_lengths_apart(spark):
    row = spark.range(1).select(merkle.digest(F.lit(12), F.lit(None), F.lit("é"), F.lit(""))).first()
    assert row[0] == sha("2:12-2:é0:")


def test_changed_rows_do_not_lead_to_the_root(spark):
    table = spark.range(40).select(F.lit("a").alias("source"), F.col("id").alias("doc_id"), merkle.digest(F.col("id")).alias("leaf"))
    other = merkle.folded(merkle.digest(F.col("row.doc_id") + 1), F.col("witness"))
    assert merkle.manifest(table).where(other == F.col("root")).count() == 0
    assert merkle.manifest(table.limit(0)).count() == 0
