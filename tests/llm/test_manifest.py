"""Manifest of odd, repeated and empty tables; the tree itself is compared node by node elsewhere."""

from __future__ import annotations

from skylag.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, tree int"


def test_every_document_leads_to_the_root_and_changed_ones_do_not(spark, odd_rows):
    rows = [(i, None, (None, "", "en")[n % 3], n or None, t, "x", 1) for n, (i, t) in enumerate(odd_rows)]
    docs = spark.createDataFrame(rows * 3, SCHEMA)
    found = manifest.build_manifest(docs, block_levels=2).withColumn(
        "folded", manifest.folded_root("leaf", manifest.F.col("witness"))).collect()
    assert len(found) == len(rows) * 3
    assert {r.folded for r in found} == {r.root for r in found} and len({r.root for r in found}) == 1
    assert {r.lang for r in found} == {None, "", "en"} and len({r.subroot for r in found}) == 3
    changed = manifest.build_manifest(docs.where("doc_id = 4").limit(1)).first()
    assert changed.root not in {r.root for r in found} and changed.witness == []


def test_an_empty_table_has_no_rows(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_stream_of_nodes_joins_as_soon_as_siblings_meet():
    tree = manifest.OpenSubtrees()
    for node in "abcde":
        tree.append(node)
    ab, cd = manifest.join_nodes("a", "b"), manifest.join_nodes("c", "d")
    assert tree.witnesses == [["b", cd], ["a", cd], ["d", ab], ["c", ab], []]
    root = tree.close(3)
    alone = manifest.join_nodes(manifest.join_nodes("e"))
    assert tree.witnesses[4] == ["", "", manifest.join_nodes(ab, cd)]
    assert root == manifest.join_nodes(manifest.join_nodes(ab, cd), alone)
