"""Every node of boosted trees against a search over all values of all inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from skylag.operators import boosting
from skylag.operators.boosting import BoostingParams


def _reaches(rows: list[dict], nodes: dict, tree: int, position: int) -> list[dict]:
    """Rows that walk from the root to a node."""
    path, kept = [], rows
    while position > 1:
        path.append((position // 2, position % 2))
        position //= 2
    for parent, right in reversed(path):
        node = nodes[tree, parent]
        kept = [r for r in kept if (r[node.feature] >= node.value) == right]
    return kept


def _best_gain(rows: list[dict], features: list[str], params: BoostingParams) -> float | None:
    def sums(part):
        return sum(r["g"] for r in part), sum(r["h"] for r in part)

    def score(g, h):
        return g * g / (h + params.ridge)

    best = None
    for f in features:
        for value in {r[f] for r in rows}:
            left, right = sums([r for r in rows if r[f] < value]), sums([r for r in rows if r[f] >= value])
            gain = score(*left) + score(*right) - score(*sums(rows))
            if min(left[1], right[1]) >= params.least_hessian and gain >= params.least_gain:
                best = max(gain, best or 0)
    return best


@pytest.mark.parametrize("single", [400, 0])
def test_nodes_take_the_best_allowed_split(spark, monkeypatch, single):
    monkeypatch.setattr(boosting, "SINGLE_BLOCK_ROWS", single)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 120)
    monkeypatch.setattr(boosting, "KEPT_EVERY", 2)
    draw = random.Random(8)
    features, rows = ["a", "b", "c"], []
    for _ in range(400):
        r = {"a": float(draw.randrange(6)), "b": draw.randrange(40) / 7, "c": float(draw.randrange(2))}
        delayed = draw.random() < 0.1 + 0.5 * (r["a"] > 3) * (r["b"] < 3)
        rows.append(r | {"label": float(delayed), "weight": 3.0 if delayed else 1.0, "score": 0.0})
    params = BoostingParams(trees=4, depth=3, learning_rate=0.5, row_share=1.0, feature_share=1.0)
    table = spark.createDataFrame([tuple(r[c] for c in [*features, "label", "weight"]) for r in rows],
                                  "a double, b double, c double, label double, weight double")
    nodes = {(n.tree, n.position): n for n in boosting.grow_trees(table, features, 400, params).collect()}
    for tree in range(params.trees):
        for r in rows:
            p = 1 / (1 + math.exp(-r["score"]))
            r["g"], r["h"] = r["weight"] * (p - r["label"]), r["weight"] * p * (1 - p)
        for (number, position), node in nodes.items():
            if number != tree:
                continue
            here = _reaches(rows, nodes, tree, position)
            gradient, hessian = sum(r["g"] for r in here), sum(r["h"] for r in here)
            assert node.row_count == len(here) > 0
            assert (node.gradient, node.hessian) == pytest.approx((gradient, hessian), abs=1e-6)
            best = _best_gain(here, features, params) if position < 1 << params.depth else None
            if node.feature == "leaf":
                assert best is None or best < params.least_gain + 1e-6
                assert node.value == pytest.approx(-0.5 * gradient / (hessian + 1), abs=1e-6)
                for r in here:
                    r["next"] = r["score"] + node.value
            else:
                low, high = nodes[tree, 2 * position], nodes[tree, 2 * position + 1]
                gain = sum(s * n.gradient ** 2 / (n.hessian + 1) for s, n in ((1, low), (1, high), (-1, node)))
                assert gain == pytest.approx(best, abs=1e-6)
        for r in rows:
            r["score"] = r["next"]


def test_drawn_rows_and_inputs_follow_the_shares(spark):
    rows = [(float(i % 7), float(i % 3), float(i % 11 == 0), 1.0) for i in range(2000)]
    table = spark.createDataFrame(rows, "a double, b double, label double, weight double")
    nodes = boosting.grow_trees(table, ["a", "b"], 2000, BoostingParams(trees=6, feature_share=0.5)).collect()
    for tree in range(6):
        own = [n for n in nodes if n.tree == tree]
        assert 1500 < max(n.row_count for n in own) < 1700
        assert len({n.feature for n in own} - {"leaf"}) <= 1


def test_large_tables_are_spread_over_one_task_a_core(spark):
    rows = spark.range(900).selectExpr("double(id % 7) AS a", "double(id % 2) AS label", "1.0D AS weight")
    edges = boosting.bin_edges(rows, ["a"])
    cores = spark.sparkContext.defaultParallelism
    blocks = boosting._blocks(rows, ["a"], edges, cores, 50)
    params = BoostingParams(depth=2)
    spread = boosting.SpreadBlocks(blocks, params)
    found = spread.sums(boosting.Tree.empty(2), 0, [0], 0)
    assert blocks.getNumPartitions() == cores
    assert sum(blocks.map(lambda block: len(block.label)).collect()) == 900
    assert 600 < found[0, 0, :, 2].sum() < 840
    spread.release()


def test_many_equal_rows_grow_in_one_block(spark, monkeypatch):
    monkeypatch.setattr(boosting, "SINGLE_BLOCK_ROWS", 50)
    monkeypatch.setattr(boosting, "SpreadBlocks", None)
    table = spark.range(2100).selectExpr("double(id % 7) AS a", "double(id % 3 = 0) AS label", "1.0D AS weight")
    for share, least, most in ((1.0, 2100, 2100), (0.8, 1580, 1780)):
        nodes = boosting.grow_trees(table, ["a"], 2100, BoostingParams(trees=2, row_share=share, feature_share=1.0))
        roots = nodes.where("position = 1").collect()
        assert len(roots) == 2 and all(least <= n.row_count <= most for n in roots)


def test_only_the_lighter_side_of_a_split_is_summed():
    draw = np.random.default_rng(5)
    bins = draw.integers(0, 20, (3, 4000)).astype(np.uint8)
    label = (draw.random(4000) < 0.1 + 0.5 * (bins[0] > 15) + 0.2 * (bins[1] > 12)).astype(float)
    ones = np.ones(4000)
    summed = []

    class Counted(boosting.SingleBlock):
        def sums(self, growing, level, inputs, number):
            found = super().sums(growing, level, inputs, number)
            summed.append((level, found[0, ..., 2].sum()))
            return found

    block = boosting.Block(0, bins, label, ones, ones.astype(np.int64), np.zeros(4000))
    params = BoostingParams(trees=2, depth=4, row_share=1.0, feature_share=1.0)
    nodes = list(boosting.grow(Counted(block, params), ["a", "b", "c"], [np.arange(1.0, 20)] * 3, params))
    assert max(level for level, _ in summed) == 3
    assert all(rows == 4000 if level == 0 else rows <= 2000 for level, rows in summed)
    for tree in range(2):
        assert sum(n[4] for n in nodes if n[0] == tree and n[2] == boosting.LEAF) == 4000
