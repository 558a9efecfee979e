"""Boosted trees for a 0/1 label, split by gradient and curvature of the log loss.

Rows that are equal in every input, label and weight gain the same score in
every tree, so they are kept as one with the number of its copies.  Inputs are
binned once, and the rows are kept as blocks of a few bytes a row spread over
the executors.  For each level of a tree, every task sums gradient,
curvature and row count of its blocks by node, input and bin; only these sums are
added up and reach the driver, which picks the splits.  Of two nodes below a
split only the one with fewer rows is summed; the other holds what its parent
has besides.  A row's score is worked out from the trees, so nothing is written
back to the rows, and a lost block is made again from the stored ones.  Few rows are one block, and all trees grow in its task,
which saves a job for every level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.session import cut_lineage

#: Rows of one block when there are several, and most rows of a single one.
BLOCK_ROWS, SINGLE_BLOCK_ROWS = 50_000, 500_000
#: Bins of an input; one with fewer values has a bin for each.
BINS = 256
#: Trees grown before the scores of all rows are kept anew.
KEPT_EVERY = 3
#: Most tasks whose sums go straight to the driver; those of more are added up on the executors first.
DIRECT_SUMS = 48
LEAF = "leaf"
NODES = ("tree int, position int, feature string, value double, row_count long, gradient double, hessian double")


@dataclass(frozen=True)
class BoostingParams:
    """Shape and growth limits of the trees."""

    trees: int = 200
    depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    least_gain: float = 0.1
    least_hessian: float = 3.0
    ridge: float = 1.0
    seed: int = 42


@dataclass
class Block:
    """Binned inputs (one row each), labels, weights, copies and present scores of different training rows."""

    number: int
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    copies: np.ndarray
    score: np.ndarray


@dataclass
class Sample:
    """A block while a tree grows: binned inputs; gradient, curvature and drawn copies; nodes reached so far."""

    bins: np.ndarray
    values: list[np.ndarray]
    at: np.ndarray


@dataclass
class Tree:
    """Nodes by position: compared input (-1 at leaves), last bin of the left side, leaf weight.

    ``summed`` lists the nodes of each level whose rows are summed.
    """

    inputs: np.ndarray
    cuts: np.ndarray
    weights: np.ndarray
    summed: list[list[int]]

    @classmethod
    def empty(cls, depth: int) -> Tree:
        size = 2 << depth
        return cls(np.full(size, -1), np.zeros(size, np.int64), np.zeros(size), [[1]])

    def places(self, bins: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Position of the deepest node that each row reaches, from the nodes ``at`` on if they are known."""
        count = bins.shape[1]
        cells, rows = bins.ravel(), np.arange(count)
        at = np.ones(count, np.int64) if at is None else at
        # Where a row's value in one flat array begins; a leaf leads back to itself.
        starts, inner = np.maximum(self.inputs, 0) * count, self.inputs >= 0
        below = np.where(inner, 2, 1) * np.arange(len(inner))
        cuts = np.where(inner, self.cuts, BINS)
        while inner[at].any():
            at = below[at] + (cells[starts[at] + rows] > cuts[at])
        return at


def bin_edges(rows: DataFrame, features: list[str], bins: int = BINS,
              different: DataFrame | None = None) -> list[np.ndarray]:
    """Ascending values at which a new bin of each input starts.

    Half of them follow the rows and half the distinct values, so common and
    rare values both get bins of their own where there are few.  ``different``
    holds each row at least once, if there is such a table with fewer copies.
    """
    shares = [i / (bins // 2 - 1) for i in range(bins // 2)]
    by_row = rows.agg(*[F.percentile_approx(F.col(f).cast("double"), shares).alias(f) for f in features]).first()
    values = (rows if different is None else different).select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("input"), F.col(f).cast("double").alias("value")) for i, f in enumerate(features)]))
        .alias("v")).select("v.*").distinct()
    by_value = dict(values.groupBy("input").agg(F.percentile_approx("value", shares)).collect())
    return [np.unique([*(by_row[f] or []), *(by_value.get(i) or [])])[1:] for i, f in enumerate(features)]


def gain(gradient: np.ndarray, hessian: np.ndarray, ridge: float) -> np.ndarray:
    """How much a node lowers the loss with its best weight."""
    return gradient ** 2 / (hessian + ridge)


def without(sums: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Sums by input and bin after some rows left; bins without rows are exactly 0."""
    rest = sums - part
    return np.where(rest[..., 2:] > 0, rest, 0.0)


def best_split(sums: np.ndarray, inputs: np.ndarray, params: BoostingParams
               ) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """Input, last left bin and sums of both sides of the allowed split with the highest gain.

    ``sums`` holds gradient, curvature and row count by input and bin.
    """
    left = np.cumsum(sums, axis=1)[:, :-1]
    whole = sums[0].sum(axis=0)
    right = whole - left
    gains = (gain(left[..., 0], left[..., 1], params.ridge) + gain(right[..., 0], right[..., 1], params.ridge)
             - gain(whole[0], whole[1], params.ridge))
    allowed = (np.minimum(left[..., 1], right[..., 1]) >= params.least_hessian) & (gains >= params.least_gain)
    if not allowed.any():
        return None
    row, cut = np.unravel_index(np.where(allowed, gains, -np.inf).argmax(), gains.shape)
    return int(inputs[row]), int(cut), left[row, cut], right[row, cut]


def draw_copies(block: Block, number: int, params: BoostingParams) -> np.ndarray:
    """How many copies of each row are drawn for a tree, each by itself."""
    draw = np.random.default_rng([params.seed, number, block.number])
    drawn = (draw.random(len(block.copies)) < params.row_share).astype(np.int64)
    several = np.flatnonzero(block.copies > 1)
    drawn[several] += draw.binomial(block.copies[several] - 1, params.row_share)
    return drawn


def draw_sample(block: Block, number: int, params: BoostingParams, recent: tuple[Tree, ...] = ()) -> Sample:
    """What the rows add to the sums of their nodes in a tree; those not drawn add nothing."""
    copies = draw_copies(block, number, params).astype(float)
    p = 1 / (1 + np.exp(-advance(block, recent).score))
    weight = block.weight * copies
    return Sample(block.bins, [weight * (p - block.label), weight * p * (1 - p), copies],
                  np.ones(len(copies), np.int64))


def level_sums(sample: Sample, growing: Tree, level: int, inputs: np.ndarray) -> np.ndarray:
    """Gradient, curvature and row count by input, summed node of a level and bin."""
    sample.at, nodes = growing.places(sample.bins, sample.at), growing.summed[level]
    places = np.full(len(growing.inputs), -1)
    places[nodes] = np.arange(len(nodes)) * BINS
    firsts, bins, values = places[sample.at], sample.bins, sample.values
    here = np.flatnonzero(firsts >= 0)
    if len(here) < len(firsts):
        firsts, values = firsts[here], [v[here] for v in values]
    else:
        here = slice(None)
    size, cells = BINS * len(nodes), np.empty_like(firsts)
    found = np.empty((len(inputs), size, 3))
    for row, i in enumerate(inputs):
        np.add(firsts, bins[i][here], out=cells)
        for column, v in enumerate(values):
            found[row, :, column] = np.bincount(cells, v, size)
    return found.reshape(len(inputs), len(nodes), BINS, 3)


def advance(block: Block, trees: Iterable[Tree]) -> Block:
    """The block with the scores that further trees lead to."""
    score = block.score
    for tree in trees:
        score = score + tree.weights[tree.places(block.bins)]
    return replace(block, score=score)


class SingleBlock:
    """All training rows in one task."""

    def __init__(self, block: Block, params: BoostingParams):
        self.block, self.params = block, params

    def sums(self, growing: Tree, level: int, inputs: np.ndarray, number: int) -> np.ndarray:
        if not level:
            self.sample = draw_sample(self.block, number, self.params)
        return level_sums(self.sample, growing, level, inputs)

    def add(self, tree: Tree) -> None:
        reached = tree.places(self.block.bins, self.sample.at)
        self.block = replace(self.block, score=self.block.score + tree.weights[reached])


class SpreadBlocks:
    """Training rows in blocks on the executors; every ``KEPT_EVERY`` trees their scores are kept anew."""

    def __init__(self, blocks: RDD, params: BoostingParams):
        self.kept, self.recent, self.params = [blocks.persist()], (), params

    def sums(self, growing: Tree, level: int, inputs: np.ndarray, number: int) -> np.ndarray:
        recent, params, blocks = self.recent, self.params, self.kept[-1]
        return blocks.map(lambda block: level_sums(draw_sample(block, number, params, recent), growing, level, inputs)
                          ).treeReduce(np.add, 1 if blocks.getNumPartitions() <= DIRECT_SUMS else 2)

    def add(self, tree: Tree) -> None:
        self.recent += (tree,)
        if len(self.recent) == KEPT_EVERY:
            trees, self.recent = self.recent, ()
            self.kept.append(self.kept[-1].map(lambda block: advance(block, trees)).persist())
            if len(self.kept) > 2:
                self.kept.pop(0).unpersist()

    def release(self) -> None:
        for blocks in self.kept:
            blocks.unpersist()


def grow(rows: SingleBlock | SpreadBlocks, features: list[str], edges: list[np.ndarray],
         params: BoostingParams) -> Iterator[tuple]:
    """The nodes of all trees, one after the other."""
    for number in range(params.trees):
        draw = np.random.default_rng([params.seed, number])
        inputs = np.sort(draw.choice(len(features), int(params.feature_share * len(features)), replace=False))
        tree = Tree.empty(params.depth)
        sums = {1: rows.sums(tree, 0, inputs, number)[:, 0]}
        totals = {1: sums[1][0].sum(axis=0)}
        for level in range(params.depth):
            lighter = []
            for position, found in sums.items():
                split = best_split(found, inputs, params)
                if split:
                    low, high = 2 * position, 2 * position + 1
                    tree.inputs[position], tree.cuts[position], totals[low], totals[high] = split
                    lighter.append(low if totals[low][2] <= totals[high][2] else high)
            if not lighter or level + 1 == params.depth:
                break
            tree.summed.append(lighter)
            found = rows.sums(tree, level + 1, inputs, number)
            below = {position: found[:, i] for i, position in enumerate(lighter)}
            sums = below | {position ^ 1: without(sums[position // 2], part) for position, part in below.items()}
        for position, (gradient, hessian, size) in sorted(totals.items()):
            chosen = tree.inputs[position]
            if chosen < 0:
                tree.weights[position] = -params.learning_rate * gradient / (hessian + params.ridge)
            value = edges[chosen][tree.cuts[position]] if chosen >= 0 else tree.weights[position]
            yield (number, position, features[chosen] if chosen >= 0 else LEAF, float(value), int(size),
                   float(gradient), float(hessian))
        rows.add(tree)


def _blocks(rows: DataFrame, features: list[str], edges: list[np.ndarray], tasks: int, size: int) -> RDD:
    """Training rows as blocks of about ``size`` rows, stored in the checkpoint folder.

    ``copies`` tells how many equal rows each stands for; without that column it is one.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inputs = np.nan_to_num(batch[features].to_numpy(float), nan=-np.inf, posinf=np.inf, neginf=-np.inf)
            bins = np.stack([np.searchsorted(e, inputs[:, i], "right") for i, e in enumerate(edges)])
            yield pd.DataFrame({"bins": [bins.astype(np.uint8).tobytes()], "label": [batch["label"].to_numpy(float)],
                                "weight": [batch["weight"].to_numpy(float)],
                                "copies": [batch["copies"].to_numpy(np.int64)]})

    copies = F.col("copies") if "copies" in rows.columns else F.lit(1)
    packed = (rows.select(*features, "label", "weight", copies.alias("copies")).repartition(tasks)
              .mapInPandas(pack, "bins binary, label array<double>, weight array<double>, copies array<long>")
              .withColumn("number", F.monotonically_increasing_id()))

    def block(parts: list) -> Block:
        bins = np.concatenate([np.frombuffer(p.bins, np.uint8).reshape(len(features), -1) for p in parts], axis=1)
        label, weight, copies = (np.concatenate([p[c] for p in parts]) for c in ("label", "weight", "copies"))
        return Block(parts[0].number, bins, label, weight, copies, np.zeros(len(label)))

    def join(parts: Iterator) -> Iterator[Block]:
        held, count = [], 0
        for part in parts:
            held.append(part)
            count += len(part.label)
            if count >= size:
                yield block(held)
                held, count = [], 0
        if held:
            yield block(held)

    return cut_lineage(packed).rdd.mapPartitions(join)


def grow_trees(rows: DataFrame, features: list[str], count: int, params: BoostingParams | None = None) -> DataFrame:
    """A model as one row per node, fitted on ``features``, ``label`` (0 or 1) and ``weight`` of ``count`` rows.

    Position 1 is a tree's root, and the nodes below position k are 2k and
    2k + 1; rows whose ``feature`` is at least ``value`` go to the second.  A
    leaf's value is added to the score.  Every node also tells how many of the
    tree's rows reach it, and their summed gradient and curvature.
    """
    params = params or BoostingParams()
    every = rows
    if count > SINGLE_BLOCK_ROWS:
        rows = cut_lineage(rows.groupBy(*features, "label", "weight").agg(F.count("*").alias("copies")))
        count = rows.count()
    edges = bin_edges(every, features, different=rows)
    if count <= SINGLE_BLOCK_ROWS:
        def grow_here(blocks: Iterator[Block]) -> Iterator[tuple]:
            for block in blocks:
                yield from grow(SingleBlock(block, params), features, edges, params)

        nodes = _blocks(rows, features, edges, 1, count + 1).mapPartitions(grow_here).collect()
    else:
        # One task for each core, since every level of a tree waits for all of them.
        tasks = min(-(-count // BLOCK_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
        spread = SpreadBlocks(_blocks(rows, features, edges, tasks, BLOCK_ROWS), params)
        nodes = list(grow(spread, features, edges, params))
        spread.release()
    return rows.sparkSession.createDataFrame(nodes, NODES)
