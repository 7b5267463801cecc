"""Near-duplicate vectors by an inverted multi-index.

Unit vectors are cut into halves, each with its own codebook; a pair of codes is a cell of
the product grid, and every vector lies in one cell. It then visits the cells nearest to it,
found by going through the sorted codes of both halves at once, until the wanted share of
neighbours is reached or no further cell can hold one. How many visits that takes is measured
on neighbours made at the largest distance that still links. Every pair met is verified in
double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import tables
from rentlens.llm.components import components

#: Vectors the codebooks are fitted on, and the mean number of vectors meant for a cell.
SAMPLE = 20_000
CELL = 256
#: Share of neighbours at the largest linking distance that a vector's own visits reach. A pair
#: is met if either of its vectors visits the other, so more than that are found.
RECALL = 0.99
#: Vectors compared with as many others in one step.
BLOCK = 1024


def codebook(points: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """K-means centres of ``points``, started from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=codes)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return np.unique(centres, axis=0)


def border_distances(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest code of each point, and its squared distance at least to every code's region."""
    squared = np.maximum((points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T, 0)
    nearest = squared.argmin(1)
    between = np.sqrt(((centres[:, None] - centres) ** 2).sum(2))[nearest]
    gap = squared - squared[np.arange(len(points)), nearest][:, None]
    return nearest, np.divide(gap, 2 * between, out=np.zeros_like(gap), where=between > 0) ** 2


def traversal(far1: np.ndarray, far2: np.ndarray, radius2: float, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The cells of each row from the nearest on (multi-sequence algorithm), all rows a step at a time.

    ``far1`` and ``far2`` are the squared distances to the codes of both halves. For each code of
    the first half, a row keeps the next code of the second one; the smallest sum of the two is its
    next cell. A step gives the rows still going and their cells. A row ends after ``most`` cells,
    or when the next one is beyond ``radius2``.
    """
    order1, order2 = np.argsort(far1, axis=1)[:, :most], np.argsort(far2, axis=1)
    near1 = np.take_along_axis(far1, order1, axis=1)
    near2 = np.column_stack([np.take_along_axis(far2, order2, axis=1), np.full(len(far2), np.inf)])
    ahead, rows = np.zeros(near1.shape, np.int64), np.arange(len(far1))
    for _ in range(most):
        total = near1[rows] + np.take_along_axis(near2[rows], ahead[rows], axis=1)
        first = total.argmin(axis=1)
        going = total[np.arange(len(rows)), first] <= radius2
        rows, first = rows[going], first[going]
        if not len(rows):
            return
        yield rows, order1[rows, first] * far2.shape[1] + order2[rows, ahead[rows, first]]
        ahead[rows, first] += 1


def visits(
    unit: np.ndarray, books: tuple[np.ndarray, np.ndarray], radius2: float, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Own cell of each vector, and (row, cell) of the other cells it visits, nearest first."""
    half = unit.shape[1] // 2
    (own1, far1), (own2, far2) = (border_distances(p, b) for p, b in zip((unit[:, :half], unit[:, half:]), books, strict=True))
    own = own1 * len(books[1]) + own2
    steps = list(traversal(far1, far2, radius2 + 1e-9, most))
    rows, cells = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*steps, strict=True))
    other = cells != own[rows]
    return own, rows[other], cells[other]


def visits_needed(unit: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> int:
    """Cells to visit so that ``recall`` of the neighbours at exactly ``cosine`` lie in one of them."""
    cells = len(books[0]) * len(books[1])
    if recall >= 1 or unit.shape[1] < 2:
        return cells
    unit = unit[:: max(1, len(unit) // 2000)]
    away = np.random.default_rng(0).normal(size=unit.shape)
    away -= (away * unit).sum(1, keepdims=True) * unit
    neighbours = cosine * unit + np.sqrt(1 - cosine**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    goal, *_ = visits(neighbours, books, 0.0, 1)
    most = 8
    while True:
        own, rows, visited = visits(unit, books, 2 - 2 * cosine, most)
        step = np.arange(len(rows)) - np.searchsorted(rows[order := np.argsort(rows, kind="stable")], rows[order]) + 2
        rank = np.where(own == goal, 1, most + 1)
        hit = visited[order] == goal[rows[order]]
        rank[rows[order][hit]] = step[hit]
        needed = int(np.sort(rank)[int(np.ceil(recall * len(rank))) - 1])
        if needed <= most or most >= cells:
            return min(needed, cells)
        most *= 2


def _block_links(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the two sides of a block: how many each vector has, and one to follow.

    ``other`` joins every linked vector to its group within the block, so groups stay
    connected without listing their pairs.
    """
    left, right = group[group.side != 1], group[group.side != 0]
    a, b = (np.stack(x.unit.to_list()) if len(x) else np.zeros((0, 1)) for x in (left, right))
    if not len(a) or not len(b):
        return pd.DataFrame({"node": [], "n": [], "other": []}).astype("int64")
    ia, ib = left.node.to_numpy(), right.node.to_numpy()
    near = (a @ b.T >= cosine) & (ia[:, None] != ib)
    if not right.home.iloc[0]:  # where two vectors visit each other's cells, the pair counts in the later one
        cells, origin = np.unique(right.origin.to_numpy(), return_inverse=True)
        seen = np.zeros((len(a), len(cells)), bool)
        for row, visited in enumerate(left.visited):
            seen[row] = np.isin(cells, visited)
        near &= ~(seen & (cells > left.origin.iloc[0]))[:, origin]
    same = bool((group.side == 2).all())
    rows, cols = near.any(1), near.any(0)
    near, ia, ib, na, nb = near[rows][:, cols], ia[rows], ib[cols], left.copies.to_numpy()[rows], right.copies.to_numpy()[cols]
    if not len(ia):
        return pd.DataFrame({"node": [], "n": [], "other": []}).astype("int64")
    la, lb = ia.copy(), ib.copy()
    top = np.iinfo(np.int64).max
    while True:  # smallest label over links, until nothing changes
        new_b = np.minimum(lb, np.where(near, la[:, None], top).min(0))
        new_a = np.minimum(la, np.where(near, new_b, top).min(1))
        if (new_a == la).all() and (new_b == lb).all():
            break
        la, lb = new_a, new_b
    out = pd.DataFrame({"node": ia, "n": near @ nb, "other": la})
    return out if same else pd.concat([out, pd.DataFrame({"node": ib, "n": na @ near, "other": lb})])


def linked(vectors: DataFrame, cosine: float = 0.98, recall: float = RECALL) -> DataFrame:
    """Every vector with its number of links, group and whether it stands for the group.

    Vectors of equal, non-null ``label`` are linked from ``cosine`` on. Vectors that are null,
    zero or hold null or non-finite parts link with nothing. A ``recall`` of 1 visits every cell
    that can hold a neighbour and finds all links. Equal vectors are compared once and
    counted as often as they occur; repeated rows come out each. Rows are told apart by their
    vectors, not by ``vec_id``, which may repeat or be null; a group's ``component_id`` is its
    smallest id, null if it has none. Other columns are ignored; no vectors give an empty result.
    """
    given = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    comparable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = given.where(comparable)
    classes = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    classes = classes.withColumns({"width": F.size("embedding"), "node": F.monotonically_increasing_id()})
    classes = tables.store(classes, "vectors")
    sizes = classes.groupBy("width", "label").count().groupBy("width").agg(F.max("count").alias("most"))
    found = [_links_of_width(classes.where(F.col("width") == r.width), r.width, r.most, cosine, recall) for r in sizes.collect()]
    alone = given.where(~comparable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
    if not found:
        return alone.withColumn("kept", kept)
    met = found[0]
    for more in found[1:]:
        met = met.unionByName(more)
    met = tables.store(met.groupBy("node", "other").agg(F.sum("n").alias("n")), "vector-links")
    groups = components(met.select(F.col("node").alias("a"), F.col("other").alias("b")))
    of_class = classes.join(met.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(groups, "node", "left")
    of_class = of_class.withColumn("component", F.coalesce("component", "node"))
    smallest = of_class.groupBy("component").agg(F.min("least").alias("component_id"))
    of_class = of_class.join(smallest, "component").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"), "component_id"
    )
    members = valid.join(of_class, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return members.unionByName(alone).withColumn("kept", kept)


def _unit(embeddings: list) -> np.ndarray:
    points = np.stack(embeddings).astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _links_of_width(classes: DataFrame, width: int, largest: int, cosine: float, recall: float) -> DataFrame:
    """Links among vectors of one width; ``largest`` is the number of vectors of the commonest label."""
    spark = classes.sparkSession
    sample = classes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("embedding").toPandas()
    unit = _unit(sample.embedding.to_list())
    codes = min(len(unit), math.ceil(math.sqrt(largest / CELL)))
    half = width // 2
    fitted = codebook(unit[:, :half], codes), codebook(unit[:, half:], codes)
    most = visits_needed(unit, fitted, cosine, recall)
    books = spark.sparkContext.broadcast(fitted)
    radius2 = 2 - 2 * cosine

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at : at + BLOCK]
                unit = _unit(part.embedding.to_list())
                own, rows, cells = visits(unit, books.value, radius2, most)
                visited = np.split(cells[np.argsort(rows, kind="stable")], np.cumsum(np.bincount(rows, minlength=len(part)))[:-1])
                rows = np.concatenate([np.arange(len(part)), rows])
                yield pd.DataFrame({
                    "node": part.node.to_numpy()[rows], "copies": part.copies.to_numpy()[rows], "label": part.label.to_numpy()[rows],
                    "cell": np.concatenate([own, cells]), "home": np.arange(len(rows)) < len(part),
                    "origin": own[rows], "visited": visited + [None] * (len(rows) - len(part)), "unit": list(unit[rows]),
                })

    kind = dict(classes.dtypes)["label"]
    placed = classes.select("node", "copies", "label", "embedding").mapInPandas(
        assign, f"node long, copies long, label {kind}, cell long, home boolean, origin long, visited array<long>, unit array<double>"
    )
    placed = tables.store(placed, "vector-cells")
    # A crowded cell is dealt into lots, and each pair of lots is one block.
    lots = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK).alias("homes"), F.ceil(F.count_if(~F.col("home")) / BLOCK).alias("guests")
    ).where("homes > 0")
    dealt = placed.join(lots, ["label", "cell"])
    lot = F.pmod(F.xxhash64("node"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("guests")))
    dealt = dealt.withColumn("lot", lot)
    other, mine = F.sequence(F.lit(0).cast("long"), F.col("homes") - 1), F.col("lot")

    def block(first: F.Column, second: F.Column, side: F.Column) -> F.Column:
        return F.struct(first.cast("long").alias("first"), second.cast("long").alias("second"), side.cast("int").alias("side"))

    within = F.transform(other, lambda o: block(F.least(o, mine), F.greatest(o, mine), F.when(o == mine, 2).when(mine < o, 0).otherwise(1)))
    hosting = F.when(F.col("guests") > 0, F.transform(F.sequence(F.lit(1).cast("long"), F.greatest("guests", F.lit(1))), lambda g: block(mine, -g, F.lit(0))))
    visiting = F.transform(other, lambda o: block(o, -mine - 1, F.lit(1)))
    blocks = F.when(F.col("home"), F.concat(within, F.coalesce(hosting, F.array().cast("array<struct<first:long,second:long,side:int>>")))).otherwise(visiting)
    dealt = dealt.select("label", "cell", "node", "copies", "home", "origin", "visited", "unit", F.inline(blocks))
    return dealt.groupBy("label", "cell", "first", "second").applyInPandas(
        lambda group: _block_links(group, cosine), "node long, n long, other long"
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels."""
    return linked(tables.read(spark, root, "embeddings"))
