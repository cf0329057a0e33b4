"""Exact groups of near-duplicate vectors, by a dual traversal of cover trees.

The top of the tree is a table. A label's vectors are divided among sampled centres, level by level, until each
*cell* fits a task, and joins descend those levels pair by pair. Below, each cell is one cover tree, and tasks
traverse the pairs of trees that are left. On every level, covering radii discard the pairs of nodes that are
too far apart and accept those that are close throughout, so links are counted without being listed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.components import connected_components, union_edges
from timepoint.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    build_tree_layout,
    cosine_to_distance,
    find_similar_ranges,
)
from timepoint.llm.spread import self_contained, checkpoint_step
from timepoint.llm.tasks import Batches, list_array, lengths_to_offsets
from timepoint.llm.vectors import is_finite, norm
from timepoint.operators.columns import union_all
from timepoint.operators.joins import salted_join

MIN_COSINE = 0.93
CELL_SIZE = 4096
FAN_OUT = 16

_TREE_SCHEMA = "cell string, point array<string>, id array<long>, weight array<long>, level array<long>, vectors binary"
_LINKS_SCHEMA = "point string, links bigint, left bigint, right bigint"


def _euclidean_distance(a: Column, b: Column) -> Column:
    return norm(F.zip_with(a, b, lambda x, y: x - y))


def _with_unit_vector(points: DataFrame) -> DataFrame:
    points = points.withColumn("unit", F.col("vector"))
    for scale in (
        F.greatest(F.array_max("unit"), -F.array_min("unit")),
        norm(F.col("unit")),
    ):
        # Inside the function, the scale would be computed again for every component.
        divisors = F.array_repeat(scale, F.size("unit"))
        points = points.withColumn(
            "unit", F.zip_with("unit", divisors, lambda x, divisor: x / divisor)
        )
    return points


def _split_cells(points: DataFrame, cell_size: int) -> DataFrame:
    """Move every point a level down, to the nearest centre drawn from its cell. A cell that fits has one centre."""
    points = _with_unit_vector(points)
    size = F.count("*")
    wanted = points.groupBy("cell").agg(
        F.when(size > cell_size, F.ceil(2 * size / cell_size)).otherwise(1).alias("n")
    )
    turn = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("cell", "point"))
    )
    drawn = (
        points.select("cell", turn.alias("turn"), "unit")
        .filter(F.col("turn") <= FAN_OUT)
        .join(wanted, "cell")
    )
    centres = (
        drawn.filter("turn <= n")
        .groupBy("cell")
        .agg(F.collect_list(F.struct("turn", "unit")).alias("centres"))
    )

    def option(centre: Column) -> Column:
        tie = F.xxhash64("cell", "point", centre.turn)
        return F.struct(
            _euclidean_distance(F.col("unit"), centre.unit).alias("distance"),
            tie,
            centre.turn.alias("turn"),
        )

    nearest = F.array_min(F.transform("centres", option))
    placed = salted_join(points, centres, "cell", "point").withColumn("best", nearest)
    cell = F.concat_ws("/", "cell", "best.turn")
    trail = F.array_append("trail", cell)
    return placed.select(
        "point",
        "id",
        "weight",
        "vector",
        "best.distance",
        cell.alias("cell"),
        trail.alias("trail"),
    )


def _build_nodes(points: DataFrame) -> DataFrame:
    """The cells of the points' present level, each under its ``parent`` as a struct ``node``."""
    cells = points.groupBy("cell", F.element_at("trail", -2).alias("parent")).agg(
        F.min(F.struct("distance", "vector")).vector.alias("vector"),
        (F.min("distance") + F.max("distance")).alias("radius"),
        F.sum("weight").alias("weight"),
        F.min("id").alias("id"),
    )
    return checkpoint_step(
        _with_unit_vector(cells).select(
            "parent", F.struct("cell", "unit", "radius", "weight", "id").alias("node")
        )
    )


def _expand_child_pairs(pairs: DataFrame, nodes: DataFrame, reach: float) -> DataFrame:
    """The pairs of children that may hold a link, marked ``whole`` if all their points link."""
    pairs = (
        pairs.join(nodes.toDF("a", "x"), "a")
        .join(nodes.toDF("b", "y"), "b")
        .filter("a != b OR x.cell <= y.cell")
    )
    distance = _euclidean_distance(F.col("x.unit"), F.col("y.unit"))
    spread = F.col("x.radius") + F.col("y.radius")
    sides = (F.col(side).dropFields("unit").alias(side) for side in "xy")
    near = pairs.filter(distance - spread <= reach + TOLERANCE)
    return near.select(*sides, (distance + spread <= reach - TOLERANCE).alias("whole"))


def _count_bulk_links(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each point's links through the wholly linked cells above it."""
    pairs = pairs.select("x", "y").union(
        pairs.filter("x.cell != y.cell").select("y", "x")
    )
    gains = pairs.groupBy("x.cell").agg(
        F.sum("y.weight").alias("links"), F.min("y.id").alias("right")
    )
    members = points.select(
        "point", F.col("id").alias("left"), F.explode("trail").alias("cell")
    )
    bridges = pairs.select(F.col("x.id").alias("left"), F.col("y.id").alias("right"))
    return (
        salted_join(members, gains, "cell", "point")
        .drop("cell")
        .unionByName(bridges, allowMissingColumns=True)
    )


def _build_cell_tree(cell: pa.Table) -> pa.Table:
    vectors = (
        cell["vector"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    )
    order, levels = build_tree_layout(vectors)
    lists = {
        name: cell[name].take(order).combine_chunks()
        for name in ("point", "id", "weight")
    } | {"level": levels}
    lists = {name: list_array(values, [len(cell)]) for name, values in lists.items()}
    return pa.table(
        {"cell": cell["cell"][:1], **lists, "vectors": [vectors[order].tobytes()]}
    )


def _deserialize_tree(cell: pa.StructScalar) -> CoverTree:
    levels = cell["level"].values.to_numpy()
    return CoverTree(
        np.frombuffer(cell["vectors"].as_py()).reshape(len(levels), -1), levels
    )


def _find_links_between_cells(
    cells: list[pa.StructScalar], min_cosine: float
) -> pa.RecordBatch:
    """For the points of two cells, or of one with itself: their links there, and the first point that they reach."""
    points, ids, weights = (
        pa.concat_arrays([c[name].values for c in cells])
        for name in ("point", "id", "weight")
    )
    trees = list(map(_deserialize_tree, cells))
    weight_before = lengths_to_offsets(weights.to_numpy())
    roots = np.arange(len(ids))
    # A range is marked only at its ends. Running sums then give each point's links, and whether it reaches the next.
    links, chained = np.zeros((2, len(ids) + 1), np.int64)
    for of_a, of_b in find_similar_ranges(trees[0], trees[-1], min_cosine):
        of_b = of_b + len(ids) - len(trees[-1].points)
        roots = union_edges(roots, of_a[0], of_b[0])
        # A tree that meets itself gives every pair in both directions already.
        for (start, stop), other in [(of_a, of_b), (of_b, of_a)][: len(cells)]:
            gained = weight_before[other[1]] - weight_before[other[0]]
            np.add.at(links, start, gained)
            np.subtract.at(links, stop, gained)
            np.add.at(chained, start, 1)
            np.subtract.at(chained, stop - 1, 1)
    neighbours = np.flatnonzero(np.cumsum(chained))
    roots = union_edges(roots, neighbours, neighbours + 1)
    links = np.cumsum(links)[:-1]
    return pa.record_batch(
        {"point": points, "links": links, "left": ids, "right": ids.take(roots)}
    ).filter(links > 0)


def _traverse_cell_pairs(batches: Batches, min_cosine: float) -> Batches:
    for batch in batches:
        for x, y in zip(batch["x"], batch["y"]):
            yield _find_links_between_cells(
                [x] if x["cell"] == y["cell"] else [x, y], min_cosine
            )


def _find_all_links(points: DataFrame, min_cosine: float, cell_size: int) -> DataFrame:
    """Rows that add up to each point's ``links``, its own copies included, and whose ends span its group."""
    pairs = points.select(F.col("cell").alias("a"), F.col("cell").alias("b")).distinct()
    whole = []
    while points.groupBy("cell").count().filter(F.col("count") > cell_size).count():
        points = checkpoint_step(_split_cells(points, cell_size))
        near = checkpoint_step(
            _expand_child_pairs(
                pairs, _build_nodes(points), cosine_to_distance(min_cosine)
            )
        )
        whole.append(near.filter("whole"))
        pairs = near.filter("NOT whole").select(
            F.col("x.cell").alias("a"), F.col("y.cell").alias("b")
        )
    trees = checkpoint_step(
        points.select("cell", "point", "id", "weight", "vector")
        .groupBy("cell")
        .applyInArrow(_build_cell_tree, _TREE_SCHEMA)
    )
    trees = trees.select("cell", F.struct("*"))
    pairs = pairs.join(trees.toDF("a", "x").hint("merge"), "a").join(
        trees.toDF("b", "y").hint("merge"), "b"
    )
    found = pairs.select("x", "y").mapInArrow(
        partial(_traverse_cell_pairs, min_cosine=min_cosine), _LINKS_SCHEMA
    )
    return (
        found.unionByName(_count_bulk_links(points, union_all(whole)))
        if whole
        else found
    )


@self_contained
def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` (the least id that links reach) and whether it is ``kept``.

    Two rows link if they have the same ``label``, and embeddings of one length with at least that cosine. A row
    links with nothing if its id, label or embedding is null, or the embedding is zero or has a null or non-finite
    component; one without an id is kept and has no component. Repeated rows link with each other, and rows with
    one id share a component. Other columns are ignored, and an empty table gives no rows. ``cell_size``
    affects only how work is divided.
    """
    vector = F.col("embedding").cast("array<double>")
    row_id = F.col("vec_id").cast("bigint").alias("vec_id")
    usable = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    digest = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), "label", vector)) for seed in (0, 1))
    )
    root = F.to_json(F.struct("label", F.size(vector).alias("size")))
    rows = vectors.select(
        row_id,
        F.when(usable, digest).alias("point"),
        root.alias("cell"),
        vector.alias("vector"),
    )
    points = rows.filter(F.isnotnull("point")).groupBy("cell", "point", "vector")
    points = points.agg(
        F.min("vec_id").alias("id"),
        F.count("*").alias("weight"),
        F.array("cell").alias("trail"),
    )
    found = checkpoint_step(
        _find_all_links(checkpoint_step(points), min_cosine, cell_size)
    )

    totals = (
        found.dropna()
        .groupBy("point")
        .agg((F.sum("links") - 1).alias("n_links"), F.min("left").alias("first"))
    )
    rows = checkpoint_step(
        salted_join(rows.select("vec_id", "point"), totals, "point", "vec_id", "left")
    )
    links = found.select("left", "right").union(rows.select("vec_id", "first"))
    roots = connected_components(links.filter("left != right"))
    component = F.coalesce("root", "vec_id")
    return rows.join(roots.toDF("vec_id", "root"), "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
