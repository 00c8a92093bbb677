"""Point-in-polygon tests as Spark column expressions.

A polygon is an array of {x, y} vertices; the ring closes from the last vertex
to the first. A point is strictly inside when it lies on no edge and a ray from
it towards +x crosses the edges an odd number of times (even-odd rule), so
self-crossing rings follow the same rule, repeated vertices add zero-length
edges that change nothing, and rings without area contain nothing.

The test reads a column of edges (after a join) in one Spark SQL expression
that uses the built-in higher-order functions `exists` and `aggregate`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def polygon_edges(vertices: Column) -> Column:
    """Edges of a polygon column as an array of {a, b} vertex pairs, closing the ring."""
    n = F.size(vertices)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            F.element_at(vertices, i + 1).alias("a"),
            F.element_at(vertices, F.pmod(i + 1, n) + 1).alias("b"),
        ),
    )


def bounding_box(vertices: Column) -> tuple[Column, Column, Column, Column]:
    """min x, max x, min y, max y of a polygon column."""
    xs = F.transform(vertices, lambda v: v["x"])
    ys = F.transform(vertices, lambda v: v["y"])
    return F.array_min(xs), F.array_max(xs), F.array_min(ys), F.array_max(ys)


def _inside_expr(px: str, py: str, edges: str, xl: str, xh: str, yl: str, yh: str, nv: str) -> str:
    """Spark SQL text of the test; every argument is a SQL expression."""
    on_edge = (
        f"(e.b.x - e.a.x) * ({py} - e.a.y) - (e.b.y - e.a.y) * ({px} - e.a.x) = 0"
        f" AND {px} >= least(e.a.x, e.b.x) AND {px} <= greatest(e.a.x, e.b.x)"
        f" AND {py} >= least(e.a.y, e.b.y) AND {py} <= greatest(e.a.y, e.b.y)"
    )
    crosses = (
        f"(e.a.y > {py}) <> (e.b.y > {py})"
        f" AND {px} < e.a.x + ({py} - e.a.y) * (e.b.x - e.a.x) / (e.b.y - e.a.y)"
    )
    # A point strictly inside a polygon lies strictly inside its bounding box.
    return (
        f"coalesce(CASE WHEN {px} > {xl} AND {px} < {xh} AND {py} > {yl} AND {py} < {yh} THEN"
        f" {nv} >= 3 AND NOT exists({edges}, e -> {on_edge})"
        f" AND aggregate({edges}, 0, (acc, e) -> acc + CASE WHEN {crosses} THEN 1 ELSE 0 END) % 2 = 1"
        f" ELSE false END, false)"
    )


def _q(name: str) -> str:
    return f"`{name}`"


def strictly_inside_edges(
    x: str, y: str, edges: str, box: tuple[str, str, str, str], n_distinct: str
) -> Column:
    """The test against precomputed edge, bounding-box and distinct-vertex-count columns.

    Arguments are column names. Compute the polygon columns once per polygon
    (for example on the fence side of a join), not once per tested point.
    """
    return F.expr(_inside_expr(_q(x), _q(y), _q(edges), *[_q(b) for b in box], _q(n_distinct)))


def share_inside(ax: Column, ay: Column, bx: Column, by: Column, edges: Column) -> Column:
    """Share of the straight line from (ax, ay) to (bx, by) that lies strictly inside a polygon, 0 to 1.

    The line is cut where it meets the line through an edge and beside every corner. Each
    piece then lies wholly inside, outside or on an edge, which its middle tells.
    """
    dx, dy = bx - ax, by - ay

    def meets(e: Column) -> Column:
        fx, fy = e["b"]["x"] - e["a"]["x"], e["b"]["y"] - e["a"]["y"]
        return F.try_divide((e["a"]["x"] - ax) * fy - (e["a"]["y"] - ay) * fx, dx * fy - dy * fx)

    def beside(e: Column) -> Column:
        return F.try_divide((e["a"]["x"] - ax) * dx + (e["a"]["y"] - ay) * dy, dx * dx + dy * dy)

    def inside(at: Column) -> Column:
        x, y = ax + at * dx, ay + at * dy
        # Rounding moves the middle a little off an edge that the line follows.
        near = (F.abs(x) + F.abs(y) + 1) * 1e-12

        def touches(e: Column) -> Column:
            fx, fy = e["b"]["x"] - e["a"]["x"], e["b"]["y"] - e["a"]["y"]
            off = F.abs(fx * (y - e["a"]["y"]) - fy * (x - e["a"]["x"]))
            between = (x - e["a"]["x"]) * (x - e["b"]["x"]) + (y - e["a"]["y"]) * (y - e["b"]["y"]) <= 0
            return (off <= near * (F.abs(fx) + F.abs(fy))) & between

        def passed(e: Column) -> Column:
            at_y = e["a"]["x"] + F.try_divide((y - e["a"]["y"]) * (e["b"]["x"] - e["a"]["x"]), e["b"]["y"] - e["a"]["y"])
            return ((e["a"]["y"] > y) != (e["b"]["y"] > y)) & (x < at_y)

        return ~F.exists(edges, touches) & (F.size(F.filter(edges, passed)) % 2 == 1)

    cuts = F.concat(F.transform(edges, meets), F.transform(edges, beside))
    cuts = F.array_sort(F.concat(F.filter(cuts, lambda t: (t > 0) & (t < 1)), F.array(F.lit(1.0))))
    state = lambda at, total: F.struct(at.alias("at"), total.alias("total"))
    return F.aggregate(
        cuts,
        state(F.lit(0.0), F.lit(0.0)),
        lambda so_far, t: state(t, so_far["total"] + F.when((t > so_far["at"]) & inside((so_far["at"] + t) / 2), t - so_far["at"]).otherwise(0.0)),
        lambda so_far: so_far["total"],
    )


def strictly_inside_sql(px: str, py: str, vertices: str) -> str:
    """The same test as DuckDB SQL over a list-of-struct vertices expression."""
    edges = (
        f"list_transform(range(len({vertices})), lambda i: {{'a': {vertices}[i + 1], "
        f"'b': {vertices}[(i + 1) % len({vertices}) + 1]}})"
    )
    on_edge = (
        f"len(list_filter({edges}, lambda e: (e.b.x - e.a.x) * ({py} - e.a.y) - (e.b.y - e.a.y) * ({px} - e.a.x) = 0"
        f" AND {px} >= least(e.a.x, e.b.x) AND {px} <= greatest(e.a.x, e.b.x)"
        f" AND {py} >= least(e.a.y, e.b.y) AND {py} <= greatest(e.a.y, e.b.y))) > 0"
    )
    crossings = (
        f"len(list_filter({edges}, lambda e: ((e.a.y > {py}) <> (e.b.y > {py}))"
        f" AND {px} < e.a.x + ({py} - e.a.y) * (e.b.x - e.a.x) / (e.b.y - e.a.y)))"
    )
    return f"coalesce(len(list_distinct({vertices})) >= 3 AND NOT ({on_edge}) AND {crossings} % 2 = 1, false)"
