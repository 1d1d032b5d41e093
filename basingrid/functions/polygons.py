"""Point-in-polygon tests using the even-odd rule, for rings stored as arrays of (x, y)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basingrid.functions.values import quoted


def extract_ring_edges(rings: str) -> Column:
    """Return the edges of all closed rings, oriented from south (x0, y0) to north (x1, y1).

    Horizontal edges cross no latitude and are dropped. Because every edge points north, adjacent
    basins compute identical crossings along their shared boundary.
    """
    edge = (
        "if(a.y < b.y, struct(a.x as x0, a.y as y0, b.x as x1, b.y as y1),"
        " struct(b.x as x0, b.y as y0, a.x as x1, a.y as y1))"
    )
    ring_edges = f"zip_with(ring, slice(ring, 2, size(ring)), (a, b) -> {edge})"
    edges = f"flatten(transform({quoted(rings)}, ring -> {ring_edges}))"
    return F.expr(f"filter({edges}, e -> e.y0 < e.y1)")


def find_edge_crossings(edges: Column | str, y: Column) -> Column:
    """Return the x of each edge crossing at latitude y. Edges are half-open: y0 <= y < y1."""
    return F.transform(
        F.filter(edges, lambda e: (e["y0"] <= y) & (y < e["y1"])),
        lambda e: e["x0"] + (y - e["y0"]) * (e["x1"] - e["x0"]) / (e["y1"] - e["y0"]),
    )


def is_inside(crossings: Column, x: Column) -> Column:
    """Check whether an odd number of crossings lie strictly east of x."""
    return F.aggregate(
        crossings, F.lit(False), lambda is_odd, crossing: is_odd != (crossing > x)
    )
