"""Exact nearest-neighbour join on planar coordinates.

For every target point, the donor at the smallest Euclidean distance, ties
to the smaller donor key.  Donors lie in a pyramid of square grids: every cell
that holds donors has up to 64 such cells on the next level.  A target goes
down the pyramid with a few cells at a time.  The nearest far corner tells how far
the nearest donor can be at most, and cells that begin beyond it are left behind.
So only donors from around that distance are ever compared, wherever they lie.

Donors sharing identical coordinates are first reduced to the smallest key,
the only one of them that can ever win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchrank.session import stored

WIDER = 8           # cells of the next level side by side in one cell
FULL_CELL = 64      # donors in a cell of the last level, if they can be told apart
LEVELS = 8          # at most: cells are then 16 million times narrower than the whole
SMALL_LEVEL = 2     # up to here a level has at most 4,096 cells


def _cell(x0: float, y0: float, side: float, level: int) -> list[Column]:
    """The cell of (__x, __y), on a level that is WIDER ** level cells wide."""
    return [F.floor((F.col(c) - F.lit(low)) / F.lit(side) * F.lit(float(WIDER ** level))).cast("long").alias(name)
            for c, low, name in (("__x", x0, "__cx"), ("__y", y0, "__cy"))]


def _last_level(donors: DataFrame, x0: float, y0: float, side: float) -> int:
    """The first level on which no cell has more than ``FULL_CELL`` donors."""
    each = donors.select(F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), *_cell(x0, y0, side, level))
        for level in range(1, LEVELS + 1)])).alias("c")).select("c.*")
    fullest = (each.groupBy("level", "__cx", "__cy").count()
               .groupBy("level").agg(F.max("count").alias("most")))
    return fullest.where(F.col("most") <= FULL_CELL).agg(F.min("level")).first()[0] or LEVELS


def nearest_donor(targets: DataFrame, donors: DataFrame, key: str,
                  x: str, y: str, payload: list[str] | None = None,
                  donor_key_out: str = "donor_key") -> DataFrame:
    """One row per target with known coordinates: ``key``,
    ``donor_key_out``, the donor's ``payload`` columns and ``distance``.

    ``targets`` and ``donors`` both carry ``key``, ``x`` and ``y``; donors
    also carry ``payload``.  Rows with a NULL coordinate take no part.
    Targets are returned only when some donor exists.  A key with several
    places has a row for each.
    """
    payload = list(payload or [])
    place = [F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y")]
    known = F.col("__x").isNotNull() & F.col("__y").isNotNull()
    t = targets.select(F.col(key).alias("__t"), *place).where(known)
    d = donors.select(F.col(key).alias("__d"), *place, *payload).where(known)
    # Only the smallest key among donors at one point can win.
    best = F.min(F.struct("__d", *payload)).alias("__best")
    d = stored(d.groupBy("__x", "__y").agg(best).select("__x", "__y", "__best.*"), "donors")

    span = d.select("__x", "__y").union(t.select("__x", "__y")).agg(
        F.min("__x").alias("x0"), F.max("__x").alias("x1"),
        F.min("__y").alias("y0"), F.max("__y").alias("y1")).first()
    x0, y0 = span.x0 or 0.0, span.y0 or 0.0
    # A little wider than the points, so that none lies on the outer edge.
    side = max((span.x1 or 0.0) - x0, (span.y1 or 0.0) - y0, 1e-9) * 1.001
    last = _last_level(d, x0, y0, side)

    near = t.withColumns({"__cx": F.lit(0).cast("long"), "__cy": F.lit(0).cast("long")})
    of_target = Window.partitionBy("__t", "__x", "__y")
    for level in range(1, last + 1):
        cells = d.select(*_cell(x0, y0, side, level)).distinct().select(
            F.col("__cx").alias("__nx"), F.col("__cy").alias("__ny"),
            F.expr(f"__cx div {WIDER}").alias("__cx"), F.expr(f"__cy div {WIDER}").alias("__cy"))
        if level <= SMALL_LEVEL:
            cells = F.broadcast(cells)
        width = side / WIDER ** level
        ends = [(F.col(c), F.lit(low) + F.col(n) * F.lit(width), F.lit(low) + (F.col(n) + 1) * F.lit(width))
                for c, low, n in (("__x", x0, "__nx"), ("__y", y0, "__ny"))]
        nearest = [F.greatest(low - p, p - high, F.lit(0.0)) for p, low, high in ends]
        farthest = [F.greatest(high - p, p - low) for p, low, high in ends]
        # The tolerance covers rounding; it only lets more cells through.
        reach = F.min(F.hypot(*farthest)).over(of_target) + F.lit(side * 1e-9)
        near = (near.join(cells, ["__cx", "__cy"])
                .select("__t", "__x", "__y", F.col("__nx").alias("__cx"), F.col("__ny").alias("__cy"),
                        F.hypot(*nearest).alias("__from"), reach.alias("__reach"))
                .where(F.col("__from") <= F.col("__reach")).drop("__from", "__reach"))

    at = d.select(*_cell(x0, y0, side, last), F.col("__x").alias("__dx"), F.col("__y").alias("__dy"),
                  "__d", *payload)
    off_x, off_y = F.col("__x") - F.col("__dx"), F.col("__y") - F.col("__dy")
    won = (near.join(at, ["__cx", "__cy"]).groupBy("__t", "__x", "__y")
           .agg(F.min(F.struct((off_x * off_x + off_y * off_y).alias("__d2"), "__d", *payload)).alias("__w")))
    return won.select(F.col("__t").alias(key), F.col("__w.__d").alias(donor_key_out),
                      *[F.col(f"__w.{c}").alias(c) for c in payload],
                      F.sqrt("__w.__d2").alias("distance"))
