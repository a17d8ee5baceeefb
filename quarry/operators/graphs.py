"""Graph operators on edge tables: cycles of functional graphs.

In a functional graph every node has exactly one outgoing edge, so following
edges from any node ends in a cycle.  Cycles are found by pointer doubling:
after round r each node knows the node 2^r steps ahead and the smallest node
on the way, so about log2 n self-joins settle graphs with chains of any
length n, instead of one join per step.  Most nodes are taken out of the graph
before that, so that few rows go through those joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage, fresh_dir


def _double(step: DataFrame, known: DataFrame) -> DataFrame:
    """One doubling round: the nodes of ``step`` look twice as far ahead through those of ``known``."""
    ahead = known.select(F.col("g"), F.col("v").alias("t"), F.col("t").alias("t2"),
                        F.col("m").alias("m2"))
    return step.join(ahead, ["g", "t"]).select(
        "g", "v", F.col("t2").alias("t"), F.least("m", "m2").alias("m"))


def _written(step: DataFrame) -> DataFrame:
    """``step`` written to the shared folder and read back.

    Its files tell Spark its true size.  A checkpoint passes on the estimate of
    its plan, which for a join is the product of both sides: after twenty
    self-joins in a row that number alone has millions of digits to work out.
    """
    path = fresh_dir(step.sparkSession, "cycles")
    step.write.parquet(path)
    return step.sparkSession.read.schema(step.schema).parquet(path)


def _heads(node: str, turn: int) -> Column:
    """A coin for each node, thrown anew each turn, that every row naming the node sees alike."""
    return F.xxhash64("g", node, F.lit(turn)).bitwiseAND(F.lit(1)) == 1


def _skip_nodes(step: DataFrame, turn: int) -> DataFrame:
    """``step`` without about a quarter of its nodes, which edges now skip; ``over`` is the node a row's edge skips.

    A node is taken out when its coin shows heads and its target's shows tails.
    So its own target stays, and only rows whose target shows heads can point
    to it: the others are neither shuffled nor joined.
    """
    out = step.where(_heads("v", turn) & ~_heads("t", turn)).select(
        "g", F.col("v").alias("t"), F.col("v").alias("over"), F.col("t").alias("t2"), F.col("m").alias("m2"))
    moved = step.where(_heads("t", turn)).join(out, ["g", "t"], "left").select(
        "g", "v", F.when(F.col("over").isNull(), F.col("t")).otherwise(F.col("t2")).alias("t"),
        F.least("m", "m2").alias("m"), "over")
    same = step.where(~_heads("v", turn) & ~_heads("t", turn))
    return moved.unionByName(same, allowMissingColumns=True)


def _doubling_rounds(step: DataFrame) -> int:
    """Rounds of doubling that go through the largest graph of ``step``."""
    largest = step.groupBy("g").count().agg(F.max("count")).first()[0] or 0
    return max(1, (largest - 1).bit_length())


def find_cycles(edges: DataFrame, graph: str, src: str, dst: str) -> DataFrame:
    """(graph, node, cycle_id, cycle_length) for every node that lies on a cycle.

    cycle_id is the smallest node on the cycle; a self-loop is a cycle of
    length 1.  Nodes that only lead into a cycle give no row.  Repeated edges
    of a node are copies and count once.  ``src`` and ``dst`` have the same type.

    Doubling moves every remaining node in every round, long chains above all.
    So the graph is shrunk first: each turn takes out about a quarter of the
    nodes and keeps, with the edge that skips them, the smallest node skipped.
    Every cycle stays a cycle.  After doubling, the nodes that a cycle's edges
    skipped are put back, last turn first.

    Round r of doubling keeps only the image of f^(2^r) (the nodes some node
    reaches in exactly 2^r steps), each with the node 2^r steps ahead and the
    smallest node on the way, so the data shrinks toward the cycle nodes as
    rounds go.  After ceil(log2 n) rounds, n being the largest graph, the image
    is exactly the set of cycle nodes and every window has gone round its whole
    cycle, so the smallest node seen is the cycle's smallest node.  Each turn
    and round is written to the shared folder.
    """
    rows = edges.select(F.col(graph).alias("g"), F.col(src).alias("v"), F.col(dst).alias("t")).dropna()
    targets = rows.select("g", F.col("t").alias("v"), F.lit(True).alias("target"))
    # One grouping drops copies and the nodes that no one points to, which are on no cycle.
    nodes = rows.unionByName(targets, allowMissingColumns=True).groupBy("g", "v").agg(
        F.max("t").alias("t"), F.max("target").alias("target")).where("t is not null and target")
    step = cut_lineage(nodes.select("g", "v", "t", F.col("v").alias("m")))
    skips = []
    for turn in range(_doubling_rounds(step) // 2):
        shrunk = _written(_skip_nodes(step, turn))
        skips.append(shrunk.where("over is not null").select("g", "v", "over"))
        step = shrunk.drop("over")
    for _ in range(_doubling_rounds(step)):
        # Nodes that no one points to leave before the doubling join; distinct targets split a popular one.
        targets = step.select("g", F.col("t").alias("v")).distinct()
        step = _written(_double(step.join(targets, ["g", "v"], "left_semi"), step))
    found = step.select("g", "v", "m")
    for skipped in reversed(skips):
        found = found.join(skipped, ["g", "v"], "left").select(
            "g", F.explode(F.array_compact(F.array("v", "over"))).alias("v"), "m")
    found = cut_lineage(found.withColumnRenamed("m", "cycle_id"))
    sizes = found.groupBy("g", "cycle_id").agg(F.count(F.lit(1)).alias("cycle_length"))
    return (found.join(sizes, ["g", "cycle_id"])
                 .select(F.col("g").alias(graph), F.col("v").alias("node"), "cycle_id", "cycle_length"))


def cycle_cover(cycles: DataFrame, graph: str) -> DataFrame:
    """Per graph: number of cycles and the sum over cycles of (length + 1) div 2.

    The node that gives a cycle its id stands for the cycle, so the others drop
    out before cycles are joined with their lengths.
    """
    per_cycle = cycles.where(F.col("node") == F.col("cycle_id"))
    return per_cycle.groupBy(graph).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.sum(F.floor((F.col("cycle_length") + 1) / 2)).cast("long").alias("cover"))


def _edge_digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("g", "a", "b")),
                    F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(g, node, component): the smallest node reachable from each node of each graph.

    ``edges`` has columns g, a, b (undirected; nodes are compared within a
    graph).  Uses the alternating large-star / small-star algorithm (Kiveris et
    al., SoCC 2014): every round is a few equi-joins and grouped minimums, and
    the number of rounds grows with log^2 of the component size, not its
    diameter.  Each round is checkpointed to keep plans short.  The joins never
    broadcast: there are as many minimums as nodes.
    """
    e = edges.select("g", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
             .where(F.col("a") != F.col("b")).distinct()
    e = cut_lineage(e)
    digest = _edge_digest(e)
    while True:
        # Large star: every neighbour larger than u is linked to u's smallest neighbour-or-self.
        both = e.select("g", F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            e.select("g", F.col("b").alias("u"), F.col("a").alias("v")))
        low = both.groupBy("g", "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(low.hint("merge"), ["g", "u"])
                     .select("g", F.col("v").alias("a"), F.col("m").alias("b")))
        large = cut_lineage(large.select("g", F.least("a", "b").alias("a"),
                                         F.greatest("a", "b").alias("b")).distinct())
        # Small star: u and its smaller neighbours are linked to their minimum.
        m = large.groupBy("g", F.col("b").alias("u")).agg(F.min("a").alias("m"))
        small = (large.select("g", F.col("b").alias("u"), F.col("a").alias("x"))
                      .join(m.hint("merge"), ["g", "u"]).select("g", "x", "m"))
        small = small.unionByName(m.select("g", F.col("u").alias("x"), "m"))
        small = small.where(F.col("x") != F.col("m")).select(
            "g", F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b")).distinct()
        small = cut_lineage(small)
        new_digest = _edge_digest(small)
        e = small
        if new_digest == digest:
            break
        digest = new_digest
    both = e.select("g", F.col("a").alias("node"), F.col("a").alias("nb")).unionByName(
        e.select("g", F.col("b").alias("node"), F.col("a").alias("nb")))
    return both.groupBy("g", "node").agg(F.min("nb").alias("component"))


def _open_cells(cells: DataFrame, grid: str, row: str, col: str, blocked: str, n_cols: str) -> DataFrame:
    """(g, r, c, first, n) of every open cell: the first column of its horizontal run, and the grid's width."""
    row_order = Window.partitionBy(grid, row).orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    last_wall = F.max(F.when(F.col(blocked), F.col(col))).over(row_order)
    located = cells.select(
        F.col(grid).alias("g"), F.col(row).alias("r"), F.col(col).alias("c"), F.col(blocked).alias("x"),
        (F.coalesce(last_wall, F.lit(-1)) + 1).alias("first"), F.col(n_cols).alias("n"))
    return located.where(~F.col("x")).drop("x")


def _run_id(row: str, first: str) -> Column:
    return F.col(row).cast("long") * F.col("n") + F.col(first)


def grid_reachable(cells: DataFrame, grid: str, row: str, col: str, blocked: str,
                   n_cols: str, source: tuple, target: DataFrame) -> DataFrame:
    """Whether open cells connect ``source`` (r, c) to each grid's target cell by 4-way steps.

    ``cells`` holds one row per cell (grid, row, col, blocked, n_cols);
    ``target`` holds (grid, row, col) per grid.  Each horizontal run of open
    cells becomes one node (a window over one grid row finds its first cell),
    runs in adjacent rows that share a column are linked by a window over each
    grid column, and connected components decide.  A grid whose source or
    target is blocked gives false.

    Joins with cells or nodes are sort-merge joins: the size Spark estimates
    for exploded cells is that of the stored grids, often small enough for a
    broadcast, which would gather every cell on the driver.
    """
    down = Window.partitionBy("g", "c").orderBy("r")
    pairs = _open_cells(cells, grid, row, col, blocked, n_cols).select(
        "*", F.lag("r").over(down).alias("up_r"), F.lag("first").over(down).alias("up_first"))
    # Two runs share a stretch of columns; its first column, where one of them begins, gives the link.
    links = pairs.where((F.col("up_r") == F.col("r") - 1) & (F.col("c") == F.greatest("first", "up_first")))
    comp = connected_components(links.select("g", _run_id("up_r", "up_first").alias("a"),
                                             _run_id("r", "first").alias("b")))
    ends = target.select(F.col(grid).alias("g"), F.col(row).alias("tr"), F.col(col).alias("tc"))
    end_rows = ends.select(F.col("g").alias(grid), F.col("tr").alias(row)).unionByName(
        ends.select(F.col("g").alias(grid), F.lit(source[0]).alias(row)))
    near = _open_cells(cells.join(end_rows, [grid, row], "left_semi"), grid, row, col, blocked, n_cols)
    starts = near.where((F.col("r") == source[0]) & (F.col("c") == source[1])).select(
        "g", _run_id("r", "first").alias("s"))
    goals = near.select("g", F.col("r").alias("tr"), F.col("c").alias("tc"), _run_id("r", "first").alias("t"))
    cs = comp.select("g", F.col("node").alias("s"), F.col("component").alias("cs"))
    ct = comp.select("g", F.col("node").alias("t"), F.col("component").alias("ct"))
    joined = (ends.join(starts.hint("merge"), "g", "left").join(goals.hint("merge"), ["g", "tr", "tc"], "left")
                  .join(cs.hint("merge"), ["g", "s"], "left").join(ct.hint("merge"), ["g", "t"], "left"))
    same = (F.col("s").isNotNull() & F.col("t").isNotNull()
            & ((F.col("s") == F.col("t")) | (F.col("cs").isNotNull() & (F.col("cs") == F.col("ct")))))
    return joined.select(F.col("g").alias(grid), same.alias("reachable"))
