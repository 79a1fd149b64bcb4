"""Graph algorithms as DataFrame joins and aggregates over ``vertices(id)`` and ``edges(src, dst)``.

Iterative algorithms run one join and one aggregate per round.  Every few rounds the working frame is
checkpointed to the shared work folder (``spark.checkpoint.dir``), which cuts the lineage so the plan does
not grow with the number of rounds and a lost executor recomputes at most a few rounds.  Edge tables are
checkpointed too and joined by plain exchanges, which lets adaptive execution split the edges of a hub over
several tasks.  Loops end when nothing changes any more, not after a number of rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def distinct_edges(follows: DataFrame, keep_self_loops: bool = False) -> DataFrame:
    e = follows.select("src", "dst")
    if not keep_self_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e.distinct()


def vertex_ids(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Every given id plus every id that ends an edge."""
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return ids.select("id").unionByName(ends).distinct()


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Total degree (as source plus as target) of every vertex, 0 included."""
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    d = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    return vertices.join(d, "id", "left").select("id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))


def pagerank(vertices: DataFrame, edges: DataFrame, rounds: int = 10, reset: float = 0.15, checkpoint_every: int = 3) -> DataFrame:
    """Unnormalised PageRank over every vertex: start at 1.0; rank = reset + (1 - reset) × Σ rank(u) / outdeg(u).

    Dead ends pass nothing on; a vertex with no in-edge gets ``reset``.
    """
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = cut_lineage(edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("outdeg")).alias("w")))
    ranks = vertices.select("id", F.lit(1.0).alias("rank"))
    for i in range(rounds):
        contrib = (
            weighted.join(ranks.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("received"))
        )
        ranks = vertices.join(contrib, "id", "left").select(
            "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("received", F.lit(0.0))).alias("rank")
        )
        if (i + 1) % checkpoint_every == 0 and i + 1 < rounds:
            ranks = cut_lineage(ranks)
    return ranks


def link_pagerank(links: DataFrame, rounds: int = 10, reset: float = 0.15, checkpoint_every: int = 3) -> DataFrame:
    """Classic link PageRank: pages start at 1.0 as sources; only pages that receive rank stay in the set."""
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = cut_lineage(links.join(out_deg, "src").select("src", "dst", (1.0 / F.col("outdeg")).alias("w")))
    ranks = links.select(F.col("src").alias("id")).distinct().select("id", F.lit(1.0).alias("rank"))
    for i in range(rounds):
        ranks = (
            weighted.join(ranks.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg((F.lit(reset) + F.lit(1.0 - reset) * F.sum(F.col("rank") * F.col("w"))).alias("rank"))
        )
        if (i + 1) % checkpoint_every == 0 and i + 1 < rounds:
            ranks = cut_lineage(ranks)
    return ranks


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops dropped, duplicates removed."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex that an edge joins to a smaller one of its component.

    Alternates large stars (larger neighbours move to the smallest vertex next to them) and small stars (smaller ones
    do), which turns every component into a star around its smallest vertex in a number of rounds that grows
    with the logarithm of its size.  A hub's edges stay separate rows, so adaptive execution can split them.
    Ids may be of any type that sorts.
    """
    ends = edges.where(F.col("src") != F.col("dst"))
    pairs = cut_lineage(ends.select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("near")).distinct())
    mark = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "near").cast("decimal(38,0)"))).first()
        if state == mark:
            return pairs.withColumnRenamed("near", "component")
        mark = state
        both = pairs.unionByName(pairs.select(F.col("near").alias("id"), F.col("id").alias("near")))
        least = both.groupBy("id").agg(F.min("near").alias("least")).select("id", F.least("id", "least").alias("least"))
        large = both.join(least, "id").where(F.col("near") > F.col("id")).select(F.col("near").alias("id"), F.col("least").alias("near")).distinct()
        least = large.groupBy("id").agg(F.min("near").alias("least"))
        moved = large.join(least, "id").where(F.col("near") != F.col("least")).select(F.col("near").alias("id"), F.col("least").alias("near"))
        pairs = cut_lineage(moved.unionByName(least.withColumnRenamed("least", "near")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components labelled by their smallest vertex id."""
    return vertices.join(component_stars(edges), "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph.

    Edges are oriented from the lower to the higher (degree, id) end, which bounds every vertex's out-degree
    by about sqrt(2m); wedges are joined from those short out-lists and closed by a join on the third edge.
    Each triangle is found exactly once and credited to its three vertices.
    """
    und = undirected(edges)
    simple = und.where(F.col("src") < F.col("dst"))
    deg = und.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("d"))
    e = simple.join(deg.withColumnRenamed("id", "src").withColumnRenamed("d", "ds"), "src").join(
        deg.withColumnRenamed("id", "dst").withColumnRenamed("d", "dd"), "dst"
    )
    low_first = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    oriented = e.select(
        F.when(low_first, F.col("src")).otherwise(F.col("dst")).alias("a"),
        F.when(low_first, F.col("dst")).otherwise(F.col("src")).alias("b"),
        F.when(low_first, F.col("dd")).otherwise(F.col("ds")).alias("db"),
    ).persist()
    e1 = oriented.select("a", F.col("b").alias("u"), F.col("db").alias("du"))
    e2 = oriented.select("a", F.col("b").alias("w"), F.col("db").alias("dw"))
    before = (F.col("du") < F.col("dw")) | ((F.col("du") == F.col("dw")) & (F.col("u") < F.col("w")))
    wedges = e1.join(e2, "a").where(before).select("a", "u", "w")
    closing = oriented.select(F.col("a").alias("u"), F.col("b").alias("w"))
    tri = wedges.join(closing, ["u", "w"])
    credits = tri.select(F.explode(F.array("a", "u", "w")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return vertices.join(credits, "id", "left").select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def hop_distances(vertices: DataFrame, edges: DataFrame, source: int) -> DataFrame:
    """Breadth-first search: fewest directed hops from ``source``; null when unreachable."""
    adj = cut_lineage(edges.select("src", "dst").distinct())
    spark = vertices.sparkSession
    seen = spark.createDataFrame([(source, 0)], "id long, hops long")
    frontier = seen
    for d in count(1):
        nxt = adj.join(frontier.select(F.col("id").alias("src")), "src").select(F.col("dst").alias("id")).distinct()
        nxt = nxt.join(seen, "id", "left_anti").select("id", F.lit(d).cast("long").alias("hops"))
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        seen = cut_lineage(seen.unionByName(nxt))
        frontier = nxt
    return vertices.join(seen, "id", "left").select("id", "hops")


def _closure_semi_naive(e: DataFrame) -> DataFrame:
    """Every ordered pair joined by a directed path: only newly found pairs are extended each round."""
    by_src = cut_lineage(e.select(F.col("src").alias("mid"), F.col("dst").alias("to")))
    closure = cut_lineage(e)
    delta = closure
    while True:
        step = delta.join(by_src, delta["dst"] == by_src["mid"]).select("src", F.col("to").alias("dst")).distinct()
        new = cut_lineage(step.join(closure, ["src", "dst"], "left_anti"))
        if new.isEmpty():
            return closure
        closure = cut_lineage(closure.unionByName(new))
        delta = new


def reachable_from(edges: DataFrame, start: int) -> DataFrame:
    """Ids reachable from ``start`` by zero or more directed edges (breadth-first, frontier only)."""
    adj = cut_lineage(edges.select("src", "dst").distinct())
    spark = edges.sparkSession
    seen = cut_lineage(spark.createDataFrame([(start,)], "id long"))
    frontier = seen
    while True:
        nxt = adj.join(frontier.select(F.col("id").alias("src")), "src").select(F.col("dst").alias("id")).distinct()
        nxt = cut_lineage(nxt.join(seen, "id", "left_anti"))
        if nxt.isEmpty():
            return seen
        seen = cut_lineage(seen.unionByName(nxt))
        frontier = nxt


def transitive_closure(edges: DataFrame, bucket_size: int = 512) -> DataFrame:
    """Every ordered pair joined by a directed path; a vertex on a cycle yields (v, v).

    Social graphs have one giant strongly connected component, in which every vertex reaches the same
    set, so extending paths vertex by vertex repeats the same work for each of its members.  Instead:

    1. Find the strongly connected component of a pivot (the vertex with the largest in × out degree)
       as the intersection of its forward and backward reachable sets.
    2. Contract that component to one node and close the much smaller contracted graph semi-naively.
       This is exact because the component is strongly connected: a path may enter and leave it
       anywhere.
    3. Expand the contracted node back to its members with two equi-joins.  The component's members are
       split into buckets of ``bucket_size`` and the rows that expand into them are replicated per
       bucket, so the quadratic block of pairs inside the component is produced by many tasks, not one.
    """
    e = cut_lineage(edges.select("src", "dst").distinct())
    outd = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("o"))
    ind = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("i"))
    best = outd.join(ind, "id").orderBy(F.desc(F.col("o") * F.col("i")), F.asc("id")).first()
    if best is None:
        return _closure_semi_naive(e)
    pivot = int(best.id)
    forward = reachable_from(e, pivot)
    backward = reachable_from(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")), pivot)
    core = cut_lineage(forward.join(backward, "id"))
    n_core = core.count()
    if n_core <= 1:
        return _closure_semi_naive(e)
    in_core = core.select(F.col("id").alias("v"), F.lit(True).alias("c"))

    def group(col):
        j = F.when(F.col("c"), F.lit(pivot)).otherwise(F.col(col))
        return j

    m = e.join(in_core.withColumnRenamed("v", "src"), "src", "left").select(group("src").alias("src"), "dst")
    m = m.join(in_core.withColumnRenamed("v", "dst"), "dst", "left").select("src", group("dst").alias("dst")).distinct()
    small = _closure_semi_naive(m)
    buckets = -(-n_core // bucket_size)
    members = core.select(F.col("id").alias("member"), F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket"))

    def expand(df: DataFrame, col: str) -> DataFrame:
        other = df.where(F.col(col) != pivot)
        hot = df.where(F.col(col) == pivot).withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        spread_rows = hot.join(members, "bucket").withColumn(col, F.col("member")).drop("bucket", "member")
        return other.unionByName(spread_rows)

    return expand(expand(small, "src"), "dst")


def graph_from_edges(edges: DataFrame, attrs: DataFrame | None = None, default=None) -> tuple[DataFrame, DataFrame]:
    """Vertices derived from the edge ends, with attributes attached (``default`` where missing)."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    if attrs is None:
        return ids, edges
    v = ids.join(attrs, "id", "left")
    if default is not None:
        v = v.fillna(default)
    return v, edges


def subgraph(vertices: DataFrame, edges: DataFrame, predicate) -> tuple[DataFrame, DataFrame]:
    """Vertices matching ``predicate`` and the edges whose two ends are both kept (two semi joins)."""
    kept = vertices.where(predicate)
    ids = kept.select("id")
    e = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return kept, e


def aggregate_messages(vertices: DataFrame, edges: DataFrame, message, agg, where=None) -> DataFrame:
    """Aggregate a message over (source, edge, target) triplets at the target vertex.

    ``message`` and ``where`` are Column expressions over ``src_*``, ``dst_*`` and edge columns; ``agg``
    maps the ``msg`` column to an aggregate (for instance ``F.avg``).
    """
    v = vertices
    s = v.select(*[F.col(c).alias(f"src_{c}") for c in v.columns])
    d = v.select(*[F.col(c).alias(f"dst_{c}") for c in v.columns])
    t = edges.join(s, edges["src"] == s["src_id"]).join(d, edges["dst"] == d["dst_id"])
    if where is not None:
        t = t.where(where)
    return t.groupBy(F.col("dst").alias("id")).agg(agg(message).alias("msg"), F.count(F.lit(1)).alias("messages"))


def pregel(vertices: DataFrame, edges: DataFrame, initial, send, merge, update, max_iter: int | None = None, checkpoint_every: int = 1) -> DataFrame:
    """Message passing until no vertex changes, or for the ``max_iter`` rounds asked for.

    ``vertices`` has ``id`` and ``value``.  ``send`` builds the message from ``src_value`` and edge columns,
    ``merge`` aggregates messages (an aggregate function such as ``F.min``), and ``update`` combines
    ``value`` and ``msg``.  Only vertices whose value changed send in the next round.
    """
    state = vertices.select("id", F.coalesce(F.col("value"), F.lit(initial)).alias("value"))
    active = state
    for i in count() if max_iter is None else range(max_iter):
        msgs = edges.join(active.select(F.col("id").alias("src"), F.col("value").alias("src_value")), "src").select(
            F.col("dst").alias("id"), send.alias("m")
        ).groupBy("id").agg(merge(F.col("m")).alias("msg"))
        joined = state.join(msgs, "id", "left")
        new_value = F.when(F.col("msg").isNull(), F.col("value")).otherwise(update(F.col("value"), F.col("msg")))
        nxt = joined.select("id", new_value.alias("value"), (F.col("msg").isNotNull() & ~new_value.eqNullSafe(F.col("value"))).alias("changed"))
        if (i + 1) % checkpoint_every == 0:
            nxt = cut_lineage(nxt)
        active = nxt.where("changed").select("id", "value")
        state = nxt.select("id", "value")
        if active.isEmpty():
            break
    return state


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int, weight: str = "weight") -> DataFrame:
    """Weighted single-source shortest distances (Bellman-Ford as Pregel); unreachable is infinity.

    A cycle whose weights add up to less than zero has no shortest path, and the rounds would not end.
    """
    inf = float("inf")
    v = vertices.select("id", F.when(F.col("id") == source, F.lit(0.0)).otherwise(F.lit(inf)).alias("value"))
    e = edges.select("src", "dst", F.col(weight).cast("double").alias("w"))
    start = v.where(F.col("id") == source)
    state = v
    active = start
    while True:
        msgs = e.join(active.select(F.col("id").alias("src"), F.col("value").alias("d")), "src").groupBy(F.col("dst").alias("id")).agg(
            F.min(F.col("d") + F.col("w")).alias("msg")
        )
        joined = state.join(msgs, "id", "left")
        better = F.col("msg").isNotNull() & (F.col("msg") < F.col("value"))
        nxt = cut_lineage(joined.select("id", F.when(better, F.col("msg")).otherwise(F.col("value")).alias("value"), better.alias("changed")))
        active = nxt.where("changed").select("id", "value")
        state = nxt.select("id", "value")
        if active.isEmpty():
            break
    return state.withColumnRenamed("value", "distance")


def pagerank_to_tolerance(vertices: DataFrame, edges: DataFrame, tol: float = 0.001, reset: float = 0.15) -> DataFrame:
    """Unnormalised PageRank iterated until no rank moves by more than ``tol``."""
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = cut_lineage(edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("outdeg")).alias("w")))
    ranks = cut_lineage(vertices.select("id", F.lit(1.0).alias("rank")))
    while True:
        contrib = weighted.join(ranks.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") * F.col("w")).alias("received")
        )
        new = vertices.join(contrib, "id", "left").select("id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("received", F.lit(0.0))).alias("rank"))
        new = cut_lineage(new)
        delta = new.join(ranks.withColumnRenamed("rank", "old"), "id").agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new
        if delta is None or delta <= tol:
            break
    return ranks
