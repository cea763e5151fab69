"""Directed property-graph analytics over vertex and edge tables.

``vertices(id, attr)`` and ``edges(src, dst, weight)``. Every edge row counts
(parallel edges and self-loops included); an endpoint without a vertex row
has a null attribute. Hub vertices are expected: aggregations are partial on
the map side, and joins of edges to vertices rely on the vertex side holding
one row per id, so a hot endpoint is split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from filing_analytics.operators.ranking import top_per_group
from filing_analytics.operators.skew import keyed_join, store_with_hot_keys
from filing_analytics.session import BROADCAST_ROW_LIMIT, checkpoint_root, work_dir

# Ways of two edges that one task counts.
TASK_WAYS = 1_000_000


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge with the attributes of both endpoints.

    Both lookups go through ``skew.keyed_join``: the vertex table is
    broadcast when a row count proves it small, and otherwise hub endpoints
    are split off and served by a broadcast of their own vertex rows, so a
    hub never concentrates its edges in one task.
    """
    v = vertices.select("id", "attr")
    src = v.select(F.col("id").alias("src"), F.col("attr").alias("src_attr"))
    dst = v.select(F.col("id").alias("dst"), F.col("attr").alias("dst_attr"))
    with_src = keyed_join(edges.select("src", "dst", "weight"), src, "src", "left")
    return keyed_join(with_src, dst, "dst", "left").select("src", "dst", "weight", "src_attr", "dst_attr")


def _known(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def older_followers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per destination: count, sum and mean of source attributes greater than its own."""
    t = triplets(vertices, edges)
    q = t.where(_known("src_attr") & _known("dst_attr") & (F.col("src_attr") > F.col("dst_attr")))
    return (q.groupBy("dst").agg(F.count(F.lit(1)).alias("n"), F.sum("src_attr").alias("total"))
            .withColumn("mean", F.col("total") / F.col("n")))


def degrees(edges: DataFrame) -> DataFrame:
    """In, out and total degree of every vertex touching an edge."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
    d = ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.i").cast("bigint").alias("in_degree"), F.sum("e.o").cast("bigint").alias("out_degree"))
    return d.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def max_degrees(degree_table: DataFrame) -> DataFrame:
    """The vertex with the largest in, out and total degree (ties to the smaller id)."""
    def best(col: str):
        return F.max_by(F.struct(F.col("id"), F.col(col).alias("degree")),
                        F.struct(F.col(col), (-F.col("id")).alias("neg")))
    row = degree_table.agg(best("in_degree").alias("in"), best("out_degree").alias("out"),
                           best("degree").alias("total"))
    return row.select(F.explode(F.array(
        F.struct(F.lit("in").alias("kind"), F.col("in.id").alias("id"), F.col("in.degree").alias("degree")),
        F.struct(F.lit("out").alias("kind"), F.col("out.id").alias("id"), F.col("out.degree").alias("degree")),
        F.struct(F.lit("total").alias("kind"), F.col("total.id").alias("id"),
                 F.col("total.degree").alias("degree")))).alias("r")).select("r.*")


def neighbor_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Sorted out-neighbour ids of every vertex (repeats kept), empty when none."""
    out = edges.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("n"))
    return (vertices.select("id").join(out, "id", "left")
            .select("id", F.coalesce("n", F.array().cast("array<bigint>")).alias("neighbors")))


def neighbor_attributes(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Out-neighbours with their attributes, sorted by id, empty when none."""
    t = triplets(vertices, edges)
    out = t.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("dst").alias("id"), F.col("dst_attr").alias("attr"))))
        .alias("n"))
    empty = F.array().cast("array<struct<id:bigint,attr:double>>")
    return (vertices.select("id").join(out, "id", "left")
            .select("id", F.coalesce("n", empty).alias("neighbors")))


def _least(offers: DataFrame) -> DataFrame:
    return offers.groupBy("id").agg(F.min("distance").alias("distance"))


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int | None = None,
                   max_iterations: int = 10_000, band: float | None = None) -> DataFrame:
    """Least total weight from ``source`` to every vertex; +Infinity when unreachable.

    Distances are settled in bands (delta-stepping with a near and a far
    pile). A band begins at the least distance still open and is ``band``
    wide, by default ten times the mean weight. Its rounds touch only
    the vertices within the band, sending from those whose distance improved last. A round may bring back a vertex that an earlier
    band settled, with a longer way; such vertices are taken out when the band is done. What is left is settled for good and sends to the
    vertices beyond, which wait on the far pile.

    Of parallel edges the cheapest is kept. The edges are stored once with
    their hot ends, so those of a hub spread over several tasks. Raises if
    ``max_iterations`` rounds don't settle all distances, or if a weight is negative.
    """
    spark = vertices.sparkSession
    if source is None:
        source = vertices.select(F.min("id")).first()[0]
    e, hot = store_with_hot_keys(edges.groupBy(F.col("src").alias("id"), "dst").agg(F.min("weight").alias("weight")), "id")
    weights = e.agg(F.min("weight").alias("least"), F.avg("weight").alias("mean")).first()
    if (weights["least"] or 0) < 0:
        raise ValueError("negative edge weight")
    width, folder = band or 10 * (weights["mean"] or 0) or 1.0, work_dir(spark, "distances")

    def sent(senders: DataFrame, number: int) -> DataFrame:
        """What each vertex is offered by ``number`` others."""
        joined = e.join(F.broadcast(senders), "id") if number <= BROADCAST_ROW_LIMIT else keyed_join(e, senders, "id", stored=True, hot=hot)
        return joined.select(F.col("dst").alias("id"), (F.col("distance") + F.col("weight")).alias("distance"))

    def stored(rows: DataFrame, *facts: Column) -> tuple[DataFrame, dict]:
        seen = Observation()
        return rows.observe(seen, *facts).checkpoint(eager=True), seen.get

    schema = "id bigint, distance double"
    settled, far, rounds = spark.createDataFrame([], schema), spark.createDataFrame([(int(source), 0.0)], schema), 0
    while True:
        far, found = stored(_least(far).join(settled, "id", "left_anti"), F.min("distance").alias("least"))
        if found["least"] is None:
            return (vertices.select("id").join(settled, "id", "left")
                    .select("id", F.coalesce("distance", F.lit(float("inf"))).alias("distance")))
        end = found["least"] + width
        near, open_ends = stored(far.where(F.col("distance") < end), F.count(F.lit(1)).alias("n"))
        senders, number = near, open_ends["n"]
        while number:
            rounds += 1
            if rounds > max_iterations:
                raise RuntimeError(f"shortest paths did not converge in {max_iterations} iterations")
            offers = _least(sent(senders, number).where(F.col("distance") < end)).withColumnRenamed("distance", "offer")
            better = F.col("offer").isNotNull() & (F.col("distance").isNull() | (F.col("offer") < F.col("distance")))
            merged, found = stored(near.join(offers, "id", "full").select("id", F.least("distance", "offer").alias("distance"), better.alias("better")),
                                   F.count_if("better").alias("n"))
            near, senders, number = merged.drop("better"), merged.where("better").drop("better"), found["n"]
        path = f"{folder}/band={rounds}"
        near.join(settled, "id", "left_anti").write.parquet(path)
        done = spark.read.schema(schema).parquet(path)
        far = far.where(F.col("distance") >= end).unionByName(sent(done, done.count()).where(F.col("distance") >= end))
        settled = spark.read.schema(schema).parquet(folder)


def vertex_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every ``id`` that is a vertex or the end of an edge, once."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return vertices.select("id").unionByName(ends).distinct()


def _linked_to_lowest(links: DataFrame, larger: bool) -> DataFrame:
    """Links ``a, b`` (``a`` > ``b``) that tie the neighbours of every node to the lowest of them.

    With ``larger``, a node ties its larger neighbours to the lowest node it
    knows; otherwise it ties itself and its smaller neighbours to it.
    """
    near = links.select("a", "b")
    if larger:
        near = near.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    known = keyed_join(near, lowest, "a")
    if larger:
        moved = known.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = known.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_iterations: int = 100) -> DataFrame:
    """``id, component``: the smallest id that each id reaches over edges in either direction.

    Every round links the neighbours of each node to the lowest of them, first
    the larger neighbours, then the smaller ones. Chains shorten by a factor
    each round, so long chains take few rounds. It ends when every node hangs
    directly on the lowest of its component, and raises if that takes more
    than ``max_iterations`` rounds.
    """
    checkpoint_root(vertices.sparkSession)
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct().checkpoint(eager=True))
    for _ in range(max_iterations):
        several = links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if several.isEmpty() and links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
        links = _linked_to_lowest(_linked_to_lowest(links, larger=True), larger=False).checkpoint(eager=True)
    else:
        raise RuntimeError(f"components did not settle in {max_iterations} iterations")
    found = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return vertex_ids(vertices, edges).join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, tolerance: float = 0.01,
             max_iterations: int = 1000) -> DataFrame:
    """``id, rank`` where a rank is ``reset`` plus (1 - ``reset``) times the shares of rank that edges bring in.

    A vertex shares its rank equally among its edge rows; ranks are not
    normalised. All ranks start at the same value, that of their mean in a graph whose
    edges lead everywhere alike. What is missing from a rank is kept
    beside it, and only vertices that miss more than ``tolerance * reset / 2``
    take it up and pass it on, so late rounds join few edges. When none is left, every rank is
    within half of ``tolerance`` of the exact one, as a rank is the sum of all that passing on
    ``reset`` from every vertex brings in. Raises if ``max_iterations`` rounds don't get there.
    """
    checkpoint_root(vertices.sparkSession)
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("edges"))
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    shares, hot = store_with_hot_keys(keyed_join(pairs, out, "src").select(
        F.col("src").alias("id"), "dst", (F.col("n") / F.col("edges")).alias("share")), "id")
    ids = vertex_ids(vertices, edges).checkpoint(eager=True)
    number = ids.count()
    start = reset * number / (number - (1.0 - reset) * shares.select("id").distinct().count()) if number else reset
    ranks = ids.select("id", F.lit(0.0).alias("rank"), F.lit(float(reset)).alias("missing"))
    sent = F.lit(start)
    for _ in range(max_iterations):
        passed = keyed_join(shares, ranks.select("id", sent.alias("sent")).where("sent != 0"), "id", stored=True, hot=hot).select(
            F.col("dst").alias("id"), F.lit(0.0).alias("rank"), (F.lit(1.0 - reset) * F.col("share") * F.col("sent")).alias("missing"))
        kept = ranks.select("id", (F.col("rank") + sent).alias("rank"), (F.col("missing") - sent).alias("missing"))
        ranks = kept.unionByName(passed).groupBy("id").agg(F.sum("rank").alias("rank"), F.sum("missing").alias("missing")).checkpoint(eager=True)
        sent = F.when(F.abs("missing") > tolerance * reset / 2, F.col("missing")).otherwise(0.0)
        if ranks.where(sent != 0).isEmpty():
            return ranks.select("id", (F.col("rank") + F.col("missing")).alias("rank"))
    raise RuntimeError(f"ranks did not settle in {max_iterations} iterations")


def suggest_follows(edges: DataFrame, k: int = 10, task_ways: int = TASK_WAYS) -> DataFrame:
    """For each id the ``k`` others it doesn't point to that most of the ids it points to do: ``id, rank, suggested, common``.

    Parallel edges count once, self-loops not at all; ties go to the smaller id.
    The followers of a much followed id are dealt to several tasks, and so many tasks share
    the ways of two edges that each holds about ``task_ways`` of them.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint(eager=True)
    lists = links.groupBy(F.col("src").alias("via")).agg(F.collect_list("dst").alias("ids"))
    followers = links.groupBy(F.col("dst").alias("via")).agg(F.count(F.lit(1)).alias("followers"))
    followed = links.groupBy(F.col("src").alias("via")).agg(F.count(F.lit(1)).alias("followed"))
    ways = followers.join(followed, "via").agg(F.sum(F.col("followers") * F.col("followed"))).first()[0] or 0
    tasks = 1 + ways // task_ways
    paths = keyed_join(links.select(F.col("src").alias("id"), F.col("dst").alias("via")), lists, "via").repartition(tasks, "id", "via")
    common = (paths.select("id", F.explode("ids").alias("suggested")).where(F.col("id") != F.col("suggested"))
              .repartition(tasks, "id", "suggested").groupBy("id", "suggested").agg(F.count(F.lit(1)).alias("common")))
    new = common.join(links.select(F.col("src").alias("id"), F.col("dst").alias("suggested")), ["id", "suggested"], "left_anti")
    return top_per_group(new, ["id"], [F.col("common").desc(), F.col("suggested").asc()], k).select("id", "rank", "suggested", "common")


def sum_by_vertex(vertices: DataFrame, messages: DataFrame) -> DataFrame:
    """Sum of ``(id, value)`` messages per id present in ``vertices``.

    Messages are summed first (partial aggregation collapses a hot id) and only
    the per-id sums are semi-joined to the vertex set.
    """
    sums = messages.groupBy("id").agg(F.sum("value").alias("total"))
    return sums.join(vertices.select("id"), "id", "left_semi")


def join_vertices(left: DataFrame, right: DataFrame) -> DataFrame:
    """``attr + total`` for ids present in both vertex sets."""
    return left.select("id", "attr").join(right.select("id", "total"), "id", "inner").select(
        "id", (F.col("attr") + F.col("total")).alias("combined"))
