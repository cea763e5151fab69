"""Graph jobs over ``graph_vertices`` and ``graph_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filing_analytics.operators import graph as GR
from filing_analytics.sources import files


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return files.read_table(spark, data_dir, "graph_vertices"), files.read_table(spark, data_dir, "graph_edges")


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with the attributes of both endpoints."""
    v, e = _graph(spark, data_dir)
    return GR.triplets(v, e)


TRIPLETS_SQL = """
SELECT e.src, e.dst, e.weight, s.attr AS src_attr, d.attr AS dst_attr
FROM graph_edges e LEFT JOIN graph_vertices s ON s.id = e.src LEFT JOIN graph_vertices d ON d.id = e.dst
"""


def older_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex: count, sum and mean of in-neighbour attributes above its own."""
    v, e = _graph(spark, data_dir)
    return GR.older_followers(v, e)


OLDER_FOLLOWERS_SQL = f"""
SELECT dst, count(*) AS n, sum(src_attr) AS total, sum(src_attr) / count(*) AS mean
FROM ({TRIPLETS_SQL})
WHERE src_attr IS NOT NULL AND dst_attr IS NOT NULL AND NOT isnan(src_attr) AND NOT isnan(dst_attr)
  AND src_attr > dst_attr
GROUP BY dst
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree of every vertex touching an edge."""
    _, e = _graph(spark, data_dir)
    return GR.degrees(e)


DEGREES_SQL = """
SELECT id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree, (sum(i) + sum(o))::BIGINT AS degree FROM (
  SELECT src AS id, 0 AS i, 1 AS o FROM graph_edges UNION ALL SELECT dst, 1, 0 FROM graph_edges)
GROUP BY id
"""


def max_degree_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex with the highest in, out and total degree."""
    _, e = _graph(spark, data_dir)
    return GR.max_degrees(GR.degrees(e))


MAX_DEGREE_SQL = f"""
WITH d AS ({DEGREES_SQL})
SELECT 'in' AS kind, arg_max(id, (in_degree, -id)) AS id, max(in_degree) AS degree FROM d
UNION ALL SELECT 'out', arg_max(id, (out_degree, -id)), max(out_degree) FROM d
UNION ALL SELECT 'total', arg_max(id, (degree, -id)), max(degree) FROM d
"""


def neighbor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted out-neighbour ids of every vertex."""
    v, e = _graph(spark, data_dir)
    return GR.neighbor_ids(v, e)


NEIGHBOR_IDS_SQL = """
SELECT v.id, coalesce(list(e.dst ORDER BY e.dst) FILTER (WHERE e.dst IS NOT NULL), []::BIGINT[]) AS neighbors
FROM graph_vertices v LEFT JOIN graph_edges e ON e.src = v.id GROUP BY v.id
"""


def neighbor_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-neighbours of every vertex with their attributes."""
    v, e = _graph(spark, data_dir)
    return GR.neighbor_attributes(v, e)


NEIGHBOR_ATTRIBUTES_SQL = """
SELECT v.id, coalesce(list({'id': e.dst, 'attr': a.attr} ORDER BY e.dst, a.attr) FILTER (WHERE e.dst IS NOT NULL),
                      []::STRUCT(id BIGINT, attr DOUBLE)[]) AS neighbors
FROM graph_vertices v LEFT JOIN graph_edges e ON e.src = v.id LEFT JOIN graph_vertices a ON a.id = e.dst
GROUP BY v.id
"""


def shortest_path_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances from the smallest vertex id, iterated until no distance improves."""
    v, e = _graph(spark, data_dir)
    return GR.shortest_paths(v, e)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of the graph, each named by its smallest id."""
    v, e = _graph(spark, data_dir)
    return GR.connected_components(v, e)


def vertex_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every vertex by the ranks of the vertices that point to it."""
    v, e = _graph(spark, data_dir)
    return GR.pagerank(v, e)


def suggest_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom each vertex could follow: those whom most of the ones it follows do."""
    return GR.suggest_follows(_graph(spark, data_dir)[1])


SUGGEST_FOLLOWS_SQL = """
WITH l AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src <> dst),
c AS (SELECT a.src AS id, b.dst AS suggested, count(*) AS common FROM l a JOIN l b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY common DESC, suggested) AS rank, suggested, common
FROM c ANTI JOIN l ON l.src = c.id AND l.dst = c.suggested QUALIFY rank <= 10
"""
