"""Trees given as parent links: closure (ancestors, depth, path) and cycles.

The closure is one recursive query (``WITH RECURSIVE``) that carries the path,
so a chain stops at a missing parent or when it would revisit a node.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hierarchy_closure(nodes: DataFrame, node: str = "account", parent: str = "parent") -> DataFrame:
    """One row per node and each ancestor (itself at depth 0).

    Columns: ``node, ancestor, depth, path, in_cycle`` (``node`` keeps its
    input name).  A parent absent from ``nodes`` ends the chain.  ``path`` lists
    the codes from the root-most ancestor reached down to the node.  A node
    whose chain returns to itself gets a single row with depth 0 and
    ``in_cycle`` true.
    """
    spark = nodes.sparkSession
    view = f"_nodes_{uuid.uuid4().hex}"
    nodes.select(F.col(node).alias("n"), F.col(parent).alias("p")).dropDuplicates(["n"]).createOrReplaceTempView(view)
    chain = spark.sql(
        f"""
        WITH RECURSIVE chain(n, a, depth, path) AS (
          SELECT n, n, 0, array(n) FROM {view}
          UNION ALL
          SELECT c.n, q.n, c.depth + 1, concat(c.path, array(q.n))
          FROM chain c
          JOIN {view} x ON x.n = c.a
          JOIN {view} q ON q.n = x.p
          WHERE NOT array_contains(c.path, q.n)
        )
        SELECT n, a, depth, path FROM chain
        """
    )
    cyclic = (
        chain.alias("c")
        .join(spark.table(view).alias("x"), F.col("x.n") == F.col("c.a"))
        .filter(F.col("x.p") == F.col("c.n"))
        .select(F.col("c.n").alias("cn"))
        .distinct()
    )
    full_path = chain.groupBy("n").agg(F.max_by("path", "depth").alias("full"))
    plain = (
        chain.join(cyclic, chain["n"] == cyclic["cn"], "left_anti")
        .join(full_path, "n")
        .select(
            F.col("n").alias(node),
            F.col("a").alias("ancestor"),
            F.col("depth").cast("int").alias("depth"),
            F.reverse("full").alias("path"),
            F.lit(False).alias("in_cycle"),
        )
    )
    cycles = cyclic.select(
        F.col("cn").alias(node),
        F.col("cn").alias("ancestor"),
        F.lit(0).alias("depth"),
        F.array(F.col("cn")).alias("path"),
        F.lit(True).alias("in_cycle"),
    )
    return plain.unionByName(cycles)


def path_prefixes(path: str, sep: str = "/"):
    """Column expression: every prefix of a separated path, itself included (``A/B/C`` -> A, A/B, A/B/C)."""
    parts = F.split(F.col(path), sep)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), sep)
    )
