"""Connected components of links, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesguard.llm.common import settled


def components(links: DataFrame) -> DataFrame:
    """(``v``, ``component``) for every end of ``links`` (``a``, ``b``); a component is named by its smallest end.

    Each round moves every vertex to the smallest vertex within two steps of
    smallest neighbours and contracts the links, until none is left. No vertex's
    links are gathered in one place.
    """
    links = settled(links.select("a", "b").where("a <> b").distinct())
    found = None
    while True:
        both = links.union(links.select("b", "a"))
        parent = both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("p")).select("v", F.least("v", "p").alias("p"))
        after = parent.select(F.col("v").alias("p"), F.col("p").alias("pp"))
        jumped = settled(parent.join(after, "p").select("v", F.col("pp").alias("root")))
        if found is None:
            found = jumped.select("v", F.col("root").alias("component"))
        else:
            moved = jumped.select(F.col("v").alias("component"), "root")
            found = found.join(moved, "component", "left").select("v", F.coalesce("root", "component").alias("component"))
        to_a, to_b = (jumped.select(F.col("v").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
        links = settled(
            links.join(to_a, "a").join(to_b, "b")
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
            .where("a <> b").distinct()
        )
        if links.isEmpty():
            return settled(found)
