"""Group trees: roots, brands, paths and subtree selection.

Account groups and stock groups are forests stored as ``(name, parent)``.
Walks up or down the tree are recursive CTEs (``WITH RECURSIVE``) that Spark
runs as a loop of distributed joins; every walk carries its own guard (a
visited list or a step limit) so cycles and broken chains always end, and the
recursion bound is stated in the query rather than left to a session setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khata.functions import blank_to_null, revision, strip_ws

_MIN_LONG = -(2**63)

# Steps an item's brand search walks up its group chain.
BRAND_STEPS = 10
# Deepest level shown by the account-group path listing.
PATH_DEPTH = 10


def current_groups(groups: DataFrame) -> DataFrame:
    """One group per trimmed name (largest revision); blank or space-only parent is NULL."""
    order = F.coalesce(revision("alter_id"), F.lit(_MIN_LONG))
    cols = [c for c in groups.columns if c not in ("name",)]
    g = groups.withColumn("name", strip_ws("name")).withColumn("_o", order)
    latest = g.groupBy("name").agg(F.max_by(F.struct(*cols), "_o").alias("v"))
    return latest.select(
        "name", *[F.col("v")[c].alias(c) for c in cols]
    ).withColumn("parent", blank_to_null("parent"))


def _spark(df: DataFrame) -> SparkSession:
    """The frame's session, with no row limit on recursive queries: each walk has its own end."""
    df.sparkSession.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    return df.sparkSession


def group_roots(groups: DataFrame) -> DataFrame:
    """Root of every group with no depth limit.

    A group with no parent is its own root; a parent that names no group is
    itself the root (depth counts that step); a chain that comes back to a
    group it already passed gives NULL root and depth.
    """
    g = current_groups(groups).select("name", "parent")
    spark = _spark(g)
    level = g.count() + 2
    walk = spark.sql(
        f"""
        WITH RECURSIVE walk MAX RECURSION LEVEL {level} AS (
          SELECT name AS start, name AS cur, parent, 0 AS depth, array(name) AS seen FROM {{g}}
          UNION ALL
          SELECT w.start, n.name, n.parent, w.depth + 1, concat(w.seen, array(n.name))
          FROM walk w JOIN {{g}} n ON n.name = w.parent
          WHERE NOT array_contains(w.seen, n.name)
        )
        SELECT start, max_by(struct(cur, parent, depth, seen), depth) AS last FROM walk GROUP BY start
        """,
        g=g,
    )
    last = F.col("last")
    cycle = F.array_contains(last["seen"], last["parent"])
    return walk.select(
        F.col("start").alias("name"),
        F.when(last["parent"].isNull(), last["cur"]).when(cycle, F.lit(None)).otherwise(last["parent"]).alias("root"),
        F.when(last["parent"].isNull(), last["depth"])
        .when(cycle, F.lit(None))
        .otherwise(last["depth"] + 1)
        .cast("int")
        .alias("depth"),
    )


def group_brands(groups: DataFrame, steps: int = BRAND_STEPS) -> DataFrame:
    """For each group, the first group within ``steps`` steps up whose parent is
    NULL or names no group. Groups whose walk reaches none give no row."""
    g = current_groups(groups).select("name", "parent")
    names = g.select(F.col("name").alias("_pn"))
    g = g.join(names, g["parent"] == names["_pn"], "left").select(
        "name", "parent", (F.col("parent").isNull() | F.col("_pn").isNull()).alias("is_root")
    )
    spark = _spark(g)
    up = spark.sql(
        f"""
        WITH RECURSIVE up MAX RECURSION LEVEL {steps + 2} AS (
          SELECT name AS start, name AS cur, parent, is_root, 0 AS steps FROM {{g}}
          UNION ALL
          SELECT u.start, n.name, n.parent, n.is_root, u.steps + 1
          FROM up u JOIN {{g}} n ON n.name = u.parent
          WHERE NOT u.is_root AND u.steps < {steps}
        )
        SELECT start, min_by(cur, steps) AS brand FROM up WHERE is_root GROUP BY start
        """,
        g=g,
    )
    return up


def item_brands(items_current: DataFrame, groups: DataFrame) -> DataFrame:
    """Each current item's brand: the root of its group chain within ten steps,
    else its own group's name; NULL when the item has no group."""
    brands = group_brands(groups)
    items = items_current.select("item_id", "name", F.col("parent").alias("group_name"))
    return items.join(brands, items["group_name"] == brands["start"], "left").select(
        "item_id",
        "name",
        "group_name",
        F.when(F.col("group_name").isNotNull(), F.coalesce(F.col("brand"), F.col("group_name"))).alias("brand"),
    )


def flag_brands(groups: DataFrame) -> DataFrame:
    """Groups marked as brands when they have no parent."""
    return current_groups(groups).select("name", "parent", F.col("parent").isNull().alias("is_brand"))


def filter_by_brands(groups: DataFrame, items_current: DataFrame, brands: list[str]) -> DataFrame:
    """Groups and items under the chosen brand roots, ignoring case; an empty list keeps all."""
    roots = group_roots(groups)
    wanted = [b.strip().lower() for b in brands]
    keep = F.lit(True) if not wanted else F.lower(strip_ws("root")).isin(wanted)
    kept = roots.filter(keep)
    out_groups = kept.select(F.lit("group").alias("kind"), "name", "root")
    items = items_current.select("name", F.col("parent").alias("_g"))
    if not wanted:
        item_roots = items.join(roots.select(F.col("name").alias("_g"), "root"), "_g", "left")
    else:
        item_roots = items.join(kept.select(F.col("name").alias("_g"), "root"), "_g", "inner")
    out_items = item_roots.select(F.lit("item").alias("kind"), "name", "root")
    return out_groups.unionByName(out_items)


def delete_brand_subtrees(groups: DataFrame, items_current: DataFrame, brands: list[str]) -> DataFrame:
    """What remains after removing named brand roots, all groups below them, and
    items in those groups or carrying those brands. A name that is no root group
    removes nothing; an empty list removes all."""
    cur = current_groups(groups)
    if not brands:
        empty = cur.select(F.lit("group").alias("kind"), "name").where(F.lit(False))
        return empty
    names = [b.strip() for b in brands]
    named_roots = cur.filter(F.col("parent").isNull() & F.col("name").isin(names)).select(F.col("name").alias("root"))
    roots = group_roots(groups)
    removed = roots.join(named_roots, "root", "left_semi").select("name")
    kept_groups = cur.select("name").join(removed, "name", "left_anti")
    item_brand = item_brands(items_current, groups)
    removed_items = item_brand.join(removed.select(F.col("name").alias("group_name")), "group_name", "left_semi")
    kept_items = (
        item_brand.join(removed_items.select("item_id"), "item_id", "left_anti")
        .join(named_roots, F.col("brand") == F.col("root"), "left_anti")
        .select("name")
    )
    return kept_groups.select(F.lit("group").alias("kind"), "name").unionByName(
        kept_items.select(F.lit("item").alias("kind"), "name")
    )


def root_children(groups: DataFrame, limit: int | None = None) -> DataFrame:
    """Each root with its direct children, childless roots with one NULL child,
    ordered by root then child (NULL first)."""
    cur = groups.select(strip_ws("name").alias("name"), blank_to_null("parent").alias("parent")).distinct()
    roots = cur.filter(F.col("parent").isNull()).select(F.col("name").alias("root")).distinct()
    kids = cur.filter(F.col("parent").isNotNull()).select(F.col("parent").alias("root"), F.col("name").alias("child"))
    out = roots.join(kids, "root", "left").orderBy(F.col("root").asc(), F.col("child").asc_nulls_first())
    return out.limit(limit) if limit is not None else out


def group_paths(groups: DataFrame, max_depth: int = PATH_DEPTH) -> DataFrame:
    """Depth, ``A > B`` path and indented label of each group reachable from a root."""
    g = groups.select(strip_ws("name").alias("name"), blank_to_null("parent").alias("parent"))
    spark = _spark(g)
    return spark.sql(
        f"""
        WITH RECURSIVE p MAX RECURSION LEVEL {max_depth + 2} AS (
          SELECT name, 0 AS depth, name AS path FROM {{g}} WHERE parent IS NULL
          UNION ALL
          SELECT n.name, p.depth + 1, concat(p.path, ' > ', n.name)
          FROM p JOIN {{g}} n ON n.parent = p.name
          WHERE p.depth < {max_depth}
        )
        SELECT name, CAST(depth AS INT) AS depth, path, concat(repeat('  ', depth), name) AS label FROM p
        """,
        g=g,
    )


def infer_ledger_groups(ledgers_current: DataFrame) -> DataFrame:
    """Account groups made from ledger parents, for exports that carry no groups.

    A group's parent is the parent of the first ledger (smallest guid) that
    bears the group's name.
    """
    parents = ledgers_current.filter(F.col("parent").isNotNull()).select(F.col("parent").alias("name")).distinct()
    same_name = ledgers_current.groupBy("name").agg(F.min_by("parent", "guid").alias("group_parent"))
    return parents.join(same_name, "name", "left").select("name", F.col("group_parent").alias("parent"))


def orphan_items(items_current: DataFrame, groups: DataFrame) -> DataFrame:
    """Current items naming a group that does not exist."""
    names = groups.select(strip_ws("name").alias("parent"))
    return (
        items_current.filter(F.col("parent").isNotNull())
        .join(names, "parent", "left_anti")
        .select("item_id", "name", "parent")
    )


def items_per_brand(item_brand: DataFrame) -> DataFrame:
    """Distinct items per brand (NULL brand is one group), largest first."""
    return (
        item_brand.groupBy("brand")
        .agg(F.count_distinct("item_id").alias("items"))
        .orderBy(F.col("items").desc(), F.col("brand").asc_nulls_last())
    )
