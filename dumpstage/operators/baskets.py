"""Frequent pair mining: find items that co-occur in a minimum number of baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpstage.frames import union_all
from dumpstage.operators.skew import balanced_join
from dumpstage.storage.folders import ScratchSpace

ITEMS_PER_TILE = 256

_BASKET_KEY = ["scope", "basket"]
_ITEM_KEY = ["scope", "item"]
_ENTRY_KEY = ["scope", "basket", "item"]
_PAIR_KEY = ["scope", "a", "b"]


def find_frequent_pairs(
    entries: DataFrame, min_support: int, tile_items: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return item pairs (``a`` < ``b``) whose exact basket count ``n_both`` is at least ``min_support``.

    ``entries`` holds distinct rows of ``scope``, ``basket`` and ``item``. Infrequent items are
    dropped first. Prefix filtering then excludes the largest baskets from pair generation: a
    frequent pair must also occur outside each item's ``min_support - 1`` largest baskets, so
    those only need to be probed for the candidate pairs generated from the other baskets.
    """
    scratch = ScratchSpace(entries.sparkSession)
    frequent_items = (
        entries.groupBy(*_ITEM_KEY)
        .count()
        .filter(f"count >= {min_support}")
        .select(*_ITEM_KEY)
    )
    entries = balanced_join(entries, frequent_items, _ITEM_KEY, "left_semi")
    basket_sizes = entries.groupBy(*_BASKET_KEY).agg(F.count("*").alias("size"))
    entries, metrics = scratch.measure(
        balanced_join(entries, basket_sizes, _BASKET_KEY),
        "entries",
        largest="coalesce(max(size), 0)",
    )
    if metrics["largest"] <= tile_items:
        return _count_pairs(entries, tile_items).filter(f"n_both >= {min_support}")

    size_window = Window.partitionBy(*_ITEM_KEY).orderBy(F.desc("size"), "basket")
    probe_entries = (
        entries.filter(f"size > {tile_items}")
        .withColumn("place", F.row_number().over(size_window))
        .filter(f"place < {min_support}")
        .select(*_ENTRY_KEY)
    )
    probe_entries = scratch.keep(probe_entries, "probed entries")
    prefix_entries = entries.join(probe_entries, _ENTRY_KEY, "left_anti")
    pairs = scratch.keep(_count_pairs(prefix_entries, tile_items), "pairs")

    def probe(join_col: str, lookup_col: str, lookup_entries: DataFrame) -> DataFrame:
        baskets = probe_entries.withColumnRenamed("item", join_col)
        candidates = balanced_join(
            pairs.select(*_PAIR_KEY), baskets, ["scope", join_col], "inner"
        )
        matches = candidates.withColumn("item", F.col(lookup_col)).join(
            lookup_entries, _ENTRY_KEY, "left_semi"
        )
        return matches.selectExpr(*_PAIR_KEY, "1L AS n_both")

    return (
        union_all([pairs, probe("a", "b", entries), probe("b", "a", prefix_entries)])
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("n_both").alias("n_both"))
        .filter(f"n_both >= {min_support}")
    )


def _count_pairs(entries: DataFrame, tile_items: int) -> DataFrame:
    """Count baskets per item pair. Large baskets are split into tiles, processed two at a time."""
    n_tiles = f"ceil(size / {tile_items})"
    tiles = entries.filter("size > 1").selectExpr(
        *_ENTRY_KEY,
        f"pmod(xxhash64(item), {n_tiles}) AS tile",
        f"explode(sequence(0, {n_tiles} - 1)) AS other",
    )
    tile_pairs = tiles.groupBy(
        *_BASKET_KEY, F.least("tile", "other"), F.greatest("tile", "other")
    ).agg(
        F.expr("collect_list(if(tile <= other, item, NULL)) AS lefts"),
        F.expr("collect_list(if(tile > other, item, NULL)) AS rights"),
        F.expr("bool_and(tile = other) AS is_single"),
    )
    return (
        tile_pairs.selectExpr("*", "posexplode(lefts) AS (place, one)")
        .selectExpr(
            "*", "explode(if(is_single, slice(lefts, 1, place), rights)) AS another"
        )
        .selectExpr("scope", "least(one, another) AS a", "greatest(one, another) AS b")
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("n_both"))
    )
