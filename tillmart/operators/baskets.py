"""Exact item co-occurrence counts for baskets of any size.

A basket of n items has about n^2/2 pairs, so large baskets are handled in two ways:

* *Giant* baskets, the largest baskets above a size threshold (at most 63), are counted with bitmasks rather than
  pair enumeration. Each item has one bit per giant basket, and a bitwise AND gives the ones two items share. No
  other basket above the threshold can hold more than 1/64 of the rows.
* When pairs are enumerated, each basket is split into tiles and every pair of tiles gets its own join key, which
  spreads the work evenly across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    sort_array,
)

from tillmart.operators.lookup import lookup
from tillmart.session import get_shuffle_partitions
from tillmart.sources.scratch import materialize

_MAX_LARGE_BASKETS = 63


class Baskets:
    """Sets of items. ``members`` has one row per ``basket`` and distinct ``item``, with the basket's ``size``.

    ``giant_size`` and ``tile_size`` affect performance only, never results.
    """

    def __init__(
        self,
        df: DataFrame,
        basket: str,
        item: str,
        giant_size: int = 1000,
        tile_size: int = 200,
    ):
        self.members = materialize(
            _with_basket_sizes(
                df.select(basket, item).toDF("basket", "item").distinct()
            )
        )
        self._giant_size = giant_size
        self._tile_size = tile_size

    def pair_counts(self, min_count: int) -> DataFrame:
        """Count the ``baskets`` containing each pair ``item_a`` < ``item_b``, keeping counts of at least ``min_count``.

        Items in fewer than ``min_count`` multi-item baskets cannot qualify and are pruned before pairs are generated.
        """
        members = self.members.filter("size > 1")
        frequent_items = materialize(
            members.groupBy("item")
            .count()
            .filter(col("count") >= min_count)
            .select("item")
        )
        return self._of(
            lookup(members, frequent_items, "item", "left_semi")
        )._count_pairs(min_count)

    def _of(self, members: DataFrame) -> Baskets:
        return Baskets(members, "basket", "item", self._giant_size, self._tile_size)

    def _count_pairs(self, min_count: int) -> DataFrame:
        giant_ids = self._giants()
        if not giant_ids:
            counts = (
                self._pairs(self.members)
                .groupBy("item_a", "item_b")
                .agg(count("*").alias("baskets"))
            )
            return counts.filter(col("baskets") >= min_count)

        # Prefix filtering: a pair that shares k baskets still co-occurs after each item is dropped from its k - 1
        # largest. Giant baskets therefore only generate candidate pairs for items in at least k of them.
        regular_members, giant_members, masks = self._split(giant_ids)
        candidates = giant_members.join(masks, "item").filter(
            expr("bit_count(mask & (bit - 1))") >= min_count - 1
        )
        pairs = self._pairs(
            regular_members.unionByName(
                _with_basket_sizes(candidates.select("basket", "item"))
            )
        )
        counts = pairs.groupBy("item_a", "item_b").agg(
            count_if(~col("basket").isin(giant_ids)).alias("ordinary")
        )
        totals = self._with_shared_giants(counts, masks).selectExpr(
            "item_a", "item_b", "ordinary + giants AS baskets"
        )
        return totals.filter(col("baskets") >= min_count)

    def partner_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (``partners``) of each ``item`` that shares a basket."""
        unpivot_expr = "stack(2, item_a, 1L, item_b, 1L) AS (item, partners)"
        giant_ids = self._giants()
        if giant_ids:
            regular_members, giant_members, masks = self._split(giant_ids)
            pairs = self._with_shared_giants(
                self._distinct_pairs(regular_members), masks
            )
            counts = (
                pairs.filter("giants = 0")
                .selectExpr(unpivot_expr)
                .union(self._giant_partners(giant_members, masks))
            )
        else:
            counts = self._distinct_pairs(self.members).selectExpr(unpivot_expr)
        return counts.groupBy("item").agg(F.sum("partners").alias("partners"))

    def with_both_sides(self, pairs: DataFrame, values: DataFrame) -> DataFrame:
        """Left-join the two-column table ``values`` to both items of each pair, adding ``of_a`` and ``of_b``."""
        for side in "ab":
            key, value_name = f"item_{side}", f"of_{side}"
            pairs = lookup(
                pairs,
                values.toDF(key, value_name),
                key,
                "left",
                like=self.members.select("item").toDF(key),
            )
        return pairs

    def _with_shared_giants(self, pairs: DataFrame, masks: DataFrame) -> DataFrame:
        return self.with_both_sides(pairs, masks).withColumn(
            "giants", expr("coalesce(bit_count(of_a & of_b), 0)")
        )

    def _giant_partners(self, giant_members: DataFrame, masks: DataFrame) -> DataFrame:
        """Count partners in giant baskets once per mask, since items with the same mask have the same count."""
        mask_counts = masks.groupBy("mask").count()
        mask_members = (
            giant_members.join(masks, "item")
            .selectExpr("basket", "mask AS item")
            .distinct()
        )
        overlaps = (
            self._pairs(_with_basket_sizes(mask_members))
            .drop("basket")
            .distinct()
            .selectExpr("stack(2, item_a, item_b, item_b, item_a) AS (own, mask)")
        )
        overlap_counts = (
            overlaps.join(mask_counts, "mask").select("own", "count").union(mask_counts)
        )
        mask_partners = overlap_counts.groupBy(col("own").alias("mask")).agg(
            (F.sum("count") - 1).alias("partners")
        )
        return lookup(masks, mask_partners, "mask").select("item", "partners")

    def _giants(self) -> list:
        """Return the IDs of the giant baskets, largest first."""
        large_baskets = (
            self.members.filter(col("size") > self._giant_size)
            .select("basket", "size")
            .distinct()
        )
        return [
            row.basket
            for row in large_baskets.orderBy(desc("size"), "basket").take(
                _MAX_LARGE_BASKETS
            )
        ]

    def _split(self, giant_ids: list) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return regular basket members, giant basket members with their basket's ``bit``, and each item's ``mask``."""
        is_giant = col("basket").isin(giant_ids)
        ranked = self.members.filter(is_giant).withColumn(
            "rank", array_position(lit(giant_ids), col("basket"))
        )
        giant_members = ranked.selectExpr(
            "basket", "item", "shiftleft(1L, int(rank) - 1) AS bit"
        )
        masks = materialize(
            giant_members.groupBy("item").agg(bit_or("bit").alias("mask"))
        )
        return self.members.filter(~is_giant), giant_members, masks

    def _distinct_pairs(self, members: DataFrame) -> DataFrame:
        """Return distinct pairs ``item_a`` < ``item_b``. Single-tile baskets fit in a row and are deduplicated first."""
        is_small = col("size") <= self._tile_size
        small_baskets = members.filter(is_small & (col("size") > 1)).groupBy("basket")
        itemsets = (
            small_baskets.agg(sort_array(collect_list("item")).alias("items"))
            .select("items")
            .distinct()
        )
        exploded = itemsets.selectExpr("items", "posexplode(items) AS (place, item_a)")
        pairs = exploded.selectExpr(
            "item_a", "explode(slice(items, place + 2, size(items))) AS item_b"
        )
        return pairs.union(
            self._pairs(members.filter(~is_small)).drop("basket")
        ).distinct()

    def _pairs(self, members: DataFrame) -> DataFrame:
        """Generate the pairs ``item_a`` < ``item_b`` in each ``basket`` with a tiled self-join."""
        num_tiles = f"ceil(size / {self._tile_size})"
        tiled = members.filter("size > 1").selectExpr(
            "*", f"pmod(xxhash64(item), {num_tiles}) AS tile"
        )
        left = tiled.selectExpr(
            "basket",
            "item AS a",
            "tile AS low",
            f"explode(sequence(tile, {num_tiles} - 1)) AS high",
        )
        right = tiled.selectExpr(
            "basket", "item AS b", "explode(sequence(0L, tile)) AS low", "tile AS high"
        )
        # Fix the partition count, because Spark would size partitions by input rows rather than output pairs.
        join_keys = ["basket", "low", "high"]
        num_partitions = get_shuffle_partitions(members.sparkSession)
        joined = (
            left.repartition(num_partitions, *join_keys)
            .join(right, join_keys)
            .filter("low < high OR a < b")
        )
        return joined.selectExpr(
            "basket", "least(a, b) AS item_a", "greatest(a, b) AS item_b"
        )


def _with_basket_sizes(members: DataFrame) -> DataFrame:
    members = materialize(members)
    return lookup(
        members, members.groupBy("basket").agg(count("*").alias("size")), "basket"
    )
