"""Exact frequent item pair mining for baskets of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.operators.frames import get_shuffle_partitions
from tillhouse.operators.joins import attach
from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.storage.scratch import materialize

PAIR_COLUMNS = ["item_a", "item_b"]
MAX_SMALL_BASKET_SIZE = 256


def find_frequent_pairs(
    basket_items_df: DataFrame,
    min_baskets: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_baskets`` baskets.

    ``basket_items_df`` must be unique on (``basket``, ``item``) and is read several times. The
    result has ``item_a`` < ``item_b``, the pair's support in ``baskets``, and each item's support
    in ``baskets_a`` and ``baskets_b``.

    Items below the minimum support are pruned first (Agrawal and Srikant, 1994). Pairs are
    enumerated directly only for baskets of at most ``max_small_basket_size`` items, which bounds
    the work per row. Larger baskets use the exact prefix filter in
    ``_count_pairs_with_large_baskets``.
    """
    support_df = materialize(
        _count_rows_by(basket_items_df, "item").filter(col("size") >= min_baskets),
        "items",
    )
    large_baskets_df = materialize(
        _count_rows_by(basket_items_df, "basket").filter(
            col("size") > max_small_basket_size
        ),
        "baskets",
    )
    lookups = {
        "item": support_df.withColumnRenamed("size", "support"),
        "basket": large_baskets_df,
    }
    frequent_df = attach(basket_items_df, lookups, spread_by=["basket", "item"]).filter(
        isnotnull("support")
    )

    small_basket_pairs_df = _generate_small_basket_pairs(
        frequent_df.filter(isnull("size"))
    )
    if large_baskets_df.isEmpty():
        pair_counts_df = _count_pairs(small_basket_pairs_df)
    else:
        large_basket_items_df = frequent_df.filter(isnotnull("size")).select(
            "basket", "item", "size"
        )
        large_basket_items_df = materialize(large_basket_items_df, "large")
        pair_counts_df = _count_pairs_with_large_baskets(
            small_basket_pairs_df,
            large_basket_items_df,
            min_baskets,
            max_small_basket_size,
        )

    pairs_df = materialize(
        pair_counts_df.filter(col("baskets") >= min_baskets), "pairs"
    )
    support_lookups = {
        f"item_{side}": support_df.withColumnRenamed("size", f"baskets_{side}")
        for side in "ab"
    }
    return attach(pairs_df, support_lookups, spread_by=PAIR_COLUMNS)


def _count_rows_by(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("id")).agg(count("*").alias("size"))


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(PAIR_COLUMNS).agg(count("*").alias("baskets"))


def _generate_small_basket_pairs(basket_items_df: DataFrame) -> DataFrame:
    baskets_df = basket_items_df.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded_df = baskets_df.select(
        "items", posexplode("items").alias("index", "item_a")
    )
    later_items = F.slice("items", col("index") + 2, size("items"))
    return exploded_df.select("item_a", explode(later_items).alias("item_b"))


def _count_pairs_with_large_baskets(
    small_basket_pairs_df: DataFrame,
    basket_items_df: DataFrame,
    min_baskets: int,
    tile_size: int,
) -> DataFrame:
    """Count pairs across small and large baskets without enumerating every large-basket pair.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): a pair that shares t baskets still
    shares one after excluding each item's t - 1 largest baskets (its suffix). Suffix rows generate
    no candidate pairs and are only used to verify other candidates, so a basket containing the
    whole catalogue takes linear work.
    """
    suffix_df = get_top_n_per_group(
        basket_items_df, ["item"], [desc("size"), "basket"], min_baskets - 1, "rank"
    )
    suffix_df = materialize(suffix_df, "aside")
    prefix_df = basket_items_df.join(suffix_df, ["basket", "item"], "left_anti")
    candidates_df = _count_pairs(
        small_basket_pairs_df.union(_generate_tiled_pairs(prefix_df, tile_size))
    )

    suffix_by_item_df = suffix_df.groupBy("item").agg(collect_list("basket"))
    suffix_lookups = {
        f"item_{side}": suffix_by_item_df.toDF("id", side) for side in "ab"
    }
    candidates_df = attach(
        materialize(candidates_df, "proposed"), suffix_lookups, spread_by=PAIR_COLUMNS
    )
    unverified_baskets = array_union(coalesce("a", array()), coalesce("b", array()))
    viable_df = candidates_df.filter(
        col("baskets") + size(unverified_baskets) >= min_baskets
    )

    # Join keys can be skewed: a best seller in a large basket is probed once per paired item.
    probes_df = viable_df.select(
        *PAIR_COLUMNS, "baskets", explode_outer(unverified_baskets).alias("basket")
    )
    probes_df = probes_df.withColumns(
        {f"entry_{side}": _basket_item_key(f"item_{side}") for side in "ab"}
    )
    membership_lookups = {
        f"entry_{side}": basket_items_df.select(
            _basket_item_key("item"), lit(True)
        ).toDF("id", side)
        for side in "ab"
    }
    verified_df = attach(
        materialize(probes_df, "asked"), membership_lookups, spread_by=PAIR_COLUMNS
    )
    pair_support = F.max("baskets") + count_if(col("a") & col("b"))
    return verified_df.groupBy(PAIR_COLUMNS).agg(pair_support.alias("baskets"))


def _basket_item_key(item_column: str) -> Column:
    """Build a composite join key from the basket and item."""
    return to_json(struct("basket", col(item_column).alias("item")))


def _generate_tiled_pairs(basket_items_df: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs with a self-join, tiling each large basket to spread it across tasks."""
    num_tiles = ceil(col("size") / tile_size)
    item_tile = pmod(xxhash64("item"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    left_df = basket_items_df.select(
        "basket", col("item").alias("item_a"), item_tile.alias("tile")
    )
    right_df = basket_items_df.select(
        "basket", col("item").alias("item_b"), all_tiles.alias("tile")
    )
    join_keys = ["basket", "tile"]
    left_df, right_df = (
        df.repartition(get_shuffle_partitions(basket_items_df), *join_keys)
        for df in (left_df, right_df)
    )
    joined_df = left_df.join(right_df.hint("merge"), join_keys)
    return joined_df.filter(col("item_a") < col("item_b")).select(PAIR_COLUMNS)
