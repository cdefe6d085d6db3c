"""Entity resolution for duplicate accounts that would otherwise look like one-time buyers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    least,
    length,
    lit,
    nullif,
    trim,
    unix_date,
    when,
)

from tillhouse.functions.text import ascii_lower
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import attach
from tillhouse.sources.schemas import Tables
from tillhouse.storage.scratch import materialize

BY_ACCOUNT = ("customer_id",)


def duplicate_customer_groups(marts: Tables) -> DataFrame:
    """Return each account with the minimum customer ID and the size of its duplicate group.

    Accounts match on email address, or on the combination of first name, last name and birth date.
    Matching is transitive, so each group is a connected component.
    """
    accounts = marts["dim_customer"].withColumnRenamed("id", "customer_id")
    edges = materialize(_build_account_edges(accounts), "links")

    # Each account is an edge between the minimum customer IDs for its email and its name.
    components = connected_components(
        edges.select("by_email", "by_name").toDF("a", "b")
    )
    account_vertices = edges.select(
        "customer_id", least("by_email", "by_name").alias("anchor")
    )
    with_components = attach(account_vertices, {"anchor": components}, BY_ACCOUNT)
    members = with_components.select(
        "customer_id", coalesce("component", "anchor").alias("person")
    )

    groups = members.groupBy(col("person").alias("id")).agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    with_groups = attach(members, {"person": materialize(groups, "groups")}, BY_ACCOUNT)
    return accounts.join(with_groups, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _build_account_edges(accounts: DataFrame) -> DataFrame:
    """Return accounts that share an email or name key, with the minimum customer ID for each key.

    Linking to the minimum ID needs one edge per account. Pairwise linking would be quadratic in
    the number of accounts that share a key, such as a placeholder email.
    """
    first_name = _normalize_text("first_name")
    last_name = _normalize_text("last_name")
    # Include the first name's length to distinguish "Ann Marie" + "Lee" from "Ann" + "Marie Lee".
    key_prefix = concat_ws(":", unix_date("birth_date"), length(first_name), lit(""))
    name_key = when(isnotnull("birth_date"), concat(key_prefix, first_name, last_name))
    match_keys = accounts.select(
        "customer_id", _normalize_text("email").alias("email"), name_key.alias("name")
    )

    match_rules = ["email", "name"]
    key_values = match_keys.unpivot("customer_id", match_rules, "rule", "id").filter(
        isnotnull("id")
    )
    key_stats = key_values.groupBy("rule", "id").agg(
        F.min("customer_id").alias("least"), count("*").alias("n")
    )
    duplicate_keys = materialize(key_stats.filter(col("n") > 1), "shared")
    lookups = {
        rule: duplicate_keys.filter(col("rule") == rule).select(
            "id", col("least").alias(f"by_{rule}")
        )
        for rule in match_rules
    }
    matches = attach(match_keys, lookups, BY_ACCOUNT).select(
        "customer_id", "by_email", "by_name"
    )
    return matches.filter(isnotnull("by_email") | isnotnull("by_name"))


def _normalize_text(column: str) -> Column:
    """Trim and lowercase a string column, converting empty results to null."""
    return nullif(ascii_lower(trim(column)), lit(""))
