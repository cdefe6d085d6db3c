"""SCD Type 2 history of changed and deleted accounts, which a full reload would otherwise lose."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from tillhouse.functions.dates import day_literal
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.diff import diff_by_key
from tillhouse.operators.frames import union_all
from tillhouse.sources.schemas import PRIMARY_KEYS
from tillhouse.storage.scratch import materialize


def update_scd2_history(
    warehouse: Warehouse, name: str, snapshot_date: date
) -> DataFrame:
    """Record a snapshot of the raw table ``name`` and return its full SCD Type 2 history.

    The history has one row per version of each key, valid from ``valid_from`` (inclusive) to
    ``valid_to`` (exclusive). ``valid_to`` is null for current records. Snapshots must be recorded
    in date order, and repeating the latest ``snapshot_date`` is a no-op.
    """
    table = warehouse.table(f"{name}_history", "history")
    key = PRIMARY_KEYS[name]
    last_date = table.version().notes.get("day")
    if last_date and snapshot_date < date.fromisoformat(last_date):
        raise ValueError(f"the history of {name} already reaches {last_date}")
    if last_date != snapshot_date.isoformat():
        snapshot_df = warehouse[name]
        history_df = (
            _merge_scd2_records(table.read(), snapshot_df, key, snapshot_date)
            if last_date
            else _open_scd2_records(snapshot_df, snapshot_date)
        )
        table.replace(history_df, {"day": snapshot_date.isoformat()})
    return table.read()


def _open_scd2_records(df: DataFrame, snapshot_date: date) -> DataFrame:
    return df.withColumns(
        {"valid_from": day_literal(snapshot_date), "valid_to": lit(None).cast("date")}
    )


def _merge_scd2_records(
    history_df: DataFrame, snapshot_df: DataFrame, key: str, snapshot_date: date
) -> DataFrame:
    """Merge a snapshot into the history. Only open records are diffed; closed ones skip the shuffle."""
    open_df = history_df.filter(isnull("valid_to"))
    changes_df = diff_by_key(open_df.select(snapshot_df.columns), snapshot_df, key)
    changed_keys_df = materialize(
        changes_df.select(key, day_literal(snapshot_date).alias("valid_to")), "changed"
    )
    return union_all(
        [
            history_df.filter(isnotnull("valid_to")),
            open_df.drop("valid_to").join(changed_keys_df, key, "left"),
            _open_scd2_records(
                snapshot_df.join(changed_keys_df, key, "left_semi"), snapshot_date
            ),
        ]
    )
