"""Persist the weekly panel as a keyed table and incrementally merge new sales into it."""

from pyspark.sql import DataFrame, SparkSession

from packcast.domain import WEEK_KEYS
from packcast.operators.panel import filter_valid_facts, aggregate_weekly_totals
from packcast.sources.keyed_table import KeyedTable
from packcast.sources.tables import fingerprint


def get_panel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table at ``path`` that stores ``y`` per series and week."""
    schema = "game_code bigint, outlet_id bigint, ds date, y bigint"
    return KeyedTable(spark, path, WEEK_KEYS, schema, partition="ds")


def merge_sales(table: KeyedTable, facts_df: DataFrame, load_name: str) -> str:
    """Idempotently add sales facts to the weekly totals and return the load ID.

    The ID is ``<load_name>.<fingerprint>``, so reusing a name with different facts is rejected.
    """
    facts_df = filter_valid_facts(facts_df).select(*WEEK_KEYS, "sold")
    load_id = f"{load_name}.{fingerprint(facts_df)}"
    existing_ids = [
        other_id
        for other_id in table.loads(load_name)
        if other_id.rpartition(".")[0] == load_name
    ]
    if existing_ids and load_id not in existing_ids:
        raise ValueError(
            f"{load_name!r} was merged with other rows. Give new sales a new name."
        )
    if not existing_ids:
        existing_df = table.read_matching(facts_df.select(*WEEK_KEYS).distinct())
        table.upsert(aggregate_weekly_totals(facts_df.union(existing_df)), load_id)
    return load_id
