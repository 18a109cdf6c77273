"""Business rules for the user table, its sign-ups and its edit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from mastmeter.operators.metering import drop_null_ids
from mastmeter.operators.sequences import last_per_group, top_per_group

# Edits apply in event-time order. The log position is only a tiebreaker, since some edits are logged late.
EDIT_ORDER = ("edited_at", "edit_id")


def is_delete_edit() -> Column:
    """Return whether an edit closes the account. Any other operation is a full-row upsert."""
    return col("op") == "delete"


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Keep the first row per id, ordered by quota descending, then email and name ascending, with nulls last."""
    order = [desc_nulls_last("quota"), asc_nulls_last("email"), asc_nulls_last("name")]
    return top_per_group(drop_null_ids(users), ["id"], order, 1).drop("place")


def get_max_quotas(users: DataFrame) -> DataFrame:
    """Return the maximum `quota` per `id`, or null if the user has none."""
    return drop_null_ids(users).groupBy("id").agg(F.max("quota").alias("quota"))


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return each user's latest edit, which determines their current state."""
    return last_per_group(drop_null_ids(edits), ["id"], EDIT_ORDER)


def get_closed_accounts(edits: DataFrame) -> DataFrame:
    """Return the `id` and `closed_at` of users whose latest edit is a delete."""
    latest_edits = get_latest_edits(edits.select("id", "op", *EDIT_ORDER))
    return latest_edits.where(is_delete_edit()).select(
        "id", col("edited_at").alias("closed_at")
    )
