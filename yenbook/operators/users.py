"""Apply a change log to the user table and list its users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import format_utc_minute
from yenbook.functions.text import null_to_empty
from yenbook.operators.running import latest, position, with_running_aggregates
from yenbook.schemas import APP_USERS_SCHEMA
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import USER_DEFAULTS

_CHANGE_ORDER = ("received_at", "change_id")
_FIELDS = tuple(name for name in APP_USERS_SCHEMA if name != "id")


def build_user_events(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an event log of stored users followed by their deduplicated changes, each with a ``reject_reason`` or null.

    An id exists after any complete create, accepted or not, and does not exist after any delete. So whether
    a change's user exists depends only on the last such event before it, not on which events were accepted.
    """
    op, is_stored = F.col("op"), F.isnull("change_id")
    # A stored user has a null timestamp, so it sorts before its changes.
    events = users.withColumnRenamed("id", "user_id").unionByName(
        changes.distinct(), allowMissingColumns=True
    )
    is_complete = (null_to_empty("name") != "") & (null_to_empty("email") != "")
    is_present_after = F.when(is_stored | ((op == "create") & is_complete), True).when(
        op == "delete", False
    )
    ordered = with_running_aggregates(
        materialize(events),
        ["user_id"],
        _CHANGE_ORDER,
        {"was_present": latest(is_present_after, include_own=False)},
    )
    was_present = F.coalesce("was_present", F.lit(False))
    reason = (
        F.when(F.isnull("user_id"), "no_user_id")
        .when(~op.isin("create", "update", "delete"), "unknown_op")
        .when((op == "create") & ~is_complete, "name_or_email_missing")
        .when((op == "create") & was_present, "id_taken")
        .when((op == "update") & ~was_present, "not_found")
    )
    return ordered.withColumn("reject_reason", reason).drop("was_present")


def apply_user_events(events: DataFrame) -> DataFrame:
    """Return the users after applying accepted events. A create sets every field; an update sets only non-null ones."""
    op = F.col("op")
    event_order = F.struct(*_CHANGE_ORDER)
    defaults = {
        name: F.coalesce(name, F.when(op == "create", value))
        for name, value in USER_DEFAULTS.items()
    }
    sets_all_fields = ~op.eqNullSafe("update")
    return (
        events.filter(F.isnull("reject_reason"))
        .withColumns(defaults)
        .groupBy(F.col("user_id").alias("id"))
        .agg(
            *(
                F.max_by(
                    name, F.when(sets_all_fields | F.isnotnull(name), event_order)
                ).alias(name)
                for name in _FIELDS
            ),
            F.max_by(op.eqNullSafe("delete"), event_order).alias("is_deleted"),
        )
        .filter(~F.col("is_deleted"))
        .drop("is_deleted")
    )


def list_users(users: DataFrame) -> DataFrame:
    """Return all users, numbered in id order, with their last login in UTC to the minute."""
    last_login = format_utc_minute("last_login").alias("last_login_text")
    numbered = with_running_aggregates(users, [], ["id"], {"list_position": position()})
    return numbered.select("list_position", "id", "name", "email", "role", last_login)
