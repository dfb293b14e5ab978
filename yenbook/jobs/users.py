"""Job that maintains the user table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.jobs.history import filter_unseen
from yenbook.operators.users import build_user_events, apply_user_events
from yenbook.sources.books import Append, Books, Replace
from yenbook.sources.scratch import materialize


def apply_user_changes(books: Books, changes: DataFrame) -> DataFrame:
    """Apply create, update and delete requests to ``app_users`` in the order received, and return the table.

    Rejected changes go to ``rejected_user_changes``. ``seen_user_changes`` lets later runs skip changes
    that were already processed, since replaying them could recreate a deleted user.
    """
    events = materialize(
        build_user_events(
            books.read("app_users"),
            filter_unseen(books, "seen_user_changes", changes, "change_id"),
        )
    )
    rejected = events.filter(F.isnotnull("reject_reason")).select(
        *changes.columns, "reject_reason"
    )
    books.commit(
        app_users=Replace(apply_user_events(events)),
        seen_user_changes=Append(events.select("change_id").dropna()),
        rejected_user_changes=Append(rejected),
    )
    return books.read("app_users")
