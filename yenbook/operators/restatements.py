"""Find edits that changed a month's dashboard total after the month closed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import months_late, trade_month
from yenbook.functions.entries import in_view, net_flow_value, on_dashboard
from yenbook.functions.numbers import yen_sum
from yenbook.operators.patches import PATCH_ORDER, build_version_history
from yenbook.operators.running import running_sum, with_running_aggregates
from yenbook.schemas import YEN_TOTAL_TYPE
from yenbook.sources.scratch import materialize

_REPORT_KEY = ("month_start", "view_name")
_MONTHS_UNTIL_CLOSED = 2


def _shares(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ``flow`` each dashboard entry contributes to its month's corporate or personal total."""
    view = F.coalesce(
        *(F.when(in_view(name), name) for name in ("corporate", "personal"))
    ).alias("view_name")
    flows = entries.filter(on_dashboard()).select(
        *extra_cols, trade_month(), view, net_flow_value().alias("flow")
    )
    return flows.dropna(subset=["view_name", "flow"])


def find_restatements(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the totals before and after each applied patch, for every closed month and view it changes.

    A patch adds the new version of an entry to the totals and reverses the previous version. Each total is its
    value in the input ledger plus the running sum of these deltas, including those made while the month was open.
    """
    versions = materialize(build_version_history(ledger, edits))
    patches = versions.filter("version_no > 0").selectExpr(
        "id", "version_no", "patch_id", "valid_from AS received_at"
    )
    flow_and_reversal = (
        "stack(2, version_no, flow, version_no + 1, -flow) AS (version_no, flow)"
    )
    deltas = _shares(versions, "id", "version_no").selectExpr(
        "id", *_REPORT_KEY, flow_and_reversal
    )
    changes = deltas.join(patches, ["id", "version_no"]).groupBy(
        "id", *PATCH_ORDER, *_REPORT_KEY
    )
    changes = materialize(
        changes.agg(yen_sum("flow").alias("change_jpy")).filter("change_jpy != 0")
    )
    # Safe to broadcast: there are at most two rows per month.
    opening_totals = F.broadcast(
        _shares(ledger).groupBy(*_REPORT_KEY).agg(yen_sum("flow").alias("opening"))
    )
    total_after = F.zeroifnull("opening") + F.col("changed").cast(YEN_TOTAL_TYPE)
    return (
        with_running_aggregates(
            changes, _REPORT_KEY, PATCH_ORDER, {"changed": running_sum("change_jpy")}
        )
        .filter(months_late("month_start", "received_at") >= _MONTHS_UNTIL_CLOSED)
        .join(opening_totals, list(_REPORT_KEY), "left")
        .select(
            "patch_id",
            *_REPORT_KEY,
            F.col("id").alias("entry_id"),
            "received_at",
            (total_after - F.col("change_jpy"))
            .cast(YEN_TOTAL_TYPE)
            .alias("before_jpy"),
            total_after.cast(YEN_TOTAL_TYPE).alias("after_jpy"),
            "change_jpy",
        )
    )
