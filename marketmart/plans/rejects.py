"""Record staged rows in the rejects table, at most once each, without modifying staging."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, struct, when

from marketmart.model.facts import CONFLICT
from marketmart.model.feeds import FEEDS, Feed
from marketmart.operators.frames import union_all
from marketmart.plans.progress import Batches
from marketmart.runtime import Totals
from marketmart.schema import REJECTS
from marketmart.sources.warehouse import Transaction
from marketmart.sources.writes import empty_insert_result


class RejectCounts(NamedTuple):
    """A table's counts of malformed rows and of (member, date) keys with conflicting rows."""

    bad_rows: int = 0
    conflicts: int = 0


def append_rejects(
    txn: Transaction, reject_dfs: Sequence[DataFrame], batches: Batches
) -> DataFrame:
    """Append the rejects not yet recorded for `batches`; return them, read back from storage."""
    if not reject_dfs:
        return empty_insert_result(txn, REJECTS).rows
    existing_keys_df = txn.read(REJECTS, batches).select("table_name", "id").dropna()
    return txn.append(
        REJECTS,
        union_all(reject_dfs).join(
            existing_keys_df, existing_keys_df.columns, "left_anti"
        ),
    )


def count_rejects(rejects_df: DataFrame) -> dict[str, RejectCounts]:
    """Count rejects by target fact table, including tables with no rejects."""
    is_conflict = col("reason") == CONFLICT
    table_name = col("table_name")
    conflict_key = when(is_conflict, struct("member_code", "full_date")).alias("day")
    grouped_df = rejects_df.groupBy(table_name, conflict_key).agg(
        count_if(~is_conflict).alias("bad")
    )

    def build_count_expr(feed: Feed) -> Column:
        matches_feed = table_name == feed.staging.name
        bad_row_count = coalesce(F.sum(when(matches_feed, col("bad"))), lit(0))
        return array(bad_row_count, count_if(matches_feed & col("day").isNotNull()))

    counts = Totals(
        **{feed.fact.name: build_count_expr(feed) for feed in FEEDS}
    ).gather(grouped_df)
    return {feed.fact.name: RejectCounts(*counts[feed.fact.name]) for feed in FEEDS}
