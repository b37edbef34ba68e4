"""Cast staged strings to their target types and separate loadable rows from rejects."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from marketmart.functions.dates import (
    date_key,
    in_calendar,
    date_key_in_calendar,
    parse_date,
)
from marketmart.functions.numbers import parse_number
from marketmart.model.feeds import Feed
from marketmart.operators.frames import with_column_evaluated_once
from marketmart.operators.spreading import count_occupied_cores, spread
from marketmart.runtime import Totals

# Schema of the struct returned by `fetch_order`.
FETCH_ORDER_TYPE = (
    "struct<batch_id: bigint, response_id: bigint, item_number: int, id: bigint>"
)

# Below this row count, casting takes no longer than the overhead of launching a task.
_ROWS_PER_TASK = 1 << 15


def cast_staged_rows(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the date and numeric columns of every staged row.

    Returns:
        `id`, `batch_id`, the member code, `full_date`, `date_key` and the measures under their fact
        column names; `staged`, the original row; and `fault`, the first cast error, or null for a
        valid row. Null input values are not errors.
    """
    typed_struct, first_error = _build_cast_columns(feed)
    return with_column_evaluated_once(staged_df, "typed", typed_struct).select(
        "id",
        "batch_id",
        feed.code,
        "typed.*",
        date_key(col("typed.full_date")).alias("date_key"),
        first_error.alias("fault"),
        struct(*staged_df.columns).alias("staged"),
    )


@cache
def _build_cast_columns(feed: Feed) -> tuple[Column, Column]:
    """Build expressions for a feed's struct of cast values and its first cast error.

    The error expression expects the struct in a column named `typed`.
    """
    typed_cols = [parse_date(col(feed.day)).alias("full_date")]
    error_cols = [_cast_error(feed.day, "full_date", "bad_date")]
    for source, target in feed.numbers.items():
        typed_cols.append(
            parse_number(col(source), feed.fact.columns[target]).alias(target)
        )
        error_cols.append(_cast_error(source, target, "bad_number"))
    return struct(*typed_cols), coalesce(*error_cols)


def _cast_error(source: str, target: str, reason: str) -> Column:
    cast_failed = col(source).isNotNull() & col(f"typed.{target}").isNull()
    return when(cast_failed, fault(reason, source, col(source)))


def fault(
    reason: str, column_name: str | None = None, bad_text: Column | None = None
) -> Column:
    """Build a struct with the rejection reason and, if applicable, the invalid column and value."""
    details = {"column_name": column_name, "bad_text": bad_text, "reason": reason}
    return struct(
        *(lit(value).cast("string").alias(name) for name, value in details.items())
    )


def is_loadable(feed: Feed) -> Column:
    """Check that a typed row is valid, within the calendar range and passes the feed's filter."""
    return col("fault").isNull() & in_calendar(col("full_date")) & expr(feed.wanted)


def get_loadable_rows(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast staged rows and return those eligible for loading into the fact table."""
    return cast_staged_rows(staged_df, feed).filter(is_loadable(feed)).drop("fault")


def with_date_key(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Add `date_key` (null if the date cannot be parsed) without casting the numeric columns."""
    dated_df = with_column_evaluated_once(
        staged_df, "date_key", parse_date(col(feed.day))
    )
    return dated_df.withColumn("date_key", date_key(col("date_key")))


def profile_staged_rows(
    staged_df: DataFrame, feed: Feed
) -> tuple[DataFrame, list[int], int]:
    """Profile staged rows and repartition them for casting if needed (see `spread`).

    Returns:
        The staged rows, their sorted distinct date keys within the calendar, and the row count.
    """
    dates_df = with_date_key(staged_df.select(feed.day), feed).withColumn(
        "split", spark_partition_id()
    )
    stats = Totals(
        days=collect_set(when(date_key_in_calendar(), col("date_key"))),
        busy_cores=count_occupied_cores(staged_df.sparkSession, col("split")),
    ).gather(dates_df)
    partition_cols = [feed.code, feed.day]
    n_tasks = stats["count"] // _ROWS_PER_TASK
    staged_df = spread(staged_df, partition_cols, stats["busy_cores"], lambda: n_tasks)
    return staged_df, sorted(stats["days"]), stats["count"]


def bad_rows(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Return staged rows with an unparseable date or number, in the rejects table schema."""
    return to_rejects(cast_staged_rows(staged_df, feed), feed)


def to_rejects(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert typed rows with a non-null `fault` to the rejects table schema."""
    return typed_df.filter(col("fault").isNotNull()).select(
        lit(feed.staging.name).alias("table_name"),
        "id",
        "batch_id",
        col(feed.code).alias("member_code"),
        "full_date",
        "fault.*",
        to_json("staged", {"ignoreNullFields": "false"}).alias("record"),
    )


def fetch_order(typed_df: DataFrame) -> Column:
    """Build a sort key that orders typed rows by their latest fetch: batch, then position in it.

    Within a batch, imported rows are ordered by id, and rows staged from responses by response id
    and item number. A row compacted from several duplicates uses the batch of the latest one.
    """
    field_names = typed_df.schema["staged"].dataType.names

    def field_or_null(name: str) -> Column:
        return col("staged")[name] if name in field_names else lit(None)

    batch_id = coalesce(field_or_null("last_batch_id"), field_or_null("batch_id"))
    return struct(
        batch_id, *map(field_or_null, ("response_id", "item_number", "id"))
    ).cast(FETCH_ORDER_TYPE)
