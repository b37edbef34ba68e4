"""Row counts and control totals for auditing loads."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from marketmart.model.feeds import ECON, FEEDS, NEWS, PRICES, Feed
from marketmart.operators.frames import union_all
from marketmart.schema import INDICATOR_VALUE_TYPE, Table
from marketmart.sources.exports import TableSource

_MEASURE_COLUMNS = ("total", "change")


def table_counts(source: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        source.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in tables
    )


def count_tables(source: TableSource, tables: Iterable[Table]) -> dict[str, int]:
    """Return the same counts as `table_counts` in a dictionary, for logs and run reports."""
    dfs = {table.name: source.read(table) for table in tables}
    tagged_df = union_all(
        df.select(lit(name).alias("name")) for name, df in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | dict(tagged_df.groupBy("name").count().collect())


def column_counts(source: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Return the total and non-null row counts for each column of each table."""

    def profile_table(table: Table) -> DataFrame:
        non_null_counts = (count(name).alias(name) for name in table.columns)
        return (
            source.read(table)
            .agg(count("*").alias("row_count"), *non_null_counts)
            .unpivot("row_count", None, "column_name", "filled_count")
            .withColumns({"table_name": lit(table.name), "layer": lit(table.layer)})
            .select("table_name", "column_name", "layer", "row_count", "filled_count")
        )

    return union_all(map(profile_table, tables))


def fact_totals(source: TableSource) -> DataFrame:
    """Compute control totals per fact table and dimension member: row count, date range and sums.

    `total` sums close prices, title lengths or indicator values. Two warehouses with equal totals
    hold the same facts for all practical purposes, regardless of their surrogate keys.
    """
    member_totals = (
        _get_fact_measures(source)
        .groupBy("table_name", "key")
        .agg(
            count("*").alias("row_count"),
            F.min("date_key").alias("first_key"),
            F.max("date_key").alias("last_key"),
            F.sum("total").cast("decimal(38,4)").alias("total"),
            F.sum("change").cast("decimal(38,4)").alias("change_total"),
        )
    )
    return _resolve_member_codes(member_totals, source)


def diff_facts(before: TableSource, after: TableSource) -> DataFrame:
    """Return the (member, date) pairs whose row count or values differ between two versions.

    IDs and load timestamps are ignored. Each side's rows are counted, and summed as in
    `fact_totals`. Members must have the same surrogate keys in both versions.
    """
    sources = {"before": before, "after": after}
    group_keys = ["table_name", "key", "date_key"]
    sum_exprs = {
        f"{name}_{side}": f"sum(if(side = '{side}', {value}, {default}))"
        for name, value, default in (
            ("rows", 1, 0),
            *((c, c, "NULL") for c in _MEASURE_COLUMNS),
        )
        for side in sources
    }
    dtypes = {
        name: "bigint" if name.startswith("rows") else "decimal(38,4)"
        for name in sum_exprs
    }
    diff_df = (
        union_all(
            _get_fact_measures(source).withColumn("side", lit(side))
            for side, source in sources.items()
        )
        .groupBy(*group_keys, "content")
        .agg(*(expr(sql).alias(name) for name, sql in sum_exprs.items()))
        .groupBy(group_keys)
        .agg(
            *(F.sum(name).cast(dtype).alias(name) for name, dtype in dtypes.items()),
            expr("bool_or(rows_before != rows_after) AS differs"),
        )
    )
    return _resolve_member_codes(diff_df.filter("differs").drop("differs"), after)


def _member_key_columns(feed: Feed) -> tuple[Column, Column]:
    return lit(feed.fact.name).alias("table_name"), col(feed.member_key).alias("key")


def _get_fact_measures(source: TableSource) -> DataFrame:
    """Return the member key, date key, `_MEASURE_COLUMNS` and `content` hash of every fact row."""
    measure_exprs = {
        PRICES: ("close_price", "NULL"),
        NEWS: ("length(title)", "NULL"),
        ECON: ("value", "change_percent"),
    }

    def select_measures(feed: Feed) -> DataFrame:
        hash_columns = [
            name for name in list(feed.fact.columns)[1:] if name != "created_at"
        ]
        exprs = [
            f"CAST({sql} AS {INDICATOR_VALUE_TYPE}) {name}"
            for sql, name in zip(measure_exprs[feed], _MEASURE_COLUMNS)
        ]
        exprs.append(
            f"sha2(to_json(struct({', '.join(hash_columns)})), 256) AS content"
        )
        return source.read(feed.fact).select(
            *_member_key_columns(feed), "date_key", *map(expr, exprs)
        )

    return union_all(map(select_measures, FEEDS))


def _resolve_member_codes(df: DataFrame, source: TableSource) -> DataFrame:
    """Replace the surrogate `key` with `member_code`. `df` must start with `table_name`, `key`."""
    members = union_all(
        source.read(feed.dimension).select(
            *_member_key_columns(feed),
            col(feed.dimension.unique[0]).alias("member_code"),
        )
        for feed in FEEDS
    )
    joined_df = df.join(members, ["table_name", "key"])
    return joined_df.select("table_name", "member_code", *df.columns[2:])
