"""Not-null, primary key, unique and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from marketmart.functions.dates import date_from_key, in_calendar, parse_date
from marketmart.model.facts import get_member_codes
from marketmart.model.feeds import FEEDS
from marketmart.operators.frames import union_all, with_column_evaluated_once
from marketmart.runtime import Totals
from marketmart.schema import Table
from marketmart.sources.exports import TableSource


class ConstraintError(ValueError):
    """Raised when new rows violate the constraints of their target table."""


class _RuleKey(NamedTuple):
    """SQL expressions for a rule's row filter and its (code, day) grouping key."""

    applies: str = "true"
    code: str = "NULL"
    day: str = "NULL"

    def as_sql(self, rule: str) -> str:
        fields = (
            f"'{rule}' AS rule, string({self.code}) AS code, date({self.day}) AS day"
        )
        return f"if({self.applies}, struct({fields}), NULL)"


class _ConstraintCheck(NamedTuple):
    """A table's rules, with one entry per row and applicable rule plus the valid foreign keys."""

    table: Table
    rules: list[str]
    entries: DataFrame


_DEFERRED_CHECKS: ContextVar[list[_ConstraintCheck] | None] = ContextVar(
    "deferred", default=None
)


def violations(df: DataFrame, table: Table, source: TableSource) -> DataFrame:
    """Count the rows of `df` that violate each rule of `table`, including zero counts.

    The rules are 'not_null', 'primary_key' and 'unique'. Staging and fact tables also have
    'entity_fk' (the member exists in its dimension in `source`) and 'date_fk' (the date is in the
    calendar). For a duplicate key, all but one of the rows count as violations.
    """
    check = _build_check(df, table, source)
    return (
        _count_violations_by_key([check])
        .agg(*(_sum_rule_violations(0, rule).alias(rule) for rule in check.rules))
        .unpivot([], None, "rule", "violations")
        .select(lit(table.name).alias("table_name"), "rule", "violations")
    )


def describe_violations(df: DataFrame, table: Table, source: TableSource) -> str:
    """Format the non-zero `violations` for a message. Return an empty string if there are none."""
    return _run_checks([_build_check(df, table, source)])[0]


def enforce_constraints(df: DataFrame, table: Table, source: TableSource) -> None:
    """Raise `ConstraintError` if `df` violates any rule of `table`; see `deferred_constraints`."""
    check = _build_check(df, table, source)
    deferred_checks = _DEFERRED_CHECKS.get()
    if deferred_checks is None:
        _enforce_checks([check])
    else:
        deferred_checks.append(check)


@contextmanager
def deferred_constraints() -> Iterator[None]:
    """Defer `enforce_constraints` checks to the end of the block and run them in a single pass."""
    checks: list[_ConstraintCheck] = []
    token = _DEFERRED_CHECKS.set(checks)
    try:
        yield
    finally:
        _DEFERRED_CHECKS.reset(token)
    if checks:
        _enforce_checks(checks)


def _enforce_checks(checks: Sequence[_ConstraintCheck]) -> None:
    for check, details in zip(checks, _run_checks(checks)):
        if details:
            raise ConstraintError(
                f"new rows of {check.table.name} break constraints ({details})"
            )


def _run_checks(checks: Sequence[_ConstraintCheck]) -> list[str]:
    """Run the checks and return the `describe_violations` summary for each."""
    alias_maps = [
        {rule: f"{rule}_{i}" for rule in check.rules} for i, check in enumerate(checks)
    ]
    sums = {
        aliases[rule]: _sum_rule_violations(i, rule)
        for i, aliases in enumerate(alias_maps)
        for rule in aliases
    }
    totals = Totals(**sums).gather(_count_violations_by_key(checks))
    return [
        ", ".join(
            f"{rule}: {totals[alias]}"
            for rule, alias in aliases.items()
            if totals[alias]
        )
        for aliases in alias_maps
    ]


def _count_violations_by_key(checks: Sequence[_ConstraintCheck]) -> DataFrame:
    """Count violating rows (`excess`) per check, rule and key in a single aggregation."""
    excess_sql = (
        "if(max(is_member), 0, count(*) - int(key.rule IN ('primary_key', 'unique')))"
    )
    return (
        union_all(
            check.entries.selectExpr("*", f"{i} AS number")
            for i, check in enumerate(checks)
        )
        .groupBy("number", "key.rule", "key.code", "key.day")
        .agg(expr(f"{excess_sql} AS excess"))
        .filter("excess > 0")
    )


def _sum_rule_violations(check_index: int, rule: str) -> Column:
    return expr(
        f"coalesce(sum(if(number = {check_index} AND rule = '{rule}', excess, 0)), 0)"
    )


def _build_check(df: DataFrame, table: Table, source: TableSource) -> _ConstraintCheck:
    any_null_sql = " OR ".join(f"`{name}` IS NULL" for name in table.required)
    rules = {
        "not_null": _RuleKey(any_null_sql),
        "primary_key": _RuleKey(code=table.primary_key),
    }
    reference_dfs = []
    if feed := next(
        (feed for feed in FEEDS if table in (feed.staging, feed.fact)), None
    ):
        if table is feed.staging:
            fk_column = feed.code
            day = parse_date(col(feed.day))
        else:
            fk_column = feed.member_key
            day = date_from_key(col("date_key"))
        df = with_column_evaluated_once(df, "listed_day", when(in_calendar(day), day))
        rules.update(
            entity_fk=_RuleKey(code=fk_column), date_fk=_RuleKey("listed_day IS NULL")
        )
        if feed.fact.unique:
            rules["unique"] = _RuleKey(
                "listed_day IS NOT NULL", fk_column, "listed_day"
            )
        members = get_member_codes(source.read(feed.dimension), feed).dropna(
            subset=fk_column
        )
        reference_dfs.append(
            members.selectExpr(rules["entity_fk"].as_sql("entity_fk"), "true")
        )
    elif table.unique:
        rules["unique"] = _RuleKey(code=table.unique[0])

    keys_sql = ", ".join(key.as_sql(rule) for rule, key in rules.items())
    exploded_df = df.selectExpr(f"explode(array({keys_sql}))", "false")
    entries = union_all(
        part.toDF("key", "is_member") for part in (exploded_df, *reference_dfs)
    )
    return _ConstraintCheck(table, list(rules), entries)
