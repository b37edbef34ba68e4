"""Definitions of the three feeds, with their tables and column mappings."""

from collections.abc import Mapping
from dataclasses import dataclass

from marketmart import schema
from marketmart.schema import Table

# The `feed` value of responses that contain a series title.
SERIES_INFO = "econ_info"


@dataclass(frozen=True, eq=False)
class Feed:
    """Mapping of one feed from staging to the star schema.

    Attributes:
        name: The `feed` value of its responses.
        kind: The type of watchlist member the feed is fetched for.
        code: The staging column holding the member's symbol or series id.
        day: The staging column holding the date as a string.
        numbers: Maps each numeric staging column to its fact column, in table order.
        wanted: SQL predicate a typed row must satisfy to be loaded as a fact.
    """

    name: str
    kind: str
    staging: Table
    dimension: Table
    fact: Table
    code: str
    day: str
    numbers: Mapping[str, str]
    wanted: str

    @property
    def response_feeds(self) -> list[str]:
        """The `feed` values of all responses required to stage one member."""
        return [SERIES_INFO, self.name] if self.kind == "series" else [self.name]

    @property
    def measures(self) -> list[str]:
        return list(self.numbers.values())

    @property
    def member_key(self) -> str:
        return self.dimension.primary_key

    @property
    def member_day(self) -> list[str]:
        """The columns that identify a typed row's member and date."""
        return [self.code, "date_key"]


PRICES = Feed(
    name="prices",
    kind="symbol",
    staging=schema.RAW_STOCK_PRICES,
    dimension=schema.DIM_SECURITY,
    fact=schema.FACT_PRICES,
    code="symbol",
    day="trade_date",
    numbers={
        "open_price": "open_price",
        "high_price": "high_price",
        "low_price": "low_price",
        "close_price": "close_price",
        "volume": "volume",
    },
    wanted="close_price > 0",
)

NEWS = Feed(
    name="news",
    kind="symbol",
    staging=schema.RAW_NEWS_ARTICLES,
    dimension=schema.DIM_SECURITY,
    fact=schema.FACT_NEWS,
    code="symbol_searched",
    day="published_at",
    numbers={},
    wanted="url IS NOT NULL",
)

ECON = Feed(
    name="econ",
    kind="series",
    staging=schema.RAW_ECON_DATA,
    dimension=schema.DIM_INDICATOR,
    fact=schema.FACT_ECONOMICS,
    code="series_id",
    day="series_date",
    numbers={"series_value": "value"},
    wanted="value IS NOT NULL",
)

FEEDS = (PRICES, NEWS, ECON)
