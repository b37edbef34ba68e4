"""Table definitions for the inputs, staging layer, star schema and operational metadata."""

from collections.abc import Mapping
from dataclasses import dataclass, field

PRICE_TYPE = "decimal(10,2)"
INDICATOR_VALUE_TYPE = "decimal(15,4)"
CHANGE_TYPE = "decimal(8,4)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema, constraints and storage layout.

    Attributes:
        columns: Column types by name. The first column is the primary key, if the table has one.
        required: Non-nullable columns.
        unique: The natural key columns.
        bookkeeping: Metadata columns maintained by the jobs. May be missing from imported data.
        arranged_by: The column used for file pruning (`date_key` or `batch_id`), if any.
        is_sparse: Whether each task of a large job writes only a few rows to this table.
    """

    name: str
    layer: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    arranged_by: str | None = None
    is_sparse: bool = False
    format: str = "parquet"

    @property
    def primary_key(self) -> str:
        return next(iter(self.columns))

    @property
    def is_dated(self) -> bool:
        return self.arranged_by == "date_key"

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.bookkeeping}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.stored_columns.items()
        )


API_RESPONSES = Table(
    "api_responses",
    "inputs",
    {
        "response_id": "bigint",
        "feed": "string",
        "request_key": "string",
        "http_status": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
        "batch_id": "bigint",
    },
    arranged_by="batch_id",
)

WATCHLIST = Table("watchlist", "inputs", {"member_code": "string", "kind": "string"})

NEWS_CORPUS = Table(
    "news_corpus",
    "inputs",
    {
        "corpus_id": "bigint",
        "title": "string",
        "description": "string",
        "url": "string",
        "source_name": "string",
        "published_at": "timestamp_ntz",
        "lang": "string",
    },
)

NEWS_LABELS = Table(
    "news_labels", "inputs", {"article_id": "string", "sentiment": "int"}
)

# Reported splits and dividends. `date_key` is the ex-date, and later reports have higher ids.
CORPORATE_ACTIONS = Table(
    "corporate_actions",
    "inputs",
    {
        "id": "bigint",
        "security_key": "bigint",
        "date_key": "int",
        "split_ratio": "decimal(12,6)",
        "dividend": "decimal(12,4)",
    },
)

# Lineage of a staged row: its source response and its position within that response.
_RESPONSE_LINEAGE_COLUMNS = {"response_id": "bigint", "item_number": "int"}

RAW_STOCK_PRICES = Table(
    "raw_stock_prices",
    "staging",
    {
        "id": "bigint",
        "symbol": "string",
        "trade_date": "string",
        "open_price": "string",
        "high_price": "string",
        "low_price": "string",
        "close_price": "string",
        "volume": "string",
        "created_at": "timestamp_ntz",
        "batch_id": "bigint",
    },
    required=("id", "symbol", "trade_date", "batch_id"),
    bookkeeping={
        **_RESPONSE_LINEAGE_COLUMNS,
        "copies": "bigint",
        "last_batch_id": "bigint",
    },
    arranged_by="batch_id",
)

RAW_NEWS_ARTICLES = Table(
    "raw_news_articles",
    "staging",
    {
        "id": "bigint",
        "symbol_searched": "string",
        "title": "string",
        "description": "string",
        "url": "string",
        "source_name": "string",
        "published_at": "string",
        "created_at": "timestamp_ntz",
        "batch_id": "bigint",
    },
    required=("id", "symbol_searched", "title", "url", "batch_id"),
    bookkeeping=_RESPONSE_LINEAGE_COLUMNS,
    arranged_by="batch_id",
)

RAW_ECON_DATA = Table(
    "raw_econ_data",
    "staging",
    {
        "id": "bigint",
        "series_id": "string",
        "series_date": "string",
        "series_value": "string",
        "series_name": "string",
        "created_at": "timestamp_ntz",
        "batch_id": "bigint",
    },
    required=("id", "series_id", "series_date", "batch_id"),
    bookkeeping=_RESPONSE_LINEAGE_COLUMNS,
    arranged_by="batch_id",
)

DIM_DATE = Table(
    "dim_date",
    "analytics",
    {
        "date_key": "int",
        "full_date": "date",
        "day_name": "string",
        "month_name": "string",
        "month_num": "int",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
        "is_holiday": "boolean",
    },
    required=("date_key", "full_date"),
    unique=("full_date",),
)

DIM_SECURITY = Table(
    "dim_security",
    "analytics",
    {
        "security_key": "bigint",
        "symbol": "string",
        "company_name": "string",
        "sector": "string",
        "industry": "string",
        "market_cap": "bigint",
        "created_at": "timestamp_ntz",
    },
    required=("security_key", "symbol"),
    unique=("symbol",),
)

DIM_INDICATOR = Table(
    "dim_economic_indicator",
    "analytics",
    {
        "indicator_key": "bigint",
        "series_id": "string",
        "indicator_name": "string",
        "description": "string",
        "units": "string",
        "frequency": "string",
    },
    required=("indicator_key", "series_id"),
    unique=("series_id",),
)

# Lineage of a fact row: the batch of its source row. Null for imported facts.
_BATCH_LINEAGE_COLUMNS = {"source_batch": "bigint"}

FACT_PRICES = Table(
    "fact_prices",
    "analytics",
    {
        "id": "bigint",
        "date_key": "int",
        "security_key": "bigint",
        "open_price": PRICE_TYPE,
        "high_price": PRICE_TYPE,
        "low_price": PRICE_TYPE,
        "close_price": PRICE_TYPE,
        "volume": "bigint",
        "adjusted_close": PRICE_TYPE,
        "created_at": "timestamp_ntz",
    },
    required=("id", "date_key", "security_key"),
    unique=("security_key", "date_key"),
    bookkeeping=_BATCH_LINEAGE_COLUMNS,
    arranged_by="date_key",
)

FACT_NEWS = Table(
    "fact_news",
    "analytics",
    {
        "article_id": "string",
        "date_key": "int",
        "security_key": "bigint",
        "title": "string",
        "description": "string",
        "url": "string",
        "source_name": "string",
        "sentiment_score": "decimal(3,2)",
        "created_at": "timestamp_ntz",
    },
    required=("article_id", "date_key", "security_key", "title", "url"),
    bookkeeping=_BATCH_LINEAGE_COLUMNS,
    arranged_by="date_key",
)

FACT_ECONOMICS = Table(
    "fact_economics",
    "analytics",
    {
        "id": "bigint",
        "date_key": "int",
        "indicator_key": "bigint",
        "value": INDICATOR_VALUE_TYPE,
        "change_percent": CHANGE_TYPE,
        "created_at": "timestamp_ntz",
    },
    required=("id", "date_key", "indicator_key"),
    unique=("indicator_key", "date_key"),
    bookkeeping=_BATCH_LINEAGE_COLUMNS,
    arranged_by="date_key",
)

# Processing status of every response. The body is retained unless its items were staged.
RESPONSE_LOG = Table(
    "response_log",
    "operations",
    {**API_RESPONSES.columns, "status": "string"},
    arranged_by="batch_id",
    is_sparse=True,
)

# Landed files whose responses are all in the response log, tracked so later runs skip them.
STAGED_FILES = Table(
    "staged_files",
    "operations",
    {"path": "string", "size": "bigint", "modified_millis": "bigint"},
)

# Rows rejected from their target table. `record` holds the full row as JSON.
REJECTS = Table(
    "rejects",
    "operations",
    {
        "table_name": "string",
        "id": "bigint",
        "batch_id": "bigint",
        "member_code": "string",
        "full_date": "date",
        "column_name": "string",
        "bad_text": "string",
        "reason": "string",
        "record": "string",
    },
    arranged_by="batch_id",
    is_sparse=True,
)

# Staged articles whose symbol is still unknown, stored so loads need not rescan old batches.
PENDING_NEWS = Table("waiting_news", "operations", RAW_NEWS_ARTICLES.stored_columns)

# Price bars for each security's two latest dates, stored so refreshes need not scan the history.
LATEST_BARS = Table(
    "newest_bars",
    "derived",
    {
        name: FACT_PRICES.columns[name]
        for name in ("id", "date_key", "security_key", "close_price")
    },
)

# Row counts per table for each scheduled run.
LOAD_LOG = Table(
    "load_log",
    "operations",
    {
        "batch_id": "bigint",
        "table_name": "string",
        "added_rows": "bigint",
        "total_rows": "bigint",
    },
)

INPUT_TABLES = (API_RESPONSES, WATCHLIST, NEWS_CORPUS, NEWS_LABELS, CORPORATE_ACTIONS)
STAGING_TABLES = (RAW_STOCK_PRICES, RAW_NEWS_ARTICLES, RAW_ECON_DATA)
MEMBER_TABLES = (DIM_SECURITY, DIM_INDICATOR)
FACT_TABLES = (FACT_PRICES, FACT_NEWS, FACT_ECONOMICS)
STAR_TABLES = (*MEMBER_TABLES, *FACT_TABLES)
# The date dimension is generated, so it is the only warehouse table that is never imported.
IMPORTED_TABLES = (*STAGING_TABLES, *STAR_TABLES)
WAREHOUSE_TABLES = (*STAGING_TABLES, DIM_DATE, *STAR_TABLES)
