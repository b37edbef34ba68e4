"""End-to-end CLI tests, from the landing directory to a published snapshot."""

import json

import pytest

from marketmart.cli import main
from marketmart.ingest.queries import failed_requests
from marketmart.schema import API_RESPONSES, FACT_PRICES, RESPONSE_LOG, WATCHLIST
from marketmart.sources.warehouse import Warehouse
from tests.builders import write_file
from tests.compare import to_tuples


def test_lists_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("market_breadth ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_fetches_watchlist_and_logs_responses(spark, tmp_path, monkeypatch):
    # The API keys are fake. A data URL stubs the provider and returns no HTTP status.
    monkeypatch.setenv("PRICE_KEYS", "made-up-1,made-up-2")
    service = {"urls": {"prices": "data:,"}, "key_parameter": "key", "pause": 0}
    services_path = tmp_path / "services.json"
    watchlist_path = tmp_path / "watchlist.parquet"
    services_path.write_text(
        json.dumps([service | {"api_keys_variable": "PRICE_KEYS"}])
    )
    write_file(watchlist_path, WATCHLIST, [{"member_code": "A", "kind": "symbol"}])
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "warehouse")

    assert main(["setup", root]) == 0
    assert main(["link", "watchlist", str(watchlist_path), root]) == 0
    assert main(["link", "api_responses", landing_dir, root]) == 0
    assert main(["fetch", str(services_path), landing_dir, root]) == 0
    assert main(["stream", landing_dir, root, "--minutes", "0"]) == 0
    assert main(["backlog", root]) == main(["unused", root]) == 0
    ((request_key, body),) = to_tuples(
        Warehouse(spark, root).read(RESPONSE_LOG), "request_key", "body"
    )
    assert request_key == "A" and "symbol=A&outputsize=compact&key=made-up-" in body
    assert to_tuples(failed_requests(spark, root), "request_key", "status") == [
        ("A", "http_error")
    ]


def test_unknown_query_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["query", "no_such_query", "anywhere"])
