"""Test that warehouse transactions are atomic and that reads and writes touch only the necessary files."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from marketmart.functions.dates import date_keys_before, date_keys_from
from marketmart.plans.maintenance import find_unused_paths
from marketmart.plans.merging import merge_small_folders
from marketmart.plans.progress import get_open_batches
from marketmart.plans.setup import create_warehouse, import_tables
from marketmart.runtime import get_shared_dir
from marketmart.schema import (
    DIM_SECURITY,
    FACT_ECONOMICS,
    RAW_ECON_DATA,
    WAREHOUSE_TABLES,
)
from marketmart.sources.exports import create_working_copy
from marketmart.sources.layout import FILE
from marketmart.sources.warehouse import ConcurrentWriteError, Warehouse
from marketmart.sources.writes import (
    delete_rows,
    insert_with_surrogate_keys,
    update_rows,
    upsert_rows,
)
from tests.builders import (
    make_df,
    with_sequential_ids,
    append_rows,
    staged_observation,
    write_file,
)
from tests.compare import assert_same_rows, to_tuples
from tests.measure import count_scanned_files, get_active_files

pytestmark = pytest.mark.side_by_side

FACTS = with_sequential_ids(
    {"indicator_key": 1, "date_key": key, "value": 1}
    for key in (20230105, 20240105, 20240106)
)


def test_empty_tables_have_declared_schema(warehouse):
    for table in WAREHOUSE_TABLES:
        df = warehouse.read(table)
        assert df.isEmpty() and dict(df.dtypes) == table.stored_columns


def test_setup_and_import_are_idempotent(spark, warehouse):
    sources = {FACT_ECONOMICS: make_df(spark, FACT_ECONOMICS, FACTS)}
    assert import_tables(warehouse, sources) == {"fact_economics": 3}
    version = warehouse.current().number
    assert import_tables(create_warehouse(spark, warehouse.root), sources) == {
        "fact_economics": 3
    }
    assert warehouse.current().number == version


def test_failed_transaction_rolls_back(spark, warehouse):
    append_rows(warehouse, FACT_ECONOMICS, FACTS)
    with pytest.raises(KeyError), warehouse.transaction() as txn:
        txn.append(
            DIM_SECURITY,
            make_df(spark, DIM_SECURITY, [{"security_key": 1, "symbol": "A"}]),
        )
        txn.replace(FACT_ECONOMICS, txn.read(FACT_ECONOMICS).filter("id = 1"))
        txn.marks["note"] = 1
        assert txn.read(FACT_ECONOMICS).count() == 1
        assert warehouse.read(FACT_ECONOMICS).count() == 3
        raise KeyError
    assert (
        warehouse.read(DIM_SECURITY).count(),
        warehouse.read(FACT_ECONOMICS).count(),
    ) == (0, 3)
    assert "note" not in warehouse.current().marks


def test_failed_write_preserves_existing_rows(warehouse):
    append_rows(warehouse, FACT_ECONOMICS, FACTS)
    failing_expr = when(col("id") == 3, raise_error("lost executor")).otherwise(
        col("value")
    )
    with pytest.raises(
        Exception, match="lost executor"
    ), warehouse.transaction() as txn:
        txn.replace(
            FACT_ECONOMICS, txn.read(FACT_ECONOMICS).withColumn("value", failing_expr)
        )
    assert warehouse.read(FACT_ECONOMICS).count() == 3


def test_concurrent_write_fails_on_second_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as txn:
        append_rows(Warehouse(spark, warehouse.root), FACT_ECONOMICS, FACTS[:1])
        txn.append(FACT_ECONOMICS, make_df(spark, FACT_ECONOMICS, FACTS))
    assert warehouse.read(FACT_ECONOMICS).count() == 1


def set_value(warehouse, row_id: int, value: int) -> None:
    with warehouse.transaction() as txn:
        row_df = (
            txn.read(FACT_ECONOMICS)
            .filter(col("id") == row_id)
            .select("id", "date_key")
        )
        update_rows(txn, FACT_ECONOMICS, row_df.withColumn("value", lit(value)))


def values(warehouse) -> dict:
    return dict(to_tuples(warehouse.read(FACT_ECONOMICS), "id", "value"))


def test_update_rewrites_only_affected_file(warehouse):
    append_rows(warehouse, FACT_ECONOMICS, FACTS)
    append_rows(warehouse, FACT_ECONOMICS, [FACTS[2] | {"id": 4, "indicator_key": 2}])
    before_df = warehouse.read(FACT_ECONOMICS)
    files = get_active_files(warehouse, FACT_ECONOMICS)
    set_value(warehouse, 3, 9)
    assert (len(files), len(files & get_active_files(warehouse, FACT_ECONOMICS))) == (
        3,
        2,
    )
    assert count_scanned_files(warehouse.read(FACT_ECONOMICS)) == 3
    assert values(warehouse) == {1: 1, 2: 1, 3: 9, 4: 1}
    assert set(to_tuples(before_df, "value")) == {(1,)}


@pytest.mark.parametrize("name", ["export", "an export's 100% é"])
def test_update_keeps_unaffected_export_files(spark, tmp_path, name):
    for row in FACTS:
        part_path = tmp_path / name / f"fact_economics.parquet/part {row['id']}.parquet"
        write_file(
            part_path,
            FACT_ECONOMICS,
            [row, row | {"id": -row["id"], "indicator_key": 2}],
        )
    copy = create_working_copy(spark, str(tmp_path / name), [FACT_ECONOMICS])
    export_files = get_active_files(copy, FACT_ECONOMICS)
    expected = values(copy)
    for row_id in (1, 2, 3):
        set_value(copy, row_id, 9)
        expected[row_id] = 9
        assert len(export_files & get_active_files(copy, FACT_ECONOMICS)) == 3 - row_id
        second_copy_df = create_working_copy(spark, copy.root, [FACT_ECONOMICS]).read(
            FACT_ECONOMICS
        )
        assert_same_rows(to_tuples(second_copy_df, "id", "value"), expected.items())
    # Once all of an export's files are superseded, it is removed from the commit pointer.
    assert (
        len(copy.current().folders_of(FACT_ECONOMICS)) == 3
        and not copy.current().superseded
    )


def test_random_upserts_and_deletes_match_reference_dict(spark, warehouse):
    rng, expected = random.Random(1), {}
    date_keys = [-5, 20191231, 20230105, 20240105, 20240106, 20250230, 99999999]
    for step in range(8):
        keys = rng.sample(
            [(indicator, date_key) for indicator in (1, 2) for date_key in date_keys], 5
        )
        rows = [
            {
                "id": 10 * date_key + indicator,
                "indicator_key": indicator,
                "date_key": date_key,
                "value": step,
            }
            for indicator, date_key in keys
        ]
        write_fn = delete_rows if step % 3 == 2 else upsert_rows
        with warehouse.transaction() as txn:
            write_fn(txn, FACT_ECONOMICS, make_df(spark, FACT_ECONOMICS, rows))
        expected |= dict.fromkeys(keys, step if write_fn is upsert_rows else None)
    for date_filter in (
        None,
        date_keys_from(20240106),
        date_keys_before(20230106),
        date_keys[:3],
        date_keys[-1:],
    ):
        actual_df = warehouse.current().read(FACT_ECONOMICS, date_filter)
        expected_rows = [
            (*key, value)
            for key, value in expected.items()
            if key[1] in (date_filter or date_keys)
        ]
        assert_same_rows(
            to_tuples(actual_df, *FACT_ECONOMICS.unique, "value"),
            (r for r in expected_rows if None not in r),
        )


def test_files_are_split_by_size_and_clustered_by_date(spark, warehouse, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100k",
        }
    )
    date_key_expr = (
        "int(date_format(date_add(DATE '2024-01-01', int(id % 731)), 'yyyyMMdd'))"
    )
    for num_indicators, min_files, max_files in ((1, 2, 2), (300, 8, 40)):
        target = warehouse.annex(f"members-{num_indicators}")
        df = spark.range(731 * num_indicators).selectExpr(
            "id", date_key_expr, "id div 731", "id", "0", "NULL"
        )
        with target.transaction() as txn:
            txn.append(FACT_ECONOMICS, df.toDF(*FACT_ECONOMICS.columns))
        by_file = target.current().read_located(FACT_ECONOMICS).groupBy(FILE)
        date_ranges = sorted(
            row[1:]
            for row in to_tuples(by_file.agg(F.min("date_key"), F.max("date_key")))
        )
        assert min_files <= len(date_ranges) <= max_files
        assert all(earlier[1] <= later[0] for earlier, later in pairwise(date_ranges))
        assert len(target.current().folders_of(FACT_ECONOMICS)) == 1


def test_legacy_day_partitioned_warehouse_is_importable_but_not_writable(
    spark, warehouse, tmp_path
):
    legacy = Warehouse(spark, str(tmp_path))
    write_path = f"{legacy.root}/analytics/fact_economics/write=v1"
    make_df(spark, FACT_ECONOMICS, FACTS).write.parquet(
        write_path, partitionBy="date_key"
    )
    with legacy.transaction() as txn:
        txn.attach(
            FACT_ECONOMICS,
            [f"{write_path}/date_key={row['date_key']}" for row in FACTS],
        )
        txn.marks["partitioned_by_day"] = True
    with pytest.raises(ValueError, match="earlier layout"):
        append_rows(legacy, FACT_ECONOMICS, FACTS)
    import_tables(warehouse, {FACT_ECONOMICS: legacy.read(FACT_ECONOMICS)})
    expected_df = make_df(spark, FACT_ECONOMICS, FACTS)
    assert_same_rows(to_tuples(warehouse.read(FACT_ECONOMICS)), to_tuples(expected_df))


def test_batch_filter_scans_only_matching_files(warehouse):
    rows = with_sequential_ids(
        staged_observation("S", "2025-01-01", "1", batch) for batch in (-1, 2, 3)
    )
    append_rows(warehouse, RAW_ECON_DATA, rows)
    snapshot = warehouse.current()
    assert get_open_batches(snapshot) == [-1, 2, 3]
    for batch, row_id in ((-1, 1), (3, 3)):
        batch_df = snapshot.read(RAW_ECON_DATA, [batch])
        assert (
            to_tuples(batch_df, "id") == [(row_id,)]
            and count_scanned_files(batch_df) == 1
        )
    assert snapshot.read(RAW_ECON_DATA, []).isEmpty()


def test_surrogate_keys_increase_across_writes(spark, warehouse):
    append_rows(warehouse, DIM_SECURITY, [{"security_key": 10**12, "symbol": "A"}])
    for symbol in "BC":
        with warehouse.transaction() as txn:
            new_df = make_df(spark, DIM_SECURITY, [{"symbol": symbol}])
            insert_with_surrogate_keys(txn, DIM_SECURITY, new_df)
    keys = dict(to_tuples(warehouse.read(DIM_SECURITY), "symbol", "security_key"))
    assert 10**12 == keys["A"] < keys["B"] < keys["C"]


def test_working_copy_uses_shared_dir_and_leaves_source_unchanged(spark, warehouse):
    append_rows(warehouse, FACT_ECONOMICS, FACTS)
    copy = create_working_copy(spark, warehouse.root, [FACT_ECONOMICS])
    with copy.transaction() as txn:
        txn.replace(FACT_ECONOMICS, txn.read(FACT_ECONOMICS).filter("id = 1"))
    assert (
        copy.read(FACT_ECONOMICS).count(),
        warehouse.read(FACT_ECONOMICS).count(),
    ) == (1, 3)
    assert get_shared_dir(spark) in copy.root


def test_import_warns_on_duplicate_keys(spark, warehouse, caplog):
    df = make_df(spark, FACT_ECONOMICS, with_sequential_ids([FACTS[0]] * 2))
    assert import_tables(warehouse, {FACT_ECONOMICS: df}) == {"fact_economics": 2}
    assert "unique: 1" in caplog.text


def test_compacted_and_uncommitted_folders_are_listed_as_unused(spark, warehouse):
    append_rows(warehouse, FACT_ECONOMICS, FACTS[:2])
    append_rows(warehouse, FACT_ECONOMICS, [FACTS[1] | {"id": 3, "indicator_key": 2}])
    assert find_unused_paths(warehouse) == []
    set_value(warehouse, 1, 9)
    (superseded,), before = find_unused_paths(warehouse), warehouse.current()
    assert "/year=2023/" in superseded
    with pytest.raises(KeyError), warehouse.transaction() as txn:
        txn.replace(DIM_SECURITY, make_df(spark, DIM_SECURITY, [{"symbol": "A"}]))
        raise KeyError
    merge_small_folders(warehouse, most_folders=1, small_bytes=1)
    assert warehouse.current().number == before.number
    merge_small_folders(warehouse, most_folders=1)

    assert len(get_active_files(warehouse, FACT_ECONOMICS)) == 2
    assert_same_rows(
        to_tuples(warehouse.read(FACT_ECONOMICS)),
        to_tuples(before.read(FACT_ECONOMICS)),
    )
    unused_folders = [*before.folders_of(FACT_ECONOMICS), *txn.folders_of(DIM_SECURITY)]
    assert find_unused_paths(warehouse) == sorted(unused_folders)
