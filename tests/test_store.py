"""Test the store's write-audit-publish workflow on a small test-only data model."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starmart.model import DIM_TIME
from starmart.operators.constraints import (
    ConstraintViolation,
    conform_to_schema,
    get_contiguous_key_range,
    profile_foreign_keys,
    find_violations,
)
from starmart.plans.dimensions import with_calendar_attributes
from starmart.schema import Field, ForeignKey, Partition, Table
from starmart.session import run_concurrently, create_literal_df
from starmart.storage import compaction
from starmart.storage.catalog import create_views
from starmart.storage.scratch import CHECKPOINT_DIR_KEY, materialize, get_shared_folder
from starmart.storage.store import (
    ConcurrentModificationError,
    Store,
    TableNotFoundError,
)
from tests.support import collect_tuples

SHOPS = Table(
    "test",
    "shops",
    (Field("shop_id", "int", required=True), Field("name", max_length=3)),
    "shop_id",
)
VISITS = Table(
    "test",
    "visits",
    (
        Field("day", "int", required=True),
        Field("shop_id", "int"),
        Field("paid", "boolean", default=False),
    ),
    foreign_keys=(ForeignKey("fk_visit_shop", "shop_id", SHOPS),),
    partition=Partition("week", "int", "day div 7"),
)


def make_shops_df(spark, *rows):
    return create_literal_df(spark, rows, "shop_id int, name string")


def make_visits_df(spark, *rows):
    return create_literal_df(spark, rows, "day int, shop_id int")


@pytest.fixture
def store(spark, root):
    store = Store(spark, root)
    store.replace(SHOPS, make_shops_df(spark, (1, "one")))
    return store


def test_defaults_apply_only_to_missing_columns(spark):
    input_df = create_literal_df(
        spark, [(None, "3", "extra")], "paid boolean, day string, other string"
    )
    assert collect_tuples(conform_to_schema(input_df, VISITS)) == [(3, None, None)]
    assert collect_tuples(conform_to_schema(input_df.drop("paid"), VISITS)) == [
        (3, None, False)
    ]


def test_table_exists_only_after_publish_even_if_empty(spark, store):
    with pytest.raises(TableNotFoundError):
        store.read(VISITS)
    assert store.replace(VISITS, make_visits_df(spark)).isEmpty()
    assert Store(spark, store.root).has(VISITS)


def test_invalid_append_reports_all_violations_and_commits_nothing(spark, store):
    with pytest.raises(ConstraintViolation) as exc_info:
        store.append(
            SHOPS, make_shops_df(spark, (1, "😀😀😀"), (2, "long"), (None, None))
        )
    assert exc_info.value.counts == {
        "name_too_long": 1,
        "shop_id_missing": 1,
        "shop_id_repeated": 2,
    }
    assert collect_tuples(store.read(SHOPS)) == [(1, "one")]


def test_foreign_key_allows_nulls_and_parents_from_same_transaction(spark, store):
    visits_df = make_visits_df(spark, (1, 1), (2, None), (3, 2), (4, 2))
    assert collect_tuples(profile_foreign_keys(visits_df, VISITS, store.read)) == [
        ("fk_visit_shop", 4, 1, 2, 1)
    ]
    with pytest.raises(ConstraintViolation, match="fk_visit_shop: 2 rows"):
        store.append(VISITS, visits_df)
    with store.transaction() as transaction:
        transaction.append(SHOPS, make_shops_df(spark, (2, "two")))
        transaction.append(VISITS, visits_df)
    assert store.read(VISITS).count() == 4


def test_foreign_key_rejects_orphan_within_parent_key_range(spark, store):
    store.append(SHOPS, make_shops_df(spark, (3, "far")))
    with pytest.raises(ConstraintViolation, match="fk_visit_shop: 1 rows"):
        store.append(VISITS, make_visits_df(spark, (1, 2), (2, 3)))


def test_date_keys_are_validated_without_reading_contiguous_calendar(spark):
    calendar_df = with_calendar_attributes(
        spark.range(400).selectExpr("date_add(DATE '2024-02-01', int(id)) AS full_date")
    )
    child_table = Table(
        "test",
        "dated",
        (Field("day", "int"),),
        foreign_keys=(ForeignKey("fk_day", "day", DIM_TIME),),
    )
    valid_keys = [20240201, 20240229, 20241231, 20250306, None]
    orphan_keys = [
        20240131,
        20250307,
        20250229,
        20240431,
        20240500,
        20241301,
        20250001,
        0,
        -20240301,
        2147481231,
    ]
    df = create_literal_df(
        spark, [(day,) for day in valid_keys + orphan_keys], "day int"
    )
    violations_df = find_violations(
        df,
        child_table,
        read={}.__getitem__,
        ranges={DIM_TIME: get_contiguous_key_range(calendar_df, DIM_TIME)},
    )
    assert collect_tuples(violations_df) == [("fk_day", len(orphan_keys))]
    assert (
        get_contiguous_key_range(calendar_df.filter("date_id != 20240601"), DIM_TIME)
        is None
    )


def test_replace_rejects_new_keys_that_duplicate_existing_or_new_keys(
    spark, store, either_join
):
    shops_df = make_shops_df(
        spark, (1, "one"), (1, "new"), (2, "new"), (2, "new"), (3, "new")
    )
    with pytest.raises(
        ConstraintViolation, match="shop_id_repeated: 4 rows"
    ), store.transaction() as transaction:
        transaction.replace(SHOPS, shops_df, is_new=F.col("name") == "new")


def test_published_views_track_commits_until_repointed_to_another_store(
    spark, store, tmp_path
):
    def query_view():
        return sorted(
            collect_tuples(spark.newSession().sql("SELECT name FROM chain.shops"))
        )

    create_views(store, [SHOPS], "chain")
    Store(spark, store.root).append(SHOPS, make_shops_df(spark, (2, "two")))
    assert query_view() == [("one",), ("two",)]
    new_store = Store(spark, str(tmp_path / "successor"))
    new_store.replace(SHOPS, make_shops_df(spark, (1, "new")))
    create_views(new_store, [SHOPS], "chain")
    store.append(SHOPS, make_shops_df(spark, (3, "old")))
    assert query_view() == [("new",)]


def test_compaction_limits_folder_count_and_skips_large_folders(
    spark, store, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 3)
    log_table = Table(
        "test",
        "log",
        (Field("id", "bigint"),),
        partition=Partition("parity", "int", "id % 2"),
    )
    store.append(log_table, spark.range(20_000))
    large_folders = store.folders(log_table)
    for row_id in range(20_000, 20_014, 2):
        store.append(log_table, spark.range(row_id, row_id + 1))
        compaction.compact(store, log_table)
        assert max(map(len, store.partitions(log_table).values())) <= 3
    assert store.folders(log_table)[:2] == large_folders
    assert collect_tuples(
        store.read(log_table).selectExpr("count(*)", "count(DISTINCT id)")
    ) == [(20_007, 20_007)]


def test_task_failure_aborts_entire_transaction(spark, store):
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS day"
    )
    with pytest.raises(Exception, match="lost"), store.transaction() as transaction:
        transaction.replace(SHOPS, make_shops_df(spark, (2, "two")))
        transaction.mark("done", "yes")
        transaction.append(VISITS, failing_df)
    assert (
        collect_tuples(store.read(SHOPS)),
        store.has(VISITS),
        store.mark("done"),
    ) == ([(1, "one")], False, None)


def test_snapshot_is_isolated_when_table_is_overwritten_from_itself(store):
    snapshot = store.snapshot()
    store.replace(SHOPS, store.read(SHOPS).withColumn("name", F.upper("name")))
    assert (
        collect_tuples(snapshot.read(SHOPS)),
        collect_tuples(store.read(SHOPS)),
    ) == ([(1, "one")], [(1, "ONE")])
    assert all(Path(folder).is_dir() for folder in store.unused_folders(SHOPS))


def test_replace_partitions_preserves_other_partitions(spark, store):
    store.replace(VISITS, make_visits_df(spark, (1, 1), (8, 1), (15, 1)))
    unchanged_folder = store.folders(VISITS)[0]
    with store.transaction() as transaction:
        transaction.replace_partitions(VISITS, [1, 2], make_visits_df(spark, (9, 1)))
    assert sorted(collect_tuples(store.read(VISITS, "week").select("day", "week"))) == [
        (1, 0),
        (9, 1),
    ]
    assert unchanged_folder in store.folders(VISITS)
    assert [Path(folder).name for folder in store.unused_folders(VISITS)] == [
        "week=1",
        "week=2",
    ]
    create_views(store, [VISITS], "shop")
    assert sorted(collect_tuples(spark.sql("SELECT day FROM shop.visits"))) == [
        (1,),
        (9,),
    ]


def test_commit_fails_on_concurrent_modification(spark, store):
    with pytest.raises(ConcurrentModificationError), store.transaction() as transaction:
        transaction.append(SHOPS, make_shops_df(spark, (2, "two")))
        Store(spark, store.root).append(SHOPS, make_shops_df(spark, (3, "new")))
    assert sorted(collect_tuples(store.read(SHOPS))) == [(1, "one"), (3, "new")]


def test_scratch_tables_are_written_to_session_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_transaction_cleans_up_only_its_own_scratch_tables(spark, store):
    preexisting_df = materialize(make_visits_df(spark, (1, 1)))
    with store.transaction() as transaction:
        transaction_dfs = [
            materialize(preexisting_df),
            *run_concurrently(spark, lambda: materialize(preexisting_df)),
        ]
        transaction.append(VISITS, transaction_dfs[0].union(transaction_dfs[1]))
    assert not any(
        Path(urlparse(file).path).exists()
        for df in transaction_dfs
        for file in df.inputFiles()
    )
    assert (
        preexisting_df.count(),
        materialize(preexisting_df).count(),
        store.read(VISITS).count(),
    ) == (1, 1, 2)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
