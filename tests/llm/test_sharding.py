"""Tests for Hilbert curve properties, sharding invariants and data skipping."""

from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from starmart.llm.hilbert import hilbert_index
from starmart.llm.queries import curve_shards, read_table
from starmart.llm.sharding import assign_shards, compute_shard_bounds, write_shards
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df
from tests.support import collect_multiset, collect_tuples


def validate_shard_sizes(sharded_df) -> dict[int, int]:
    """Assert that each shard's slots are contiguous from 0, and return the row count per shard."""
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(collect_tuples(sharded_df.select("shard", "slot"))):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


@pytest.mark.parametrize(
    ("count", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3), (6, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, count, bits):
    axes = [F.shiftright("id", axis * bits) % (1 << bits) for axis in range(count)]
    curve_points = sorted(
        collect_tuples(
            spark.range(1 << count * bits).select(
                hilbert_index(axes, bits), F.array(*axes)
            )
        )
    )
    assert [index for index, _ in curve_points] == list(range(1 << count * bits))
    assert {
        sum(abs(a - b) for a, b in zip(cell, next_cell))
        for (_, cell), (_, next_cell) in pairwise(curve_points)
    } == {1}


def test_filter_on_either_dimension_skips_most_shards(spark, many_partitions, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "pow(id % 64, 3) AS x", "printf('s%02d', id div 64) AS y"
    )
    write_shards(assign_shards(grid_df, ["x", "y"], 16), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(stored_df.select(grid_df.columns)) == collect_multiset(
        grid_df
    )
    assert validate_shard_sizes(stored_df) == dict.fromkeys(range(16), 256)
    bounds = compute_shard_bounds(stored_df, ["x", "y"]).collect()
    assert sum(row.x.min <= 27 <= row.x.max for row in bounds) == 4
    assert sum(row.y.min <= "s40" <= row.y.max for row in bounds) == 4


def test_balances_shard_weights_on_skewed_data(spark, many_partitions):
    skewed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, id, 7) AS x", "nullif(id % 50, 0) AS bytes"
    )
    sharded_df = assign_shards(skewed_df, ["x"], 7, weight="bytes")
    assert sum(validate_shard_sizes(sharded_df).values()) == 3000
    totals = [
        total for _, total in collect_tuples(sharded_df.groupBy("shard").sum("bytes"))
    ]
    assert totals == pytest.approx([sum(totals) / 7] * 7, abs=49)


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_assigns_every_edge_case_row_to_a_shard(spark, shards):
    dates = [None, date(2020, 1, 1), date(1999, 1, 1)]
    doubles = [float("nan"), None, -1.0, float("inf")]
    rows = [
        (*row, dates[i % 3], doubles[i % 4], None)
        for i, row in enumerate([*EDGE_CASE_ROWS, (1, LONG_TEXT)])
    ]
    docs_df = make_documents_df(spark, rows, "day date, `a.b` double, nothing string")
    sharded_df = assign_shards(docs_df, ["day", "a.b", "nothing"], shards)
    assert collect_multiset(
        sharded_df.select("doc_id", "text", "size")
    ) == collect_multiset(docs_df.select("doc_id", "text", "size"))
    sizes = validate_shard_sizes(sharded_df)
    assert {sizes.get(shard, 0) for shard in range(shards)} <= {
        len(rows) // shards,
        len(rows) // shards + 1,
    }


def test_empty_input_returns_no_shards(spark):
    assert (
        assign_shards(
            make_documents_df(spark, []), ["doc_id"], 3, weight="doc_id"
        ).count()
        == 0
    )


def test_job_shards_all_documents_in_hilbert_order(spark, sample):
    sharded_df = curve_shards(spark, sample)
    texts = collect_tuples(
        read_table(spark, sample, "documents").selectExpr(
            "doc_id", "binary(nvl(text, ''))"
        )
    )
    assert collect_multiset(
        sharded_df.select("doc_id", "size", "text_crc32")
    ) == Counter((doc_id, len(text) + 8, crc32(text)) for doc_id, text in texts)
    sizes = validate_shard_sizes(sharded_df)
    assert list(sizes) == list(range(24))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    curve_indexes = [
        row[-1]
        for row in sorted(
            collect_tuples(sharded_df.select("shard", "slot", "curve_index"))
        )
    ]
    assert curve_indexes == sorted(curve_indexes)
