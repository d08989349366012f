"""Tests that lookups are correct at any size, respect the broadcast budget and handle key skew."""

import pytest
from pyspark.sql import functions as F

from countwise.operators.count_model import CountModel
from countwise.operators.lookup import LookupTable, estimate_row_bytes
from tests.comparing import assert_same_rows, physical_plan

N_KEYS = 1000


def head_bytes(table):
    return (
        table.head.agg(
            F.sum(estimate_row_bytes(table.head, table.head.columns))
        ).first()[0]
        or 0
    )


def squares(spark):
    """Build a lookup table of squares in which smaller keys have higher access weights."""
    key = F.col("id")
    return LookupTable.measure(
        spark.range(N_KEYS), ["id"], key * key, weight=1 / (key + 1)
    )


@pytest.mark.parametrize("budget", [0, 10_000, 10**9])
def test_attach_returns_matching_entries_within_broadcast_budget(
    spark, limit_broadcasts, budget
):
    limit_broadcasts(budget)
    table = squares(spark)
    assert head_bytes(table) <= budget
    assert (table.tail is None) == (budget == 10**9)
    keys = [0, 0, 1, 500, 999, 999, N_KEYS, None]
    keys_df = spark.range(1).select(
        F.explode(F.lit(keys).cast("array<long>")).alias("id")
    )
    expected = [(key, key * key if key in range(N_KEYS) else None) for key in keys]
    assert_same_rows(table.attach(keys_df), expected)


def test_highest_weight_rows_are_broadcast(spark, limit_broadcasts):
    limit_broadcasts(10_000)
    keys = sorted(row.id for row in squares(spark).head.collect())
    assert keys and keys == list(range(len(keys)))


def test_small_section_is_fully_broadcast_regardless_of_weight(spark, limit_broadcasts):
    limit_broadcasts(10_000)
    key = F.col("id")
    df = spark.range(N_KEYS).withColumn("last", key >= N_KEYS - 10)
    table = LookupTable.measure(
        df, ["last", "id"], key * key, 1 / (key + 1), section=["last"]
    )
    assert head_bytes(table) <= 10_000
    assert table.head.filter("last OR id = 0").count() == 11
    assert_same_rows(
        table.attach(df).select("id", "entry"), [(n, n * n) for n in range(N_KEYS)]
    )


@pytest.fixture
def fixed_partitions(spark):
    config_key = "spark.sql.adaptive.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize(
    "hot_key", [N_KEYS - 1, N_KEYS, None], ids=["rare", "unknown", "null"]
)
def test_unexpected_hot_key_is_spread_across_partitions(
    spark, limit_broadcasts, hot_key
):
    limit_broadcasts(10_000)
    keys_df = spark.range(0, 3200, 1, 32).select(
        F.lit(hot_key).cast("long").alias("id")
    )
    partition_sizes = (
        squares(spark).attach(keys_df).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(n for _, n in partition_sizes) == 3200
    assert max(n for _, n in partition_sizes) <= 1600


@pytest.fixture(scope="module")
def records(spark):
    """Return records with a long tail at position 1, including very wide, empty and null arrays."""
    features = """CASE
        WHEN id = 1 THEN NULL
        WHEN id = 2 THEN array()
        WHEN id = 4 THEN array('0', NULL, 'last')
        WHEN id = 5 THEN transform(sequence(1, 50), n -> if(n = 20, NULL, string(n)))
        ELSE array(string(id % 3), if(id % 3 = 0, 'common', string(id)), 'last')
    END"""
    return spark.range(600).selectExpr(
        "id", f"{features} AS features", "string(id % 2) AS label"
    )


@pytest.fixture(scope="module")
def model(records):
    return CountModel.fit(records)


@pytest.mark.parametrize("budget", [0, 60_000, 10**9])
def test_gather_returns_entries_in_feature_order(
    records, model, limit_broadcasts, budget
):
    limit_broadcasts(budget)
    lookup = model.lookup(F.col("counts"))
    assert (lookup.span, lookup.width) == (3, 50)
    assert head_bytes(lookup.table) <= budget
    counts_by_cell = {
        (pos, value): counts for pos, value, counts in model.values.collect()
    }
    rows = lookup.gather(records, "found").collect()
    assert sorted(row.id for row in rows) == list(range(600))
    for row in rows:
        cells = [cell for cell in enumerate(row.features or []) if cell[1] is not None]
        actual = {
            pos: entry for pos, entry in enumerate(row.found) if entry is not None
        }
        assert actual == {pos: counts_by_cell[pos, value] for pos, value in cells}


def test_only_long_tail_position_is_split(model, limit_broadcasts):
    limit_broadcasts(50_000)
    lookup = model.lookup(F.col("counts"))
    assert lookup.divided == [1]
    assert_same_rows(lookup.table.head.filter("pos = 1").select("value"), [("common",)])


def test_positions_are_not_split_while_combined_size_fits_budget(
    spark, limit_broadcasts
):
    features = "array('a', 'b', string(id % 100), string(id)) AS features"
    model = CountModel.fit(spark.range(600).selectExpr(features, "'yes' AS label"))
    limit_broadcasts(40_000)
    assert model.lookup(F.col("counts")).divided == [3]


def test_frequent_values_are_broadcast_despite_dominant_value(spark, limit_broadcasts):
    value = "CASE WHEN id < 500 THEN id WHEN id < 1000 THEN 500 + id % 50 ELSE -1 END"
    records = spark.range(9000).selectExpr(
        f"array(string({value})) AS features", "'yes' AS label"
    )
    limit_broadcasts(20_000)
    assert CountModel.fit(records).lookup(F.col("counts")).table.head.count() == 51


def test_records_are_shuffled_once_regardless_of_split_position_count(
    spark, limit_broadcasts
):
    features = "transform(sequence(2, 7), n -> if(id % n = 0, string(id), 'common')) AS features"
    records = spark.range(600).selectExpr("id", features, "string(id % 2) AS label")
    model = CountModel.fit(records.filter("id < 500"))
    full_broadcast_rows = sorted(
        model.lookup(F.col("counts")).gather(records).collect()
    )
    limit_broadcasts(5000)
    lookup = model.lookup(F.col("counts"))
    result_df = lookup.gather(records)
    assert len(lookup.divided) == 6
    assert physical_plan(result_df).count("SortMergeJoin") == 3
    assert sorted(result_df.collect()) == full_broadcast_rows


def test_large_position_is_broadcast_separately(spark, limit_broadcasts):
    features = "array('a', string(id), string(id % 3), 'b') AS features"
    records = spark.range(600).selectExpr("id", features, "'yes' AS label")
    model = CountModel.fit(records)
    single_broadcast_rows = sorted(
        model.lookup(F.col("counts")).gather(records).collect()
    )
    limit_broadcasts(100_000)
    lookup = model.lookup(F.col("counts"))
    assert physical_plan(lookup.gather(records)).count("+- BroadcastExchange") == 2
    assert [sorted(group) for group in lookup.groups] == [[0, 2, 3], [1]]
    assert sorted(lookup.gather(records).collect()) == single_broadcast_rows
