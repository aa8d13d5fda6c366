"""Physical plan shape: pruning and pushdown into scans, top-k, join strategies."""

from pyspark.sql import functions as F

from tableflow.plans import flights, invoices, logs, retail, trades
from tests.helpers import data_dir

BASE = data_dir("sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_reads_only_the_value_column(spark):
    plan = _plan(invoices.customer_rewards(spark, BASE))
    assert "ReadSchema: struct<value:binary>" in plan
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert "partial_sum" in plan


def test_offset_slice_pushes_filters_into_the_scan(spark):
    plan = _plan(logs.invoice_topic_range_read(spark, BASE))
    assert "PushedFilters: [" in plan and "In(topic" in plan


def test_top_destinations_is_a_top_k(spark):
    plan = _plan(flights.top_destinations(spark, BASE))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<DEST_COUNTRY_NAME:string,count:bigint>" in plan


def test_item_membership_needs_no_join_and_no_shuffle(spark):
    plan = _plan(invoices.invoice_item_membership(spark, BASE))
    assert "Join" not in plan and "Exchange" not in plan and "CartesianProduct" not in plan


def test_crosstab_has_no_cross_join(spark):
    plan = _plan(trades.broker_type_crosstab(spark, BASE))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_partitioned_write_prunes_directories(spark):
    back = flights.flight_partitioned_write(spark, BASE)
    plan = _plan(back.where(F.col("DEST_COUNTRY_NAME") == "Nero"))
    assert "PartitionFilters: [isnotnull(DEST_COUNTRY_NAME" in plan


def test_daily_spend_aggregates_before_the_shuffle(spark):
    plan = _plan(retail.daily_customer_spend(spark, BASE))
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning")
    assert "ReadSchema: struct<Quantity:int,InvoiceDate:string,UnitPrice:double,CustomerID:double>" in plan
