"""Jobs list the values they cannot decode beside their output."""

import pytest

from tidelog.plans import amounts, clicks, common, orders, retailers
from tidelog.streaming.sinks import committed_batches, write_batch

JOBS = [
    (clicks.avro_ingest, clicks.click_quarantine),
    (clicks.field_access, clicks.click_quarantine),
    (clicks.stream_map_values, clicks.click_quarantine),
    (clicks.click_log_consume, clicks.click_quarantine),
    (clicks.click_wire_count_roundtrip, clicks.click_quarantine),
    (clicks.click_hopping_count_by_agent, clicks.click_quarantine),
    (orders.order_ingest, orders.order_quarantine),
    (orders.orders_per_product_20s, orders.order_quarantine),
    (retailers.retailer_ingest_resolved, retailers.retailer_quarantine),
    (retailers.retailers_per_location_20s, retailers.retailer_quarantine),
    (retailers.retailer_table_republish, retailers.retailer_quarantine),
    (amounts.amount_table_increment, amounts.amount_quarantine),
]


@pytest.mark.parametrize("job, failing", JOBS, ids=lambda f: f.__name__)
def test_job_writes_its_quarantine(spark, odd, scratch, monkeypatch, job, failing):
    for module in (common, amounts):
        monkeypatch.setattr(module, "run_dir", lambda _, name: f"{scratch}/{name}")
    assert job(spark, odd).count() > 0
    listed = spark.read.parquet(f"{scratch}/{job.__name__}/quarantine")
    expected = {tuple(r) for r in failing(spark, odd).collect()}
    assert expected
    assert {tuple(r) for r in listed.collect()} == expected


def test_committed_batch_is_not_written_again(spark, scratch):
    write_batch(spark.range(3), f"{scratch}/out", 0)
    write_batch(spark.range(5), f"{scratch}/out", 0)
    assert committed_batches(spark, f"{scratch}/out").count() == 3
