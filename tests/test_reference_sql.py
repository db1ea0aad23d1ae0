"""Jobs whose result plain SQL can state, compared with DuckDB over the same
tables, on the regular tables and on the odd ones (nulls, copies, repeated
keys)."""

import pytest

from tests.compare import assert_same, duck
from tidelog.plans import amounts, clicks, logs, orders, retailers, texts
from tidelog.streaming import jobs

CASES = [
    (amounts.count_by_key, amounts.RECORDS_PER_KEY_SQL),
    (amounts.latest_by_key_table, amounts.LATEST_AMOUNT_BYTES_SQL),
    (amounts.int_increment, amounts.AMOUNT_INCREMENTS_SQL),
    (amounts.amount_table_increment, amounts.INCREMENTED_AMOUNT_TABLE_SQL),
    (amounts.table_map_values, amounts.MAPPED_AMOUNT_STATE_SQL),
    (amounts.amount_table_changelog, amounts.INCREMENT_CHANGELOG_SQL),
    (amounts.primitive_encode, amounts.REENCODED_AMOUNTS_SQL),
    (amounts.print_sink, amounts.AMOUNT_LINES_SQL),
    (amounts.late_updates, amounts.LATE_TOLERANT_WINDOW_COUNTS_SQL),
    (texts.string_prefix, texts.MESSAGE_LABELS_SQL),
    (logs.log_scan, logs.SUBSCRIBED_RECORDS_SQL),
    (logs.log_profile, logs.PARTITION_PROFILE_SQL),
    (clicks.dedupe_redelivered_records, clicks.CLICK_POSITIONS_WITH_COPIES_SQL),
    (retailers.compact_changelog, retailers.COMPACTED_RETAILERS_SQL),
    (clicks.record_time_windows, clicks.CLICK_HOPPING_WINDOWS_SQL),
    (orders.delivery_report, orders.SEND_DELIVERIES_SQL),
    (jobs.stream_source, jobs.AMOUNT_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, tables, job, sql):
    from tests.conftest import data_root
    data_dir = str(data_root() / tables)
    if not (data_root() / tables).exists():
        pytest.skip(f"no {tables} tables")
    assert_same(job(spark, data_dir), duck(data_dir), sql)
