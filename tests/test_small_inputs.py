"""Empty logs, published offsets, the schedule of a stream, and how CSV files and tables are split. All rows are made up for the test."""

import time

from tableflow.plans import invoice_streams, trades
from tableflow.schemas import LOG_ENVELOPE
from tableflow.sources import files
from tableflow.streaming import runner, sinks


def test_crosstab_of_an_empty_log(spark, tmp_path):
    spark.createDataFrame([], LOG_ENVELOPE).write.parquet(str(tmp_path / "trade_log.parquet"))
    found = trades.broker_type_crosstab(spark, str(tmp_path))
    assert found.columns == ["BrokerCode", "Type", "trades"] and found.count() == 0


def test_published_offsets_name_one_message(spark, tmp_path):
    write = sinks.topic_writer(str(tmp_path), "t")
    for batch in range(3):
        write(spark.range(100).repartition(4).selectExpr("string(id) AS key", "'{}' AS value"), batch)
    sent = sinks.read_topic_archive(spark, str(tmp_path))
    assert sent.select("topic", "partition", "offset").distinct().count() == 300
    for part in range(4):
        order = [r[0] for r in sent.where(sent.partition == part).orderBy("offset").select("batch_id").collect()]
        assert order and order == sorted(order)


def test_flatten_runs_on_its_schedule(spark, tmp_path):
    row = (None, b'{"InvoiceNumber": "1", "InvoiceLineItems": [{"ItemCode": "a"}]}', "invoices", 0, 0, None, 0)
    spark.createDataFrame([row], LOG_ENVELOPE).write.parquet(str(tmp_path / "log"))
    query = invoice_streams.start_invoice_flatten(runner.stream_log(spark, str(tmp_path / "log")), str(tmp_path / "out"), str(tmp_path / "cp"))
    while query.status["message"] != "Waiting for next trigger":  # a query without a schedule ends instead
        assert query.isActive
        time.sleep(0.1)
    runner.stop_after_first_batch(query)
    assert not query.isActive
    assert [r.ItemCode for r in invoice_streams.read_flattened(spark, str(tmp_path / "out")).collect()] == ["a"]


def test_csv_is_split_unless_values_hold_line_breaks(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, text, parts in (("plain", 'a ""quote""', True), ("broken", "a\nline", False)):
            (tmp_path / f"{name}.csv").write_text("n,t\n" + "".join(f'{i},"{text}"\n' for i in range(5000)))
            table = files.read_csv(spark, str(tmp_path / f"{name}.csv"), "n int, t string", options={"escape": '"'})
            assert (table.rdd.getNumPartitions() > 1) == parts
            assert table.count() == 5000 and table.select("t").distinct().first()[0] == text.replace('""', '"')
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
