"""Message decoding with malformed, null and undeclared content."""

from tableflow.schemas import LOG_ENVELOPE, TRADE
from tableflow.sources import logs


def _envelopes(spark, values):
    # Made-up trade messages for the test, including a truncated and a null value.
    rows = [(None, v.encode() if v is not None else None, "trades", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_ENVELOPE)


def test_decode_and_quarantine(spark):
    log = _envelopes(spark, [
        '{"CreatedTime": "2026-03-01 10:00:00", "Type": "BUY", "Amount": 5, "BrokerCode": "B1", "Extra": 1}',
        '{"Type": "SELL", "Amount": null}',
        '{"CreatedTime": "2026-03-01 10:0',
        None,
        '{"BrokerCode": "Ünï ", "Type": "buy"}',
    ])
    good = logs.decode(log, TRADE).orderBy("offset").collect()
    assert [r.offset for r in good] == [0, 1, 4]
    assert good[0].Amount == 5 and good[1].Amount is None and good[2].BrokerCode == "Ünï "
    assert "Extra" not in logs.decode(log, TRADE).columns
    bad = logs.quarantine(log, TRADE).orderBy("offset").collect()
    assert [(r.offset, r.raw_value) for r in bad] == [(2, '{"CreatedTime": "2026-03-01 10:0'), (3, None)]


def test_mistyped_fields_keep_their_message_and_other_text_does_not(spark):
    # Made up for the test: amounts of other types, then text that is not exactly one JSON object.
    kept = ['{"Type": "BUY", "Amount": "5"}', '{"Type": "BUY", "Amount": 5.5}', '{"Type": "BUY", "Amount": {"a": [1]}}', ' {"Type": "BUY"}\n', "{}"]
    lost = ['{"Type": "BUY"} end', '{"Type": "BUY"} {"Type": "BUY"}', '{"Type": "BUY"}, 1', "{'Type': 'BUY'}", "[1]", "5", "null", ""]
    log = _envelopes(spark, kept + lost)
    good = logs.decode(log, TRADE).orderBy("offset").collect()
    assert [(r.offset, r.Type, r.Amount) for r in good] == [(i, "BUY" if i < 4 else None, None) for i in range(5)]
    assert [r.raw_value for r in logs.quarantine(log, TRADE).orderBy("offset").collect()] == lost


def test_offset_slice(spark):
    log = _envelopes(spark, ['{"Type": "BUY"}'] * 10).unionByName(
        _envelopes(spark, ['{"Type": "BUY"}'] * 5).withColumn("partition", logs.F.lit(1))
    )
    out = logs.offset_slice(log, ["trades"], {("trades", 0): (2, 5)}).collect()
    assert sorted((r.partition, r.offset) for r in out) == [(0, 2), (0, 3), (0, 4)] + [(1, i) for i in range(5)]
    assert logs.offset_slice(log, "trad.*", {("trades", 1): (logs.EARLIEST, 2)}).count() == 12
    assert logs.offset_slice(log, "trade", {}).count() == 0
