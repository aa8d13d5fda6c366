"""Ad jobs: impressions and clicks, joined with and without time bounds,
attribution within 15 minutes, and data-quality views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.columns import parse_time
from tableflow.schemas import CLICK, IMPRESSION
from tableflow.session import work_dir
from tableflow.sources import logs
from tableflow.sources.tables import load, table_path
from tableflow.streaming import runner

ATTRIBUTION = "15 minutes"
LATENESS = "30 minutes"


def decode_impressions(log: DataFrame, keep=()) -> DataFrame:
    d = logs.decode(log, IMPRESSION, keep=keep)
    return d.select(*keep, "ImpressionID", parse_time("CreatedTime").alias("ImpressionTime"), "Campaigner")


def decode_clicks(log: DataFrame, keep=()) -> DataFrame:
    d = logs.decode(log, CLICK, keep=keep)
    return d.select(*keep, "ImpressionID", parse_time("CreatedTime").alias("ClickTime"))


def impressions(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    return decode_impressions(load(spark, base_dir, "impression_log"), keep)


def clicks(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    return decode_clicks(load(spark, base_dir, "ad_click_log"), keep)


def within(seconds_after: str = ATTRIBUTION):
    """Join condition: ImpressionTime <= ClickTime <= ImpressionTime + bound."""
    return (F.col("ClickTime") >= F.col("ImpressionTime")) & (
        F.col("ClickTime") <= F.col("ImpressionTime") + F.expr(f"INTERVAL {seconds_after}")
    )


_DECODED_SQL = """
WITH di AS (SELECT decode(value) AS v FROM impression_log
            WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
i AS (SELECT json_extract_string(v, '$.ImpressionID') AS ImpressionID,
             try_strptime(json_extract_string(v, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') AS ImpressionTime,
             json_extract_string(v, '$.Campaigner') AS Campaigner FROM di),
dc AS (SELECT partition, "offset", decode(value) AS v FROM ad_click_log
       WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
c AS (SELECT partition, "offset", json_extract_string(v, '$.ImpressionID') AS ImpressionID,
             try_strptime(json_extract_string(v, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') AS ClickTime FROM dc)
"""


def unclicked_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impression messages whose id appears in no click message."""
    clicked_ids = clicks(spark, base_dir).select("ImpressionID").distinct()
    return impressions(spark, base_dir).join(clicked_ids, "ImpressionID", "left_anti")


UNCLICKED_IMPRESSIONS_SQL = _DECODED_SQL + """
SELECT ImpressionID, ImpressionTime, Campaigner FROM i
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.ImpressionID = i.ImpressionID)
"""


def orphan_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click messages whose id matches no impression message."""
    c = clicks(spark, base_dir, keep=("partition", "offset"))
    shown_ids = impressions(spark, base_dir).select("ImpressionID").distinct()
    return c.join(shown_ids, "ImpressionID", "left_anti").select(
        "ImpressionID", "ClickTime", "partition", "offset"
    )


ORPHAN_CLICKS_SQL = _DECODED_SQL + """
SELECT ImpressionID, ClickTime, partition, "offset" FROM c
WHERE NOT EXISTS (SELECT 1 FROM i WHERE c.ImpressionID = i.ImpressionID)
"""


def campaigner_click_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaigner: distinct impressions, and how many were clicked within 15 minutes.

    One scan of each log: distinct impression and click rows (so redelivered
    copies do not multiply the join) meet in a left join keyed by impression
    id, which spreads evenly even when one campaigner dominates; one
    aggregate then counts both figures.
    """
    shown = impressions(spark, base_dir).select("Campaigner", "ImpressionID", "ImpressionTime").distinct()
    clk = (
        clicks(spark, base_dir)
        .where(F.col("ClickTime").isNotNull() & F.col("ImpressionID").isNotNull())
        .select(F.col("ImpressionID").alias("_click_id"), "ClickTime")
        .distinct()
    )
    joined = shown.join(clk, (shown["ImpressionID"] == clk["_click_id"]) & within(), "left")
    hit = F.when(F.col("ClickTime").isNotNull(), F.col("ImpressionID"))
    return joined.groupBy("Campaigner").agg(
        F.countDistinct("ImpressionID").alias("impressions"), F.countDistinct(hit).alias("clicked")
    )


CAMPAIGNER_CLICK_SUMMARY_SQL = _DECODED_SQL + """
, hit AS (SELECT DISTINCT i.Campaigner, i.ImpressionID FROM i JOIN c ON c.ImpressionID = i.ImpressionID
          WHERE c.ClickTime >= i.ImpressionTime AND c.ClickTime <= i.ImpressionTime + INTERVAL 15 MINUTE)
SELECT p.Campaigner, p.impressions, coalesce(h.clicked, 0) AS clicked
FROM (SELECT Campaigner, count(DISTINCT ImpressionID) AS impressions FROM i GROUP BY Campaigner) p
LEFT JOIN (SELECT Campaigner, count(*) AS clicked FROM hit GROUP BY Campaigner) h ON p.Campaigner IS NOT DISTINCT FROM h.Campaigner
"""

IMPRESSION_CLICK_JOIN_SQL = _DECODED_SQL + """
SELECT i.ImpressionID, i.ImpressionTime, i.Campaigner, c.ClickTime FROM i JOIN c ON i.ImpressionID = c.ImpressionID
"""
IMPRESSION_CLICK_WATERMARKED_JOIN_SQL = IMPRESSION_CLICK_JOIN_SQL


# -------------------------------------------------------------- streaming

JOINED_FIELDS = "ImpressionID string, ImpressionTime timestamp, Campaigner string, ClickTime timestamp"


def stream_join(impression_envelopes: DataFrame, click_envelopes: DataFrame, watermark: str | None = None,
                bound: str | None = None, how: str = "inner") -> DataFrame:
    """Stream-stream join of impressions and clicks on ImpressionID.

    ``watermark`` sets the allowed lateness on both sides. ``bound`` adds the
    time condition ImpressionTime <= ClickTime <= ImpressionTime + bound, which
    is what lets Spark evict join state; without it state grows for ever.
    """
    imp = decode_impressions(impression_envelopes)
    clk = decode_clicks(click_envelopes).withColumnRenamed("ImpressionID", "_click_id")
    if watermark:
        imp = imp.withWatermark("ImpressionTime", watermark)
        clk = clk.withWatermark("ClickTime", watermark)
        if not bound:
            # Recomputed times carry no watermark mark, so the join takes late rows too.
            imp = imp.withColumn("ImpressionTime", F.timestamp_micros(F.unix_micros("ImpressionTime")))
            clk = clk.withColumn("ClickTime", F.timestamp_micros(F.unix_micros("ClickTime")))
    cond = imp["ImpressionID"] == clk["_click_id"]
    if bound:
        cond = cond & within(bound)
    return imp.join(clk, cond, how).select("ImpressionID", "ImpressionTime", "Campaigner", "ClickTime")


def _replay_join(spark: SparkSession, base_dir: str, watermark: str | None, bound: str | None) -> DataFrame:
    root = work_dir(spark, "ad-join")
    joined = stream_join(
        runner.stream_log(spark, table_path(base_dir, "impression_log")),
        runner.stream_log(spark, table_path(base_dir, "ad_click_log")),
        watermark, bound,
    )
    runner.run_available(joined, "impression_click_join", f"{root}/checkpoint", sink="parquet", path=f"{root}/out")
    return spark.read.schema(JOINED_FIELDS).parquet(f"{root}/out")


def impression_click_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (impression message, click message) pair with the same id, in append mode."""
    return _replay_join(spark, base_dir, None, None)


def impression_click_watermarked_join(spark: SparkSession, base_dir: str, bound: str | None = None) -> DataFrame:
    """The same join with 30-minute watermarks on both sides.

    Without a time condition no message is dropped as late, and state is kept
    for ever. ``bound`` adds ClickTime <= ImpressionTime + bound, which is what
    lets the join evict state; messages later than 30 minutes are then lost.
    """
    return _replay_join(spark, base_dir, LATENESS, bound)


# An end-of-input marker: its far-future event time moves both watermarks past
# every real message, so the outer join emits all unmatched impressions.
END_MARKER_ID = "~end-of-input~"
END_MARKER_TIME = "9999-12-31 00:00:00"


def _write_end_marker(spark: SparkSession, folder: str, payload: str, n: int) -> None:
    rows = [(None, payload.encode("utf-8"), "control", 0, n, None, 0)]
    spark.createDataFrame(rows, runner.LOG_ENVELOPE).write.mode("append").parquet(folder)


def attribute_clicks(spark: SparkSession, impression_log: str, click_log: str, root: str,
                     bound: str = ATTRIBUTION, watermark: str = LATENESS) -> DataFrame:
    """Replay two archived logs through the watermarked left join and return all emitted rows.

    Append mode with checkpointed join state (under ``root``): matches are
    emitted as they are found; an impression without a match is emitted once,
    with null ClickTime, when the watermark passes it. After the archives are
    replayed, an end-of-input marker is dropped into a control folder read by
    both sides, so the watermarks pass every real impression; marker rows are
    removed from the result.
    """
    # One control folder feeds both sides, so one marker file reaches both in the same batch.
    control = f"{root}/control"
    spark.createDataFrame([], runner.LOG_ENVELOPE).write.mode("overwrite").parquet(control)
    imps = runner.stream_log(spark, impression_log).unionByName(runner.stream_log(spark, control))
    clks = runner.stream_log(spark, click_log).unionByName(runner.stream_log(spark, control))
    joined = stream_join(imps, clks, watermark, bound, how="left")
    q = runner.start(joined, "click_attribution", f"{root}/checkpoint", sink="parquet", path=f"{root}/out",
                     trigger={"processingTime": "0 seconds"})
    marker = f'{{"ImpressionID": "{END_MARKER_ID}", "CreatedTime": "{END_MARKER_TIME}"}}'
    try:
        q.processAllAvailable()
        # The markers move both watermarks past every real message; Spark then
        # runs a batch without new data that evicts the join state and emits the
        # unmatched impressions, and processAllAvailable waits for that batch.
        _write_end_marker(spark, control, marker, 0)
        q.processAllAvailable()
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    out = spark.read.schema(JOINED_FIELDS).parquet(f"{root}/out")
    return out.where(~F.col("ImpressionID").eqNullSafe(F.lit(END_MARKER_ID)))


def click_attribution(spark: SparkSession, base_dir: str, bound: str = ATTRIBUTION, watermark: str = LATENESS) -> DataFrame:
    """Impressions left-joined to clicks within ``bound`` after the impression, from the two logs as streams."""
    return attribute_clicks(
        spark, table_path(base_dir, "impression_log"), table_path(base_dir, "ad_click_log"),
        work_dir(spark, "click-attribution"), bound, watermark,
    )


CLICK_ATTRIBUTION_SQL = _DECODED_SQL + """
SELECT i.ImpressionID, i.ImpressionTime, i.Campaigner, c.ClickTime
FROM (SELECT * FROM i WHERE ImpressionTime IS NOT NULL) i
LEFT JOIN (SELECT * FROM c WHERE ClickTime IS NOT NULL) c ON c.ImpressionID = i.ImpressionID
     AND c.ClickTime >= i.ImpressionTime AND c.ClickTime <= i.ImpressionTime + INTERVAL 15 MINUTE
"""
