"""Login jobs: the login stream against the keyed user table, unknown ids, and
arrival order against event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.columns import parse_time
from tableflow.operators.ordering import zip_by_position
from tableflow.schemas import LOGIN
from tableflow.session import work_dir
from tableflow.sources import logs
from tableflow.sources.tables import load, table_path
from tableflow.streaming import runner
from tableflow.streaming.keyed_table import KeyedTable


def decode_logins(log: DataFrame, keep=()) -> DataFrame:
    d = logs.decode(log, LOGIN, keep=keep)
    return d.select(*keep, "login_id", "created_time", parse_time("created_time").alias("login_time"))


def logins(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    return decode_logins(load(spark, base_dir, "login_log"), keep)


def user_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "user_accounts")


_DECODED_SQL = """
WITH d AS (SELECT timestamp, partition, "offset", decode(value) AS v FROM login_log
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
l AS (SELECT timestamp, partition, "offset", json_extract_string(v, '$.login_id') AS login_id,
             try_strptime(json_extract_string(v, '$.created_time'), '%Y-%m-%d %H:%M:%S') AS login_time FROM d)
"""


def unknown_login_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login ids matching no account: message count, first and last login time."""
    # Reduced to one row per login id first, so a shared account with a large
    # share of the logins never skews the anti join.
    per_id = logins(spark, base_dir).groupBy("login_id").agg(
        F.count(F.lit(1)).alias("logins"), F.min("login_time").alias("first_seen"), F.max("login_time").alias("last_seen")
    )
    return per_id.join(user_accounts(spark, base_dir).select("login_id"), "login_id", "left_anti")


UNKNOWN_LOGIN_IDS_SQL = _DECODED_SQL + """
SELECT login_id, count(*) AS logins, min(login_time) AS first_seen, max(login_time) AS last_seen FROM l
WHERE NOT EXISTS (SELECT 1 FROM user_accounts u WHERE u.login_id = l.login_id) GROUP BY login_id
"""


def login_account_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every login id of the log or the accounts: messages, latest time, the account's values and whether it is in use.

    Logins come down to one row per id before the join, those without id too;
    null matches no account.
    """
    seen = logins(spark, base_dir).groupBy("login_id").agg(F.count(F.lit(1)).alias("_logins"), F.max("login_time").alias("last_seen"))
    accounts = user_accounts(spark, base_dir).select("login_id", "user_name", "last_login", F.lit(True).alias("_known"))
    status = F.when(F.col("_known").isNull(), "unknown").when(F.col("_logins").isNull(), "unused").otherwise("active")
    return accounts.join(seen, "login_id", "full").select(
        "login_id", "user_name", "last_login", F.coalesce("_logins", F.lit(0)).cast("bigint").alias("logins"), "last_seen", status.alias("status")
    )


LOGIN_ACCOUNT_RECONCILIATION_SQL = _DECODED_SQL + """
, s AS (SELECT login_id, count(*) AS logins, max(login_time) AS last_seen FROM l GROUP BY login_id)
SELECT coalesce(u.login_id, s.login_id) AS login_id, user_name, last_login, coalesce(logins, 0) AS logins, last_seen,
       CASE WHEN u.login_id IS NULL THEN 'unknown' WHEN logins IS NULL THEN 'unused' ELSE 'active' END AS status
FROM user_accounts u FULL JOIN s ON s.login_id = u.login_id
"""


def join_accounts(login_rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Login rows with their account's user name; ids not in the table drop out."""
    return login_rows.join(accounts.select("login_id", "user_name"), "login_id").select(
        "login_id", "user_name", F.col("login_time").alias("last_login")
    )


LOGIN_USER_JOIN_SQL = _DECODED_SQL + """
SELECT l.login_id, u.user_name, l.login_time AS last_login FROM l JOIN user_accounts u ON u.login_id = l.login_id
"""


def arrival_event_order_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair the i-th login by arrival (log timestamp, partition, offset) with the
    i-th login by event time (parsed created_time, unparseable last)."""
    rows = logins(spark, base_dir, keep=("timestamp", "partition", "offset"))
    left = rows.select("timestamp", "partition", "offset", F.col("login_id").alias("arrival_login_id"))
    right = rows.select("login_time", "partition", "offset", F.col("login_id").alias("event_login_id"))
    return zip_by_position(
        left, right,
        ["timestamp", "partition", "offset"],
        [F.col("login_time").asc_nulls_last(), F.col("partition"), F.col("offset")],
        ["arrival_login_id"], ["event_login_id"],
    )


ARRIVAL_EVENT_ORDER_ZIP_SQL = _DECODED_SQL + """
SELECT a.position, a.arrival_login_id, e.event_login_id FROM
 (SELECT row_number() OVER (ORDER BY timestamp, partition, "offset") AS position, login_id AS arrival_login_id FROM l) a
 JOIN (SELECT row_number() OVER (ORDER BY login_time NULLS LAST, partition, "offset") AS position, login_id AS event_login_id FROM l) e
 ON a.position = e.position
"""


# -------------------------------------------------------------- streaming

ACCOUNT_FIELDS = "login_id string, user_name string, last_login timestamp"


def login_user_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stateless stream-static join of the login stream to the keyed user table."""
    root = work_dir(spark, "login-join")
    stream = decode_logins(runner.stream_log(spark, table_path(base_dir, "login_log")))
    joined = join_accounts(stream, read_keyed_table(spark, "parquet", {"path": table_path(base_dir, "user_accounts")}))
    runner.run_available(joined, "login_user_join", f"{root}/checkpoint", sink="parquet", path=f"{root}/out")
    return spark.read.schema(ACCOUNT_FIELDS).parquet(f"{root}/out")


def read_keyed_table(spark: SparkSession, fmt: str, options: dict) -> DataFrame:
    """The keyed user table from its store: a Cassandra table
    (``org.apache.spark.sql.cassandra`` with keyspace/table options), or a
    Parquet snapshot (``path``)."""
    return spark.read.format(fmt).options(**options).load()


def account_table(path: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(path, "login_id", ACCOUNT_FIELDS, buckets)


def latest_login(accounts: DataFrame, login_rows: DataFrame) -> DataFrame:
    """The accounts, each with the later of its stored time and its latest login. Unknown ids add no account."""
    latest = login_rows.groupBy("login_id").agg(F.max("login_time").alias("_new"))
    return accounts.join(latest, "login_id", "left").select("login_id", "user_name", F.greatest("last_login", "_new").alias("last_login"))


def start_last_login_upsert(logins_stream: DataFrame, table: KeyedTable, checkpoint: str, trigger=runner.EVERY_MINUTE):
    """Keep the accounts' last login current. Logins without a time change nothing."""
    timed = logins_stream.where(F.col("login_time").isNotNull())
    return runner.start(timed, "user_last_login_upsert", checkpoint, trigger=trigger, foreach_batch=table.keep_current(latest_login))


def user_last_login_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the login stream into the user table by primary key; return the table."""
    root = work_dir(spark, "login-upsert")
    table = account_table(f"{root}/users")
    table.upsert(user_accounts(spark, base_dir), lambda stored, accounts: accounts)
    stream = decode_logins(runner.stream_log(spark, table_path(base_dir, "login_log")))
    runner.await_all([start_last_login_upsert(stream, table, f"{root}/checkpoint", runner.AVAILABLE_NOW)])
    return table.read(spark)


USER_LAST_LOGIN_UPSERT_SQL = _DECODED_SQL + """
SELECT u.login_id, u.user_name,
       CASE WHEN u.last_login IS NULL THEN m.t WHEN m.t IS NULL THEN u.last_login ELSE greatest(u.last_login, m.t) END AS last_login
FROM user_accounts u LEFT JOIN (SELECT login_id, max(login_time) AS t FROM l GROUP BY login_id) m ON m.login_id = u.login_id
"""
