"""App user activity jobs: first login per user name and the per-user cogroup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.operators.joins import cogroup
from tableflow.sources.tables import load

LOGIN, LOGOUT = 0, 1


def first_login_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest login per user name; users sharing a name are merged.

    Logins are reduced to one minimum per user id before the join, so a user
    with a large share of the activity never skews the join.
    """
    users = load(spark, base_dir, "app_users")
    activity = load(spark, base_dir, "user_activity")
    first = activity.where(F.col("activityTypeId") == LOGIN).groupBy("userId").agg(F.min("timestampEpochSec").alias("_t"))
    return first.join(users, "userId").groupBy("userName").agg(F.min("_t").alias("first_login"))


FIRST_LOGIN_BY_NAME_SQL = """
SELECT u.userName, min(a.timestampEpochSec) AS first_login
FROM user_activity a JOIN app_users u ON a.userId = u.userId WHERE a.activityTypeId = 0 GROUP BY u.userName
"""


def activity_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user id in either table: sorted names, login times and logout times."""
    users = load(spark, base_dir, "app_users")
    activity = load(spark, base_dir, "user_activity")
    logins = activity.where(F.col("activityTypeId") == LOGIN)
    logouts = activity.where(F.col("activityTypeId") == LOGOUT)
    # Ids whose activity is neither login nor logout still get a row, with empty lists.
    others = activity.where(~F.col("activityTypeId").isin(LOGIN, LOGOUT)).select("userId", F.lit(None).cast("bigint").alias("_none"))
    grouped = cogroup(
        {
            "names": (users, "userName"),
            "logins": (logins, "timestampEpochSec"),
            "logouts": (logouts, "timestampEpochSec"),
            "_other": (others, "_none"),
        },
        "userId",
    )
    return grouped.drop("_other")


ACTIVITY_COGROUP_SQL = """
WITH ids AS (SELECT userId FROM app_users UNION SELECT userId FROM user_activity)
SELECT ids.userId,
  coalesce((SELECT list_sort(list(userName)) FROM app_users u WHERE u.userId = ids.userId), []) AS names,
  coalesce((SELECT list_sort(list(timestampEpochSec)) FROM user_activity a WHERE a.userId = ids.userId AND activityTypeId = 0), []) AS logins,
  coalesce((SELECT list_sort(list(timestampEpochSec)) FROM user_activity a WHERE a.userId = ids.userId AND activityTypeId = 1), []) AS logouts
FROM ids
"""
