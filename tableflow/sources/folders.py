"""Folders of any store that Spark can reach, by Hadoop's file system interface."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    store, place = _open(spark, path)
    return store.exists(place)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, sorted; none if it does not exist."""
    store, place = _open(spark, path)
    return sorted(entry.getPath().getName() for entry in store.listStatus(place)) if store.exists(place) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and its folder if need be."""
    store, place = _open(spark, path)
    store.create(place, True).close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Only for folders that the caller has made itself."""
    store, place = _open(spark, path)
    store.delete(place, True)
