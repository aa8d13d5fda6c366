"""Retail line storage jobs: CSV ingest and TSV export, headerless reads,
delimited-text parsing, text shards, columnar round trips, partitioned catalog
tables and piping partitions through an external command."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableflow.functions.columns import retail_time
from tableflow.operators.rows import clean_names
from tableflow.schemas import RETAIL_COLUMNS, RETAIL_LINE
from tableflow.session import work_dir
from tableflow.sources import catalog, files
from tableflow.sources.tables import load

# CSV options that keep every value as it is: RFC 4180 quoting (a quote is
# doubled), white space kept on write, empty strings quoted so they stay
# distinct from nulls.
CSV_EXACT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, a token equal to nullValue becomes null, and the default ("") would
# also null the quoted empty strings. With a sentinel, only unquoted empty
# fields (how nulls are written) read as null.
CSV_EXACT_READ = {**CSV_EXACT, "nullValue": "\u0000"}


def retail_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "retail_lines")


def write_retail_csv(lines: DataFrame, path: str, header: bool = True, sep: str = ",") -> None:
    files.write_csv(lines, path, header=header, sep=sep, options=CSV_EXACT)


def ingest_retail_csv(spark: SparkSession, csv_path: str, tsv_target: str) -> DataFrame:
    """Load exported shop-line CSV files and export a headerless TSV copy.

    Read 1 declares the schema and fails fast on a malformed line (it is the
    returned frame); read 2 infers the types and must agree with the declared
    ones. The TSV copy overwrites ``tsv_target``.
    """
    declared = files.read_csv(spark, csv_path, RETAIL_LINE, mode="FAILFAST", options=CSV_EXACT_READ)
    inferred = files.read_csv(spark, csv_path, None, options=CSV_EXACT_READ)
    want = dict(declared.dtypes)
    got = dict(inferred.dtypes)
    if got != want:
        raise ValueError(f"inferred types {inferred.dtypes} differ from the declared {declared.dtypes}")
    write_retail_csv(declared, tsv_target, header=False, sep="\t")
    return declared


def read_retail_tsv(spark: SparkSession, path: str) -> DataFrame:
    return files.read_csv(spark, path, RETAIL_LINE, header=False, mode="FAILFAST", options={**CSV_EXACT_READ, "sep": "\t"})


def read_headerless(spark: SparkSession, uri: str) -> DataFrame:
    """Delimited files read by URI with no header option or schema: columns ``_c0``.. as text."""
    return files.read_uri(spark, uri, "csv", CSV_EXACT_READ)


def parse_line_fields(lines: DataFrame, col: str = "value") -> DataFrame:
    """Split 'InvoiceNo,StockCode,Quantity,UnitPrice,CustomerID' lines into typed
    columns; an empty CustomerID becomes 0."""
    schema = "InvoiceNo string, StockCode string, Quantity int, UnitPrice double, CustomerID double"
    parsed = lines.select(F.from_csv(F.col(col), schema, {"mode": "FAILFAST"}).alias("_r")).select("_r.*")
    return parsed.na.fill({"CustomerID": 0.0})


def tab_lines(lines: DataFrame) -> DataFrame:
    """Each line as one text line: its fields joined by tabs, null as empty."""
    return lines.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in RETAIL_COLUMNS]).alias("value"))


def text_shards_roundtrip(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Write shop lines as at most ``n`` text shards and read each file back whole."""
    path = work_dir(spark, "text-shards")
    files.write_text_shards(tab_lines(retail_lines(spark, base_dir)), path, n)
    whole = files.read_whole_files(spark, path)
    newlines = F.length("content") - F.length(F.regexp_replace("content", "\n", ""))
    ends_open = (F.length("content") > 0) & ~F.col("content").endswith("\n")
    return whole.select("path", (newlines + F.when(ends_open, 1).otherwise(0)).cast("bigint").alias("line_count"))


def columnar_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write shop lines as Parquet and as ORC, read both back, tagged by format."""
    lines = retail_lines(spark, base_dir)
    root = work_dir(spark, "columnar")
    files.write_parquet(lines, f"{root}/parquet")
    files.write_orc(lines, f"{root}/orc")
    back_parquet = spark.read.schema(RETAIL_LINE).parquet(f"{root}/parquet")
    back_orc = spark.read.schema(RETAIL_LINE).orc(f"{root}/orc")
    return back_parquet.select(F.lit("parquet").alias("format"), "*").unionByName(back_orc.select(F.lit("orc").alias("format"), "*"))


COLUMNAR_ROUNDTRIP_SQL = "SELECT 'parquet' AS format, * FROM retail_lines UNION ALL SELECT 'orc', * FROM retail_lines"


def retail_catalog_tables(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """A Parquet catalog table of shop lines partitioned by Country, created only
    if absent, then the return lines appended by name. Each run has a table of its own unless ``table`` names one."""
    lines = retail_lines(spark, base_dir)
    location = work_dir(spark, "retail-table")
    table = table or f"retail_lines_by_country_{uuid.uuid4().hex[:12]}"
    for _ in range(2):  # creating it again leaves it as it is
        catalog.create_table_if_absent(lines, table, ["Country"], location)
    returns = lines.where(F.col("InvoiceNo").startswith("C"))
    catalog.insert_by_name(returns.select(*reversed(returns.columns)), table)
    return spark.table(table).select(*RETAIL_COLUMNS)


RETAIL_CATALOG_TABLES_SQL = "SELECT * FROM retail_lines UNION ALL SELECT * FROM retail_lines WHERE starts_with(InvoiceNo, 'C')"


SHOP_HEADING = "Invoice No,Stock-Code,Description,Quantity,Invoice Date,Unit Price,Customer-ID,Country"


def load_shop_text(spark: SparkSession, path: str, quarantine: str, heading: str = SHOP_HEADING) -> DataFrame:
    """Shop lines from unquoted comma-separated text files that each start with ``heading``.

    Lines with as many fields as the heading are sound. They are returned under the
    heading's names without spaces and dashes, empty fields as null; a number that
    cannot be read is null too. All other lines go to the folder ``quarantine`` as they
    are (``value``), with the ``file`` they come from.
    """
    names = heading.split(",")
    lines = files.read_lines(spark, path).where(F.col("value") != heading).withColumn("fields", F.split("value", ",", -1))
    sound = F.size("fields") == len(names)
    files.write_parquet(lines.where(~sound).select("value", "file"), quarantine)
    # An array of one keeps the line from being split again for each of its columns.
    fields = lines.where(sound).select(F.explode(F.array("fields")).alias("fields"))
    texts = clean_names(fields.select(*[F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(names)]))
    types = StructType.fromDDL(RETAIL_LINE)
    return texts.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in types])


def with_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("date", F.to_date(retail_time()))


def backfill_day(lines: DataFrame, table: str, day: str) -> None:
    """Load the lines of ``day`` into their partition of a table partitioned by ``date``. Running it again repeats nothing."""
    catalog.replace_partition(with_date(lines).where(F.col("date") == F.lit(day).cast("date")), table, {"date": day})


def sales_day_backfill(spark: SparkSession, base_dir: str, day: str = "2026-03-15") -> DataFrame:
    """A sales table partitioned by day, first without ``day``, whose lines are then loaded twice."""
    lines, table = retail_lines(spark, base_dir), f"sales_by_day_{uuid.uuid4().hex[:12]}"
    others = with_date(lines).where(~F.col("date").eqNullSafe(F.lit(day).cast("date")))
    catalog.create_table_if_absent(others.hint("rebalance", "date"), table, ["date"], work_dir(spark, "sales-by-day"))
    for _ in range(2):
        backfill_day(lines, table, day)
    return spark.table(table)


SALES_DAY_BACKFILL_SQL = "SELECT *, CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) AS date FROM retail_lines"


def partition_line_counts(spark: SparkSession, base_dir: str, command: str = "wc -l") -> DataFrame:
    """Stream each partition of shop lines through ``command`` and report its output per partition.

    Uses Spark SQL's script transformation, which runs the command once per
    task on the executors, feeding it the partition's rows as text lines.
    """
    view = f"_lines_{abs(hash(base_dir))}"
    tab_lines(retail_lines(spark, base_dir)).createOrReplaceTempView(view)
    out = spark.sql(f"SELECT TRANSFORM(value) USING '{command}' AS (output string) FROM {view}")
    return out.select(F.spark_partition_id().alias("partition"), F.trim("output").cast("bigint").alias("lines"))
