"""Bronze audits: column profiles, duplicate keys, lost values, late arrivals and load volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larderlake.datasets import (
    DATASETS,
    DELIVERY_LOGS,
    LOAD_DATE,
    ORDERS,
    SOURCE_FILE,
    Dataset,
)
from larderlake.functions.columns import empty_to_null, first_matching_label
from larderlake.functions.money import ratio
from larderlake.functions.text_formats import is_blank
from larderlake.functions.times import utc_date
from larderlake.operators.joins import disable_broadcast
from larderlake.plans.conform import (
    STANDALONE_CONFORMERS,
    RAW_VALUES,
    preserve_raw_values,
)
from larderlake.plans.exports import collapse_duplicates
from larderlake.quality.findings import audit_each_table
from larderlake.sources.lake import publish

# The event-time column of each dataset, used to measure arrival lag.
EVENT_TIME_COLUMNS = {ORDERS: "order_date", DELIVERY_LOGS: "pickup_time"}


def audit_keys(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row counting the keys with duplicates, conflicting versions and ties."""
    # A version is in its key's latest file if and only if that is also the version's latest file.
    per_file = (
        collapse_duplicates(
            bronze.dropna(subset=dataset.key), dataset, keep_singles=False
        )
        .groupBy(F.col(dataset.key).alias("key"), LOAD_DATE, SOURCE_FILE)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"))
    )
    per_key = per_file.groupBy("key").agg(
        F.sum("copies").alias("copies"),
        F.sum("versions").alias("versions"),
        F.max_by("versions", F.struct(LOAD_DATE, SOURCE_FILE)).alias("newest_versions"),
    )
    # Unique keys only need counting: distinct keys = rows with a key - duplicate rows.
    key_flags = bronze.select(F.col(dataset.key).isNotNull().alias("has_key"))
    return key_flags.unionByName(per_key, allowMissingColumns=True).selectExpr(
        "count(has_key) AS row_count",
        "count_if(NOT has_key) AS null_key_rows",
        "count_if(has_key) - zeroifnull(sum(copies - 1)) AS key_count",
        "count_if(copies > 1) AS repeated_keys",
        "count_if(versions > 1) AS conflicting_keys",
        "count_if(newest_versions > 1) AS tied_keys",
    )


def lost_values(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per current record and column populated in bronze but null in silver."""
    checks = []
    for column in dataset.converted:
        raw_value = F.col(RAW_VALUES)[column]
        is_string = dataset.types[column] == "string"
        is_populated = (
            empty_to_null(raw_value) if is_string else raw_value
        ).isNotNull()
        checks.append(
            F.struct(
                (is_populated & F.col(column).isNull()).alias("is_lost"),
                F.lit(column).alias("column_name"),
                (raw_value if is_string else F.lit(None).cast("string")).alias(
                    "raw_text"
                ),
            )
        )
    return (
        STANDALONE_CONFORMERS[dataset](preserve_raw_values(bronze, dataset))
        .select(
            F.col(dataset.key).alias("record_id"),
            F.inline(F.array(checks)),
            SOURCE_FILE,
        )
        .filter("is_lost")
        .drop("is_lost")
    )


def profile_columns(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute exact statistics for each data column with one scan and one large shuffle.

    Rows are counted by value first, so partial aggregation reduces a heavily skewed value to one
    row per task before the shuffle.
    """
    stack_args = []
    for column, dtype in dataset.types.items():
        text, number = (column, "NULL") if dtype == "string" else ("NULL", column)
        stack_args.append(f"'{column}', string({text}), double({number})")
    value_counts = (
        bronze.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text, number)"
        )
        .groupBy("column_name", "text", "number")
        .count()
    )
    count, number = F.col("count"), F.col("number")
    is_null = F.col("text").isNull() & number.isNull()
    finite_value = F.when(F.abs(number) < float("inf"), number)
    profiles = value_counts.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(is_null, count)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.sum(F.when(is_blank("text"), count)).alias("blank_count"),
        F.max(F.length("text")).alias("max_length"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
    # Left join from the schema's columns so that an empty table still gets a row per column.
    schema_cols = bronze.sparkSession.tvf.explode(F.lit(dataset.columns)).toDF(
        "column_name"
    )
    is_string = ~F.col("column_name").isin(dataset.number_columns)
    return (
        schema_cols.join(profiles, "column_name", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumn("blank_count", F.when(is_string, F.zeroifnull("blank_count")))
    )


def arrival_lags(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Count records by the number of days between their event date and first bronze load."""
    keyed_rows = bronze.dropna(subset=dataset.key)
    first_loads = keyed_rows.groupBy(dataset.key).agg(
        F.min(LOAD_DATE).alias("first_load")
    )
    lag_counts = (
        STANDALONE_CONFORMERS[dataset](keyed_rows)
        .join(disable_broadcast(first_loads), dataset.key)
        .groupBy(
            F.datediff("first_load", utc_date(EVENT_TIME_COLUMNS[dataset])).alias(
                "lag_days"
            )
        )
        .agg(F.count("*").alias("record_count"))
    )
    has_lag = F.col("lag_days").isNotNull()
    window = Window.partitionBy(has_lag)
    cumulative_share = ratio(
        F.sum("record_count").over(window.orderBy("lag_days")),
        F.sum("record_count").over(window),
    )
    return lag_counts.withColumn("cumulative_share", F.when(has_lag, cumulative_share))


def daily_volumes(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows and source files per load date."""
    return bronze.groupBy(F.col(LOAD_DATE).alias("load_date")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(SOURCE_FILE).alias("file_count"),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what deduplication discards in each bronze table.

    A duplicate key is harmless if its rows are identical and conflicting if they differ. It is tied
    if its latest file contains several versions, leaving row content as the only tie-breaker.
    """
    return audit_each_table(spark, data_dir, audit_keys)


def lost_value_audit(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the values that become null in silver because they are unparseable or out of range.

    Returns one row per affected current record and column, with its source file and, for string
    columns, the raw text. Empty values and superseded versions are not reported as lost.
    """
    return publish(
        audit_each_table(spark, data_dir, lost_values), "lost_values", out_dir
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze data column: nulls, blanks, distinct values, lengths and ranges.

    Returns one row per table and column, with exact statistics over all rows, duplicates included.
    String columns get blank counts and lengths; numeric columns get the range of finite values.
    """
    return audit_each_table(spark, data_dir, profile_columns)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late orders and deliveries arrive, to size the lookback window of a refresh.

    Returns one row per table and lag in days between a record's event and its first load.
    ``cumulative_share`` is the fraction of records with a known lag that had arrived by then.
    """
    return audit_each_table(spark, data_dir, arrival_lags, EVENT_TIME_COLUMNS)


def load_volume_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    low: float = 0.5,
    high: float = 1.5,
    weeks: int = 4,
) -> DataFrame:
    """Flag missing, low-volume and high-volume loads for each calendar day.

    The baseline is the median row count for the same weekday over the previous ``weeks`` weeks. A
    load is flagged if it is below ``low`` times or above ``high`` times the baseline.
    """
    volumes = audit_each_table(spark, data_dir, daily_volumes)
    all_dates = F.explode(F.sequence(F.min("load_date"), F.max("load_date")))
    all_tables = F.explode(F.lit([dataset.bronze_name for dataset in DATASETS]))
    date_spine = volumes.select(all_dates.alias("load_date")).withColumn(
        "table_name", all_tables
    )
    date_window = Window.partitionBy("table_name").orderBy("load_date")
    prior_counts = [
        F.lag("row_count", 7 * week).over(date_window) for week in range(1, weeks + 1)
    ]
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    volume_status = first_matching_label(
        {
            "missing": row_count == 0,
            "unknown": baseline.isNull(),
            "low": row_count < low * baseline,
            "high": row_count > high * baseline,
        },
        otherwise="ok",
    )
    return (
        date_spine.join(volumes, ["table_name", "load_date"], "left")
        .fillna(0, ["row_count", "file_count"])
        .withColumn("earlier", F.sort_array(F.array_compact(F.array(prior_counts))))
        .withColumn("usual_rows", _median_of_sorted("earlier"))
        .withColumn("verdict", volume_status)
        .drop("earlier")
    )


def _median_of_sorted(array_col: str) -> Column:
    size = F.size(array_col)
    lower, upper = (F.get(array_col, (n / 2).cast("int")) for n in (size - 1, size))
    return (lower + upper) / 2
