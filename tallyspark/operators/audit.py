"""Data-set and data-quality audits of the source tables and the extract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.columns import month_label, nan_to_null
from tallyspark.operators.extract import plan_pairs, resolve_pairs, successful_transactions
from tallyspark.operators.joins import attach_scalars
from tallyspark.rules import DEFAULT_RULES, LedgerRules
from tallyspark.sources.tables import LedgerSources


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count (empty tables give 0)."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name.lower()).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def sql_type_name(dtype: T.DataType) -> str:
    """Lower-case SQL name of a column type, e.g. ``bigint`` or ``decimal(18,2)``."""
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return dtype.simpleString()


def describe_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Column names, positions and types of each table, read from the schemas."""
    rows = [(name, field.name, pos, sql_type_name(field.dataType))
            for name, df in tables.items()
            for pos, field in enumerate(df.schema.fields, start=1)]
    schema = "table_name string, column_name string, ordinal int, data_type string"
    return spark.createDataFrame(rows, schema)


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table column: rows, missing values (NaN included) and blank strings.

    Each table is scanned once with one aggregation over all its columns;
    the wide result row is then unpivoted.
    """
    frames = []
    for name, df in tables.items():
        exprs = [F.count(F.lit(1)).alias("_rows")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            missing = c.isNull()
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                missing = missing | F.isnan(c)
            blank = F.lit(False)
            if isinstance(field.dataType, T.StringType):
                blank = F.coalesce(F.trim(c, F.lit(" \t\n\r\f\u000b")) == F.lit(""), F.lit(False))
            exprs += [F.count_if(missing).alias(f"_n{i}"), F.count_if(blank).alias(f"_e{i}")]
        wide = df.agg(*exprs)
        stacked = ", ".join(f"'{f.name}', _n{i}, _e{i}" for i, f in enumerate(df.schema.fields))
        frames.append(wide.select(
            F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
            F.expr(f"stack({len(df.schema.fields)}, {stacked}) AS (column_name, null_count, empty_count)"))
            .select("table_name", "column_name", "row_count", "null_count", "empty_count"))
    return _union(frames)


def missing_key_audit(extract: DataFrame) -> DataFrame:
    """Counts of extracted rows, missing ids (dropped) and missing customers."""
    no_id = F.col("transaction_id").isNull()
    no_customer = F.col("customer_id").isNull()
    return extract.agg(
        F.count(F.lit(1)).alias("extracted_rows"),
        F.count_if(no_id).alias("missing_transaction_ids"),
        F.count_if(no_id).alias("dropped_rows"),
        F.count_if(no_customer).alias("missing_customers"),
        F.count_if(~no_id & no_customer).alias("kept_rows_without_customer"))


def missing_customer_sample(extract: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` kept ids without a customer, in id order, and how many more.

    The sample is a top-n (``TakeOrderedAndProject``) and the total a global
    count attached in the same plan, so no rows pass through one task.
    """
    rows = extract.filter(F.col("transaction_id").isNotNull() & F.col("customer_id").isNull())
    first = rows.select("transaction_id").orderBy("transaction_id").limit(n)
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    position = F.row_number().over(Window.orderBy("transaction_id"))
    return attach_scalars(first, total).select(
        position.cast("int").alias("position"), "transaction_id",
        F.greatest(F.col("_total") - F.lit(n), F.lit(0)).cast("long").alias("remaining"))


def dangling_reference_audit(transactions: DataFrame, savings_plans: DataFrame,
                             investment_plans: DataFrame, assets: DataFrame, users: DataFrame,
                             rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Counts of successful transactions whose references lead nowhere.

    Every check depends only on a transaction's (plan, investment plan)
    pair, so the fact is reduced to pair counts (combining map-side) and
    only the pair table meets the dimensions. All five checks are counted
    in one aggregation.
    """
    sources = LedgerSources(transactions, savings_plans, investment_plans, users, assets)
    pairs = resolve_pairs(plan_pairs(successful_transactions(transactions, rules)), sources)
    u = users.select(F.col("id").alias("u_id"))
    joined = pairs.join(u, pairs["owner_id"] == u["u_id"], "left")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("pair_rows"))), F.lit(0)).cast("long")

    counts = joined.agg(
        rows_where(F.col("plan_id").isNotNull() & F.col("p_id").isNull()).alias("plan_not_found"),
        rows_where(F.col("investment_plan_id").isNotNull() & F.col("ip_id").isNull())
         .alias("investment_plan_not_found"),
        rows_where(F.col("ip_id").isNotNull() & (F.col("ip_asset_id").isNull() | F.col("a_id").isNull()))
         .alias("asset_not_found"),
        rows_where(F.col("owner_id").isNotNull() & F.col("u_id").isNull()).alias("owner_not_found"),
        rows_where(F.col("plan_id").isNull() & F.col("investment_plan_id").isNull()).alias("no_plan_key"))
    checks = ["plan_not_found", "investment_plan_not_found", "asset_not_found",
              "owner_not_found", "no_plan_key"]
    stacked = ", ".join(f"'{c}', {c}" for c in checks)
    return counts.select(F.expr(f"stack({len(checks)}, {stacked}) AS (check_name, row_count)"))


def row_fingerprint(df: DataFrame) -> Column:
    """A 96-bit fingerprint of a whole row (two independent hashes).

    NULL positions are hashed too, so rows differing only in where their
    NULLs are do not collide; NaN hashes as one value. Two different rows
    share a fingerprint with probability about 2**-96.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.array(*[c.isNull() for c in cols])
    return F.struct(F.xxhash64(*cols, nulls).alias("h64"), F.hash(*cols, nulls).alias("h32"))


def duplicate_transaction_rows(transactions: DataFrame) -> DataFrame:
    """Ids delivered more than once, with copies and distinct versions.

    Versions are told apart by a row fingerprint, so the shuffles carry an
    id and a fingerprint per distinct version and map task rather than
    whole rows with their long metadata text. Both aggregation steps
    combine map-side.
    """
    keyed = transactions.filter(F.col("id").isNotNull()).select("id", row_fingerprint(transactions).alias("_fp"))
    versions = keyed.groupBy("id", "_fp").agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("id").agg(F.sum("_copies").alias("copies"),
                                       F.count(F.lit(1)).alias("distinct_versions"))
            .filter(F.col("copies") >= 2)
            .select("id", F.col("copies").cast("long"), F.col("distinct_versions").cast("long")))


def transaction_status_mix(transactions: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Rows and GHS amounts per month and recorded status."""
    return (transactions.groupBy(month_label(F.col("created_at")).alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(rules.total_type).alias("ghs_amount_total"))
            .withColumn("kept", F.coalesce(F.col("status") == F.lit(rules.success_status), F.lit(False))))


def monthly_exchange_rates(transactions: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Recorded and implied GHS per USD rates per month of successful transactions."""
    t = successful_transactions(transactions, rules).filter(F.col("created_at").isNotNull())
    rate = nan_to_null(F.col("exchange_rate"))
    usable = (F.col("amount").isNotNull() & F.col("usd_amount").isNotNull()
              & (F.col("usd_amount") != F.lit(0)))
    ghs = F.sum(F.when(usable, F.col("amount")))
    usd = F.sum(F.when(usable, F.col("usd_amount")))
    return t.groupBy(month_label(F.col("created_at")).alias("month")).agg(
        F.count(rate).alias("rated_rows"),
        F.avg(rate).alias("avg_rate"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        F.when(usd != F.lit(0), ghs.cast("double") / usd.cast("double")).alias("implied_rate"))


def late_transaction_arrivals(transactions: DataFrame) -> DataFrame:
    """Per month of occurrence: rows, rows recorded over a day late, largest lag."""
    t = transactions.filter(F.col("created_at").isNotNull() & F.col("updated_at").isNotNull())
    lag_us = F.unix_micros(F.col("updated_at")) - F.unix_micros(F.col("created_at"))
    return t.groupBy(month_label(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(lag_us > F.lit(86_400_000_000)).alias("late_rows"),
        (F.max(lag_us) / F.lit(3_600_000_000.0)).alias("max_lag_hours"))


def plan_activity(transactions: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Successful rows per (plan_kind, plan_id); a row counts for both its plans."""
    t = successful_transactions(transactions, rules)
    keyed = t.select(F.expr("stack(2, 'savings', plan_id, 'investment', investment_plan_id) "
                            "AS (plan_kind, plan_id)")).filter(F.col("plan_id").isNotNull())
    return keyed.groupBy("plan_kind", "plan_id").agg(F.count(F.lit(1)).alias("row_count"))


def busiest_plans(transactions: DataFrame, n: int = 20, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The ``n`` plans with the most successful rows and their share of all."""
    total = successful_transactions(transactions, rules).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("row_count").desc(), F.col("plan_kind").asc(), F.col("plan_id").asc()]
    top = plan_activity(transactions, rules).orderBy(*order).limit(n)
    return attach_scalars(top, total).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "plan_kind", "plan_id", "row_count",
        (F.col("row_count") / F.col("_n")).alias("share"))


def heavy_hitter_plans(transactions: DataFrame, min_share: float = 0.01,
                       rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Plans carrying at least ``min_share`` of successful rows.

    Counts are exact: the per-plan count combines map-side, so its shuffle
    carries one row per plan and task however hot a plan is.
    """
    total = successful_transactions(transactions, rules).agg(F.count(F.lit(1)).alias("_n"))
    return (attach_scalars(plan_activity(transactions, rules), total)
            .filter(F.col("row_count") >= F.lit(min_share) * F.col("_n"))
            .select("plan_kind", "plan_id", F.col("row_count").cast("double").alias("approx_count")))
