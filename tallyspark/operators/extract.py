"""Extraction of successful transactions into the 19-column raw ledger.

Everything the extract takes from the dimensions (plan options, asset,
owner, the owner's name and dates, the owner's first transaction date)
depends only on a transaction's (plan_id, investment_plan_id) pair. The
plan therefore works on pairs:

* the status filter is applied to the scan, so it is pushed into Parquet;
* the fact is reduced to one row per pair (with the pair's earliest date and
  row count), combining map-side, so the pass shuffles one row per pair and
  map task rather than one per transaction;
* that pair table is resolved against savings plans, investment plans,
  assets and users, and the owners' first dates are aggregated from it; all
  these joins are between tables of dimension size;
* the fact then meets the resolved pairs in a single join on the pair (NULL
  keys matching NULL keys), so it is shuffled once, or not at all when AQE
  finds the pair table small enough to broadcast. AQE's skew handling
  splits the partitions of the hot pooled account and of the keyless pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import (
    customer_name, iso_week, metadata_mentions, month_label,
)
from tallyspark.rules import DEFAULT_RULES, LedgerRules
from tallyspark.schemas import EXTRACT_COLUMNS
from tallyspark.sources.tables import LedgerSources


def successful_transactions(transactions: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Transactions whose status equals the success status exactly."""
    return transactions.filter(F.col("status") == F.lit(rules.success_status))


def maintenance_type(metadata: Column, tx_type: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """The maintenance fee type when the metadata mentions the fee, else ``tx_type``."""
    return F.when(metadata_mentions(metadata, rules.maintenance_phrase),
                  F.lit(rules.maintenance_type)).otherwise(tx_type)


def typed_transactions(transactions: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Successful transactions with their final ``tx_type`` and without metadata.

    Metadata is by far the widest column and only the type depends on it, so
    it is read and dropped in the scan, before any shuffle.
    """
    return (successful_transactions(transactions, rules)
            .withColumn("tx_type", maintenance_type(F.col("metadata"), F.col("tx_type"), rules)).drop("metadata"))


def plans_with_assets(investment_plans: DataFrame, assets: DataFrame) -> DataFrame:
    """Investment plans with their asset attached, under prefixed names."""
    ip = investment_plans.select(
        F.col("id").alias("ip_id"), F.col("user_id").alias("ip_user_id"),
        F.col("asset_id").alias("ip_asset_id"), F.col("plan_option").alias("ip_plan_option"),
        F.col("maturity_date").alias("ip_maturity_date"))
    a = assets.select(F.col("id").alias("a_id"), F.col("name").alias("a_name"),
                      F.col("maturity_date").alias("a_maturity_date"))
    return ip.join(a, F.col("ip_asset_id") == F.col("a_id"), "left")


def resolve_rows(transactions: DataFrame, dims: LedgerSources, rules: LedgerRules = DEFAULT_RULES,
                 slices: int = 16) -> DataFrame:
    """Successful transactions with plans, asset, owner and user, row by row.

    For streams and small batches, where plans cannot be resolved once per
    plan pair. The first transaction date is left NULL for callers that attach
    it later. Rows without a plan, or of one busy plan, would all meet in one
    task, and a streaming query does not split such tasks at run time. Each row
    therefore joins one of ``slices`` copies of the plan tables. Users are
    attached to the plans beforehand, so rows never gather by owner.
    """
    user = dims.users.select(F.col("id").alias("_uid"), F.struct(
        F.col("id").alias("u_id"), "first_name", "last_name", F.col("created_at").alias("u_created_at"),
        F.col("updated_at").alias("u_updated_at")).alias("_user"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    p = (dims.savings_plans.join(user, F.col("user_id") == F.col("_uid"), "left")
         .select(F.col("id").alias("p_id"), F.col("user_id").alias("p_user_id"),
                 F.col("plan_option").alias("p_plan_option"), F.col("_user").alias("_p_user"),
                 copies.alias("_p_slice")))
    ipa = (plans_with_assets(dims.investment_plans, dims.assets)
           .join(user, F.col("ip_user_id") == F.col("_uid"), "left").drop("_uid")
           .withColumnRenamed("_user", "_ip_user").withColumn("_ip_slice", copies))
    t = typed_transactions(transactions, rules).withColumn(
        "_slice", F.pmod(F.xxhash64("id", "created_at", "updated_at"), F.lit(slices)).cast("int"))
    owner = F.when(F.col("p_user_id").isNotNull(), F.col("_p_user")).otherwise(F.col("_ip_user"))
    return (t.join(ipa, (F.col("investment_plan_id") == F.col("ip_id")) & (F.col("_slice") == F.col("_ip_slice")), "left")
             .join(p, (F.col("plan_id") == F.col("p_id")) & (F.col("_slice") == F.col("_p_slice")), "left")
             .withColumn("owner_id", F.coalesce(F.col("p_user_id"), F.col("ip_user_id")))
             .withColumn("_owner", owner)
             .select("*", "_owner.*", F.lit(None).cast("timestamp").alias("first_transaction_date"))
             .drop("_slice", "_p_slice", "_ip_slice", "_p_user", "_ip_user", "_owner"))


def plan_pairs(successful: DataFrame) -> DataFrame:
    """One row per (plan_id, investment_plan_id) pair of the given transactions,
    with the pair's earliest date and row count (NULL keys form pairs too)."""
    return successful.groupBy("plan_id", "investment_plan_id").agg(
        F.min("created_at").alias("pair_first"), F.count(F.lit(1)).alias("pair_rows"))


def resolve_pairs(pairs: DataFrame, sources: LedgerSources) -> DataFrame:
    """Plan pairs with both plans, the asset and the owner attached."""
    p = sources.savings_plans.select(
        F.col("id").alias("p_id"), F.col("user_id").alias("p_user_id"),
        F.col("plan_option").alias("p_plan_option"))
    ipa = plans_with_assets(sources.investment_plans, sources.assets)
    return (pairs.join(ipa, pairs["investment_plan_id"] == ipa["ip_id"], "left")
                 .join(p, pairs["plan_id"] == p["p_id"], "left")
                 .withColumn("owner_id", F.coalesce(F.col("p_user_id"), F.col("ip_user_id"))))


def resolve_plans_via_pairs(sources: LedgerSources, rules: LedgerRules = DEFAULT_RULES,
                            with_users: bool = False) -> DataFrame:
    """Successful transactions with plans, asset and owner, joined through their pair.

    The fact goes through one join (on the pair, NULL matching NULL) instead
    of one per plan key. Streams use ``resolve_rows``. ``with_users`` adds the
    owner's user columns.
    """
    t = typed_transactions(sources.transactions, rules)
    info = resolve_pairs(plan_pairs(t), sources).drop("pair_first", "pair_rows") \
        .withColumnRenamed("plan_id", "_pair_plan").withColumnRenamed("investment_plan_id", "_pair_ip")
    if with_users:
        info = info.join(prefixed_users(sources.users), F.col("owner_id") == F.col("u_id"), "left")
    same_pair = (t["plan_id"].eqNullSafe(info["_pair_plan"])
                 & t["investment_plan_id"].eqNullSafe(info["_pair_ip"]))
    return t.join(info, same_pair, "left").drop("_pair_plan", "_pair_ip")


def owner_first_dates(resolved_pairs: DataFrame) -> DataFrame:
    """Earliest date and row count per owner, from resolved plan pairs."""
    return (resolved_pairs.filter(F.col("owner_id").isNotNull())
            .groupBy(F.col("owner_id").alias("user_id"))
            .agg(F.min("pair_first").alias("first_transaction_date"),
                 F.sum("pair_rows").cast("long").alias("transaction_count")))


def first_transactions_by_owner(sources: LedgerSources, rules: LedgerRules = DEFAULT_RULES,
                                transactions: DataFrame | None = None) -> DataFrame:
    """Earliest successful transaction date and transaction count per owner.

    Every successful row counts, whatever its type and even without an id.
    The fact is reduced to plan pairs first, so only that small table meets
    the plans.
    """
    t = successful_transactions(
        sources.transactions if transactions is None else transactions, rules)
    return owner_first_dates(resolve_pairs(plan_pairs(t), sources))


def first_transactions(resolved: DataFrame) -> DataFrame:
    """Earliest successful transaction date and transaction count per owner.

    Every successful row counts, whatever its type and even without an id.
    The aggregate combines map-side, so a hot owner costs one row per task.
    """
    return (resolved.filter(F.col("owner_id").isNotNull())
            .groupBy(F.col("owner_id").alias("user_id"))
            .agg(F.min("created_at").alias("first_transaction_date"),
                 F.count(F.lit(1)).alias("transaction_count")))


def prefixed_users(users: DataFrame) -> DataFrame:
    """What the extract takes from users, under prefixed names."""
    return users.select(F.col("id").alias("u_id"), "first_name", "last_name",
                        F.col("created_at").alias("u_created_at"),
                        F.col("updated_at").alias("u_updated_at"))


def users_with_first_dates(users: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Users with their first transaction date, under prefixed names."""
    u = prefixed_users(users)
    ft = first_dates.select(F.col("user_id").alias("ft_user_id"), "first_transaction_date")
    return u.join(ft, F.col("u_id") == F.col("ft_user_id"), "left").drop("ft_user_id")


def project_extract(joined: DataFrame, with_recorded: bool = False) -> DataFrame:
    """Select and name the 19 extract columns from the joined rows.

    ``with_recorded`` adds ``recorded_at``, when the transaction was recorded.
    """
    t_created = F.col("created_at")
    return joined.select(
        F.col("id").alias("transaction_id"),
        F.col("tx_type").alias("transaction_type"),
        F.col("u_id").alias("customer_id"),
        customer_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        F.col("first_transaction_date"),
        month_label(t_created).alias("transaction_cohort"),
        month_label(F.col("u_created_at")).alias("sign_up_cohort"),
        month_label(F.col("u_updated_at")).alias("kyc_cohort"),
        iso_week(t_created).alias("week_number"),
        t_created.alias("transaction_date"),
        F.col("amount").alias("ghs_amount"),
        F.col("usd_amount"),
        F.col("exchange_rate"),
        F.col("u_created_at").alias("sign_up_date"),
        F.col("u_updated_at").alias("kyc_completed_date"),
        F.when(F.col("investment_plan_id").isNotNull(), F.col("ip_plan_option"))
         .when(F.col("plan_id").isNotNull(), F.col("p_plan_option"))
         .alias("investment_type"),
        F.col("a_name").alias("asset_type"),
        F.col("a_maturity_date").alias("assets_maturity_date"),
        F.col("ip_maturity_date").alias("investment_maturity_date"),
        *[F.col("updated_at").alias("recorded_at")] * with_recorded,
    )


def extract_transactions(sources: LedgerSources, rules: LedgerRules = DEFAULT_RULES,
                         with_recorded: bool = False) -> DataFrame:
    """The raw 19-column extract of successful transactions.

    One row per successful transaction row; repeated rows stay repeated and
    dangling references give NULLs. The owner is the savings plan's user,
    else the investment plan's; a savings plan whose user is unknown does
    not fall back to the investment plan's user. ``with_recorded`` adds when
    each was recorded.
    """
    t = typed_transactions(sources.transactions, rules)
    pairs = resolve_pairs(plan_pairs(t), sources)
    uft = users_with_first_dates(sources.users, owner_first_dates(pairs))
    # An owner's first date is never after that of one of their pairs, so the
    # second date changes nothing. With it both uses of the pair table read the
    # same columns, and Spark computes the table once.
    first = F.when(F.col("u_id").isNotNull(), F.least("first_transaction_date", "pair_first"))
    info = (pairs.join(uft, pairs["owner_id"] == uft["u_id"], "left")
                 .select(F.col("plan_id").alias("_pair_plan"),
                         F.col("investment_plan_id").alias("_pair_ip"),
                         "ip_plan_option", "ip_maturity_date", "a_name", "a_maturity_date",
                         "p_plan_option", "u_id", "first_name", "last_name", "u_created_at",
                         "u_updated_at", first.alias("first_transaction_date")))
    same_pair = (t["plan_id"].eqNullSafe(info["_pair_plan"])
                 & t["investment_plan_id"].eqNullSafe(info["_pair_ip"]))
    return project_extract(t.join(info, same_pair, "left"), with_recorded).select(
        *EXTRACT_COLUMNS, *["recorded_at"] * with_recorded)
