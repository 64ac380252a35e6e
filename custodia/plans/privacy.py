"""Privacy jobs on customers: releases in groups too large to single anyone out, and the erasure of customers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import blank_null, norm_ident, norm_word
from custodia.plans.enforcement import ACCOUNTS, EXPORTS, TICKETS, decide_exports
from custodia.session import cut_lineage
from custodia.sources.tables import read_table

#: Least accounts of a published group, and the highest share of accounts that may be withheld.
GROUP_SIZE, WITHHELD = 5, 0.01
REDACTED = "[REDACTED]"


def release_choices(accounts: DataFrame, group_size: int = GROUP_SIZE, withheld: float = WITHHELD) -> tuple[DataFrame, DataFrame]:
    """(every group at every choice of levels, the finest acceptable choice with its number of withheld accounts).

    Accounts are added up once in the finest detail, and coarser groups from these sums.
    """
    text = lambda name: F.coalesce(norm_ident(name), F.lit("UNKNOWN"))
    levels = {
        "place": [text("country"), text("region"), F.lit("*")],
        "signup": [F.date_format("signup_date", p) for p in ("yyyy-MM-dd", "yyyy-MM", "yyyy")] + [F.lit("*")],
        "status": [text("account_status"), F.lit("*")],
    }
    numbered = [F.array(*[F.struct(F.lit(i).alias("level"), c.alias("value")) for i, c in enumerate(columns)]).alias(name) for name, columns in levels.items()]
    sums = lambda n, arr: (F.sum(n).alias("n_accounts"), F.sum(arr).cast("decimal(22,2)").alias("total_arr"))
    finest = accounts.select(*numbered, F.coalesce("arr", F.lit(0)).alias("arr")).groupBy(*levels).agg(*sums(F.lit(1), "arr"))
    for name in levels:
        finest = finest.withColumn(name, F.explode(name))
    groups = cut_lineage(finest.groupBy(*levels).agg(*sums("n_accounts", "total_arr")))
    choice = [F.col(name)["level"].alias(f"{name}_level") for name in levels]
    few = F.when(F.col("n_accounts") < group_size, F.col("n_accounts")).otherwise(0)
    choices = groups.groupBy(*choice).agg(F.sum(few).alias("n_withheld"), F.sum("n_accounts").alias("n_all")).where(F.col("n_withheld") <= F.lit(withheld) * F.col("n_all"))
    total = F.expr("place_level + signup_level + status_level")
    return groups, choices.orderBy(total, "n_withheld", "signup_level", "place_level").limit(1)


def published(groups: DataFrame, choice: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    names = ("place", "signup", "status")
    same = [F.col(name)["level"] == F.col(f"{name}_level") for name in names]
    return groups.where(F.col("n_accounts") >= group_size).join(choice, same).select(*[F.col(name)["value"].alias(name) for name in names], "n_accounts", "total_arr")


def anonymized_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per place, signup period and status, in the finest detail that hides almost no account in small groups."""
    return published(*release_choices(read_table(spark, data_dir, "accounts")))


def write_anonymized_release(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the release, and a report of its levels and the number of withheld accounts."""
    groups, choice = release_choices(read_table(spark, data_dir, "accounts"))
    published(groups, choice).write.mode("errorifexists").parquet(os.path.join(out_dir, "release"))
    choice.drop("n_all").write.mode("errorifexists").json(os.path.join(out_dir, "report"))
    return out_dir


def withdrawn_customers(accounts: DataFrame) -> DataFrame:
    """Customers who closed their account and opted out of marketing."""
    return accounts.where(F.col("closed_at").isNotNull() & (norm_word("marketing_consent") == "opt_out")).select("account_id")


def _around_at(text: Column) -> Column:
    """For every @ of a text what stands before it and the first label after it; an address has the same there."""
    parts = [F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}._+-]*)@(?=([\p{L}\p{Nd}_-]*))"), F.lit(i)) for i in (1, 2)]
    return F.zip_with(*parts, lambda name, label: F.concat_ws("@", name, label))


def mentions(tickets: DataFrame, addresses: DataFrame) -> DataFrame:
    """(ticket_id, pattern) for tickets that hold one of the ``addresses`` (email) as a whole; ``pattern`` matches all that they hold.

    Tickets and addresses meet by the text around the @, so no ticket is compared with every address.
    """
    quoted = F.concat(F.lit(r"\Q"), F.replace("email", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{Nd}._+-])"), quoted, F.lit(r"(?![\p{L}\p{Nd}_-]|\.[\p{L}\p{Nd}])"))
    wanted = addresses.select(F.lower("email").alias("email")).distinct().select(F.try_element_at(_around_at(F.col("email")), F.lit(1)).alias("around"), whole.alias("pattern"))
    named = tickets.select("ticket_id", "ticket_text", F.explode(F.array_distinct(_around_at(F.col("ticket_text")))).alias("around"))
    found = named.join(wanted, "around").where(F.regexp_like("ticket_text", F.col("pattern")))
    return found.groupBy("ticket_id").agg(F.concat_ws("|", F.array_sort(F.collect_set("pattern"))).alias("pattern"))


def erasure(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accounts, tickets, exports) that erasing ``customers`` (account_id) changes.

    Tickets have an action and the pattern of what to redact; exports have the destination to recall them from.
    """
    accounts = read_table(spark, data_dir, "accounts")
    customers = cut_lineage((withdrawn_customers(accounts) if customers is None else customers.select("account_id")).where("account_id is not null").distinct())
    erased = accounts.join(customers, "account_id", "left_semi")
    tickets = read_table(spark, data_dir, "support_tickets")
    own = tickets.join(customers, "account_id", "left_semi").select("ticket_id", F.lit("delete").alias("action"), F.lit(None).cast("string").alias("pattern"))
    others = mentions(tickets.join(customers, "account_id", "left_anti"), erased.select(blank_null("email").alias("email")).where("email is not null"))
    released = F.col("disposition").isin("released", "released_controlled")
    exports = decide_exports(spark, data_dir).join(customers, "account_id", "left_semi")
    exports = exports.select("export_id", "account_id", F.when(released, F.col("destination_system")).alias("recall_from"))
    return erased, own.unionByName(others.select("ticket_id", F.lit("redact").alias("action"), "pattern")), exports


def customer_erasure(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """Every stored row that erasing ``customers`` deletes or redacts; by default those who left and opted out."""
    accounts, tickets, exports = erasure(spark, data_dir, customers)
    row = lambda table, key, action, recall=F.lit(None): (F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_id"), action.alias("action"), recall.cast("string").alias("recall_from"))
    rows = accounts.select(*row(ACCOUNTS, "account_id", F.lit("delete"))).unionByName(tickets.select(*row(TICKETS, "ticket_id", F.col("action"))))
    return rows.unionByName(exports.select(*row(EXPORTS, "export_id", F.lit("delete"), F.col("recall_from"))))


def write_erasure(spark: SparkSession, data_dir: str, out_dir: str, customers: DataFrame | None = None) -> str:
    """Write the three business tables without the customers, and a recall notice for each customer and destination."""
    accounts, tickets, exports = map(cut_lineage, erasure(spark, data_dir, customers))
    left = {
        "accounts": read_table(spark, data_dir, "accounts").join(accounts, "account_id", "left_anti"),
        "export_staging": read_table(spark, data_dir, "export_staging").join(exports, "export_id", "left_anti"),
    }
    stored = read_table(spark, data_dir, "support_tickets")
    text = F.when(F.col("pattern").isNotNull(), F.regexp_replace("ticket_text", F.col("pattern"), F.lit(REDACTED))).otherwise(F.col("ticket_text"))
    kept = stored.join(tickets, "ticket_id", "left").where("action is null or action = 'redact'")
    left["support_tickets"] = kept.withColumn("ticket_text", text).select(*stored.columns)
    for name, table in left.items():
        table.write.mode("errorifexists").parquet(os.path.join(out_dir, f"{name}.parquet"))
    recalls = exports.where("recall_from is not null").select("account_id", F.col("recall_from").alias("destination_system")).distinct()
    recalls.write.mode("errorifexists").json(os.path.join(out_dir, "recalls"))
    return out_dir
