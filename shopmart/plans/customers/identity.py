"""Customer identity: point-in-time lookups, late-arriving accounts and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.text import normalize_nfc, digits_only, trim_lower
from shopmart.operators import history
from shopmart.operators.dimensions import UNKNOWN
from shopmart.operators.graph import connected_components, link_by_shared_values
from shopmart.operators.joins import aggregate_for_skew_join
from shopmart.operators.similarity import find_near_duplicates
from shopmart.operators.skew import join_lookup
from shopmart.plans.loads.customers import build_customer_history
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize


def lookup_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each order with the customer's segment and country as of the order date.

    ``has_version`` is false for guests, before a customer's first change, and while the account
    was closed.
    """
    shop = Shop(spark, source_dir)
    versions = build_customer_history(shop.table("customer_changes")).where(
        ~F.col("is_deleted")
    )
    return history.lookup_as_of(
        fact=shop.orders().select("order_id", "customer_id", "order_date"),
        history=versions.withColumn("has_version", F.lit(True)),
        keys=["customer_id"],
        day="order_date",
        attributes=["has_version", "segment", "country_code"],
    ).fillna(False, ["has_version"])


def infer_late_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return registered customers, plus inferred members for those with orders but no account yet.

    An inferred member takes its country and ``known_since`` from the customer's first order.
    """
    shop = Shop(spark, source_dir)
    customers = shop.table("shop_customers")
    registered = customers.select(
        "customer_id",
        F.lit(False).alias("is_inferred"),
        "segment",
        "country_code",
        F.col("signed_up_on").alias("known_since"),
    )
    orders = shop.orders().dropna(subset=["customer_id"])
    inferred = orders.groupBy("customer_id").agg(
        F.lit(True).alias("is_inferred"),
        F.lit(UNKNOWN).alias("segment"),
        F.min_by("ship_country", F.struct("ordered_at", "order_id")).alias(
            "country_code"
        ),
        F.min("order_date").alias("known_since"),
    )
    return registered.unionByName(inferred.join(customers, "customer_id", "left_anti"))


def match_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts that are connected by shared email addresses or phone numbers.

    Matching is transitive. Every account gets the ``master_id`` of its group, which is the
    account that signed up first, and the ``group_size``.
    """
    accounts = Shop(spark, source_dir).table("shop_customers")
    contacts = accounts.withColumns(
        {"email": trim_lower("email"), "phone": digits_only("phone")}
    ).unpivot("customer_id", ["email", "phone"], "kind", "contact")
    components = connected_components(link_by_shared_values(contacts, "customer_id"))
    members = accounts.join(
        components.toDF("customer_id", "group"), "customer_id", "left"
    ).select(
        "customer_id", "signed_up_on", F.coalesce("group", "customer_id").alias("group")
    )
    master_id = F.min_by("customer_id", F.struct("signed_up_on", "customer_id")).alias(
        "master_id"
    )
    members = materialize(members)
    groups = aggregate_for_skew_join(
        members, ["group"], master_id, F.count("*").alias("group_size")
    )
    matched = join_lookup(
        members, groups, "group", "customer_id", row_count=accounts.count()
    )
    return matched.select("customer_id", "master_id", "group_size")


def similar_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicate accounts: same country and names within edit distance 1.

    Names are NFC-normalized, trimmed and lowercased before comparison.
    """
    accounts = Shop(spark, source_dir).table("shop_customers")
    names = accounts.select("customer_name").distinct()
    names = materialize(
        names.withColumn("name", trim_lower(normalize_nfc("customer_name")))
    )
    normalized = join_lookup(accounts, names, "customer_name", salt_by="customer_id")
    pairs = find_near_duplicates(
        normalized, key="customer_id", block="country_code", text="name"
    )
    return pairs.withColumnsRenamed({"low": "customer_a", "high": "customer_b"})


JOBS = (
    lookup_as_of,
    infer_late_customers,
    match_customer_accounts,
    similar_customer_names,
)
