"""The web shop's extracts, and the business definitions shared by all jobs that read them.

* Duplicate source rows are counted once.
* *Net* is a line's gross amount less its discount, before tax and unrounded.
* A *sale* is a line with a matching order, dated by the order date. Returned lines and
  lines with negative amounts are sales too; returns are reported separately.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import get_shuffle_partitions
from shopmart.functions import ColumnOrName
from shopmart.functions.dates import day_of, month_of
from shopmart.functions.money import net_amount
from shopmart.operators.joins import prune_by_keys
from shopmart.operators.partitioning import spread, estimate_partition_count
from shopmart.operators.skew import (
    has_hot_key,
    join_lookup,
    salted_partial_sums,
    salted_join,
    join_salted_lookups,
)
from shopmart.scratch import materialize
from shopmart.sources.files import fingerprint
from shopmart.sources.tables import extract_path, read_table, with_row_no
from shopmart.sources.warehouse import Warehouse

# Order header columns carried on each sale, in addition to order_id and order_year.
ORDER_COLUMNS = (
    "customer_id",
    "channel",
    "ship_country",
    "order_status",
    "order_date",
    "order_month",
)
SALES_SOURCES = ("order_lines", "shop_orders")
PREPARED_LINES = "prepared_lines"
PREPARED_ORDERS = "prepared_orders"
# Keyed by an extract's input files. Used only for plan selection, so they never affect results.
_row_count_cache: dict[int, int] = {}
_hot_key_cache: dict[int, bool] = {}


def with_order_dates(df: DataFrame) -> DataFrame:
    """Add ``order_date``, ``order_month`` and ``order_year``, derived from ``ordered_at``."""
    day = day_of("ordered_at")
    return df.withColumns(
        {"order_date": day, "order_month": month_of(day), "order_year": F.year(day)}
    )


def in_years(start_year: int, end_year: int) -> Column:
    """Build an inclusive filter on order years, as a range that supports predicate pushdown."""
    start, end = (
        F.make_date(*map(F.lit, ymd))
        for ymd in ((start_year, 1, 1), (end_year, 12, 31))
    )
    return F.col("order_date").between(start, end) & F.col("order_year").between(
        start_year, end_year
    )


def with_net_amount(lines: DataFrame) -> DataFrame:
    """Add each line's ``net_amount``."""
    return lines.withColumn("net_amount", net_amount("gross_amount", "discount_rate"))


def line_totals() -> list[Column]:
    """Return the ``line_count``, ``units`` and ``net_sales`` aggregates over order lines."""
    return [
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("net_amount").alias("net_sales"),
    ]


class Shop:
    """Views over the extracts in one directory. Spark prunes the columns a job does not use.

    The directory may also be the output of ``prepare_sales``. Lines and sales are then read
    from there without a shuffle, as long as the source extracts have not changed.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir
        self._prepared: Warehouse | None = None
        warehouse = Warehouse(spark, source_dir)
        if source_info := warehouse.progress.get("sales_prepared_from"):
            self.source_dir = source_info["source_dir"]
            if source_info["stamp"] == self.stamp(SALES_SOURCES):
                self._prepared = warehouse

    def table(self, name: str) -> DataFrame:
        """Read a raw extract."""
        return read_table(self.spark, self.source_dir, name)

    def stamp(self, names: Iterable[str]) -> int:
        """Return a fingerprint that changes whenever one of the named extracts is redelivered."""
        return fingerprint(
            self.spark, [extract_path(self.source_dir, name) for name in names]
        )

    def _read_prepared(self, name: str) -> DataFrame:
        # Derive the year from the partition column so that year filters get partition pruning.
        return self._prepared.read(name).withColumn("order_year", F.year("order_month"))

    def orders(self) -> DataFrame:
        """Return order headers with their date, month and year."""
        return with_order_dates(self.table("shop_orders"))

    def _headers(self) -> DataFrame:
        return self.orders().select("order_id", *ORDER_COLUMNS, "order_year")

    def row_count(self, name: str) -> int:
        """Count an extract's rows, including duplicates. Cached per set of input files."""
        df = self.table(name)
        cache_key = hash(frozenset(df.inputFiles()))
        if cache_key not in _row_count_cache:
            _row_count_cache[cache_key] = df.count()
        return _row_count_cache[cache_key]

    def _has_hot_key(self, name: str, key: str) -> bool:
        df = self.table(name)
        cache_key = hash(
            (frozenset(df.inputFiles()), key, get_shuffle_partitions(self.spark))
        )
        if cache_key not in _hot_key_cache:
            _hot_key_cache[cache_key] = has_hot_key(df, key)
        return _hot_key_cache[cache_key]

    def spread_extract(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Repartition rows of the extract ``name`` by ``key`` into partitions of bounded size.

        Skipped if there is a hot key, as Spark's partial aggregation reduces it before the shuffle.
        """
        row_count = self.row_count(name)
        if not estimate_partition_count(self.spark, row_count) or self._has_hot_key(
            name, key
        ):
            return df
        return spread(df, [key], row_count)

    def spread_by_order(self, lines: DataFrame) -> DataFrame:
        """Repartition lines by order into partitions of bounded size, unless the key is skewed."""
        return self.spread_extract(lines, "order_lines", "order_id")

    def spread_lines(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Repartition lines or their aggregates by non-skewed keys, bounding partition size."""
        return spread(lines, keys, self.row_count("order_lines"))

    def gather_by_product(
        self, lines: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Prepare lines to sum ``measures`` by product and ``group_cols``, then join the catalogue.

        Large inputs are pre-aggregated into salted partial sums, so both steps run in tasks of
        bounded size regardless of product skew. Only the named columns are guaranteed to remain.
        """
        if not estimate_partition_count(self.spark, self.row_count("order_lines")):
            return lines
        sum_cols = {name: name for name in measures}
        raw_lines = self.table("order_lines")
        partials = materialize(
            salted_partial_sums(
                lines, "product_id", group_cols, sum_cols, "line_id", raw_lines
            )
        )
        return spread(
            partials, ["product_id"], partials.count() + self.row_count("shop_products")
        )

    def has_huge_order(self) -> bool:
        """Check whether an order has too many lines for one task. Cached per set of input files."""
        return self._has_hot_key("order_lines", "order_id")

    def join_by_order(
        self, lines: DataFrame, orders: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join lines to a table with one row per order, salting if ``order_id`` is skewed."""
        if not self.has_huge_order():
            return lines.join(orders, "order_id", how)
        return salted_join(
            lines, orders, "order_id", "line_id", how, self.table("order_lines")
        )

    def with_order(self, df: DataFrame) -> DataFrame:
        """Inner-join per-order totals to the order's customer, channel, country, status and dates."""
        return df.join(self._headers(), "order_id")

    def lines_with_order(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Like :meth:`with_order`, but for order lines, which may be skewed by order."""
        joined = self.join_by_order(lines, self._headers(), how)
        return joined.select(*lines.columns, *ORDER_COLUMNS, "order_year")

    def _distinct_lines(self, df: DataFrame, by_order: bool) -> DataFrame:
        if by_order and not self.has_huge_order():
            num_partitions = estimate_partition_count(
                self.spark, self.row_count("order_lines")
            )
            df = (
                df.repartition(num_partitions, "order_id")
                if num_partitions
                else df.repartition("order_id")
            )
        else:
            df = self.spread_extract(df, "order_lines", "line_id")
        return with_net_amount(df.dropDuplicates(["order_id", "line_id"]))

    def lines(self, by_order: bool = False) -> DataFrame:
        """Return deduplicated lines with their net amount, including those with no matching order.

        Set ``by_order`` if the next step groups or joins by order. Unless ``order_id`` is
        skewed, all those steps then share one shuffle.
        """
        if self._prepared:
            return self._prepared.read(PREPARED_LINES).drop(*ORDER_COLUMNS)
        return self._distinct_lines(self.table("order_lines"), by_order)

    def sales(self, order_filter: Column | None = None) -> DataFrame:
        """Return one row per sale, with its order header columns.

        ``order_filter`` is a predicate on those columns, applied before any line is shuffled.
        """
        if self._prepared:
            sales = self._read_prepared(PREPARED_LINES).where(
                F.col("order_month").isNotNull()
            )
        else:
            raw_lines = self.table("order_lines")
            if order_filter is not None:
                raw_lines = prune_by_keys(
                    raw_lines, self._headers().where(order_filter), "order_id"
                )
            sales = self.lines_with_order(
                self._distinct_lines(raw_lines, by_order=True)
            )
        return sales if order_filter is None else sales.where(order_filter)

    def order_sales(self) -> DataFrame:
        """Return exactly one row per order that has lines, with its line totals."""
        if self._prepared:
            return self._read_prepared(PREPARED_ORDERS)
        return self.with_order(
            self.lines(by_order=True).groupBy("order_id").agg(*line_totals())
        )

    def orders_with_lines(self) -> DataFrame:
        """Return the same orders as :meth:`order_sales`, without the totals."""
        if self._prepared:
            return self.order_sales().drop("line_count", "units", "net_sales")
        return self.with_order(self.table("order_lines").select("order_id").distinct())

    def corrections(self) -> DataFrame:
        """Return deduplicated corrections, each with its net amount and its own order dates."""
        df = self.table("order_corrections").dropDuplicates(["batch_no", "line_id"])
        return with_order_dates(with_net_amount(df))

    def events(self, *columns: ColumnOrName) -> DataFrame:
        """Return deduplicated events with ``event_id`` and the given columns."""
        df = self.table("shop_events").select("event_id", *columns)
        return self.spread_extract(df, "shop_events", "event_id").distinct()

    def with_product(self, df: DataFrame, *columns: ColumnOrName) -> DataFrame:
        """Add product columns to per-product totals; null if the product is missing or unknown."""
        products = self.table("shop_products").select("product_id", *columns)
        return df.join(products, "product_id", "left")

    def lines_with_product(self, lines: DataFrame, *columns: ColumnOrName) -> DataFrame:
        """Like :meth:`with_product`, but for order lines, which may be skewed by product."""
        products = self.table("shop_products").select("product_id", *columns)
        raw_lines = self.table("order_lines")
        return join_lookup(
            lines, products, "product_id", salt_by="line_id", keys_like=raw_lines
        )

    def line_categories(self) -> DataFrame:
        """Return each line's ``order_id`` and ``category_id``, for jobs that tolerate duplicates."""
        lookups = {
            "product_id": self.table("shop_products").select(
                "product_id", "category_id"
            )
        }
        lines = join_salted_lookups(
            with_row_no(self.table("order_lines")), lookups, "row_no"
        )
        return lines.select("order_id", "category_id")

    def order_categories(self) -> DataFrame:
        """Collect each order's distinct ``categories``, with null for lines that have none.

        The array size is bounded by the catalogue's categories, however many lines an order has.
        """
        unknown = F.array_repeat(
            F.lit(None), F.bool_or(F.isnull("category_id")).cast("int")
        )
        categories = F.concat(F.collect_set("category_id"), unknown)
        return (
            self.line_categories()
            .groupBy("order_id")
            .agg(categories.alias("categories"))
        )

    def regions(self) -> DataFrame:
        """Return the lookup from ``ship_country`` to ``region_name``."""
        countries = self.table("shop_countries")
        return countries.select(
            F.col("country_code").alias("ship_country"), "region_name"
        )
