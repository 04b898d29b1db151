"""Retail reports over products, customers, addresses and orders.

Small lookup tables (categories, models) arrive from ``RetailTables`` already marked for
broadcast behind a row-count check; order headers, lines and products grow with the data and are
joined by Spark's shuffle joins. Lines of very popular products are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions import dates as D
from spendlens.functions import text as X
from spendlens.operators.ranking import top_fraction
from spendlens.operators.relational import distinct_ignoring_case, not_in, without_match
from spendlens.operators.skew import balanced_join
from spendlens.sources.wallet import MAX_BROADCAST_ROWS

# Price-band labels (low, medium, high) exactly as the source reports spell them.
PRICE_LOW, PRICE_MEDIUM, PRICE_HIGH = "thấp", "trung bình", "cao"


def retail_locations(address: DataFrame) -> DataFrame:
    """Distinct (City, StateProvince) pairs ignoring case, by state ascending then city descending."""
    pairs = distinct_ignoring_case(address, ["City", "StateProvince"])
    return pairs.orderBy(F.col("StateProvince").asc(), F.col("City").desc())


def retail_heaviest(product: DataFrame, pct: float = 10, as_of: str = "2025-01-01") -> DataFrame:
    """The heaviest ``pct`` percent of products (NULL weights last, ties by id), with the days on sale."""
    rows = product.select("ProductID", "Name", "Weight", "SellStartDate", "SellEndDate")
    top = top_fraction(rows, "Weight", "ProductID", pct, descending=True)
    days = D.days_between("SellStartDate", F.coalesce(F.col("SellEndDate"), D.ts(as_of)))
    return top.select("ProductID", "Name", "Weight", days.cast("int").alias("NumberOfSellDays"))


def retail_product_search(product: DataFrame, pattern: str = "BK-%[^T]-[0-9][0-9]",
                          colors: Sequence[str] = ("Red", "Black", "White"), sizes: Sequence[str] = ("S", "M"),
                          require_both: bool = False) -> DataFrame:
    """Products whose number matches ``pattern`` and whose colour or size (or both) is listed."""
    color_ok = X.ci_isin("Color", colors)
    size_ok = X.ci_isin("Size", sizes)
    either = (color_ok & size_ok) if require_both else (color_ok | size_ok)
    cond = X.like("ProductNumber", pattern) & F.coalesce(either, F.lit(False))
    return product.filter(cond).select("ProductID", "ProductNumber", "Name", "Color", "Size")


def retail_never_ordered(product: DataFrame, detail: DataFrame, min_number_length: int = 8) -> DataFrame:
    """HL or Mountain products with long numbers that appear in no order line (``NOT IN`` rules)."""
    cond = (X.like("Name", "%HL%") | X.like("Name", "%mountain%")) & (F.length("ProductNumber") >= min_number_length)
    candidates = product.filter(cond).select("ProductID", "ProductNumber", "Name", "ListPrice")
    return not_in(candidates, "ProductID", detail, "ProductID")


def retail_call_sheet(customer: DataFrame) -> DataFrame:
    """Salesperson login after the backslash, a greeting of title and first name, and the phone."""
    return customer.select(
        "CustomerID",
        X.text_after("SalesPerson", "\\").alias("SalesPerson"),
        X.concat_text("Title", F.lit(" "), "FirstName").alias("CustomerName"),
        "Phone")


def retail_customer_labels(customer: DataFrame) -> DataFrame:
    """``id name`` company labels and full names with the optional middle name."""
    return customer.select(
        "CustomerID",
        X.concat_text("CustomerID", F.lit(" "), "CompanyName").alias("CustomerCompanies"),
        X.concat_skip(" ", "FirstName", "MiddleName", "LastName").alias("CustomerFullName"))


def retail_date_labels(customer: DataFrame) -> DataFrame:
    """Modification times as default date text and as ``yyyy.MM.dd``."""
    return customer.select(
        "CustomerID", "ModifiedDate",
        D.default_text("ModifiedDate").alias("new_date"),
        D.format_style("ModifiedDate", 102).alias("new_date_102"),
        X.concat_text("CustomerID", F.lit(" "), "LastName").alias("customer_name"))


def retail_date_parts(product: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Calendar parts and week of each sell-start date, a shifted run time and years since."""
    run = D.ts(as_of)
    return product.select(
        "ProductID", "SellStartDate",
        F.year("SellStartDate").cast("int").alias("start_year"),
        F.month("SellStartDate").cast("int").alias("start_month"),
        F.dayofmonth("SellStartDate").cast("int").alias("start_day"),
        D.week_of_year("SellStartDate").alias("start_week"),
        D.add_hours(run, 7).alias("as_of_plus_7h"),
        D.years_between("SellStartDate", run).alias("years_since"))


def retail_string_parts(customer: DataFrame) -> DataFrame:
    """Length, left and right parts, position of b, a substring and a Bike-to-Car replacement."""
    name = F.col("CompanyName")
    return customer.select(
        "CustomerID", "CompanyName",
        X.text_length(name).alias("name_length"),
        X.left(name, 6).alias("l_6"),
        X.right(name, 6).alias("r_6"),
        X.char_index("b", name).alias("b_index"),
        X.substring(name, 3, 4).alias("sub_string"),
        X.replace_ci(name, "Bike", "Car").alias("replace_string"))


def retail_order_labels(header: DataFrame) -> DataFrame:
    """``number(revision)`` order labels and ``yyyy.MM.dd`` order dates."""
    return header.select(
        "SalesOrderID",
        X.concat_text("SalesOrderNumber", F.lit("("), "RevisionNumber", F.lit(")")).alias("SalesOrderNumber"),
        D.format_style("OrderDate", 102).alias("OrderDate"))


def retail_primary_contact(customer: DataFrame) -> DataFrame:
    """The email address, otherwise the phone."""
    return customer.select("CustomerID", F.coalesce("EmailAddress", "Phone").alias("PrimaryContact"))


def retail_no_address(customer: DataFrame, address: DataFrame) -> DataFrame:
    """Contact details of customers that no address row links to."""
    lonely = without_match(customer, "CustomerID", address, "CustomerID")
    return lonely.select(
        "CustomerID", "CompanyName",
        X.concat_text(F.lit(" "), "FirstName", F.lit(" "), "LastName").alias("ContactNames"),
        "Phone")


def retail_fill_defaults(product: DataFrame, name_pattern: str = "%mountain%", start: str = "2005-07-01",
                         end: str = "2007-07-01") -> DataFrame:
    """Products by name and sell-start window (both ends included), NULL size as 'None' and
    NULL weight as 0."""
    cond = X.like("Name", name_pattern) & F.col("SellStartDate").between(D.ts(start), D.ts(end))
    return product.filter(cond).select(
        "ProductID", "Name", "SellStartDate",
        F.coalesce(F.col("Size"), F.lit("None")).alias("Size"),
        F.coalesce(F.col("Weight"), F.lit(0).cast("decimal(8,2)")).alias("Weight"))


def retail_margin(product: DataFrame) -> DataFrame:
    """List price less standard cost, exact at four decimals."""
    profit = (F.col("ListPrice") - F.col("StandardCost")).cast("decimal(20,4)")
    return product.select("ProductID", "Name", "StandardCost", "ListPrice", profit.alias("Profit"))


def price_band(cuts: Sequence[float] = (100, 1000)):
    """Low below the first cut, medium below the second, high otherwise."""
    low, high = cuts
    price = F.col("ListPrice")
    return F.when(price < low, F.lit(PRICE_LOW)).when(price < high, F.lit(PRICE_MEDIUM)).otherwise(F.lit(PRICE_HIGH))


def retail_price_bands(product: DataFrame, cuts: Sequence[float] = (100, 1000)) -> DataFrame:
    """Three-band and two-band price labels."""
    two = F.when(F.col("ListPrice") < cuts[0], F.lit(PRICE_LOW)).otherwise(F.lit(PRICE_HIGH))
    return product.select("ProductID", "ListPrice", price_band(cuts).alias("price_segment"),
                          two.alias("price_segment_two"))


def retail_ship_slack(header: DataFrame) -> DataFrame:
    """Due and ship dates in styles 103 and 34, status, and days shipped before the due date."""
    return header.select(
        "SalesOrderID",
        D.format_style("DueDate", 103).alias("DueDate"),
        D.format_style("ShipDate", 103).alias("ShipDate"),
        D.format_style("DueDate", 34).alias("DueDate34"),
        D.format_style("ShipDate", 34).alias("ShipDate34"),
        "Status",
        D.days_between("ShipDate", "DueDate").cast("int").alias("DoneBeforeDue"))


def retail_bulk_products(product: DataFrame, detail: DataFrame, category: DataFrame, qty: int = 2,
                         names: Sequence[str] = ("Road Frames", "Touring Frames")) -> DataFrame:
    """Products of the named categories with an order line above ``qty`` (semi joins, so a product
    appears once however many lines qualify)."""
    bulk = detail.filter(F.col("OrderQty") > qty).select("ProductID").distinct()
    frames = category.filter(X.ci_isin("Name", names)).select("ProductCategoryID")
    rows = product.join(frames, "ProductCategoryID", "left_semi").join(bulk, "ProductID", "left_semi")
    return rows.select("ProductID", "Name", "Size", "ListPrice", "ProductCategoryID")


def retail_category_products(product: DataFrame, category: DataFrame, pattern: str = "%mountain%") -> DataFrame:
    """Products whose own category name matches ``pattern`` ignoring case."""
    chosen = category.filter(X.like("Name", pattern)).select("ProductCategoryID")
    return (product.join(chosen, "ProductCategoryID", "left_semi")
            .select("ProductID", "Name", "Color", "ProductCategoryID"))


def retail_order_lines(header: DataFrame, detail: DataFrame, product: DataFrame,
                       max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Order lines with product name, order date, line total and order subtotal (inner joins).

    Popular products hold a large share of the lines: product names are broadcast while they are few, and
    beyond that the lines of popular products are spread over many tasks.
    """
    lines = detail.select("SalesOrderID", "SalesOrderDetailID", "ProductID", "LineTotal")
    heads = header.select("SalesOrderID", "OrderDate", "SubTotal")
    names = product.select("ProductID", "Name")
    named = balanced_join(lines, names, "ProductID", "inner", "SalesOrderDetailID", max_broadcast_rows)
    joined = named.join(heads, "SalesOrderID")
    return joined.select("SalesOrderID", "SalesOrderDetailID", "ProductID", "Name", "OrderDate", "LineTotal",
                         "SubTotal")


def retail_invoices(header: DataFrame, customer: DataFrame, how: str = "left") -> DataFrame:
    """Order id and total due with the customer's company name; ``how`` is 'left' or 'inner'."""
    companies = customer.select("CustomerID", "CompanyName")
    joined = header.select("SalesOrderID", "CustomerID", "TotalDue").join(companies, "CustomerID", how)
    return joined.select("SalesOrderID", "CompanyName", "TotalDue")


def retail_addresses(address: DataFrame) -> DataFrame:
    """Every stored address with its second line defaulted to 'None'."""
    return address.select("AddressID", "AddressLine1",
                          F.coalesce(F.col("AddressLine2"), F.lit("None")).alias("AddressLine2"),
                          "City", "StateProvince", "PostalCode", "CountryRegion")


def retail_model_lookup(product: DataFrame, category: DataFrame, model: DataFrame, price_pattern: str = "2443%",
                        start: str = "2006-01-01", end: str = "2006-12-31", category_pattern: str = "%bikes%",
                        model_pattern: str = "%road%") -> DataFrame:
    """Name stems (text before the first '-') of products matching price text, sell-start window,
    category and model."""
    cats = category.filter(X.like("Name", category_pattern)).select(
        "ProductCategoryID", F.col("Name").alias("CategoryName"))
    models = model.filter(X.like("Name", model_pattern)).select("ProductModelID")
    rows = product.filter(X.like_number("ListPrice", price_pattern)
                          & F.col("SellStartDate").between(D.ts(start), D.ts(end)))
    rows = rows.join(cats, "ProductCategoryID").join(models, "ProductModelID", "left_semi")
    return rows.select("ProductID", X.text_before("Name", "-").alias("Name"), "ListPrice", "CategoryName")


def retail_product_ranking(product: DataFrame, detail: DataFrame) -> DataFrame:
    """Units and sales of every product, and its rank and dense rank by units within its category.

    Ranks belong to the numbers of units sold. Different numbers add up to the total of units, so a category
    has few of them however many products it holds; they are ranked by a window and joined back.
    """
    sold = detail.groupBy("ProductID").agg(F.sum("OrderQty").alias("units_sold"), F.sum("LineTotal").cast("decimal(38,6)").alias("sales"))
    rows = product.select("ProductID", "Name", "ProductCategoryID").join(sold, "ProductID", "left").withColumns({
        "units_sold": F.coalesce("units_sold", F.lit(0).cast("long")),
        "sales": F.coalesce("sales", F.lit(0).cast("decimal(38,6)")),
        "_category": F.struct("ProductCategoryID")})
    category = W.partitionBy("_category").orderBy(F.col("units_sold").desc())
    ranks = rows.groupBy("_category", "units_sold").agg(F.count(F.lit(1)).alias("_ties"))
    ranks = ranks.select("_category", "units_sold", (F.sum("_ties").over(category) - F.col("_ties") + 1).cast("int").alias("rank"),
                         F.row_number().over(category).alias("dense_rank"))
    return rows.join(ranks, ["_category", "units_sold"]).select(
        "ProductID", "Name", "ProductCategoryID", "units_sold", "sales", "rank", "dense_rank")


def products_together(items: DataFrame, block: int = 256) -> DataFrame:
    """The number of orders that hold both ``product_a`` and ``product_b``, the smaller id first.

    ``items`` has one row per order and product. Pairs are made inside an order. An order of more than
    ``block`` products is cut into blocks by a hash of the product, and every two blocks meet in a group of
    their own, so that a huge order is spread over many tasks and each pair is still made once.
    """
    sizes = items.groupBy("SalesOrderID").agg(F.count(F.lit(1)).alias("_size"))
    blocks = F.ceil(F.col("_size") / block).cast("int")
    cut = items.join(sizes, "SalesOrderID").withColumns({"_blocks": blocks, "_own": F.pmod(F.xxhash64("ProductID"), blocks).cast("int")})
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    group = F.struct("SalesOrderID", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"))
    cut = cut.select(group.alias("_group"), "ProductID", "_own")
    a = cut.select("_group", F.col("ProductID").alias("product_a"), F.col("_own").alias("_a"))
    b = cut.select("_group", F.col("ProductID").alias("product_b"), F.col("_own").alias("_b"))
    met = (F.col("_group.low") == F.col("_group.high")) | (F.col("_a") != F.col("_b"))
    pairs = a.join(b, "_group").filter((F.col("product_a") < F.col("product_b")) & met)
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))


def retail_product_pairs(detail: DataFrame, block: int = 256) -> DataFrame:
    """How often two products share an order, and how much more often than if they were ordered independently."""
    items = detail.select("SalesOrderID", "ProductID").distinct()
    pairs = products_together(items, block)
    held = items.groupBy("ProductID").agg(F.count(F.lit(1)).alias("_orders"))
    total = items.agg(F.count_distinct("SalesOrderID").alias("_n"))
    pairs = pairs.join(held.toDF("product_a", "orders_a"), "product_a").join(held.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * F.col("_n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(total)).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
