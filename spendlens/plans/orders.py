"""Reports that follow the shop's orders: audit, profit, recommendations, and who the customers are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.text import ci
from spendlens.operators.linking import linked_groups
from spendlens.operators.partners import best_partners
from spendlens.operators.skew import balanced_join, salted_join
from spendlens.operators.star import one_spelling
from spendlens.plans.retail import products_together


def retail_order_audit(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Orders without header or lines, with a wrong line, or whose amounts differ by a cent or more after rounding.

    A line's expected total has more decimals than a Spark product keeps, so lines are compared in whole
    units of 10^-8.
    """
    whole = lambda c, digits: (c * F.lit(10 ** digits)).cast("decimal(38,0)")
    expected = whole(F.col("UnitPrice"), 4) * whole(1 - F.col("UnitPriceDiscount"), 4) * F.col("OrderQty")
    wrong = F.abs(whole(F.col("LineTotal"), 8) - expected) >= 500_000
    lines = detail.groupBy("SalesOrderID").agg(
        F.count(F.lit(1)).alias("line_count"), F.count(F.when(wrong, 1)).alias("wrong_lines"), F.sum("LineTotal").alias("_lines"))
    heads = header.select("SalesOrderID", "SubTotal", (F.col("TotalDue") - F.col("SubTotal") - F.col("TaxAmt") - F.col("Freight")).alias("_total"))
    zero = F.lit(0).cast("long")
    orders = heads.join(lines, "SalesOrderID", "full").select(
        "SalesOrderID", F.coalesce("line_count", zero).alias("line_count"), F.coalesce("wrong_lines", zero).alias("wrong_lines"),
        F.round(F.col("SubTotal") - F.coalesce("_lines", F.lit(0).cast("decimal(38,6)")), 2).cast("decimal(38,2)").alias("subtotal_gap"),
        F.round("_total", 2).cast("decimal(38,2)").alias("total_gap"))
    balanced = (F.col("line_count") > 0) & (F.col("wrong_lines") == 0) & (F.col("subtotal_gap") == 0) & (F.col("total_gap") == 0)
    return orders.filter(~F.coalesce(balanced, F.lit(False)))


def retail_profit_monthly(header: DataFrame, detail: DataFrame, product: DataFrame, category: DataFrame, address: DataFrame) -> DataFrame:
    """Orders, units, revenue, cost and profit per month, main category and country the goods went to.

    Lines are added up per order and category before they meet headers and addresses. Unknown products,
    orders and addresses keep their lines, under NULL labels.
    """
    named = one_spelling(category, "Name")
    mains = named.select(F.col("ProductCategoryID").alias("ParentProductCategoryID"), F.col("Name").alias("_main"))
    label = F.when(F.col("ParentProductCategoryID").isNull(), F.col("Name")).otherwise(F.col("_main"))
    labels = named.join(mains, "ParentProductCategoryID", "left").select("ProductCategoryID", label.alias("category"))
    goods = product.select("ProductID", "ProductCategoryID", "StandardCost").join(F.broadcast(labels), "ProductCategoryID", "left")
    lines = detail.select("SalesOrderID", "SalesOrderDetailID", "ProductID", "OrderQty", "LineTotal")
    lines = balanced_join(lines, goods.select("ProductID", "StandardCost", "category"), "ProductID", "left", "SalesOrderDetailID")
    cost = F.coalesce(F.col("OrderQty") * F.col("StandardCost"), F.lit(0).cast("decimal(30,4)"))
    orders = lines.groupBy("SalesOrderID", "category").agg(
        F.sum("OrderQty").alias("units"), F.sum("LineTotal").alias("revenue"), F.sum(cost).alias("cost"))
    heads = header.select("SalesOrderID", "ShipToAddressID", F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month"))
    places = address.select(F.col("AddressID").alias("ShipToAddressID"), ci("CountryRegion").alias("_country"))
    placed = balanced_join(orders.join(heads, "SalesOrderID", "left"), places, "ShipToAddressID", "left", "SalesOrderID")
    # An order has one row per category here, and one date and country.
    months = placed.groupBy("year", "month", "category", "_country").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"), F.sum("cost").cast("decimal(38,6)").alias("cost"))
    countries = address.groupBy(ci("CountryRegion").alias("_country")).agg(F.min("CountryRegion").alias("country"))
    return months.join(countries, "_country", "left").select(
        "year", "month", "category", "country", "orders", "units", "revenue", "cost",
        (F.col("revenue") - F.col("cost")).cast("decimal(38,6)").alias("profit"))


def retail_recommendations(header: DataFrame, detail: DataFrame, product: DataFrame, places: int = 5) -> DataFrame:
    """The products on sale that share most orders with what a customer bought, and that the customer has not.

    A product's score is the number of orders it shares with each product bought, added up.
    """
    items = detail.select("SalesOrderID", "ProductID").distinct()
    bought = items.join(header.select("SalesOrderID", "CustomerID"), "SalesOrderID").select("CustomerID", "ProductID").distinct()
    pairs = products_together(items)
    both = pairs.select(F.col("product_a").alias("item"), F.col("product_b").alias("other"), F.col("orders_together").alias("weight")).union(
        pairs.select("product_b", "product_a", "orders_together"))
    on_sale = product.filter(F.col("SellEndDate").isNull()).select(F.col("ProductID").alias("other"))
    best = best_partners(bought.toDF("owner", "item"), both.join(on_sale, "other", "left_semi"), places)
    return best.select(F.col("owner").alias("CustomerID"), "place", F.col("item").alias("ProductID"), "score")


def retail_customer_identity(customer: DataFrame) -> DataFrame:
    """One id for all customer records that share an email, or a phone and last name, directly or through others.

    Text compares ignoring case and trailing spaces; a missing or blank email or phone links nothing. Every
    record is linked to the smallest one with the same contact, so a contact that many share makes no pairs.
    """
    kinds = {"email": ("EmailAddress", F.lit("")), "phone": ("Phone", ci("LastName"))}
    contacts = F.array(*[F.struct(F.lit(kind).alias("kind"), ci(c).alias("value"), name.alias("name")) for kind, (c, name) in kinds.items()])
    keyed = customer.select("CustomerID", F.explode(contacts).alias("_contact")).filter("_contact.value <> '' AND _contact.name IS NOT NULL")
    first = keyed.groupBy("_contact").agg(F.min("CustomerID").alias("_first"))
    links = salted_join(keyed, first, "_contact", "inner", "CustomerID").select(F.col("CustomerID").alias("a"), F.col("_first").alias("b"))
    people = customer.select("CustomerID").join(linked_groups(links).toDF("CustomerID", "_root"), "CustomerID", "left")
    people = people.select("CustomerID", F.coalesce("_root", "CustomerID").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("records"))
    return salted_join(people, sizes, "person_id", "inner", "CustomerID").select("CustomerID", "person_id", "records")
