"""Reports that follow the shop's orders and customers, as ``(spark, base)`` functions, with DuckDB SQL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.plans import orders as plan
from spendlens.sources.retail import RetailTables


def retail_order_audit(spark: SparkSession, base: str) -> DataFrame:
    """Orders that are incomplete or do not add up to the cent."""
    r = RetailTables(spark, base)
    return plan.retail_order_audit(r.header, r.detail)


RETAIL_ORDER_AUDIT_SQL = """
WITH l AS (SELECT SalesOrderID, count(*) AS n, sum(LineTotal) AS total,
                  count(CASE WHEN abs(CAST(LineTotal AS DECIMAL(38,12)) - CAST(OrderQty * UnitPrice AS DECIMAL(20,4)) * CAST(1 - UnitPriceDiscount AS DECIMAL(9,4))) >= 0.005
                        THEN 1 END) AS wrong
           FROM sales_order_detail GROUP BY SalesOrderID),
g AS (SELECT coalesce(h.SalesOrderID, l.SalesOrderID) AS SalesOrderID, coalesce(n, 0) AS line_count, coalesce(wrong, 0) AS wrong_lines,
             CAST(round(SubTotal - coalesce(total, 0), 2) AS DECIMAL(38,2)) AS subtotal_gap,
             CAST(round(TotalDue - SubTotal - TaxAmt - Freight, 2) AS DECIMAL(38,2)) AS total_gap
      FROM sales_order_header h FULL JOIN l ON h.SalesOrderID = l.SalesOrderID)
SELECT * FROM g WHERE line_count = 0 OR wrong_lines > 0 OR subtotal_gap IS NULL OR subtotal_gap <> 0 OR total_gap <> 0
"""


def retail_profit_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, cost and profit per month, main product category and country."""
    r = RetailTables(spark, base)
    return plan.retail_profit_monthly(r.header, r.detail, r.product, r.category, r.address)


RETAIL_PROFIT_MONTHLY_SQL = """
WITH c AS (SELECT a.ProductCategoryID, CASE WHEN a.ParentProductCategoryID IS NULL THEN a.Name ELSE b.Name END AS name
           FROM product_category a LEFT JOIN product_category b ON a.ParentProductCategoryID = b.ProductCategoryID),
cn AS (SELECT lower(rtrim(Name)) AS k, min(Name) AS name FROM product_category GROUP BY 1),
an AS (SELECT lower(rtrim(CountryRegion)) AS k, min(CountryRegion) AS name FROM customer_address GROUP BY 1),
t AS (SELECT year(h.OrderDate) AS year, month(h.OrderDate) AS month, cn.name AS category, an.name AS country, d.SalesOrderID, d.OrderQty,
             d.LineTotal, coalesce(d.OrderQty * p.StandardCost, 0) AS cost
      FROM sales_order_detail d LEFT JOIN sales_order_header h ON d.SalesOrderID = h.SalesOrderID
      LEFT JOIN product p ON d.ProductID = p.ProductID LEFT JOIN c ON p.ProductCategoryID = c.ProductCategoryID
      LEFT JOIN cn ON lower(rtrim(c.name)) = cn.k LEFT JOIN customer_address a ON h.ShipToAddressID = a.AddressID
      LEFT JOIN an ON lower(rtrim(a.CountryRegion)) = an.k)
SELECT year, month, category, country, count(DISTINCT SalesOrderID) AS orders, sum(OrderQty) AS units, sum(LineTotal) AS revenue,
       sum(cost) AS cost, sum(LineTotal) - sum(cost) AS profit
FROM t GROUP BY year, month, category, country
"""


def retail_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Five products for each customer that others buy together with what the customer bought."""
    r = RetailTables(spark, base)
    return plan.retail_recommendations(r.header, r.detail, r.product, 5)


RETAIL_RECOMMENDATIONS_SQL = """
WITH i AS (SELECT DISTINCT SalesOrderID AS o, ProductID AS p FROM sales_order_detail),
t AS (SELECT a.p AS a, b.p AS b, count(*) AS n FROM i a JOIN i b ON a.o = b.o AND a.p <> b.p GROUP BY 1, 2),
c AS (SELECT DISTINCT h.CustomerID AS c, i.p FROM i JOIN sales_order_header h ON i.o = h.SalesOrderID),
s AS (SELECT c.c, t.b AS p, sum(t.n) AS score FROM c JOIN t ON c.p = t.a JOIN product x ON t.b = x.ProductID AND x.SellEndDate IS NULL GROUP BY 1, 2),
r AS (SELECT s.*, row_number() OVER (PARTITION BY s.c ORDER BY score DESC, s.p) AS place FROM s ANTI JOIN c ON s.c = c.c AND s.p = c.p)
SELECT c AS CustomerID, place, p AS ProductID, score FROM r WHERE place <= 5
"""


def retail_customer_identity(spark: SparkSession, base: str) -> DataFrame:
    """One person id for all records that share contact details."""
    return plan.retail_customer_identity(RetailTables(spark, base).customer)


RETAIL_CUSTOMER_IDENTITY_SQL = """
WITH RECURSIVE k AS (
  SELECT CustomerID AS id, 'e' || lower(rtrim(EmailAddress)) AS contact FROM shop_customer WHERE rtrim(EmailAddress) <> ''
  UNION ALL
  SELECT CustomerID, 'p' || lower(rtrim(Phone)) || chr(1) || lower(rtrim(LastName)) FROM shop_customer WHERE rtrim(Phone) <> ''),
e AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b USING (contact)),
r AS (SELECT CustomerID AS a, CustomerID AS b FROM shop_customer UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a)
SELECT a AS CustomerID, min(b) AS person_id, count(*) AS records FROM r GROUP BY a
"""
