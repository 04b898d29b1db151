"""Retail reports, as ``(spark, base)`` functions, with DuckDB SQL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.plans import retail as plan
from spendlens.sources.retail import RetailTables

AS_OF = "2025-01-01"
_CI = "lower(rtrim({}))"


def retail_locations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct city and state pairs, state ascending then city descending."""
    return plan.retail_locations(RetailTables(spark, base).address)


RETAIL_LOCATIONS_SQL = """
SELECT min(City) AS City, min(StateProvince) AS StateProvince FROM customer_address
GROUP BY lower(rtrim(City)), lower(rtrim(StateProvince))
"""


def retail_heaviest(spark: SparkSession, base: str) -> DataFrame:
    """The heaviest tenth of products with their days on sale."""
    return plan.retail_heaviest(RetailTables(spark, base).product, 10, AS_OF)


RETAIL_HEAVIEST_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (ORDER BY Weight DESC NULLS LAST, ProductID) AS rn, count(*) OVER () AS n
           FROM product)
SELECT ProductID, Name, Weight,
       CAST(date_diff('day', CAST(SellStartDate AS DATE), CAST(coalesce(SellEndDate, TIMESTAMP '{AS_OF}') AS DATE)) AS INTEGER)
         AS NumberOfSellDays
FROM o WHERE (rn - 1) * 100 < n * 10
"""


def retail_product_search(spark: SparkSession, base: str) -> DataFrame:
    """BK products whose colour or size is listed."""
    return plan.retail_product_search(RetailTables(spark, base).product)


RETAIL_PRODUCT_SEARCH_SQL = """
SELECT ProductID, ProductNumber, Name, Color, Size FROM product
WHERE regexp_matches(ProductNumber, '^BK-.*[^Tt]-[0-9][0-9]$')
  AND (lower(rtrim(Color)) IN ('red', 'black', 'white') OR lower(rtrim(Size)) IN ('s', 'm'))
"""


def retail_never_ordered(spark: SparkSession, base: str) -> DataFrame:
    """HL or Mountain products with long numbers in no order line."""
    r = RetailTables(spark, base)
    return plan.retail_never_ordered(r.product, r.detail)


RETAIL_NEVER_ORDERED_SQL = """
SELECT ProductID, ProductNumber, Name, ListPrice FROM product
WHERE (Name ILIKE '%HL%' OR Name ILIKE '%mountain%') AND length(rtrim(ProductNumber)) >= 8
  AND ProductID NOT IN (SELECT ProductID FROM sales_order_detail)
"""


def retail_call_sheet(spark: SparkSession, base: str) -> DataFrame:
    """Salesperson login, greeting and phone per customer."""
    return plan.retail_call_sheet(RetailTables(spark, base).customer)


RETAIL_CALL_SHEET_SQL = """
SELECT CustomerID,
       CASE WHEN strpos(SalesPerson, chr(92)) > 0 THEN substr(SalesPerson, strpos(SalesPerson, chr(92)) + 1)
            ELSE SalesPerson END AS SalesPerson,
       coalesce(Title, '') || ' ' || FirstName AS CustomerName, Phone
FROM shop_customer
"""


def retail_customer_labels(spark: SparkSession, base: str) -> DataFrame:
    """Company labels and full names."""
    return plan.retail_customer_labels(RetailTables(spark, base).customer)


RETAIL_CUSTOMER_LABELS_SQL = """
SELECT CustomerID, CAST(CustomerID AS VARCHAR) || ' ' || coalesce(CompanyName, '') AS CustomerCompanies,
       concat_ws(' ', FirstName, MiddleName, LastName) AS CustomerFullName
FROM shop_customer
"""


def retail_date_labels(spark: SparkSession, base: str) -> DataFrame:
    """Modification times as default date text and yyyy.MM.dd."""
    return plan.retail_date_labels(RetailTables(spark, base).customer)


RETAIL_DATE_LABELS_SQL = """
SELECT CustomerID, ModifiedDate,
       strftime(ModifiedDate, '%b') || ' ' || lpad(CAST(day(ModifiedDate) AS VARCHAR), 2, ' ') || ' ' ||
       strftime(ModifiedDate, '%Y') || ' ' || lpad(CAST(CASE WHEN hour(ModifiedDate) % 12 = 0 THEN 12 ELSE hour(ModifiedDate) % 12 END AS VARCHAR), 2, ' ')
       || ':' || strftime(ModifiedDate, '%M') || strftime(ModifiedDate, '%p') AS new_date,
       strftime(ModifiedDate, '%Y.%m.%d') AS new_date_102,
       CAST(CustomerID AS VARCHAR) || ' ' || LastName AS customer_name
FROM shop_customer
"""


def retail_date_parts(spark: SparkSession, base: str) -> DataFrame:
    """Calendar parts, week, shifted run time and years since each product's sell start."""
    return plan.retail_date_parts(RetailTables(spark, base).product, AS_OF + " 00:00:00")


RETAIL_DATE_PARTS_SQL = f"""
SELECT ProductID, SellStartDate, CAST(year(SellStartDate) AS INTEGER) AS start_year,
       CAST(month(SellStartDate) AS INTEGER) AS start_month, CAST(day(SellStartDate) AS INTEGER) AS start_day,
       CAST((dayofyear(SellStartDate) + dayofweek(date_trunc('year', SellStartDate)) - 1) // 7 + 1 AS INTEGER) AS start_week,
       TIMESTAMP '{AS_OF}' + INTERVAL 7 HOUR AS as_of_plus_7h,
       CAST(year(TIMESTAMP '{AS_OF}') - year(SellStartDate) AS INTEGER) AS years_since
FROM product
"""


def retail_string_parts(spark: SparkSession, base: str) -> DataFrame:
    """String parts of each customer's company name."""
    return plan.retail_string_parts(RetailTables(spark, base).customer)


RETAIL_STRING_PARTS_SQL = """
SELECT CustomerID, CompanyName, CAST(length(rtrim(CompanyName)) AS INTEGER) AS name_length,
       left(CompanyName, 6) AS l_6, right(CompanyName, 6) AS r_6,
       CAST(strpos(lower(CompanyName), 'b') AS INTEGER) AS b_index, substr(CompanyName, 3, 4) AS sub_string,
       regexp_replace(CompanyName, 'bike', 'Car', 'gi') AS replace_string
FROM shop_customer
"""


def retail_order_labels(spark: SparkSession, base: str) -> DataFrame:
    """Order labels with revision and yyyy.MM.dd order dates."""
    return plan.retail_order_labels(RetailTables(spark, base).header)


RETAIL_ORDER_LABELS_SQL = """
SELECT SalesOrderID, SalesOrderNumber || '(' || CAST(RevisionNumber AS VARCHAR) || ')' AS SalesOrderNumber,
       strftime(OrderDate, '%Y.%m.%d') AS OrderDate
FROM sales_order_header
"""


def retail_primary_contact(spark: SparkSession, base: str) -> DataFrame:
    """Email address, otherwise phone."""
    return plan.retail_primary_contact(RetailTables(spark, base).customer)


RETAIL_PRIMARY_CONTACT_SQL = "SELECT CustomerID, coalesce(EmailAddress, Phone) AS PrimaryContact FROM shop_customer"


def retail_no_address(spark: SparkSession, base: str) -> DataFrame:
    """Contacts of customers without a stored address."""
    r = RetailTables(spark, base)
    return plan.retail_no_address(r.customer, r.address)


RETAIL_NO_ADDRESS_SQL = """
SELECT CustomerID, CompanyName, ' ' || coalesce(FirstName, '') || ' ' || coalesce(LastName, '') AS ContactNames, Phone
FROM shop_customer
WHERE CustomerID NOT IN (SELECT CustomerID FROM customer_address WHERE CustomerID IS NOT NULL)
"""


def retail_fill_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Mountain products first sold mid-2005 to mid-2007 with defaults for size and weight."""
    return plan.retail_fill_defaults(RetailTables(spark, base).product)


RETAIL_FILL_DEFAULTS_SQL = """
SELECT ProductID, Name, SellStartDate, coalesce(Size, 'None') AS Size, coalesce(Weight, 0) AS Weight
FROM product
WHERE Name ILIKE '%mountain%' AND SellStartDate BETWEEN TIMESTAMP '2005-07-01' AND TIMESTAMP '2007-07-01'
"""


def retail_margin(spark: SparkSession, base: str) -> DataFrame:
    """List price less standard cost."""
    return plan.retail_margin(RetailTables(spark, base).product)


RETAIL_MARGIN_SQL = """
SELECT ProductID, Name, StandardCost, ListPrice, CAST(ListPrice - StandardCost AS DECIMAL(20, 4)) AS Profit FROM product
"""


def retail_price_bands(spark: SparkSession, base: str) -> DataFrame:
    """Low, medium and high price labels, and the two-band form."""
    return plan.retail_price_bands(RetailTables(spark, base).product)


RETAIL_PRICE_BANDS_SQL = f"""
SELECT ProductID, ListPrice,
       CASE WHEN ListPrice < 100 THEN '{plan.PRICE_LOW}' WHEN ListPrice < 1000 THEN '{plan.PRICE_MEDIUM}'
            ELSE '{plan.PRICE_HIGH}' END AS price_segment,
       CASE WHEN ListPrice < 100 THEN '{plan.PRICE_LOW}' ELSE '{plan.PRICE_HIGH}' END AS price_segment_two
FROM product
"""


def retail_ship_slack(spark: SparkSession, base: str) -> DataFrame:
    """Formatted due and ship dates with days shipped before the due date."""
    return plan.retail_ship_slack(RetailTables(spark, base).header)


RETAIL_SHIP_SLACK_SQL = """
SELECT SalesOrderID, strftime(DueDate, '%d/%m/%Y') AS DueDate, strftime(ShipDate, '%d/%m/%Y') AS ShipDate,
       strftime(DueDate, '%d-%m-%Y') AS DueDate34, strftime(ShipDate, '%d-%m-%Y') AS ShipDate34, Status,
       CAST(date_diff('day', CAST(ShipDate AS DATE), CAST(DueDate AS DATE)) AS INTEGER) AS DoneBeforeDue
FROM sales_order_header
"""


def retail_bulk_products(spark: SparkSession, base: str) -> DataFrame:
    """Road and Touring frame products ordered more than twice in one line."""
    r = RetailTables(spark, base)
    return plan.retail_bulk_products(r.product, r.detail, r.category)


RETAIL_BULK_PRODUCTS_SQL = """
SELECT ProductID, Name, Size, ListPrice, ProductCategoryID FROM product
WHERE ProductID IN (SELECT ProductID FROM sales_order_detail WHERE OrderQty > 2)
  AND ProductCategoryID IN (SELECT ProductCategoryID FROM product_category
                            WHERE lower(rtrim(Name)) IN ('road frames', 'touring frames'))
"""


def retail_category_products(spark: SparkSession, base: str) -> DataFrame:
    """Products whose own category name contains Mountain."""
    r = RetailTables(spark, base)
    return plan.retail_category_products(r.product, r.category)


RETAIL_CATEGORY_PRODUCTS_SQL = """
SELECT ProductID, Name, Color, ProductCategoryID FROM product
WHERE ProductCategoryID IN (SELECT ProductCategoryID FROM product_category WHERE Name ILIKE '%mountain%')
"""


def retail_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with product name, order date, line total and subtotal."""
    r = RetailTables(spark, base)
    return plan.retail_order_lines(r.header, r.detail, r.product)


RETAIL_ORDER_LINES_SQL = """
SELECT d.SalesOrderID, d.SalesOrderDetailID, d.ProductID, p.Name, h.OrderDate, d.LineTotal, h.SubTotal
FROM sales_order_detail d JOIN sales_order_header h ON d.SalesOrderID = h.SalesOrderID
JOIN product p ON d.ProductID = p.ProductID
"""


def retail_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Every order's id and total due with the customer's company name."""
    r = RetailTables(spark, base)
    return plan.retail_invoices(r.header, r.customer, "left")


RETAIL_INVOICES_SQL = """
SELECT h.SalesOrderID, c.CompanyName, h.TotalDue
FROM sales_order_header h LEFT JOIN shop_customer c ON h.CustomerID = c.CustomerID
"""


def retail_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Every stored address with its second line defaulted."""
    return plan.retail_addresses(RetailTables(spark, base).address)


RETAIL_ADDRESSES_SQL = """
SELECT AddressID, AddressLine1, coalesce(AddressLine2, 'None') AS AddressLine2, City, StateProvince, PostalCode,
       CountryRegion
FROM customer_address
"""


def retail_model_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Name stems of 2006 Road-model bikes priced 2443..."""
    r = RetailTables(spark, base)
    return plan.retail_model_lookup(r.product, r.category, r.model)


RETAIL_MODEL_LOOKUP_SQL = """
SELECT p.ProductID, split_part(p.Name, '-', 1) AS Name, p.ListPrice, c.Name AS CategoryName
FROM product p JOIN product_category c ON p.ProductCategoryID = c.ProductCategoryID
JOIN product_model m ON p.ProductModelID = m.ProductModelID
WHERE CAST(p.ListPrice AS VARCHAR) LIKE '2443%'
  AND p.SellStartDate BETWEEN TIMESTAMP '2006-01-01' AND TIMESTAMP '2006-12-31'
  AND c.Name ILIKE '%bikes%' AND m.Name ILIKE '%road%'
"""


def retail_product_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Every product with its units sold and its rank within its category, with and without gaps."""
    r = RetailTables(spark, base)
    return plan.retail_product_ranking(r.product, r.detail)


RETAIL_PRODUCT_RANKING_SQL = """
WITH s AS (SELECT p.ProductID, any_value(p.Name) AS Name, any_value(p.ProductCategoryID) AS ProductCategoryID,
                  CAST(coalesce(sum(d.OrderQty), 0) AS BIGINT) AS units_sold, coalesce(sum(d.LineTotal), 0) AS sales
           FROM product p LEFT JOIN sales_order_detail d ON p.ProductID = d.ProductID GROUP BY p.ProductID)
SELECT ProductID, Name, ProductCategoryID, units_sold, sales, rank() OVER w AS rank, dense_rank() OVER w AS dense_rank
FROM s WINDOW w AS (PARTITION BY ProductCategoryID ORDER BY units_sold DESC)
"""


def retail_product_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Products bought together: orders with both, with each, and the lift over chance."""
    return plan.retail_product_pairs(RetailTables(spark, base).detail)


RETAIL_PRODUCT_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT SalesOrderID AS o, ProductID AS p FROM sales_order_detail),
c AS (SELECT p, count(*) AS orders FROM i GROUP BY p),
t AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS n FROM i a JOIN i b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, n AS orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(n AS DOUBLE) * (SELECT count(DISTINCT o) FROM i) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM t JOIN c a ON a.p = product_a JOIN c b ON b.p = product_b
"""
