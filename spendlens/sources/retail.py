"""The bike retailer's normalised order schema: products, categories, models, customers,
addresses, order headers and order lines, each read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendlens.sources.wallet import MAX_BROADCAST_ROWS, bounded_broadcast, table_path

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS, _B = T.TimestampNTZType(), T.BooleanType()
_MONEY = T.DecimalType(19, 4)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


RETAIL_SCHEMAS = {
    "product": _schema(
        ("ProductID", _L), ("Name", _S), ("ProductNumber", _S), ("Color", _S), ("Size", _S),
        ("Weight", T.DecimalType(8, 2)), ("StandardCost", _MONEY), ("ListPrice", _MONEY),
        ("ProductCategoryID", _I), ("ProductModelID", _I), ("SellStartDate", _TS), ("SellEndDate", _TS),
        ("ModifiedDate", _TS)),
    "product_category": _schema(("ProductCategoryID", _I), ("ParentProductCategoryID", _I), ("Name", _S)),
    "product_model": _schema(("ProductModelID", _I), ("Name", _S)),
    "shop_customer": _schema(
        ("CustomerID", _L), ("NameStyle", _B), ("Title", _S), ("FirstName", _S), ("MiddleName", _S),
        ("LastName", _S), ("Suffix", _S), ("CompanyName", _S), ("SalesPerson", _S), ("EmailAddress", _S),
        ("Phone", _S), ("ModifiedDate", _TS)),
    "customer_address": _schema(
        ("AddressID", _L), ("CustomerID", _L), ("AddressType", _S), ("AddressLine1", _S), ("AddressLine2", _S),
        ("City", _S), ("StateProvince", _S), ("CountryRegion", _S), ("PostalCode", _S), ("ModifiedDate", _TS)),
    "sales_order_header": _schema(
        ("SalesOrderID", _L), ("RevisionNumber", _I), ("OrderDate", _TS), ("DueDate", _TS), ("ShipDate", _TS),
        ("Status", _I), ("OnlineOrderFlag", _B), ("SalesOrderNumber", _S), ("PurchaseOrderNumber", _S),
        ("AccountNumber", _S), ("CustomerID", _L), ("ShipToAddressID", _L), ("BillToAddressID", _L),
        ("ShipMethod", _S), ("SubTotal", _MONEY), ("TaxAmt", _MONEY), ("Freight", _MONEY), ("TotalDue", _MONEY),
        ("Comment", _S)),
    "sales_order_detail": _schema(
        ("SalesOrderDetailID", _L), ("SalesOrderID", _L), ("OrderQty", _I), ("ProductID", _L),
        ("UnitPrice", _MONEY), ("UnitPriceDiscount", _MONEY), ("LineTotal", T.DecimalType(38, 6)),
        ("ModifiedDate", _TS)),
}

# Columns each table promises to fill; the first column of every table is its key.
RETAIL_REQUIRED = {
    "product": ["ListPrice", "ModifiedDate", "Name", "ProductID", "ProductNumber", "SellStartDate", "StandardCost"],
    "product_category": ["Name", "ProductCategoryID"],
    "product_model": ["Name", "ProductModelID"],
    "shop_customer": ["CustomerID", "FirstName", "LastName", "ModifiedDate", "NameStyle"],
    "customer_address": ["AddressID", "AddressLine1", "AddressType", "City", "CountryRegion", "ModifiedDate",
                         "PostalCode", "StateProvince"],
    "sales_order_header": ["AccountNumber", "CustomerID", "DueDate", "Freight", "OnlineOrderFlag", "OrderDate",
                           "RevisionNumber", "SalesOrderID", "SalesOrderNumber", "ShipMethod", "Status", "SubTotal",
                           "TaxAmt", "TotalDue"],
    "sales_order_detail": ["LineTotal", "ModifiedDate", "OrderQty", "ProductID", "SalesOrderDetailID",
                           "SalesOrderID", "UnitPrice", "UnitPriceDiscount"],
}

# References between the tables: (table, column, parent table, parent key).
RETAIL_REFERENCES = [
    ("product", "ProductCategoryID", "product_category", "ProductCategoryID"),
    ("product", "ProductModelID", "product_model", "ProductModelID"),
    ("customer_address", "CustomerID", "shop_customer", "CustomerID"),
    ("sales_order_header", "CustomerID", "shop_customer", "CustomerID"),
    ("sales_order_header", "ShipToAddressID", "customer_address", "AddressID"),
    ("sales_order_header", "BillToAddressID", "customer_address", "AddressID"),
    ("sales_order_detail", "SalesOrderID", "sales_order_header", "SalesOrderID"),
    ("sales_order_detail", "ProductID", "product", "ProductID"),
]


# Lookup tables of a fixed, small size; they are broadcast after a row-count check.
LOOKUP_TABLES = ("product_category", "product_model")


class RetailTables:
    """Named access to the retail tables stored under one base folder."""

    def __init__(self, spark: SparkSession, base: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        self.spark = spark
        self.base = base
        self.max_broadcast_rows = max_broadcast_rows

    def table(self, name: str) -> DataFrame:
        path = table_path(self.base, name)
        df = self.spark.read.schema(RETAIL_SCHEMAS[name]).parquet(path)
        if name in LOOKUP_TABLES:
            return bounded_broadcast(df, self.max_broadcast_rows)
        return df

    @property
    def product(self) -> DataFrame:
        return self.table("product")

    @property
    def category(self) -> DataFrame:
        return self.table("product_category")

    @property
    def model(self) -> DataFrame:
        return self.table("product_model")

    @property
    def customer(self) -> DataFrame:
        return self.table("shop_customer")

    @property
    def address(self) -> DataFrame:
        return self.table("customer_address")

    @property
    def header(self) -> DataFrame:
        return self.table("sales_order_header")

    @property
    def detail(self) -> DataFrame:
        return self.table("sales_order_detail")
