"""Hand-worked cases of the order reports and of linked records; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from spendlens.operators.linking import linked_groups
from spendlens.plans import orders
from spendlens.sources.retail import RETAIL_SCHEMAS

DAY = dt.datetime(2020, 5, 1)


def table(spark, name, rows):
    """A retail table from dicts that name only the columns a case needs."""
    schema = RETAIL_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def line(order, product=1, total="10", qty=1, price=None, number=0):
    return {"SalesOrderDetailID": number, "SalesOrderID": order, "ProductID": product, "OrderQty": qty, "UnitPrice": Decimal(price or total),
            "UnitPriceDiscount": Decimal(0), "LineTotal": Decimal(total)}


def head(order, subtotal="10", due=None, customer=1, address=None):
    return {"SalesOrderID": order, "CustomerID": customer, "OrderDate": DAY, "ShipToAddressID": address, "SubTotal": Decimal(subtotal),
            "TaxAmt": Decimal(0), "Freight": Decimal(0), "TotalDue": Decimal(due or subtotal)}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(1, 40)],
    [(7, i) for i in range(60)] + [(100, 101), (101, 101)],
    [(random.Random(k).randrange(80), random.Random(k + 1000).randrange(80)) for k in range(55)],
    [],
], ids=["chain", "star", "random", "empty"])
def test_linked_groups(spark, links):
    parent = {}
    def root(x):
        while parent.get(x, x) != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    rows = [tuple(r) for r in linked_groups(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()]
    assert sorted(rows) == sorted((x, root(x)) for x in {x for pair in links for x in pair} if root(x) != x)


def test_identity_through_a_chain(spark):
    people = [(5, "Ann", "a@x.org", None), (8, "Lee", "A@X.ORG ", "12"), (9, "lee", None, "12 "), (10, "Kim", "  ", "12"), (11, "Lee", "", " ")]
    rows = table(spark, "shop_customer", [dict(zip(("CustomerID", "LastName", "EmailAddress", "Phone"), p)) for p in people])
    got = {r[0]: r[1:] for r in orders.retail_customer_identity(rows).collect()}
    assert got == {5: (5, 3), 8: (5, 3), 9: (5, 3), 10: (10, 1), 11: (11, 1)}


def test_audit_rounds_the_exact_gap(spark):
    heads = table(spark, "sales_order_header", [head(1), head(2), head(3), head(4, "10", "10.01"), head(6)])
    lines = table(spark, "sales_order_detail", [
        line(1, total="5.004"), line(1, total="5.004"), line(2, total="10.004"), line(4), line(5), line(6, price="9.995")])
    got = {r[0]: r[1:] for r in orders.retail_order_audit(heads, lines).collect()}
    cents = Decimal("0.01")
    assert got == {1: (2, 0, -cents, 0), 3: (0, 0, Decimal(10), 0), 4: (1, 0, 0, cents), 5: (1, 0, None, None), 6: (1, 1, 0, 0)}


def test_profit_keeps_lines_without_product_order_or_address(spark):
    category = table(spark, "product_category", [
        {"ProductCategoryID": 1, "Name": "Bikes"}, {"ProductCategoryID": 2, "ParentProductCategoryID": 1, "Name": "Road"},
        {"ProductCategoryID": 3, "ParentProductCategoryID": 99, "Name": "Lost"}])
    product = table(spark, "product", [{"ProductID": i, "ProductCategoryID": i, "StandardCost": Decimal(4)} for i in (1, 2, 3)])
    address = table(spark, "customer_address", [{"AddressID": 1, "CountryRegion": "france"}, {"AddressID": 2, "CountryRegion": "France "}])
    heads = table(spark, "sales_order_header", [head(1, address=1), head(2, address=2), head(3)])
    lines = table(spark, "sales_order_detail", [line(1, 1), line(1, 2), line(2, 2, qty=2), line(3, 3), line(4, 77)])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in orders.retail_profit_monthly(heads, lines, product, category, address).collect()}
    assert got == {(2020, 5, "Bikes", "France "): (2, 4, 30, 16, 14), (2020, 5, None, None): (1, 1, 10, 4, 6), (None,) * 4: (1, 1, 10, 0, 10)}


def test_recommendations_leave_out_what_is_owned_or_off_sale(spark):
    product = table(spark, "product", [{"ProductID": i, "SellEndDate": DAY if i == 4 else None} for i in (1, 2, 3, 4)])
    heads = table(spark, "sales_order_header", [head(i, customer=i) for i in (1, 2, 3)])
    lines = table(spark, "sales_order_detail", [line(o, p) for o, p in [(1, 1), (1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (3, 3), (9, 1), (9, 4)]])
    got = sorted(tuple(r) for r in orders.retail_recommendations(heads, lines, product).collect())
    assert got == [(1, 1, 3, 2), (2, 1, 2, 1), (3, 1, 2, 1)]
