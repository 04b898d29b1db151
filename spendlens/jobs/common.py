"""Shared pieces of the ready-made reports: the periods they slice by and the DuckDB fragments their
SQL statements reuse."""

from __future__ import annotations

from spendlens.functions.dates import period

JAN_2019 = period(2019, 1, 1)
FEB_2019 = period(2019, 2, 2)
JAN_2020 = period(2020, 1, 1)
MAR_2020 = period(2020, 3, 3)
Q1_2019 = period(2019, 1, 3)
Q1_2020 = period(2020, 1, 3)
H1_2019 = period(2019, 1, 6)
YEAR_2019 = period(2019)
YEAR_2020 = period(2020)
BOTH_YEARS = (period(2019)[0], period(2020)[1])


def fact_sql(start: str, end: str) -> str:
    """DuckDB: the fact without re-delivered rows, in the half-open range [start, end)."""
    return (f"(SELECT DISTINCT * FROM fact_transaction WHERE transaction_time >= TIMESTAMP '{start}' "
            f"AND transaction_time < TIMESTAMP '{end}')")


def pct_sql(n: str, d: str) -> str:
    """DuckDB form of the percent text: hundredths from integers, rounded half up."""
    h = f"((20000 * ({n}) + ({d})) // (2 * ({d})))"
    return f"CASE WHEN ({d}) > 0 THEN CAST({h} // 100 AS VARCHAR) || '.' || lpad(CAST({h} % 100 AS VARCHAR), 2, '0') || '%' END"


def scen_join(alias: str = "s", fact: str = "f", how: str = "JOIN") -> str:
    """DuckDB: join dim_scenario on the scenario id, ignoring case and trailing spaces."""
    return f"{how} dim_scenario {alias} ON lower(rtrim({fact}.scenario_id)) = lower(rtrim({alias}.scenario_id))"


def week_sql(t: str) -> str:
    """DuckDB: Sunday-based week number with 1 January in week 1."""
    return f"CAST((dayofyear({t}) + dayofweek(date_trunc('year', {t})) - 1) // 7 + 1 AS INTEGER)"


F_2019 = fact_sql("2019-01-01", "2020-01-01")
F_2020 = fact_sql("2020-01-01", "2021-01-01")
F_BOTH = fact_sql("2019-01-01", "2021-01-01")
F_Q1_2019 = fact_sql("2019-01-01", "2019-04-01")
F_Q1_2020 = fact_sql("2020-01-01", "2020-04-01")
F_JAN_2019 = fact_sql("2019-01-01", "2019-02-01")
F_FEB_2019 = fact_sql("2019-02-01", "2019-03-01")
F_JAN_2020 = fact_sql("2020-01-01", "2020-02-01")
F_MAR_2020 = fact_sql("2020-03-01", "2020-04-01")
SUCCESS_IDS = "(SELECT status_id FROM dim_status WHERE lower(rtrim(status_description)) = 'success')"
