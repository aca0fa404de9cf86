"""Load the warehouse tables into a relational database in one transaction.

Executors write each table into a staging table with Spark's JDBC writer
(``batchsize`` rows per insert batch, one connection per task), so the bulk
of the data never passes through the driver.  The driver then runs one
short transaction that empties the live tables child-first and fills them
parent-first from the staging tables, so readers see either the old or the
new contents, never a mix.  A failure before the swap leaves the live
tables untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

#: Tables in an order that foreign keys allow: referenced tables are filled first and emptied last.
LOAD_ORDER = ["dim_restaurant", "fct_inspection", "fct_violation", "quarantine"]
TRUNCATE_ORDER = ["fct_violation", "fct_inspection", "quarantine", "dim_restaurant"]


def staging_name(table: str) -> str:
    return f"{table}__staging"


def swap_statements(tables: list[str]) -> list[str]:
    """SQL of the swap transaction (the caller wraps it in BEGIN / COMMIT)."""
    ordered_out = [t for t in TRUNCATE_ORDER if t in tables]
    ordered_in = [t for t in LOAD_ORDER if t in tables]
    stmts = [f"DELETE FROM {t}" for t in ordered_out]
    stmts += [f"INSERT INTO {t} SELECT * FROM {staging_name(t)}" for t in ordered_in]
    stmts += [f"DROP TABLE {staging_name(t)}" for t in ordered_in]
    return stmts


def load_relational(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    run_transaction: Callable[[list[str]], None],
    batch_size: int = 5000,
) -> dict[str, int]:
    """Write ``tables`` to staging tables over JDBC, then swap them in.

    ``properties`` carries the JDBC user, password and driver; they are not
    logged.  ``run_transaction`` executes the given statements in a single
    database transaction (for example through a DB-API connection) and
    raises on failure.  Returns the rows written per table.
    """
    written = {}
    for name in LOAD_ORDER:
        if name not in tables:
            continue
        df = tables[name]
        props = dict(properties, batchsize=str(batch_size))
        df.write.mode("overwrite").jdbc(url, staging_name(name), properties=props)
        written[name] = df.sparkSession.read.jdbc(url, staging_name(name), properties=properties).count()
    run_transaction(swap_statements(list(written)))
    return written
