"""DuckDB over the test tables, for comparing queries with reference SQL."""

import duckdb


def duck(tables_dir, names):
    """A DuckDB connection with the named Parquet tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
