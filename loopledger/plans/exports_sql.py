"""DuckDB SQL reference query for the source table manifest. Expects views named after the tables."""

from loopledger.sources.tables import SourceTables

SOURCE_MANIFEST = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
           counts[3] AS distinct_count
    FROM (
        UNPIVOT (SELECT [count(1), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE counts
    )
    """ for table in SourceTables.names())
