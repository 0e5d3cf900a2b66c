"""Plain-SQL statement of a snapshot's result: the rows written per table,
which equal the rows of each source table."""

from tallyspark.plans import audit_sql

DATABASE_SNAPSHOT_SQL = audit_sql.SOURCE_ROW_COUNTS_SQL
