"""Catalog views that expose the current rows of an output folder's tables to SQL.

Each view is registered in the session catalog and reads an external table ``<name>_parts``, which has one
partition per part. It selects the current rows from the committed parts. Parts are immutable and views are
redefined atomically, so readers always see a complete commit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from firmfold.errors import InputError
from firmfold.functions.literals import sql_name

# Parts use Hive-style partition paths, so Spark infers each row's part. Part names sort in write order.
PARTITION_COLUMN = "written"

_LOCATION_PROPERTY = "firmfold.location"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class NamedTable:
    """A table stored at ``location`` and exposed under a catalog ``name`` such as 'profiles' or 'research.profiles'."""

    spark: SparkSession
    name: str
    location: str

    @property
    def view(self) -> str:
        """The view name as a quoted SQL identifier."""
        return ".".join(map(sql_name, self.name.split(".")))

    @property
    def _parts_table(self) -> str:
        return ".".join(map(sql_name, f"{self.name}_parts".split(".")))

    def require_free(self) -> None:
        """Raise ``InputError`` if the view name or parts table name is already used by another table."""
        for name in (self.view, self._parts_table):
            if self.spark.catalog.tableExists(name):
                property_rows = self.spark.sql(
                    f"SHOW TBLPROPERTIES {name} ('{_LOCATION_PROPERTY}')"
                ).collect()
                if [row.value for row in property_rows] != [
                    self.location.encode().hex()
                ]:
                    raise InputError(f"the name {name} is taken by another table")

    def show(
        self,
        schema: StructType,
        parts: Sequence[str],
        keys: Sequence[str],
        has_timestamps: bool,
    ) -> None:
        """Create or update the view to select the current rows of ``parts``, which must be ordered oldest first."""
        self.require_free()
        run_sql = self.spark.sql
        tbl_properties = (
            f"TBLPROPERTIES ('{_LOCATION_PROPERTY}' = '{self.location.encode().hex()}')"
        )
        run_sql(
            f"CREATE TABLE IF NOT EXISTS {self._parts_table} ({schema.toDDL()}, {PARTITION_COLUMN} STRING) USING parquet"
            f" PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {_quote_literal(self.location)} {tbl_properties}"
        )
        if parts:
            partitions = " ".join(
                f"PARTITION ({PARTITION_COLUMN} = '{part}')" for part in parts
            )
            run_sql(f"ALTER TABLE {self._parts_table} ADD IF NOT EXISTS {partitions}")
        query = self._current_rows(schema.names, parts, keys, has_timestamps)
        if self.spark.catalog.tableExists(self.view):
            run_sql(f"ALTER VIEW {self.view} AS {query}")
        else:
            run_sql(f"CREATE VIEW {self.view} {tbl_properties} AS {query}")

    def _current_rows(
        self,
        columns: Sequence[str],
        parts: Sequence[str],
        keys: Sequence[str],
        has_timestamps: bool,
    ) -> str:
        """Build the view query. Only keys in later parts are ranked; the remaining rows, usually most, skip the window."""

        def select_parts(part_ids: Sequence[str]) -> str:
            return f"(SELECT * FROM {self._parts_table} WHERE {PARTITION_COLUMN} IN ({', '.join(map(_quote_literal, part_ids)) or 'NULL'}))"

        columns_sql = ", ".join(map(sql_name, columns))
        keys_sql = ", ".join(map(sql_name, keys))
        if not keys or len(parts) < 2:
            return f"SELECT {columns_sql} FROM {select_parts(parts)}"
        min_created_at_sql = (
            f"min(created_at) OVER (PARTITION BY {keys_sql}) AS created_at"
        )
        projection_sql = ", ".join(
            (
                min_created_at_sql
                if has_timestamps and name == "created_at"
                else sql_name(name)
            )
            for name in columns
        )
        order_by_sql = (
            f"updated_at DESC, {PARTITION_COLUMN} DESC"
            if has_timestamps
            else f"{PARTITION_COLUMN} DESC"
        )
        return f"""
            SELECT {columns_sql} FROM {select_parts(parts[:1])} ANTI JOIN {select_parts(parts[1:])} USING ({keys_sql})
            UNION ALL
            SELECT {columns_sql} FROM (
                SELECT {projection_sql}, rank() OVER (PARTITION BY {keys_sql} ORDER BY {order_by_sql}) AS _age
                FROM {select_parts(parts)} SEMI JOIN {select_parts(parts[1:])} USING ({keys_sql})
            ) WHERE _age = 1"""
