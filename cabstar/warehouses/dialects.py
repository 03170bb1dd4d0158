"""SQL dialects of the supported databases."""

from typing import NamedTuple

from cabstar.warehouses.base import SqlTable

_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
}


class Dialect(NamedTuple):
    jdbc_class: str
    any_text: str
    comparable_text: str
    units_per_character: int
    text_as_time: str
    time_as_text: str

    def column_type(self, table: SqlTable, name: str) -> str:
        if name in table.text_limits:
            return f"VARCHAR({table.text_limits[name] * self.units_per_character})"
        return {**_SQL_TYPES, "string": self.any_text}[table.schema[name]]


DIALECTS = {
    "postgresql": Dialect(
        jdbc_class="org.postgresql.Driver",
        any_text="TEXT",
        comparable_text="TEXT",
        units_per_character=1,
        text_as_time="CAST({0} AS TIMESTAMP)",
        time_as_text="TO_CHAR({0}, 'YYYY-MM-DD HH24:MI:SS.US')",
    ),
    # Derby measures strings in UTF-16 code units, and casts full timestamps via the JVM time zone.
    "derby": Dialect(
        jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
        any_text="CLOB",
        comparable_text="VARCHAR(32672)",
        units_per_character=2,
        text_as_time="TIMESTAMP(CAST({0} AS VARCHAR(32)))",
        time_as_text=(
            "CHAR(DATE({0})) || ' ' || TRIM(CHAR(HOUR({0}))) || ':' || TRIM(CHAR(MINUTE({0})))"
            " || SUBSTR(VARCHAR({0}), 17)"
        ),
    ),
}


def get_dialect(url: str) -> Dialect:
    for name, dialect in DIALECTS.items():
        if url.startswith(f"jdbc:{name}:"):
            return dialect
    raise ValueError(f"the JDBC address must be for one of: {', '.join(DIALECTS)}")


def quoted(*names: str) -> str:
    """Quote and comma-separate SQL identifiers. Unquoted, ``year`` and ``month`` are reserved."""
    return ", ".join('"' + name.replace('"', '""') + '"' for name in names)
