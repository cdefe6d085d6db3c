"""Validation of source columns against the schemas that the models require."""

from pyspark.sql.types import StructType

from tillhouse.sources.schemas import SCHEMAS


class MissingColumnError(LookupError):
    """Raised when an extract lacks declared columns, which would otherwise be read as nulls."""

    def __init__(self, table: str, columns: list[str]):
        super().__init__(f"the extract of {table} lacks: {', '.join(columns)}")
        self.table = table
        self.columns = columns


def resolve_read_schema(
    table: str, source_schema: StructType, allow_missing: bool = False
) -> StructType:
    """Return the declared fields in ``source_schema`` (case-insensitive), then any new fields.

    A dropped or renamed discount column would publish list prices as revenue, so a missing column
    raises ``MissingColumnError`` unless ``allow_missing`` is set. The key is always required.
    """
    declared_schema = SCHEMAS[table]
    source_columns = {name.lower() for name in source_schema.names}
    required_columns = (
        declared_schema.names[:1] if allow_missing else declared_schema.names
    )
    if missing_columns := [
        name for name in required_columns if name not in source_columns
    ]:
        raise MissingColumnError(table, missing_columns)
    new_fields = [
        field
        for field in source_schema
        if field.name.lower() not in declared_schema.names
    ]
    return StructType(
        [
            *(field for field in declared_schema if field.name in source_columns),
            *new_fields,
        ]
    )
