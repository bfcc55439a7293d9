"""Input table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

KM_TYPE = "decimal(7,3)"
CAPACITY_TYPE = "decimal(4,0)"
TARIFF_TYPE = "decimal(9,4)"
PRICE_TYPE = "decimal(16,2)"

TRIP_COLUMNS = ("route", "service_date", "reason", "direction", "planned_start", "duty")

_INCIDENT_DETAILS_SCHEMA = {
    "column_num": "string",
    "event": "string",
    "reason_event": "string",
    "responsible_department": "string",
    "potential_damage": "decimal(18,4)",
    "recorded_at": "timestamp_ntz",
}

INPUT_SCHEMAS: dict[str, Schema] = {
    "trips": {**dict.fromkeys(TRIP_COLUMNS, "string"), "exported_at": "timestamp_ntz"},
    "route_distances": {
        "src_order": "bigint",
        "route": "string",
        "effective_date": "date",
        "km_forward": KM_TYPE,
        "km_reverse": KM_TYPE,
    },
    "route_capacity": {
        "src_order": "bigint",
        "route": "string",
        "capacity": CAPACITY_TYPE,
    },
    # Followed by one TARIFF_TYPE column per tariff period.
    "route_tariffs": {"route": "string"},
    "route_allocations": {
        "src_order": "bigint",
        "route": "string",
        "alloc_date": "date",
        "duties": "array<string>",
        "column_label": "string",
        "site": "string",
    },
    "forecast_incidents": {
        "id": "bigint",
        "date_event": "date",
        "route": "string",
        "type_event": "string",
        **_INCIDENT_DETAILS_SCHEMA,
    },
    "confirmed_acts": {
        "id": "bigint",
        "date_event": "date",
        "add_info": "string",
        **_INCIDENT_DETAILS_SCHEMA,
    },
    "forecast_prices": {"cds_id": "bigint", "flight_price": PRICE_TYPE},
    "act_prices": {"acts_id": "bigint", "flight_price": PRICE_TYPE},
    "inbox_files": {
        "file_id": "bigint",
        "file_path": "string",
        "file_kind": "string",
        "report_day": "date",
        "exported_at": "timestamp_ntz",
        "body": "binary",
    },
    "column_sites": {"column_num": "string", "site": "string"},
    "event_codes": {
        "event": "string",
        "department": "string",
        "non_penalty": "boolean",
    },
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def _is_compatible_type(actual: str, expected: str) -> bool:
    """Check whether a type is an accepted variant of the expected one, such as another precision.

    Many writers cannot store `timestamp_ntz`, so `timestamp` is read in the session time zone.
    """
    if actual.startswith("decimal") and expected.startswith("decimal"):
        return actual.partition(",")[2] == expected.partition(",")[2]
    return (actual, expected) in {("int", "bigint"), ("timestamp", "timestamp_ntz")}


def require_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Conform `df` to the schema, or raise SchemaError listing each missing or mistyped column."""
    actual_types = dict(df.dtypes)
    errors = []
    for name, expected in schema.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] != expected and not _is_compatible_type(
            actual_types[name], expected
        ):
            errors.append(f"{name} is {actual_types[name]}, not {expected}")
    if errors:
        raise SchemaError(f"table {table_name}: " + "; ".join(errors))
    return df if df.dtypes == list(schema.items()) else conform_to_schema(df, schema)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this last, so that all arithmetic uses decimals."""
    return conform_to_schema(
        df,
        {
            name: "double" if dtype.startswith("decimal") else dtype
            for name, dtype in df.dtypes
        },
    )
