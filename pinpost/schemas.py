"""Schemas of the tables that the jobs read and write, as ordered ``{name: type}`` mappings.

``lat`` and ``lon`` are always the queried coordinates; ``result_lat`` and ``result_lon``
are the coordinates of the matched postcode.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

POINT: Schema = {"lat": "double", "lon": "double"}

COORDINATES: Schema = {"row_id": "bigint", **POINT}

GAZETTEER: Schema = {
    "postcode": "string",
    "admin_district": "string",
    "region": "string",
    "result_lat": "double",
    "result_lon": "double",
}

RESULT: Schema = {**GAZETTEER, "estado_api": "bigint", "descripcion_estado": "string"}

ENRICHED: Schema = {**POINT, **RESULT}

NEW_RESULTS: Schema = {"row_id": "bigint", **ENRICHED, "fetched_at": "timestamp"}

STORED: Schema = {"id": "bigint", **ENRICHED, "created_at": "timestamp"}

# Maximum length, in characters, of these columns in the results table.
LENGTH_LIMITS = {"postcode": 12, "descripcion_estado": 20}

LINES: Schema = {"file_name": "string", "line_no": "bigint", "line": "string"}

ERROR_LOG: Schema = {**POINT, "error": "string", "timestamp": "double"}

CHUNK_COMMITS: Schema = {
    "chunk_id": "bigint",
    "sink": "string",
    "committed_at": "timestamp",
}

GEOLOCATIONS = "array<struct<latitude: double, longitude: double>>"

REPLY: Schema = {
    "http_status": "int",
    "retry_after": "int",
    "body": "string",
    "failure": "string",
    "detail": "string",
    "fetched_at": "timestamp",
}

SINGLE_REPLIES: Schema = {"reply_id": "bigint", "run_id": "bigint", **POINT, **REPLY}

BULK_REPLIES: Schema = {
    "reply_id": "bigint",
    "batch_id": "bigint",
    "geolocations": GEOLOCATIONS,
    **REPLY,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
