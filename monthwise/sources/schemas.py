"""Input table schemas and schema validation for stored files."""

from pyspark.sql.types import StructType

# Embedding dimensions of the text encoder and the sequence encoders.
DIALOG_DIM = 768
SEQUENCE_DIM = 256

# Sender and receiver attributes of a payment, in category and subcategory pairs.
PARTY_CODES = (
    "src_type11",
    "src_type12",
    "dst_type11",
    "dst_type12",
    "src_type21",
    "src_type22",
    "src_type31",
    "src_type32",
)
TRANSACTION_CODES = ("event_type", "event_subtype", "currency", *PARTY_CODES)
TARGETS = ("target_1", "target_2", "target_3", "target_4")

_EVENT_COLUMNS = {"client_id": "string", "event_time": "timestamp_ntz"}
_CLIENT_MONTH_COLUMNS = {"client_id": "string", "report_next_end": "string"}
_LABEL_COLUMNS = {
    "client_id": "string",
    "mon": "string",
    **dict.fromkeys(TARGETS, "bigint"),
}

SCHEMAS: dict[str, dict[str, str]] = {
    "geo_events": {
        **_EVENT_COLUMNS,
        "geohash_4": "bigint",
        "geohash_5": "bigint",
        "geohash_6": "bigint",
    },
    "trx_events": {
        **_EVENT_COLUMNS,
        "amount": "double",
        "event_type": "bigint",
        "event_subtype": "bigint",
        "currency": "double",
        **dict.fromkeys(PARTY_CODES, "double"),
    },
    "dialogs": {**_EVENT_COLUMNS, "embedding": "array<float>"},
    "seq_embeddings": {
        **_CLIENT_MONTH_COLUMNS,
        "emb_kind": "string",
        "emb_trx": "array<float>",
    },
    "train_targets": _LABEL_COLUMNS,
    "test_targets": _LABEL_COLUMNS,
    "feature_requests": _CLIENT_MONTH_COLUMNS,
    "holdout_keys": {**_CLIENT_MONTH_COLUMNS, "holdout": "string"},
    "scoring_clients": {"client_id": "string"},
    "inflation": {
        "rate_year": "bigint",
        "rate_month": "bigint",
        "cumulative_inflation": "double",
    },
    "dialog_topics": {
        "topic": "string",
        "positive_text": "string",
        "negative_text": "string",
        "pos_emb": "array<float>",
        "neg_emb": "array<float>",
        "posneg_emb": "array<float>",
    },
    "search_queries": {
        "query_id": "bigint",
        "query_text": "string",
        "embedding": "array<float>",
    },
    "conversations": {"conv_id": "bigint", "turn": "bigint", "text": "string"},
}

# Stored types that the Parquet reader converts losslessly to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp_ntz": ("timestamp",),
}
# These columns are strings in raw files and dates in job outputs. Both types are accepted.
_DATE_COLUMNS = ("mon", "report_next_end")


class SchemaError(ValueError):
    """Raised when a required input column is missing or its type is incompatible with the declared type."""


def resolve_read_types(
    table: str, stored_schema: StructType, required_columns: list[str] | None = None
) -> dict[str, str]:
    """Validate a stored schema and return the read type of each required column (default: all declared columns)."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    read_types = {}
    errors = []
    for name in required_columns or SCHEMAS[table]:
        expected_type = (
            "date"
            if name in _DATE_COLUMNS and actual_types.get(name) == "date"
            else SCHEMAS[table][name]
        )
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif actual_types[name] not in (
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        ):
            errors.append(f"column {name} is {actual_types[name]}, not {expected_type}")
        read_types[name] = expected_type
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return read_types
