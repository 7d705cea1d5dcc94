"""Explicit schemas for every table and file. The library never uses schema inference."""

Schema = dict[str, str]

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

LEAD_KEY = ["client_id", "lead_id"]
FUNNEL_KEY = ["client_id", "pipeline_id"]
STATUS_KEY = ["client_id", "pipeline_id", "status_id"]
REASON_KEY = ["client_id", "loss_reason_id"]
PAGE_KEY = ["client_id", "page_id"]
SYNC_KEY = ["client_id", "entity"]

STATUS_FLAGS = ["is_final", "is_won", "is_lost"]
REASON_TIME_COLUMNS = ["created_at", "updated_at"]
UTM_COLUMNS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]
# Maps each lead timestamp column to the alias column that BI dashboards depend on.
TIME_COLUMN_ALIASES = {
    "created_at": "created_dt",
    "updated_at": "updated_dt",
    "closed_at": "closed_dt",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return a schema with only the named fields, in the order given."""
    return {name: schema[name] for name in names}


TENANTS = {
    "id": "bigint",
    "client_slug": "string",
    "client_name": "string",
    "is_enabled": "boolean",
    "timezone": "string",
    "created_at": "timestamp",
}

INTEGRATIONS = {"id": "bigint", "client_id": "bigint", "account_domain": "string"}

REPORT_FUNNELS = {
    "client_id": "bigint",
    "pipeline_id": "bigint",
    "title": "string",
    "position": "int",
}

SYNC_STATE = {
    "client_id": "bigint",
    "entity": "string",
    "watermark_updated_at": "timestamp",
    "last_success_at": "timestamp",
    "last_error": "string",
}

SYNC_RUNS = {
    "run_id": "bigint",
    "client_id": "bigint",
    "entity": "string",
    "run_at": "timestamp",
    "since_text": "string",
    "outcome": "string",
    "batch_max": "timestamp",
    "rows_loaded": "bigint",
    "error": "string",
}

STATUS_DIM = {
    "client_id": "bigint",
    "client_slug": "string",
    "pipeline_id": "bigint",
    "pipeline_name": "string",
    "status_id": "bigint",
    "status_name": "string",
    "sort": "int",
    "is_final": "int",
    "is_won": "int",
    "is_lost": "int",
    "updated_at": "timestamp",
}

LOSS_REASON_DIM = {
    "client_id": "bigint",
    "client_slug": "string",
    "loss_reason_id": "bigint",
    "loss_reason_name": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "sort": "int",
}

# A lead's scalar fields as the CRM sends them; timestamps are epoch seconds.
LEAD_SCALARS = {
    "id": "bigint",
    "name": "string",
    "account_id": "bigint",
    "pipeline_id": "bigint",
    "status_id": "bigint",
    "price": MONEY_TYPE,
    "created_at": "bigint",
    "updated_at": "bigint",
    "closed_at": "bigint",
    "responsible_user_id": "bigint",
    "created_by": "bigint",
    "updated_by": "bigint",
    "is_deleted": "boolean",
    "loss_reason_id": "bigint",
    "score": "double",
}

NESTED_LEAD = {
    **LEAD_SCALARS,
    "custom_fields_values": (
        "array<struct<field_code string, field_name string, values array<struct<value string>>>>"
    ),
    "_embedded": "struct<tags array<struct<name string>>>",
}

RAW_LEADS = {
    "record_id": "bigint",
    "client_id": "bigint",
    "fetched_at": "timestamp",
    **NESTED_LEAD,
}

FLAT_LEAD = {
    "client_id": "bigint",
    "client_slug": "string",
    **(LEAD_SCALARS | dict.fromkeys([*TIME_COLUMN_ALIASES, "is_deleted"], "string")),
    **dict.fromkeys(TIME_COLUMN_ALIASES.values(), "string"),
    **dict.fromkeys(["phone", "email", "source", *UTM_COLUMNS], "string"),
    **dict.fromkeys(["channel", "phone_from_name", "name_clean", "tags"], "string"),
}

LEAD_FACT = {
    "client_id": "bigint",
    "lead_id": "bigint",
    **dict.fromkeys([*TIME_COLUMN_ALIASES, *TIME_COLUMN_ALIASES.values()], "timestamp"),
    "status_id": "bigint",
    "pipeline_id": "bigint",
    "loss_reason_id": "bigint",
    "price": MONEY_TYPE,
    "account_id": "bigint",
    "created_by": "bigint",
    "updated_by": "bigint",
    "score": "double",
    "manager_id": "bigint",
    "is_deleted": "int",
    **dict.fromkeys(
        ["client_slug", "name", *UTM_COLUMNS, "source", "phone", "email"], "string"
    ),
    **dict.fromkeys(["channel", "phone_from_name", "name_clean"], "string"),
    "etl_loaded_at": "timestamp",
    "version": "timestamp",
}

FACT_LOG = {"load_seq": "bigint", **LEAD_FACT}

LEAD_PAGES = {
    "page_id": "bigint",
    "client_id": "bigint",
    "batch_id": "bigint",
    "page_no": "int",
    "fetched_at": "timestamp",
    "body": "string",
}

# Per-page statistics. The min and max update times are raw epoch values and are not validated.
PAGE_SUMMARY = {
    "is_broken": "boolean",
    "has_next": "boolean",
    "lead_cnt": "bigint",
    "min_updated_at": "bigint",
    "max_updated_at": "bigint",
}

# Tracks the first and last runs that read a page, whether it was within the last run's sync
# bounds, and the number of fact rows appended from it across all runs.
PAGE_LEDGER = {
    **select_fields(LEAD_PAGES, *PAGE_KEY, "fetched_at"),
    **PAGE_SUMMARY,
    "first_run_at": "timestamp",
    "last_run_at": "timestamp",
    "in_bounds": "boolean",
    "rows_appended": "bigint",
}

# The page files discovered in each landing `folder`.
PAGE_CATALOG = {
    "folder": "string",
    "path": "string",
    **select_fields(LEAD_PAGES, *PAGE_KEY, "batch_id", "page_no", "fetched_at"),
}

QUARANTINE = {
    "page_id": "bigint",
    "ordinal": "int",
    "field": "string",
    "client_id": "bigint",
    "lead_id": "bigint",
    "cause": "string",
    "raw_value": "string",
}

DICTIONARY_PAGES = {
    "response_id": "bigint",
    "client_id": "bigint",
    "kind": "string",
    "fetched_at": "timestamp",
    "body": "string",
}

STAGED_FILES = {
    "file_id": "bigint",
    "client_slug": "string",
    "kind": "string",
    "staged_at": "timestamp",
    "is_incremental": "boolean",
    "body": "string",
}

TENANT_RULES = {
    "client_id": "bigint",
    "site_marker": "string",
    "name_prefixes": "array<string>",
}

LOSS_REASON_LABELS = {
    "label_id": "bigint",
    "wording": "string",
    "theme": "string",
    "is_holdout": "boolean",
}

TABLES = {
    "tenants": TENANTS,
    "integrations": INTEGRATIONS,
    "report_funnels": REPORT_FUNNELS,
    "sync_state": SYNC_STATE,
    "sync_runs": SYNC_RUNS,
    "status_dim": STATUS_DIM,
    "loss_reason_dim": LOSS_REASON_DIM,
    "lead_facts": FACT_LOG,
    "raw_leads": RAW_LEADS,
    "lead_pages": LEAD_PAGES,
    "dictionary_pages": DICTIONARY_PAGES,
    "staged_files": STAGED_FILES,
    "tenant_rules": TENANT_RULES,
    "loss_reason_labels": LOSS_REASON_LABELS,
}
