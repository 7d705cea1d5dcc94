"""Validate the tenant identifiers (stamps) that a JSON record may already contain."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.numbers import whole_number

TENANT_STAMP_KEYS = ("client_id", "client_slug")


def is_tenant_mismatch(
    id_member: Column, slug_member: Column, client_id: Column, client_slug: Column
) -> Column:
    """Whether a JSON record already names another tenant; each stamp is a `kind` and a `text`.

    The test is strict: only a missing or null stamp, the id as a number and the exact slug pass.
    """
    parsed_id = F.when(id_member["kind"] == "number", whole_number(id_member["text"]))
    parsed_slug = F.when(slug_member["kind"] == "string", slug_member["text"])
    id_mismatch = F.isnotnull(id_member["text"]) & ~F.equal_null(parsed_id, client_id)
    return id_mismatch | (
        F.isnotnull(slug_member["text"]) & ~F.equal_null(parsed_slug, client_slug)
    )
