"""Pivot a lead's custom fields array into contact and campaign columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.contacts import normalize_phone
from funnelhouse.functions.text import clean_text, null_to_empty
from funnelhouse.schemas import UTM_COLUMNS

PIVOTED_COLUMNS = ["phone", "email", "source", *UTM_COLUMNS]


def cleaned_fields() -> Column:
    """Return non-null custom fields with uppercase `code`, lowercase `name`, non-empty `values`."""
    return F.transform(
        _normalize_field_names(F.array_compact("custom_fields_values")),
        lambda field: field.withField("values", _cleaned_values(field)),
    )


def pivot_custom_fields(leads: DataFrame) -> DataFrame:
    """Add `phone`, `email`, `source` and the five UTM columns, defaulting to ''.

    Each column takes the first non-empty matching field. Phone and email match on field code and
    consume the field; a phone field without digits is also consumed if it precedes the first valid
    number. Source and UTM columns match on name among the remaining fields.

    All columns are extracted in a single pass over the fields. Values that match no column, such as
    long notes, are not cleaned.
    """
    fields = F.transform(
        F.filter(
            _normalize_field_names(F.col("custom_fields_values")), _is_candidate_field
        ),
        lambda field: F.struct(
            field["code"].alias("code"),
            field["name"].alias("name"),
            F.array_join(_cleaned_values(field), "; ").alias("value"),
        ),
    )
    initial = F.struct(
        *(F.lit(None).cast("string").alias(name) for name in PIVOTED_COLUMNS)
    )
    pivoted = leads.withColumn("_found", F.aggregate(fields, initial, _merge_field))
    values = (null_to_empty(f"_found.{name}").alias(name) for name in PIVOTED_COLUMNS)
    return pivoted.select(*leads.columns, *values)


def phone_values(leads: DataFrame) -> DataFrame:
    """Explode phone fields into normalized values with 1-based field and value positions."""
    fields = leads.select(
        "record_id", F.posexplode("custom_fields_values").alias("place", "field")
    )
    values = fields.where("upper(field.field_code) = 'PHONE'").select(
        "record_id",
        F.expr("place + 1 AS field_no"),
        F.posexplode("field.values.value").alias("place", "value"),
    )
    return values.where("value IS NOT NULL").select(
        "record_id",
        "field_no",
        F.expr("place + 1 AS value_no"),
        normalize_phone(clean_text("value")).alias("phone"),
    )


def _normalize_field_names(fields: Column) -> Column:
    return F.transform(
        fields,
        lambda field: F.struct(
            F.upper(null_to_empty(field["field_code"])).alias("code"),
            F.lower(clean_text(field["field_name"])).alias("name"),
            field["values"].alias("values"),
        ),
    )


def _cleaned_values(field: Column) -> Column:
    values = F.transform(field["values"], lambda entry: clean_text(entry["value"]))
    return F.array_remove(F.coalesce(values, F.array()), "")


def _is_source_field(field: Column) -> Column:
    return field["name"].contains("источник") | (field["name"] == "source")


def _is_candidate_field(field: Column) -> Column:
    is_contact = field["code"].isin("PHONE", "EMAIL")
    return is_contact | field["name"].contains("utm_") | _is_source_field(field)


def _merge_field(found: Column, field: Column) -> Column:
    """Merge one field into the `found` accumulator, where null marks a column not yet set."""
    value = field["value"]
    phone = F.get(F.array_remove(F.array(normalize_phone(clean_text(value))), ""), 0)
    name_matches = {
        "source": F.coalesce(found["source"], F.when(_is_source_field(field), value))
    }
    # A field whose name matches several UTM columns populates only the first unset one.
    is_unused = F.lit(True)
    for utm_column in UTM_COLUMNS:
        can_fill = F.isnull(found[utm_column]) & field["name"].contains(utm_column)
        name_matches[utm_column] = F.when(can_fill & is_unused, value).otherwise(
            found[utm_column]
        )
        is_unused &= ~can_fill

    def with_values(**updates: Column) -> Column:
        return F.struct(
            *(updates.get(name, found[name]).alias(name) for name in PIVOTED_COLUMNS)
        )

    return (
        F.when(value == "", found)
        .when(
            (field["code"] == "PHONE") & F.isnull(found["phone"]),
            with_values(phone=phone),
        )
        .when(
            (field["code"] == "EMAIL") & F.isnull(found["email"]),
            with_values(email=value),
        )
        .otherwise(with_values(**name_matches))
    )
