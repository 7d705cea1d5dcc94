"""Attribution of a lead to a marketing source and a contact channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.text import WHITESPACE_PATTERN, clean_text, is_clean
from funnelhouse.schemas import UTM_COLUMNS

# Source values assigned by the attribution rules.
OFFLINE = "оффлайн"
CALL = "звонок"
WEB_FORM = "заявка с сайта"
INSTAGRAM = "instagram"

# Regex patterns that trigger the rules.
_DEFAULT_DEAL_NAME = rf"\A{WHITESPACE_PATTERN}*сделка{WHITESPACE_PATTERN}*#{WHITESPACE_PATTERN}*\p{{Nd}}+{WHITESPACE_PATTERN}*\z"
_TELEPHONY_SOURCE = r"(?iu)sip|(?<![\p{L}\p{N}_])va(?![\p{L}\p{N}_])"
_INSTAGRAM_TAG = (
    rf"(?:\A|;){WHITESPACE_PATTERN}*+instagram{WHITESPACE_PATTERN}*+(?:;|\z)"
)

_EVIDENCE_COLUMNS = ["source", "tags", "name_clean", "channel", *UTM_COLUMNS]


def attribute_sources(leads: DataFrame) -> DataFrame:
    """Derive `source` and `channel` for leads whose name, fields and tags are already flattened.

    Rules, from highest to lowest precedence:

    1. an Instagram tag (source only);
    2. the row's `site_marker` in the name, tags, UTM parameters or source field;
    3. a name that mentions a call;
    4. a name that is only a deal number, as on manually entered leads (source only);
    5. the source field, lower-cased, with telephony providers mapped to a call.

    A name matching rule 3 or 4 overrides the source field, including as input to rule 2. For
    auditing, `source_rule` records the rule applied and `source_field` keeps the original value.
    """
    name = F.col("name_lowered")
    mentions_call = name.contains("по звонку") | name.contains("звонок")
    source_from_name = F.when(mentions_call, CALL).when(
        name.rlike(_DEFAULT_DEAL_NAME), OFFLINE
    )
    temp_columns = {
        "_stated_source": clean_text("source"),
        "_tags": F.lower(clean_text("tags")),
        "_from_site": name.contains(F.col("site_marker")) | _evidence_mentions_site(),
    }
    cleaned_source = F.col("_stated_source")
    tags = F.col("_tags")
    is_from_site = F.col("_from_site")
    rule = (
        F.when(tags.contains(INSTAGRAM) & tags.rlike(_INSTAGRAM_TAG), "instagram_tag")
        .when(is_from_site, "site_marker")
        .when(F.col("_by_name") == CALL, "call_name")
        .when(F.col("_by_name") == OFFLINE, "deal_number")
        .when(cleaned_source != "", "source_field")
        .otherwise("none")
    )
    source = (
        F.when(F.col("source_rule") == "instagram_tag", INSTAGRAM)
        .when(is_from_site, WEB_FORM)
        .otherwise(F.lower(F.regexp_replace(cleaned_source, _TELEPHONY_SOURCE, CALL)))
    )
    channel = (
        F.when(is_from_site, WEB_FORM)
        .when(F.col("_by_name") == CALL, CALL)
        .otherwise(F.col("channel"))
    )
    return (
        leads.withColumns(
            {"_by_name": source_from_name, "source_field": F.col("source")}
        )
        .withColumn("source", F.coalesce("_by_name", "source"))
        .withColumns(temp_columns)
        .withColumn("source_rule", rule)
        .withColumns({"source": source, "channel": channel})
        .drop("_by_name", *temp_columns)
    )


def _evidence_mentions_site() -> Column:
    """Check whether any of `_EVIDENCE_COLUMNS` contains the site marker after re-cleaning.

    A cheap pre-filter on the concatenated values skips the per-column check for most leads.
    """
    marker = F.col("site_marker")
    texts = F.array_remove(F.array(*_EVIDENCE_COLUMNS), "")
    concatenated = F.array(F.array_join(texts, " "))
    may_match = F.exists(
        concatenated, lambda text: F.lower(text).contains(marker) | ~is_clean(text)
    )
    return may_match & F.exists(
        texts, lambda text: F.lower(clean_text(text)).contains(marker)
    )
