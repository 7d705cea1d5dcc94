"""Strict casting and validation of status and loss-reason rows that arrive as strings.

Both public functions return typed replacements for the string columns, plus `is_valid`. One invalid
row rejects the entire snapshot or file, since a tenant's dimension is overwritten in full.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.numbers import coerce_flag, strict_integer
from funnelhouse.functions.text import strip
from funnelhouse.functions.times import parse_reason_time, parse_status_time
from funnelhouse.schemas import REASON_TIME_COLUMNS, STATUS_FLAGS


def typed_status(default_time: Column) -> dict[str, Column]:
    """Cast ids and 0/1 flags; default blank `sort` to 0 and `updated_at` to `default_time`."""
    is_blank = strip("updated_at") == ""
    required = {
        "pipeline_id": strict_integer("pipeline_id"),
        "status_id": strict_integer("status_id"),
        "sort": _parse_sort_order(),
        "updated_at": F.when(is_blank, default_time).otherwise(
            parse_status_time("updated_at")
        ),
    }
    flags = {name: coerce_flag(name) for name in STATUS_FLAGS}
    return {
        **required,
        **flags,
        "is_valid": reduce(and_, map(F.isnotnull, required.values())),
    }


def typed_loss_reason() -> dict[str, Column]:
    """Cast the id, default blank `sort` to 0, and require each timestamp to be empty or valid."""
    required = {
        "loss_reason_id": strict_integer("loss_reason_id"),
        "sort": _parse_sort_order(),
    }
    timestamps = {name: parse_reason_time(name) for name in REASON_TIME_COLUMNS}
    checks = [
        *map(F.isnotnull, required.values()),
        *(
            (F.col(name) == "") | F.isnotnull(parsed)
            for name, parsed in timestamps.items()
        ),
    ]
    return {**required, **timestamps, "is_valid": reduce(and_, checks)}


def _parse_sort_order() -> Column:
    return F.when(strip("sort") == "", 0).otherwise(strict_integer("sort", "int"))
