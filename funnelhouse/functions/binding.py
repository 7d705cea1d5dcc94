"""Let bindings for intermediate values in an expression.

Spark inlines an expression at every reference, so chained steps would grow exponentially. Only a
lambda variable is guaranteed to be evaluated once.

The bodies are Spark SQL strings, so a large expression is parsed in a single JVM call. The Column
API would make hundreds of calls each time the expression is used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(name: str, value: Column | str, body: str) -> Column:
    """Return the SQL expression `body` with `name` bound to the column `value`."""
    return F.get(
        F.call_function("transform", F.array(value), F.expr(f"{name} -> {body}")), 0
    )


def let_sql(name: str, value: str, body: str) -> str:
    """Bind a variable like `let`, but take and return SQL strings."""
    return f"transform(array({value}), {name} -> {body})[0]"
