"""Let bindings for reusing a value within an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it for reuse in `body`, including inside nested lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def let_sql(body: str, **bindings: str) -> str:
    """Build the SQL equivalent of `let`. Each of the `bindings` may reference earlier ones.

    Each value initializes an `aggregate` over an empty array, with the body as its finish function.
    Unlike `transform`, this avoids a deep copy of the result, which can be an entire table.
    """
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array(), {value}, (held, nothing) -> held, {name} -> {body})"
    return body
