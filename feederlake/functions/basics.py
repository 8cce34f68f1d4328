"""Column expression helpers for CASE WHEN chains, lookups, null defaults and structs."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct, when

from feederlake.policy import ThresholdScale


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from (condition, result) pairs. Null conditions do not match."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, using SQL three-valued logic."""
    return reduce(or_, conditions)


def lookup(
    key: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up `key` in `mapping` by exact match, falling back to `default`."""
    return first_match(
        ((key == name, value) for name, value in mapping.items()), default
    )


def bucket_by_lower_bound(value: Column, scale: ThresholdScale) -> Column:
    """Return the first label in `scale` whose bound is less than or equal to `value`."""
    return first_match(
        ((value >= lower, label) for label, lower in scale.bounds.items()), scale.rest
    )


def bucket_by_upper_bound(value: Column, scale: ThresholdScale) -> Column:
    """Return the first label in `scale` whose bound is greater than or equal to `value`."""
    return first_match(
        ((value <= upper, label) for label, upper in scale.bounds.items()), scale.rest
    )


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls in `value` with `default`."""
    return coalesce(value, lit(default))


def build_struct(**fields: object) -> Column:
    """Build a struct from columns or literals, using the keywords as field names."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
