"""Column expressions that classify and score grid events."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from feederlake import policy as rules
from feederlake.functions.basics import first_match, lookup
from feederlake.policy import DEFAULT_POLICY, Policy, ScoreWeight
from feederlake.schemas import EMERGENCY_SWITCHING, PLANNED_SWITCHING


def is_outage() -> Column:
    """Return whether the event is an unplanned interruption counted by the regulator."""
    return col("tipo_evento").isin(*rules.OUTAGE_TYPES)


def is_failure() -> Column:
    """Return whether the event counts as a failure in the feeder health index."""
    return col("tipo_evento").isin(*rules.FAILURE_TYPES)


def is_severe() -> Column:
    """Return whether the event is severe enough to trigger a protection alarm."""
    return col("severidade").isin(*rules.HIGH_SEVERITIES)


def is_weather(
    rain_mm: Column, wind_kmh: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Return whether rain or wind exceeds its storm threshold.

    The result is null if a measurement is missing and neither threshold is exceeded.
    """
    return (rain_mm > policy.storm_rain_mm) | (wind_kmh > policy.storm_wind_kmh)


def outage_class(event_type: Column, is_storm: Column) -> Column:
    """Derive the regulatory outage class, ignoring the class entered by the operator."""
    unplanned_class = when(is_storm, "CASO_FORTUITO").otherwise("NAO_PLANEJADA")
    cases = [
        (event_type.isin(*rules.OUTAGE_TYPES), unplanned_class),
        (event_type == PLANNED_SWITCHING, "PLANEJADA"),
        (event_type == EMERGENCY_SWITCHING, "EMERGENCIAL"),
    ]
    return first_match(cases, "INFORMATIVO")


def weighted_score(metric: Column, weight: ScoreWeight) -> Column:
    """Compute the uncapped weighted score for `metric`."""
    return metric / weight.full_at * weight.points


def criticality(
    severity: Column, customers: Column, minutes: Column, age: Column
) -> Column:
    """Compute an event's criticality score, up to 100. A null metric gets its maximum points."""
    score = lookup(severity, rules.SEVERITY_POINTS, rules.DEFAULT_SEVERITY_POINTS)
    for metric, weight in (
        (customers, rules.CUSTOMERS_WEIGHT),
        (minutes, rules.DURATION_WEIGHT),
        (age, rules.AGE_WEIGHT),
    ):
        score += least(F.round(weighted_score(metric, weight), 1), lit(weight.points))
    return F.round(score, 1)
