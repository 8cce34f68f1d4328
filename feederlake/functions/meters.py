"""Column expressions that classify, score and price meter readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from feederlake import policy as rules
from feederlake.functions.basics import first_match, lookup
from feederlake.functions.numeric import decimal_literal
from feederlake.policy import DEFAULT_POLICY, Policy

# Relative tolerance for a floating-point mean. Without it, summation order would determine
# whether a value exactly on a threshold counts as below it.
_MEAN_TOLERANCE = 1e-13


def nominal_voltage(meter_type: Column) -> Column:
    """Look up the nominal supply voltage for the meter type."""
    return lookup(meter_type, rules.NOMINAL_VOLTS, rules.DEFAULT_NOMINAL_VOLTS)


def _is_within_tolerance(
    volts: Column, nominal: Column, tolerance_pct: float
) -> Column:
    # Divide last to get the double nearest the exact bound, so boundary values are included.
    lower_pct = 100 - tolerance_pct
    upper_pct = 100 + tolerance_pct
    return volts.between(nominal * lower_pct / 100, nominal * upper_pct / 100)


def is_voltage_adequate(volts: Column, nominal: Column) -> Column:
    """Return whether the voltage is adequate. If not, the meter should set its voltage flag."""
    return _is_within_tolerance(
        volts, nominal, rules.VOLTAGE_CLASSES.bounds["ADEQUADA"]
    )


def voltage_class(volts: Column, nominal: Column) -> Column:
    """Derive the regulatory voltage class. A null voltage is classified as critical."""
    bounds, default = rules.VOLTAGE_CLASSES
    return first_match(
        (
            (_is_within_tolerance(volts, nominal, pct), name)
            for name, pct in bounds.items()
        ),
        default,
    )


def voltage_deviation(volts: Column, nominal: Column) -> Column:
    """Compute the absolute percentage deviation from nominal voltage, to two decimal places."""
    return F.round(F.abs(volts - nominal) / nominal * 100, 2)


def clamp_delta(delta: Column) -> dict[str, Column]:
    """Return columns that flag a negative consumption delta and clamp it to zero."""
    return {
        "is_delta_negativo": delta < 0,
        "delta_kwh_ajustado": when(delta < 0, 0.0).otherwise(delta),
    }


def anomaly_score(z_score: Column) -> Column:
    """Scale a z-score to an anomaly score capped at 100, preserving nulls."""
    z_cap = rules.ANOMALY_Z_SCORE_CAP
    return when(z_score >= z_cap, 100.0).otherwise(F.round(z_score / z_cap * 100, 1))


def fraud_score(
    consumption: Column,
    peer_mean: Column,
    ran_backwards: Column,
    flagged: Column,
    anomaly: Column,
) -> Column:
    """Sum the points for each tampering signal a reading triggers. Null signals score zero."""
    low_usage_threshold = peer_mean * (rules.LOW_USE_SHARE * (1 - _MEAN_TOLERANCE))
    signals = [
        (consumption < low_usage_threshold, rules.LOW_USE_POINTS),
        (ran_backwards, rules.NEGATIVE_DELTA_POINTS),
        (flagged, rules.METER_FLAG_POINTS),
        (anomaly >= rules.ANOMALY_BANDS.bounds["ALTA"], rules.HIGH_ANOMALY_POINTS),
    ]
    return sum(when(condition, points).otherwise(0) for condition, points in signals)


def tariff(meter_type: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Look up the price per kWh for the meter type, as a decimal."""
    prices = {name: decimal_literal(price) for name, price in policy.tariffs.items()}
    return lookup(meter_type, prices, decimal_literal(policy.mean_tariff))
