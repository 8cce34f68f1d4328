"""Thresholds, weights, prices and limits used to compute the indicators."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from feederlake.schemas import (
    FAULT,
    OUTAGE_START,
    OVERLOAD_ALARM,
    RECLOSE,
    TEMPERATURE_ALARM,
)


class ThresholdScale(NamedTuple):
    """Labels and thresholds in evaluation order; `rest` is the default for other values and null."""

    bounds: Mapping[str, float]
    rest: str


class ScoreWeight(NamedTuple):
    """A score component that contributes its maximum `points` when the metric reaches `full_at`."""

    points: int
    full_at: int


# Event types that count as regulated outages, and those that count against a feeder's health.
OUTAGE_TYPES = (OUTAGE_START, FAULT)
FAILURE_TYPES = (FAULT, OUTAGE_START, RECLOSE, OVERLOAD_ALARM, TEMPERATURE_ALARM)

# Severities that trigger a protection alarm.
HIGH_SEVERITIES = ("CRITICO", "ALTO")

# Event criticality score, 0 to 100.
SEVERITY_POINTS = {"CRITICO": 40, "ALTO": 30, "MEDIO": 15}
DEFAULT_SEVERITY_POINTS = 5
CUSTOMERS_WEIGHT = ScoreWeight(points=30, full_at=10_000)
DURATION_WEIGHT = ScoreWeight(points=20, full_at=240)
AGE_WEIGHT = ScoreWeight(points=10, full_at=40)
CRITICALITY_BANDS = ThresholdScale({"CRITICO": 70, "ALTO": 40, "MEDIO": 20}, "BAIXO")

# Periods of the day, each defined by its last hour (inclusive).
DAY_PERIODS = ThresholdScale({"MADRUGADA": 5, "MANHA": 11, "TARDE": 17}, "NOITE")

# Power quality: nominal voltage by meter type, allowed deviation in percent, power factor.
NOMINAL_VOLTS = {"INDUSTRIAL": 380.0, "RURAL": 127.0}
DEFAULT_NOMINAL_VOLTS = 220.0
VOLTAGE_CLASSES = ThresholdScale({"ADEQUADA": 5, "PRECARIA": 10}, "CRITICA")
POWER_FACTOR_CLASSES = ThresholdScale(
    {"EXCELENTE": 0.95, "BOM": 0.92, "REGULAR": 0.85}, "RUIM"
)

# Maximum percentage of a meter's readings with precarious (DRP) and critical (DRC) voltage.
PRECARIOUS_LIMIT_PCT = 3.0
CRITICAL_LIMIT_PCT = 0.5

# Meter reporting interval: one reading per slot.
READING_SLOT_SECONDS = 15 * 60

# Anomaly score of a reading, 0 to 100.
ANOMALY_Z_SCORE_CAP = 3
ANOMALY_BANDS = ThresholdScale({"ALTA": 80, "MEDIA": 50, "BAIXA": 20}, "NORMAL")

# Fraud score of a reading, 0 to 100.
LOW_USE_SHARE = 0.3
LOW_USE_POINTS = 40
NEGATIVE_DELTA_POINTS = 30
METER_FLAG_POINTS = 20
HIGH_ANOMALY_POINTS = 10
SUSPECT_SCORE = 50
SUSPICION_LEVELS = ThresholdScale({"ALTO": 70, "MEDIO": 50, "BAIXO": 20}, "NORMAL")

# Area type by feeder id suffix, and traffic-light status by percentage of the limit.
AREA_FEEDER_CODES = {"URBANA": ("AL01", "AL02", "AL03"), "SUBURBANA": ("AL04", "AL05")}
DEFAULT_AREA_TYPE = "RURAL"
TRAFFIC_LIGHTS = ThresholdScale({"VERMELHO": 100, "AMARELO": 80}, "VERDE")

# Feeder health index, 0 to 100, and the maintenance action for each health class.
FREQUENCY_WEIGHT = ScoreWeight(points=30, full_at=50)
MTTR_WEIGHT = ScoreWeight(points=25, full_at=240)
CRITICAL_EVENTS_WEIGHT = ScoreWeight(points=20, full_at=20)
MTBF_WEIGHT = ScoreWeight(points=15, full_at=24)
IMPACT_WEIGHT = ScoreWeight(points=10, full_at=50_000)
HEALTH_CLASSES = ThresholdScale({"CRITICO": 30, "ATENCAO": 60}, "NORMAL")
MAINTENANCE_ACTIONS = {
    "CRITICO": "Inspeção e substituição de equipamentos urgente",
    "ATENCAO": "Agendar manutenção preventiva nos próximos 30 dias",
    "NORMAL": "Monitoramento padrão — sem ação imediata",
}
MAINTENANCE_DAYS = {"CRITICO": 7, "ATENCAO": 30, "NORMAL": 90}
AGE_BANDS = ThresholdScale({"0-15 anos": 15, "16-30 anos": 30}, "31+ anos")

# Risk level by lost revenue, in BRL.
LOSS_RISKS = ThresholdScale(
    {"CRITICO": 50_000, "ALTO": 10_000, "MEDIO": 1_000}, "BAIXO"
)

# BRL per kWh by meter type.
TARIFFS = {
    "RESIDENCIAL": 0.75,
    "COMERCIAL": 0.65,
    "INDUSTRIAL": 0.45,
    "RURAL": 0.55,
    "PODER_PUBLICO": 0.60,
}

# Monthly limits by area type: outage hours per customer (DEC) and outages per customer (FEC).
DEC_LIMITS = {"URBANA": 8.0, "SUBURBANA": 12.0, "RURAL": 16.0}
FEC_LIMITS = {"URBANA": 6.0, "SUBURBANA": 9.0, "RURAL": 10.0}


@dataclass(frozen=True)
class Policy:
    """Business parameters that vary by utility or by year.

    Attributes:
        as_of_year: Reference year for calculating asset age.
        storm_rain_mm: Rainfall above which an event is classified as weather-related.
        storm_wind_kmh: Wind speed above which an event is classified as weather-related.
        max_outage_seconds: Maximum time between an outage start and its matching end event.
        unmetered_customers: Default customer count for a feeder with no readings.
        dec_limits: Monthly outage hours per customer allowed, by area type.
        fec_limits: Monthly outages per customer allowed, by area type.
        tariffs: Price per kWh by meter type.
        mean_tariff: Price per kWh for other meter types and for energy not supplied.
        diverted_factor: Estimated diverted energy per kWh of a suspect reading.
        unbilled_factor: Estimated unbilled energy per kWh of a suspect reading.
        customer_demand_kw: Assumed demand per customer during an outage.
    """

    as_of_year: int = 2026
    storm_rain_mm: float = 5.0
    storm_wind_kmh: float = 60.0
    max_outage_seconds: int = 6 * 3600
    unmetered_customers: int = 1000
    dec_limits: Mapping[str, float] = field(default_factory=DEC_LIMITS.copy)
    fec_limits: Mapping[str, float] = field(default_factory=FEC_LIMITS.copy)
    tariffs: Mapping[str, float] = field(default_factory=TARIFFS.copy)
    mean_tariff: float = 0.65
    diverted_factor: float = 1.5
    unbilled_factor: float = 0.5
    customer_demand_kw: float = 0.5


DEFAULT_POLICY = Policy()
