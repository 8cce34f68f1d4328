"""SQL fragments shared by the DuckDB reference queries.

The queries use straightforward implementations, such as range joins and windows over entire keys,
and hard-code their own thresholds. This keeps them an independent check on the Spark plans.
"""

FEEDER_KEY_COLUMNS = "alimentador_id, subestacao_id, regional, municipio"
IS_OUTAGE = "tipo_evento IN ('INTERRUPCAO_INICIO', 'FALHA_EQUIPAMENTO')"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp with time zone to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO-8601 string as a UTC timestamp, or null if it is invalid."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    return f"""CASE
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}(Z|[+-][0-9:]+)')
            THEN {to_utc(f"try_cast({text} AS TIMESTAMPTZ)")}
        WHEN regexp_full_match({text}, '{date_pattern}({time_pattern})?') THEN try_cast({text} AS TIMESTAMP) END"""


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since the epoch."""
    return f"(epoch_us({timestamp}) // 1000000)"


def day_period(timestamp: str) -> str:
    """Map a timestamp to its period-of-day label."""
    return f"coalesce(['MADRUGADA', 'MANHA', 'TARDE'][hour({timestamp}) // 6 + 1], 'NOITE')"


def round_half_up(value: str, scale: int) -> str:
    """Round a double half up, based on its shortest decimal representation."""
    return f"round(({value})::DOUBLE::VARCHAR::DECIMAL(38, 20), {scale})::DOUBLE"


def to_decimal(value: str) -> str:
    """Cast a measurement to a decimal."""
    return f"({value})::VARCHAR::DECIMAL(24, 8)"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide a decimal by an integer, rounding half up with integer arithmetic."""
    dividend = f"(abs({numerator})::DECIMAL(38, 12) * {10**12})::HUGEINT * {10**scale}"
    divisor = f"(nullif({denominator}, 0)::HUGEINT * {10**12})"
    quotient = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    return f"(sign({numerator}) * ({quotient}))::DOUBLE / {10**scale}"


def mean(value: str, scale: int | None = None) -> str:
    """Compute the exact mean, rounded to `scale` decimal places if given."""
    total = f"sum({to_decimal(value)})"
    if scale is None:
        return f"({total} * {10**8})::HUGEINT::DOUBLE / (count({value}) * 1e8)"
    return rounded_ratio(total, f"count({value})", scale)


def count_where(condition: str) -> str:
    """Count the rows for which the condition is true."""
    return f"count(*) FILTER ({condition})"


def select_latest_records(table: str, id_col: str) -> str:
    """Deduplicate a raw table, keeping the most recently loaded row for each id."""
    return f"""
    SELECT * REPLACE ({to_utc("_kafka_timestamp")} AS _kafka_timestamp,
                      {to_utc("_ingest_timestamp")} AS _ingest_timestamp)
    FROM {table}
    QUALIFY row_number() OVER (PARTITION BY {id_col}
        ORDER BY _ingest_timestamp DESC, _kafka_partition DESC, _kafka_offset DESC) = 1"""


def select_top_k(query: str, first: str, ties: str, limit: int) -> str:
    """Select the top `limit` rows by `first`, breaking ties by the `ties` columns, nulls first."""
    order_by = ", ".join([first, *(f"{name} NULLS FIRST" for name in ties.split(", "))])
    return f"""
    SELECT (row_number() OVER (ORDER BY {order_by}))::INTEGER AS ranking, *
    FROM ({query}) QUALIFY ranking <= {limit} ORDER BY ranking"""


def select_value_counts(table: str, leading_col: str, *fields: str) -> str:
    """Select value counts for each field, with `leading_col` as the first output column."""
    return " UNION ALL ".join(
        f"""SELECT {leading_col}, '{name}' AS field_name, {name}::VARCHAR AS field_value,
                   count(*) AS row_count
            FROM {table} GROUP BY ALL"""
        for name in fields
    )


def null_safe_join_condition(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality join condition on the given columns."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns.split(", ")
    )
