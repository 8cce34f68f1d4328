"""A dataset sampled from low-cardinality values so that ties, nulls and edge cases are common.

All data is synthetic, including the malformed messages.
"""

import random
from datetime import date

from feederlake.schemas import EVENT_TYPES, FAULT, OUTAGE_END, OUTAGE_START, SEVERITIES
from tests.builders import add_parquet_file, at, make_event, message, make_reading

FEEDERS = ["S1-AL01", "S1-AL04", "S2-AL06"]
REGIONS = ["Norte", "Norte", "Norte ", "São/Tomé=1%", "", None]
DEVICES = ["D1", "D2", "D3", "D4"]
METERS = ["M1", "M2", "M3", "M4"]


def write_edge_case_dataset(data_dir, seed):
    for table_name, rows in generate_edge_case_tables(seed).items():
        add_parquet_file(data_dir, table_name, rows)


def generate_edge_case_tables(seed, ids=600):
    """Generate rows for every input table. A smaller `ids` produces more duplicates."""
    rng = random.Random(seed)
    return {
        "grid_events": [_random_event(rng, ids, _random_time(rng)) for _ in range(500)],
        "meter_readings": [
            _random_reading(rng, ids, _random_time(rng)) for _ in range(500)
        ],
        "event_messages": _messages(rng, ids, _random_event, 120),
        "reading_messages": _messages(rng, ids, _random_reading, 60),
        "alarm_messages": _messages(rng, ids, _random_alarm, 120),
        **_build_reference_tables(),
    }


def _random_time(rng):
    return at(
        days=rng.choice([0, 0, 0, 4, 17]),
        minutes=30 * rng.randrange(40),
        seconds=rng.choice([0, 0, 0, 0.5, 1, 3]),
    )


def _random_shared_fields(rng):
    return {
        "alimentador_id": rng.choice([FEEDERS[0], *FEEDERS, None]),
        "subestacao_id": rng.choice(["S1", "S1", "S2", "007", "", None]),
        "regional": rng.choice(REGIONS),
        "_kafka_partition": rng.randrange(2),
        "_ingest_timestamp": at(hours=rng.randrange(2)),
        "_mes": rng.choice([1, 2]),
    }


def _random_id(rng, prefix, cardinality):
    return None if rng.random() < 0.03 else f"{prefix}{rng.randrange(cardinality)}"


def _random_event(rng, ids, time):
    return make_event(
        _random_id(rng, "E", ids),
        rng.choice(
            [*[OUTAGE_START, OUTAGE_END, FAULT] * 4, *EVENT_TYPES, "falha", None]
        ),
        rng.choice([time] * 12 + [None]),
        severidade=rng.choice([*SEVERITIES, "ALTO ", None]),
        equipamento_id=rng.choice([*DEVICES, "D9", None]),
        clientes_afetados=rng.choice([None, -1, 0, 50, 150, 20_000]),
        duracao_estimada_min=rng.choice([None, -5, 0, 3, 45, 3000]),
        precipitacao_mm=rng.choice([None, 0.0, 5.0, 5.1]),
        velocidade_vento_kmh=rng.choice([None, 0.0, 60.0, 60.1]),
        **_random_shared_fields(rng),
    )


def _random_reading(rng, ids, time):
    return make_reading(
        _random_id(rng, "R", ids),
        rng.choice([None, -1.0, *(round(rng.uniform(0, 9) ** 3, 3) for _ in range(9))]),
        rng.choice([time] * 12 + [None]),
        medidor_id=rng.choice([METERS[0], *METERS[:-1], "M9", None]),
        cliente_id=rng.choice(["C1", "C2", "C3", "", None]),
        tipo_medidor=rng.choice(["RESIDENCIAL", "RESIDENCIAL", "RURAL", "rural", None]),
        tensao_v=rng.choice(
            [None, 0.0, 114.3, 120.65, 133.35, 139.7, 198.0, 231.0, 242.1]
        ),
        kw_demanda=rng.choice([None, 0.0, 0.125, 1.5]),
        fator_potencia=rng.choice([None, 0.84, 0.85, 0.92, 0.95]),
        num_interrupcoes=rng.choice([None, 0, 1]),
        is_possivel_fraude=rng.choice([None, False, True]),
        is_tensao_critica=rng.choice([None, False, True]),
        fonte_sistema=rng.choice(["MEDICAO", "MEDICAO-INTERVALO", None]),
        **_random_shared_fields(rng),
    )


def _random_alarm(rng, ids, _time):
    return {
        "alarme_id": _random_id(rng, "A", ids),
        "evento_id_origem": _random_id(rng, "E", ids),
    }


def _messages(rng, ids, make_payload, count):
    timestamps = [_random_time(rng) for _ in range(count)]
    valid_messages = [
        message(
            make_payload(rng, ids, t),
            rng.choice([t, t, _random_time(rng)]),
            rng.randrange(2),
        )
        for t in timestamps
    ]
    return valid_messages + [
        message(value) for value in (None, b"", b"[1]", b'{"cut": "of', b"\xff{}")
    ]


def _build_reference_tables():
    return {
        "substations": [
            {"se_id": "S1", "se_regional": "Norte", "se_municipio": "Vila"},
            {"se_id": "S2", "se_ano_instalacao": 2011},
            {"se_id": "S3", "se_regional": "Norte"},
        ],
        "feeders": [
            {
                "id": FEEDERS[0],
                "subestacao_id": "S1",
                "tipo_area": "URBANA",
                "num_clientes": 800,
            },
            {
                "id": FEEDERS[1],
                "subestacao_id": "S2",
                "tipo_area": "RURAL",
                "num_clientes": 0,
            },
            {"id": "S9-AL02", "subestacao_id": "S9", "num_clientes": 5},
        ],
        "equipment": [
            {
                "id": device,
                "alimentador_id": feeder,
                "subestacao_id": "S1",
                "fabricante": manufacturer,
                "ano_fabricacao": year,
                "latitude": latitude,
                "longitude": 0.0,
            }
            for device, feeder, manufacturer, year, latitude in zip(
                DEVICES,
                [FEEDERS[0], *FEEDERS],
                ["Ímã", " ÍMÃ ", "Ima", None],
                [1990, 1999, 2000, None],
                [-0.01, 0.01, 0.05, None],
            )
        ],
        "meters": [
            {"medidor_id": meter, "alimentador_id": FEEDERS[0], "subestacao_id": "S1"}
            for meter in METERS
        ],
        "meter_inspections": [
            (1, "M1", date(2026, 3, 1), True),
            (2, "M2", date(2026, 3, 1), False),
        ],
        "tariffs": [
            ("RURAL", date(2026, 1, 15), 0.5),
            ("RURAL", date(2026, 2, 1), 0.7),
        ],
        "continuity_limits": [("URBANA", 2025, 6.0, 3.0), ("RURAL", 2027, 9.0, 5.0)],
    }
