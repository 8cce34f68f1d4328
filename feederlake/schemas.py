"""Schemas for all messages and input tables.

Field names and labels are in Portuguese to match the source systems. See the README for a glossary.
"""

from collections.abc import Mapping
from dataclasses import dataclass

Fields = Mapping[str, str]
"""Ordered mapping of column names to SQL types."""


def to_ddl(fields: Fields) -> str:
    """Format the fields as a Spark DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())


# Event types.
FAULT = "FALHA_EQUIPAMENTO"
RECLOSE = "RELIGAMENTO_AUTOMATICO"
PLANNED_SWITCHING = "MANOBRA_PLANEJADA"
EMERGENCY_SWITCHING = "MANOBRA_EMERGENCIAL"
VOLTAGE_ANOMALY = "ANOMALIA_TENSAO"
CURRENT_ANOMALY = "ANOMALIA_CORRENTE"
OUTAGE_START = "INTERRUPCAO_INICIO"
OUTAGE_END = "INTERRUPCAO_FIM"
OVERLOAD_ALARM = "ALARME_SOBRECARGA"
TEMPERATURE_ALARM = "ALARME_TEMPERATURA"

# Allowed values for each categorical field.
EVENT_TYPES = (
    FAULT,
    RECLOSE,
    PLANNED_SWITCHING,
    EMERGENCY_SWITCHING,
    VOLTAGE_ANOMALY,
    CURRENT_ANOMALY,
    OUTAGE_START,
    OUTAGE_END,
    OVERLOAD_ALARM,
    TEMPERATURE_ALARM,
)
SEVERITIES = ("CRITICO", "ALTO", "MEDIO", "BAIXO")
STATUSES = ("ATIVO", "RESOLVIDO", "EM_ANALISE", "IGNORADO")
OUTAGE_CLASSES = (
    "NAO_PLANEJADA",
    "PLANEJADA",
    "EMERGENCIAL",
    "TERCEIROS",
    "CASO_FORTUITO",
)
METER_TYPES = ("RESIDENCIAL", "COMERCIAL", "INDUSTRIAL", "RURAL", "PODER_PUBLICO")
DEVICE_TYPES = ("CHAVE_FACA", "RELIGADOR", "TRANSFORMADOR")
AREA_TYPES = ("URBANA", "SUBURBANA", "RURAL")

# Source system whose meters report per-interval energy instead of a cumulative register value.
INTERVAL_SOURCE = "MEDICAO-INTERVALO"

# Message payload schemas, with fields in serialization order.
EVENT_FIELDS = {
    "evento_id": "string",
    "tipo_evento": "string",
    "severidade": "string",
    "status": "string",
    "subestacao_id": "string",
    "subestacao_nome": "string",
    "alimentador_id": "string",
    "alimentador_nome": "string",
    "equipamento_id": "string",
    "tipo_equipamento": "string",
    "regional": "string",
    "municipio": "string",
    "tensao_kv": "double",
    "corrente_a": "double",
    "potencia_mw": "double",
    "fator_potencia": "double",
    "clientes_afetados": "int",
    "classe_interrupcao": "string",
    "duracao_estimada_min": "int",
    "temperatura_c": "double",
    "umidade_pct": "double",
    "precipitacao_mm": "double",
    "velocidade_vento_kmh": "double",
    "timestamp_evento": "string",
    "timestamp_ingestao": "string",
    "fonte_sistema": "string",
    "versao_schema": "string",
}
READING_FIELDS = {
    "leitura_id": "string",
    "medidor_id": "string",
    "cliente_id": "string",
    "tipo_medidor": "string",
    "alimentador_id": "string",
    "subestacao_id": "string",
    "regional": "string",
    "municipio": "string",
    "latitude": "double",
    "longitude": "double",
    "kwh_ativo": "double",
    "kwh_reativo": "double",
    "kw_demanda": "double",
    "tensao_v": "double",
    "corrente_a": "double",
    "fator_potencia": "double",
    "num_interrupcoes": "int",
    "duracao_interrupcao_min": "int",
    "tensao_minima_v": "double",
    "tensao_maxima_v": "double",
    "is_leitura_estimada": "boolean",
    "is_anomalia_consumo": "boolean",
    "is_tensao_critica": "boolean",
    "is_possivel_fraude": "boolean",
    "timestamp_leitura": "string",
    "timestamp_ingestao": "string",
    "fonte_sistema": "string",
    "versao_schema": "string",
}
ALARM_FIELDS = {
    "alarme_id": "string",
    "tipo_alarme": "string",
    "severidade": "string",
    "descricao": "string",
    "subestacao_id": "string",
    "alimentador_id": "string",
    "equipamento_id": "string",
    "valor_medido": "double",
    "valor_limite": "double",
    "unidade": "string",
    "acao_recomendada": "string",
    "requer_desligamento": "boolean",
    "timestamp_alarme": "string",
    "timestamp_ingestao": "string",
    "evento_id_origem": "string",
    "fonte_sistema": "string",
    "versao_schema": "string",
}

# Envelope schema for a message on a topic.
MESSAGE_FIELDS = {
    "msg_key": "binary",
    "msg_value": "binary",
    "msg_topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_timestamp": "timestamp",
}

# Source and ingestion metadata stored with each raw row.
LINEAGE_FIELDS = {
    "_kafka_key": "string",
    "_kafka_partition": "int",
    "_kafka_offset": "bigint",
    "_kafka_timestamp": "timestamp",
    "_kafka_topic": "string",
    "_ingest_timestamp": "timestamp",
    "_batch_id": "bigint",
    "_ano": "int",
    "_mes": "int",
    "_dia": "int",
}

# Sort keys for raw table ingestion order and broker arrival order.
LOAD_ORDER = ("_ingest_timestamp", "_kafka_partition", "_kafka_offset")
BROKER_ORDER = ("_kafka_timestamp", "_kafka_partition", "_kafka_offset")

# Composite key: the feeder ID plus the location reported in its events or readings.
FEEDER_KEY = ("alimentador_id", "subestacao_id", "regional", "municipio")
FEEDER_MONTH_KEY = (*FEEDER_KEY, "ano", "mes")

# Schema version written to curated rows, KPI rows and derived messages.
LAYOUT_VERSION = "1.0.0"


@dataclass(frozen=True, eq=False)
class Feed:
    """A message type: its payload schema, ID, time and key fields, and validation rules."""

    kind: str
    fields: Fields
    id_field: str
    time_field: str
    key_field: str
    required: tuple[str, ...]
    labels: Mapping[str, tuple[str, ...]]

    @property
    def raw_fields(self) -> Fields:
        """The schema of the feed's raw table: payload fields plus lineage columns."""
        return {**self.fields, **LINEAGE_FIELDS}


EVENTS = Feed(
    kind="event",
    fields=EVENT_FIELDS,
    id_field="evento_id",
    time_field="timestamp_evento",
    key_field="subestacao_id",
    required=("subestacao_id", "alimentador_id", "tipo_evento", "severidade"),
    labels={
        "tipo_evento": EVENT_TYPES,
        "severidade": SEVERITIES,
        "status": STATUSES,
        "classe_interrupcao": OUTAGE_CLASSES,
    },
)
READINGS = Feed(
    kind="reading",
    fields=READING_FIELDS,
    id_field="leitura_id",
    time_field="timestamp_leitura",
    key_field="alimentador_id",
    required=("subestacao_id", "alimentador_id", "medidor_id", "tipo_medidor"),
    labels={"tipo_medidor": METER_TYPES},
)
ALARMS = Feed(
    kind="alarm",
    fields=ALARM_FIELDS,
    id_field="alarme_id",
    time_field="timestamp_alarme",
    key_field="subestacao_id",
    required=("subestacao_id", "alimentador_id", "tipo_alarme", "severidade"),
    labels={"severidade": SEVERITIES},
)

# Schemas of the supported input tables, each stored as `<name>.parquet` in the data directory.
INPUT_TABLES: Mapping[str, Fields] = {
    "grid_events": EVENTS.raw_fields,
    "meter_readings": READINGS.raw_fields,
    "substations": {
        "se_id": "string",
        "se_nome": "string",
        "se_regional": "string",
        "se_municipio": "string",
        "se_latitude": "double",
        "se_longitude": "double",
        "se_tensao_kv": "int",
        "se_capacidade_mva": "double",
        "se_ano_instalacao": "int",
    },
    "feeders": {
        "id": "string",
        "nome": "string",
        "subestacao_id": "string",
        "tipo_area": "string",
        "num_clientes": "int",
        "extensao_km": "double",
        "tensao_kv": "int",
        "num_chaves": "int",
        "num_religadores": "int",
        "ano_instalacao": "int",
    },
    "equipment": {
        "id": "string",
        "tipo": "string",
        "alimentador_id": "string",
        "subestacao_id": "string",
        "fabricante": "string",
        "modelo": "string",
        "ano_fabricacao": "int",
        "latitude": "double",
        "longitude": "double",
    },
    "meters": {
        "medidor_id": "string",
        "cliente_id": "string",
        "tipo": "string",
        "alimentador_id": "string",
        "subestacao_id": "string",
        "regional": "string",
        "municipio": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "meter_inspections": {
        "inspecao_id": "bigint",
        "medidor_id": "string",
        "data_inspecao": "date",
        "fraude_confirmada": "boolean",
    },
    "feeder_head_energy": {
        "medicao_id": "bigint",
        "ponto_id": "bigint",
        "alimentador_id": "string",
        "ts_medicao": "timestamp",
        "kwh_injetado": "double",
    },
    "meter_history": {
        "registro_id": "bigint",
        "medidor_id": "string",
        "tipo_medidor": "string",
        "ts_leitura": "timestamp",
        "kwh_intervalo": "double",
        "tensao_v": "double",
        "duracao_interrupcao_min": "int",
        "is_leitura_estimada": "boolean",
    },
    "tariffs": {
        "tipo_medidor": "string",
        "vigente_desde": "date",
        "tarifa_rs_kwh": "double",
    },
    "continuity_limits": {
        "tipo_area": "string",
        "ano": "int",
        "limite_dec_horas": "double",
        "limite_fec_vezes": "double",
    },
}
