"""Common table expressions shared by the DuckDB SQL that restates the report queries.

They restate, in DuckDB's SQL over the same tables, how deliveries are split,
decoded and classified, so the Spark jobs can be compared with an independent
implementation.  ``json_each`` keeps every member with its position, so the
last of a repeated key is taken with ``arg_max``.
"""

DELIVERY_CTES = r"""
topics AS (
    SELECT msg_id, dt, topic, payload, qos, retained,
           lower(substring(topic, 1, 36)) AS thing_uuid,
           CASE WHEN substring(topic, 37, 1) = '/' AND regexp_full_match(substring(topic, 38), '[0-9]+')
                THEN TRY_CAST(substring(topic, 38) AS INTEGER) END AS sensor_id,
           json_valid(payload) AS is_json
    FROM messages
),
objects AS (
    SELECT DISTINCT payload FROM topics WHERE CASE WHEN is_json THEN json_type(payload) = 'OBJECT' ELSE false END
),
members AS (
    SELECT o.payload, e.key, arg_max(e.value::VARCHAR, e.id) AS vjson, arg_max(e.type, e.id) AS vtype
    FROM objects o, json_each(o.payload) AS e
    WHERE e.key IN ('dt', 'value')
    GROUP BY o.payload, e.key
),
fields AS (
    SELECT o.payload,
           CASE WHEN d.vtype = 'VARCHAR' THEN json_extract_string(d.vjson, '$')
                WHEN d.vtype = 'NULL' THEN NULL ELSE d.vjson END AS dt_text,
           v.vjson AS v_json, v.vtype AS v_type,
           CASE WHEN v.vtype = 'VARCHAR' THEN json_extract_string(v.vjson, '$') END AS v_str
    FROM objects o
    LEFT JOIN members d ON d.payload = o.payload AND d.key = 'dt'
    LEFT JOIN members v ON v.payload = o.payload AND v.key = 'value'
),
typed AS (
    SELECT payload, dt_text, v_json, v_type, v_str,
           CASE WHEN regexp_full_match(dt_text, '[0-9]{14}') AND substring(dt_text, 1, 4) <> '0000'
                THEN try_strptime(dt_text, '%Y%m%d%H%M%S') AT TIME ZONE 'UTC' END AS dt_time,
           CASE WHEN v_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(v_json AS DOUBLE) >= 0
                THEN CAST(v_json AS DOUBLE)
                WHEN v_type = 'VARCHAR' AND regexp_full_match(v_str, '[0-9.]+') THEN TRY_CAST(v_str AS DOUBLE) END AS value,
           coalesce(v_type = 'VARCHAR' AND regexp_full_match(v_str, '[0-9.]+') AND TRY_CAST(v_str AS DOUBLE) IS NULL, false) AS bad_number
    FROM fields
),
decoded AS (
    SELECT t.msg_id, t.dt, t.topic, t.payload, t.qos, t.retained, t.thing_uuid, t.sensor_id, t.is_json,
           CASE WHEN t.is_json THEN json_type(t.payload) = 'OBJECT' ELSE false END AS is_object,
           CASE WHEN t.is_json THEN CASE WHEN y.dt_text IS NULL THEN t.dt ELSE y.dt_time END END AS dtread,
           CASE WHEN t.is_json THEN y.dt_text IS NULL OR y.dt_time IS NOT NULL END AS time_ok,
           CASE WHEN t.is_json THEN y.value END AS value,
           CASE WHEN t.is_json THEN NOT coalesce(y.bad_number, false) END AS number_ok,
           CASE WHEN NOT t.is_json OR y.v_type IS NULL OR y.v_type = 'NULL' OR y.value IS NOT NULL OR y.bad_number THEN NULL
                WHEN y.v_type = 'VARCHAR' THEN y.v_str ELSE y.v_json END AS message
    FROM topics t LEFT JOIN typed y ON y.payload = t.payload
),
thing_keys AS (SELECT lower(uuid) AS thing_uuid, id AS id_thing FROM things),
channel_map AS (
    SELECT k.thing_uuid, c.id_thing, c.id_sensor, c.id AS id_thingsensor
    FROM channels c JOIN thing_keys k ON k.id_thing = c.id_thing
),
pairs AS (SELECT thing_uuid, id_sensor, count(*) AS n_channels FROM channel_map GROUP BY thing_uuid, id_sensor),
classified AS (
    SELECT d.*, coalesce(p.n_channels, 0) AS n_channels,
           CASE WHEN d.thing_uuid NOT IN (SELECT thing_uuid FROM thing_keys) THEN 'unknown_thing'
                WHEN NOT d.is_json THEN 'bad_json'
                WHEN d.sensor_id IS NULL THEN 'bad_topic'
                WHEN p.n_channels IS NULL THEN 'no_channel'
                WHEN NOT d.time_ok THEN 'bad_time'
                WHEN NOT d.number_ok THEN 'bad_number'
                WHEN coalesce(length(d.message) > 256, false) THEN 'too_long'
                ELSE 'ok' END AS outcome
    FROM decoded d LEFT JOIN pairs p ON p.thing_uuid = d.thing_uuid AND p.id_sensor = d.sensor_id
),
readings AS (
    SELECT c.msg_id, c.dt, m.id_thingsensor, c.dtread, c.value, c.message
    FROM classified c JOIN channel_map m ON m.thing_uuid = c.thing_uuid AND m.id_sensor = c.sensor_id
    WHERE c.outcome = 'ok'
)
"""


def with_deliveries(select: str) -> str:
    """A complete query: the delivery CTEs followed by ``select``."""
    return "WITH " + DELIVERY_CTES.strip() + "\n" + select.strip()
