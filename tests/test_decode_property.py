"""Random payloads: the Spark decode against a brute-force decoder built on Python's json module.

Payloads are generated, including broken ones (made up for the test): truncated,
single-quoted, with trailing text, repeated keys, and odd value and dt forms.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from telemetra.functions.payload import decode_payload
from tests.builders import T0


def _no_constants(name):
    raise ValueError(name)


def _parse(text):
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return False, None


def _shortest(number):
    if isinstance(number, int):
        return str(number)
    text = repr(number)
    return text[:-2] if text.endswith(".0") else text


def _compact(value):
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return _shortest(value)
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k) + ":" + _compact(v) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_compact(v) for v in value) + "]"
    if value is None:
        return "null"
    return json.dumps(value, ensure_ascii=False)


def _time(text):
    if not re.fullmatch(r"[0-9]{14}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d%H%M%S")
    except ValueError:
        return None


def brute_force(payload):
    """(is_json, dtread, time_ok, value, number_ok, message) for one payload arriving at T0."""
    ok, doc = _parse(payload)
    if not ok:
        return (False, None, None, None, None, None)
    members = doc if isinstance(doc, dict) else {}
    dtv = members.get("dt")
    if dtv is None:
        dtread, time_ok = T0, True
    else:
        text = dtv if isinstance(dtv, str) else _compact(dtv)
        dtread = _time(text)
        time_ok = dtread is not None
    v = members.get("value")
    value, number_ok, message = None, True, None
    if isinstance(v, (int, float)) and not isinstance(v, bool) and v >= 0:
        value = float(v)
    elif isinstance(v, str) and re.fullmatch(r"[0-9.]+", v):
        try:
            value = float(v)
        except ValueError:
            number_ok = False
    if v is not None and value is None and number_ok:
        message = v if isinstance(v, str) else _compact(v)
    return (True, dtread, time_ok, value, number_ok, message)


numbers = st.one_of(
    st.integers(min_value=-10**9, max_value=10**9),
    st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False, allow_infinity=False).map(float),
)
texts = st.one_of(
    st.sampled_from(["21.5", ".5", "1.2.3", ".", "1e3", " 12.5", "", "open", "it's", "12\n", "ÜBERLAST", "5."]),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
)
values = st.one_of(
    numbers,
    texts,
    st.booleans(),
    st.none(),
    st.fixed_dictionaries({"raw": numbers, "unit": st.just("x")}),
    st.lists(st.integers(min_value=0, max_value=9), max_size=3),
)
dts = st.one_of(
    st.sampled_from(["20240115103000", "20240230000000", "20240115", "2024-01-15T10:30:00Z", "20240115103060", "00000101000000"]),
    st.integers(min_value=20240101000000, max_value=20241231235959),
    st.none(),
    st.booleans(),
)


@st.composite
def payloads(draw):
    members = []
    if draw(st.booleans()):
        members.append(("dt", draw(dts)))
    if draw(st.integers(min_value=0, max_value=4)) > 0:
        members.append(("value", draw(values)))
    if draw(st.integers(min_value=0, max_value=5)) == 0:
        members.append(("value", draw(values)))
    body = "{" + ", ".join(json.dumps(k) + ": " + json.dumps(v, ensure_ascii=draw(st.booleans())) for k, v in members) + "}"
    damage = draw(st.sampled_from(["none"] * 6 + ["truncate", "quotes", "trailing", "array", "scalar", "empty", "space"]))
    if damage == "truncate":
        return body[: max(0, len(body) - 2)]
    if damage == "quotes":
        return body.replace('"', "'")
    if damage == "trailing":
        return body + draw(st.sampled_from([" x", "]", "],[2", "}", "] junk"]))
    if damage == "array":
        return "[" + body + "]"
    if damage == "scalar":
        return json.dumps(draw(values))
    if damage == "empty":
        return ""
    if damage == "space":
        return "  " + body + "\n"
    return body


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(payloads(), min_size=1, max_size=40))
def test_decode_matches_brute_force(spark, batch):
    df = spark.createDataFrame([(i, T0, p) for i, p in enumerate(batch)], "msg_id bigint, dt timestamp, payload string")
    got = {
        r.msg_id: (r.is_json, r.dtread, r.time_ok, r.value, r.number_ok, r.message)
        for r in decode_payload(df).collect()
    }
    for i, p in enumerate(batch):
        assert got[i] == brute_force(p), p
