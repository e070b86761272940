"""Random topics: the Spark topic split against a brute-force Python split.

Topics are made up for the test: uuids in either case, padded or non-ASCII digits,
missing or extra levels, newlines and long junk.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from telemetra.operators.decode import split_topic
from tests.builders import U


def brute_force(topic):
    head = topic[:36].lower()
    rest = topic[37:]
    sensor = None
    if len(topic) > 36 and topic[36] == "/" and rest and all(c in "0123456789" for c in rest):
        number = int(rest)
        sensor = number if number <= 2**31 - 1 else None
    return head, sensor


suffixes = st.one_of(
    st.integers(min_value=0, max_value=99).map(str),
    st.sampled_from(["06", "0000000000006", "6/x", "x6", "", "6\n", "٦", " 6", "99999999999", "2147483647", "2147483648"]),
    st.text(alphabet="0123456789/ab ", max_size=6),
)
topics = st.one_of(
    st.builds(lambda u, s: u + "/" + s, st.sampled_from([U, U.upper(), U[:-1] + "Z"]), suffixes),
    st.builds(lambda u, s: u + s, st.sampled_from([U, U[:20]]), suffixes),
    st.text(max_size=60),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(topics, min_size=1, max_size=50))
def test_topic_split_matches_brute_force(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "msg_id bigint, topic string")
    got = {r.msg_id: (r.thing_uuid, r.sensor_id) for r in split_topic(df).collect()}
    for i, t in enumerate(batch):
        assert got[i] == brute_force(t), t
