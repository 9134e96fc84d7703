"""Generated payloads: the Spark decoder agrees with the plain-Python rules."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce as bf
from crowdtally.sources import decode, tables

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-2**40, max_value=2**40),
    st.text(max_size=6), st.sampled_from(["12", "007", "-3", "1.5", "", " 7"]))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=2), st.dictionaries(st.sampled_from(["Text", "a"]), inner,
                                                 max_size=2)), max_leaves=4)
user = st.dictionaries(st.sampled_from(["Id", "Name", "ScreenName", "ProfileImageURL",
                                        "FollowersCount", "Verified"]), values, max_size=3)
tags = st.lists(st.one_of(st.none(), st.integers(0, 3),
                          st.fixed_dictionaries({}, optional={"Text": values,
                                                              "Start": values})), max_size=2)
tweet = st.fixed_dictionaries({}, optional={
    "CreatedAt": values, "Id": values, "Text": values, "Source": values,
    "FavoriteCount": values, "Truncated": values, "User": st.one_of(user, values),
    "HashtagEntities": st.one_of(tags, values), "Extra": values})
suffix = st.sampled_from(["", " ", " junk", "}", "\n"])


@settings(max_examples=25, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(tweet, suffix), min_size=1, max_size=40))
def test_generated_payloads(spark, batch):
    # Generated payloads; some are cut short to make them malformed.
    payloads = []
    for i, (obj, tail) in enumerate(batch):
        text = json.dumps(obj, ensure_ascii=False) + tail
        if i % 7 == 3:
            text = text[: max(1, len(text) // 2)]
        payloads.append(text.encode("utf-8"))
    log = spark.createDataFrame([(None, v, "t", 0, i, None) for i, v in enumerate(payloads)],
                                tables.ENVELOPE_SCHEMA)
    got = {r["offset"]: (r["status"], r["created_at_ms"], r["text"], r["screen_name"])
           for r in decode.records(log).collect()}
    for i, v in enumerate(payloads):
        status, obj = bf.payload_status(v)
        assert got[i][0] == status, v
        if status == "ok":
            exp = bf.decoded([{"partition": 0, "offset": i, "value": v, "timestamp": None}])
            t = exp[(0, i)]
            assert got[i][1:] == (t["created_at_ms"], t["text"], t["screen_name"]), v
