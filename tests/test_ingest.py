import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from edgeworks.operators import ingest
from edgeworks.operators.udf import parse_lines_with_setup
from edgeworks.plans import access
from conftest import bag

# The seven lines of the classic access-log sample.
SAMPLE = [
    "202512120010,cn.tim,2000",
    "202512120010,cn.tim,3000",
    "202512120010,com.tim,7000",
    "202512120010,com.tim,4000",
    "202512120010,cn.tim,1000",
    "202512120010,com.tim,6000",
    "202512120010,cn.xx,5000",
]


def lines_df(spark, values):
    return spark.createDataFrame(
        [(i, "f.log", v) for i, v in enumerate(values)], "seq long, source_file string, value string"
    )


def test_sample_parses(spark):
    got = bag(ingest.access_records(lines_df(spark, SAMPLE)))
    assert got == [(i, 202512120010, v.split(",")[1], float(v.split(",")[2])) for i, v in enumerate(SAMPLE)]


def test_edge_cases(spark):
    # Made-up log lines, malformed on purpose.
    values = ["1,x,2,extra", "1, x , 2", "1,,2", "1,x", "1,x,", "", "1 ,x,2", "1.5,x,2", "1,x,abc", "1,x,inf",
              "  \t1,x,2\r", ",,,", "+7,x,1e3", "1,x,NaN", "1,x, 12 "]
    parsed = {r["seq"]: r for r in ingest.parse_access_lines(lines_df(spark, values)).collect()}
    assert (parsed[0]["time"], parsed[0]["domain"], parsed[0]["traffic"], parsed[0]["reason"]) == (1, "x", 2.0, None)
    assert parsed[1]["domain"] == " x " and parsed[1]["traffic"] == 2.0
    assert parsed[2]["domain"] == "" and parsed[2]["reason"] is None
    for i in (3, 4, 5, 11):
        assert parsed[i]["reason"] == "too_few_fields", values[i]
    for i in (6, 7):
        assert parsed[i]["reason"] == "bad_time", values[i]
    for i in (8, 9):
        assert parsed[i]["reason"] == "bad_traffic", values[i]
    assert parsed[10]["reason"] is None and parsed[10]["traffic"] == 2.0
    assert parsed[12]["reason"] is None and parsed[12]["time"] == 7 and parsed[12]["traffic"] == 1000.0
    assert math.isnan(parsed[13]["traffic"])
    assert parsed[14]["traffic"] == 12.0


def _java_rule(value):
    """Plain-Python statement of the log-format rule, used as a brute-force check."""
    trimmed = value.strip("".join(chr(c) for c in range(33)))
    stripped = trimmed.rstrip(",")
    pieces = [] if (stripped == "" and trimmed != "") else stripped.split(",")
    if len(pieces) < 3:
        return "too_few_fields"
    if not re.fullmatch(r"[+-]?[0-9]+", pieces[0]) or not (-(2**63) <= int(pieces[0]) < 2**63):
        return "bad_time"
    t = pieces[2].strip("".join(chr(c) for c in range(33)))
    if not re.fullmatch(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))", t):
        return "bad_traffic"
    return None


alphabet = st.sampled_from(list("0123456789,.+-eEdfNaInity xk\t\r") + ["é", " "])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet, max_size=20), min_size=1, max_size=30))
def test_accepted_plus_rejected_is_input(spark, values):
    parsed = ingest.parse_access_lines(lines_df(spark, values)).collect()
    assert len(parsed) == len(values)
    for row in parsed:
        assert row["reason"] == _java_rule(values[row["seq"]]), values[row["seq"]]


def test_time_with_a_final_line_break_is_rejected_by_both_parsers(spark):
    lines = spark.createDataFrame([(1, "f", "1\r,x,2"), (2, "f", "1\n,x,2")], "seq long, source_file string, value string")
    assert [r["reason"] for r in ingest.parse_access_lines(lines).collect()] == ["bad_time"] * 2
    assert [r["reason"] for r in parse_lines_with_setup(lines).collect()] == ["bad_time"] * 2


def test_inputs_without_lines_or_dates_keep_their_types(spark, scratch):
    schema = "seq long, source_file string, value string"
    accepted, rejected = access.run_ingest(spark, spark.createDataFrame([], schema), f"{scratch}/none")
    assert (accepted.count(), rejected.count()) == (0, 0)
    undated = spark.createDataFrame([(1, "f", "1234567,x,2")], schema)
    table = access.load_daily_table(spark, undated, f"{scratch}/days", f"{scratch}/rejects")
    assert dict(table.dtypes)["day"] == "date" and table.count() == 1
