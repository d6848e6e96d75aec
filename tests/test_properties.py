"""Laws that hold for any input: running totals end at the grouped totals, unions add counts."""

from hypothesis import given, settings
from hypothesis import strategies as st

from edgeworks.operators import ingest, merge, traffic, words
from conftest import bag

domains = st.sampled_from(["a", "b", "A", "", "hot"])
amounts = st.integers(min_value=-5000, max_value=9000)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(domains, amounts), min_size=1, max_size=60), st.integers(min_value=1, max_value=9))
def test_last_running_value_is_the_grouped_total(spark, rows, width):
    df = spark.createDataFrame(
        [(i, "f", f"202603020000,{d},{t}") for i, (d, t) in enumerate(rows)], "seq long, source_file string, value string"
    )
    records = ingest.access_records(df)
    running = traffic.running_traffic(records, bucket_width=width).collect()
    last = {}
    for r in sorted(running, key=lambda r: r["seq"]):
        last[r["domain"]] = r["traffic"]
    totals = {d: t for d, _, t in bag(traffic.domain_totals(records))}
    assert last == totals


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("ab, \t")), max_size=12), max_size=20))
def test_union_adds_row_counts_and_counts_add_up(spark, values):
    df = spark.createDataFrame([(i, "w", v) for i, v in enumerate(values)], "line_id long, source_file string, value string")
    assert merge.self_union(df).count() == 2 * len(values)
    toks = words.tokenize(df)
    counts = bag(words.word_counts(toks))
    assert sum(c for _, c in counts) == toks.count()


def test_expression_operators_have_no_python_node(spark):
    df = spark.createDataFrame([(0, "f", "1,a,2")], "seq long, source_file string, value string")
    for out in (ingest.parse_access_lines(df), traffic.domain_totals(ingest.access_records(df)),
                traffic.running_traffic(ingest.access_records(df))):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
