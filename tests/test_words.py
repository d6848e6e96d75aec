from collections import Counter

from edgeworks.operators import words
from conftest import bag


def lines(spark, values):
    return spark.createDataFrame([(i + 1, "w.txt", v) for i, v in enumerate(values)], "line_id long, source_file string, value string")


def test_batch_word_count_sample(spark):
    df = lines(spark, ["flink,flink,hello,world,flink"] * 3)
    assert bag(words.word_counts(words.tokenize(df))) == [("flink", 9), ("hello", 3), ("world", 3)]


def test_word_edge_cases(spark):
    df = lines(spark, ["A, a ,,b c,", "\ta\r", "", ",,,", "pk", "x "])
    got = dict(bag(words.word_counts(words.tokenize(df))))
    assert got == {"a": 3, "b c": 1, "pk": 1, "x ": 1}


def test_positions_count_empty_pieces(spark):
    df = lines(spark, ["a,,b", " ,c"])
    assert bag(words.tokenize(df)) == [(1, 1, "a"), (1, 3, "b"), (2, 2, "c")]


def test_running_word_count_sample(spark):
    df = lines(spark, ["hello,hello,world,flink,flink,hello"])
    got = bag(words.running_word_counts(words.tokenize(df)).select("word", "count"))
    assert got == sorted([("hello", 1), ("hello", 2), ("hello", 3), ("world", 1), ("flink", 1), ("flink", 2)])


def test_running_word_count_across_buckets_matches_window(spark):
    values = [",".join(["hot"] * (i % 3 + 1) + [f"w{i % 7}"]) for i in range(200)]
    toks = words.tokenize(lines(spark, values))
    got = bag(words.running_word_counts(toks, bucket_width=7))
    expected = []
    seen = Counter()
    for r in sorted(toks.collect(), key=lambda r: (r["line_id"], r["pos"])):
        seen[r["word"]] += 1
        expected.append((r["line_id"], r["pos"], r["word"], seen[r["word"]]))
    assert got == sorted(expected, key=repr)


def test_top_words_keeps_ties(spark):
    df = lines(spark, ["a,a,a,b,b,c,c,d"])
    got = bag(words.top_words(words.tokenize(df), 2))
    assert got == [(1, "a", 3), (2, "b", 2), (2, "c", 2)]


def test_heavy_hitters_bounds(spark):
    values = []
    for i in range(400):
        values.append(",".join(["top"] * 5 + ["mid"] * (1 if i % 2 else 0) + [f"tail{i}", f"tail{i + 1}"]))
    toks = words.tokenize(lines(spark, values)).repartition(3)
    n = toks.count()
    truth = Counter(r["word"] for r in toks.collect())
    got = dict(bag(words.heavy_hitters(toks, support=0.05, error=0.005)))
    for w, c in truth.items():
        if c >= 0.05 * n:
            assert w in got
        if c < 0.04 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - truth[w]) <= 0.01 * n


def test_tokenize_stays_in_the_jvm(spark):
    plan = words.word_counts(words.tokenize(lines(spark, ["a,b"])))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_word_count_text(spark):
    counts = words.word_counts(words.tokenize(lines(spark, ["flink,flink,hello"])))
    assert sorted(r["line"] for r in words.word_count_text(counts).collect()) == ["(flink,2)", "(hello,1)"]
