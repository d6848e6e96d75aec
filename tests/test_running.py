from edgeworks.operators import ingest, traffic
from conftest import bag
from test_ingest import SAMPLE, lines_df


def test_running_traffic_sample(spark):
    got = bag(traffic.running_traffic(ingest.access_records(lines_df(spark, SAMPLE))).select("seq", "traffic"))
    assert [t for _, t in got] == [2000.0, 5000.0, 7000.0, 11000.0, 6000.0, 17000.0, 5000.0]


def test_running_keeps_first_time(spark):
    values = ["5,a,1", "3,a,2", "9,b,4", "1,a,-2"]
    got = bag(traffic.running_traffic(ingest.access_records(lines_df(spark, values))))
    assert got == [(0, 5, "a", 1.0), (1, 5, "a", 3.0), (2, 9, "b", 4.0), (3, 5, "a", 1.0)]
