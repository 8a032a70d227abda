"""Store file lines below are made up for the tests."""

import datetime as dt
from strata.streaming import store_files

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 2, 3, 0, tzinfo=UTC)
HEADER = "transaction_id,timestamp,customer_id,segment,country,sku,qty,unit_price,store"


def frame(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string, landed_at timestamp")


def test_files_are_read_once_across_a_restart(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    (landing / "2025-01-01").mkdir(parents=True)
    csv = lambda *ids: (HEADER + "\r\n" + "".join(f"{i},2025-01-01T10:00:00Z,C1,SMB,CL,S1,1,1.5,Store\r\n" for i in ids)).encode()

    def load():
        store_files.start_load(store_files.read_files(spark, str(landing)), out).awaitTermination()
        bad = spark.read.parquet(f"{out}/dead_letters")
        return (
            sorted((r.file_path[-5:], r.line_no, r.transaction_id) for r in store_files.read_lines(spark, out).collect()),
            sorted((r.file_path[-7:], r.line_no, r.reason) for r in bad.collect()),
        )

    (landing / "2025-01-01" / "a.csv").write_bytes(csv("TX1", "TX2") + b"short,line\r\n")
    first = load()
    assert first == ([("a.csv", 2, "TX1"), ("a.csv", 3, "TX2")], [("1/a.csv", 4, "malformed")])
    assert load() == first
    (landing / "b.csv").write_bytes(csv("TX3"))
    (landing / "c.jsonl").write_text('{"transaction_id": "TX4", "timestamp": "2025-01-01T10:00:00Z"}\n{"transaction')
    lines, bad = load()
    assert lines == [*first[0], ("b.csv", 2, "TX3"), ("jsonl", 1, "TX4")]
    assert bad == [("1/a.csv", 4, "malformed"), ("c.jsonl", 2, "malformed")]


def test_a_path_delivered_again_later_is_passed_over(spark, tmp_path):
    line = "{},2025-01-01T10:00:00Z,C1,SMB,CL,S1,1,1.5,Store"
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    for day, tx in enumerate(("TX1", "TX2")):
        frame(spark, [("a.csv", 1, line.format(tx), T0 + dt.timedelta(days=day)), (f"b{day}.csv", 1, line.format("TX9"), T0)]).write.mode("append").parquet(landed)
        store_files.start_load(store_files.read_landed_lines(spark, landed), out).awaitTermination()
    assert {(r.file_path, r.transaction_id) for r in store_files.read_lines(spark, out).collect()} == {("a.csv", "TX1"), ("b0.csv", "TX9"), ("b1.csv", "TX9")}
