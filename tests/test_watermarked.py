import datetime as dt
from receiptlens.streaming.watermarked import stream_open_dedup_watermarked

from test_loads import O_SCHEMA


def test_newest_versions_are_emitted_when_the_watermark_passes(spark, tmp_path):
    folder, output, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run(part, *opens):
        made = [(i, date, 1, None, f"{part}.csv", row) for row, (i, date) in enumerate(opens)]
        spark.createDataFrame(made, O_SCHEMA).coalesce(1).write.parquet(f"{folder}/{part}")
        return sorted((r.id, r.date.day if r.date else None) for r in stream_open_dedup_watermarked(spark, f"{folder}/*", output, checkpoint).collect())

    first = [(1, "2024-03-01 10:00:00"), (1, "2024-03-02 09:00:00"), (2, "2024-03-04 10:00:00"), (3, None)]
    assert run("a", *first) == [(1, 2), (3, None)]  # the watermark is at 3 March, 10:00
    # Behind the watermark: open 4.  Open 2 gets a newer version before it is due.
    assert run("b", (4, "2024-03-01 10:00:00"), (2, "2024-03-04 12:00:00"), (5, "2024-03-09 10:00:00")) == [(1, 2), (2, 4), (3, None)]
    assert stream_open_dedup_watermarked(spark, f"{folder}/*", output, checkpoint).where("id = 2").first().date == dt.datetime(2024, 3, 4, 12)
