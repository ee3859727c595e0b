"""Control values that reach a payment stream over several micro-batches."""

import datetime as dt

from marketlens.session import scratch_path
from marketlens.streaming import state


def _stream(spark, batches, schema: str):
    """A stream that delivers each of the ``batches`` as a micro-batch of its own."""
    folder = scratch_path(spark, "landing")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_latest_control_before_each_record(spark):
    def at(minute: int) -> dt.datetime:
        return dt.datetime(2016, 6, 1, 23, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)

    # times cross midnight and a busy shop (1) has most rows
    data = [[(0, i, 1, at(10 * i)) for i in range(10)] + [(1, 0, 2, at(5)), (1, 1, None, at(5))],
            [(0, i, 1, at(10 * i)) for i in range(10, 20)] + [(1, 2, 2, at(150))],
            [(0, 20, 1, at(200)), (1, 3, 2, at(201)), (1, 4, 3, at(202))]]
    controls = [[(1, at(30), 7), (1, at(65), 8), (1, at(65), 6), (None, at(0), 5)],
                [(1, at(125), 9), (2, at(140), 4), (2, at(145), None)],
                [(3, at(300), 1)]]
    got = state.control_values(_stream(spark, data, "partition int, offset long, shop_id long, timestamp timestamp"),
                               _stream(spark, controls, "shop_id long, timestamp timestamp, control long"),
                               scratch_path(spark, "control-test")).collect()
    sent = sorted((t, c, s) for rows in controls for s, t, c in rows if s and c)
    want = {(p, o): (s, ([0] + [c for t, c, shop in sent if shop == s and t < time])[-1]) for rows in data for p, o, s, time in rows}
    assert len(got) == len(want) and {(r.partition, r.offset): (r.shop_id, r.control) for r in got} == want
    assert want[0, 3] == (1, 0) and want[0, 4] == (1, 7) and want[0, 10] == (1, 8) and want[0, 20] == (1, 9) and want[1, 3] == (2, 4)
