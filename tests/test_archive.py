"""Archives of JSON lines: every line and message is accounted for, also when archives overlap."""

from __future__ import annotations

import base64
import json

import pytest

from meterflow.schemas import METER_SITES
from meterflow.sources.capture import capture_archive, stored
from meterflow.sources.tables import BROKEN, read_messages


def line(message_id: int, device: str | None, seq: int, second: int, **fields) -> str:
    """A made-up message for the test: 3 pulses, the time of one of them lost."""
    body = {"t": 1711000000 + 60 * seq, "at": 1711000000 + 60 * seq, "seq": seq, "per": 60, "cur": 10, "lst": 7, "use": 3, "pts": [5, 6]} | fields
    return json.dumps({"message_id": message_id, "attributes": {"device_id": device, "event": "water-data"},
                       "data": base64.b64encode(json.dumps(body).encode()).decode(), "received_at": f"2024-03-21T06:00:{second:02}.000123Z"})


FIRST = [line(1, "a", 0, 2), line(2, "a", 0, 1), line(3, "a", 1, 3), line(3, "a", 1, 3), line(4, "b", 0, 4), line(5, None, 0, 5),
         line(6, "a", 2, 6, t=None), line(7, "a", 3, 7, lst=0, use=0, pts=[]), line(8, "a", 9, 8)[:90], "[1]", '{"message_id": "x"}', "no JSON"]
SECOND = [line(3, "a", 1, 3), line(9, "a", 1, 9), line(10, "a", 4, 10)]


def test_archives_are_accounted_for(spark, tmp_path):
    sites = spark.createDataFrame([("a", "home", 2.0), ("a", "home", 1.5)], METER_SITES)
    for name, lines in (("first", FIRST), ("again", FIRST), ("second", SECOND)):
        (tmp_path / f"{name}.jsonl").write_text("\n".join(lines) + "\n")
        capture_archive(spark, str(tmp_path / f"{name}.jsonl"), sites, str(tmp_path / "warehouse"))
    table = lambda name: stored(spark, str(tmp_path / "warehouse"), name)
    assert {r.message_id: tuple(r)[2:] for r in table("message_ledger").collect()} == {
        1: ("resent", 0, 0), 2: ("stored", 3, 3), 3: ("stored", 3, 3), 4: ("unknown_device", 0, 0), 5: ("no_device", 0, 0),
        6: ("missing_field", 0, 0), 7: ("stored", 0, 0), 9: ("resent", 0, 0), 10: ("stored", 3, 3)}
    assert sorted(r[0] for r in table("broken_lines").collect()) == sorted(FIRST[8:])
    assert table("usage_data").count() == 9 and table("device_data").count() == 4
    assert table("message_ledger").where("message_id = 1").first().received_at.microsecond == 123


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_a_stream_of_messages_reads_what_a_batch_reads(spark, tmp_path, fmt):
    (tmp_path / "lines.jsonl").write_text("\n".join(FIRST))
    source = str(tmp_path / "lines.jsonl")
    if fmt == "parquet":
        source = str(tmp_path / "source")
        read_messages(spark, str(tmp_path / "lines.jsonl"), fmt="json").drop(BROKEN).write.parquet(source)
    rows = read_messages(spark, str(tmp_path) if fmt == "json" else source, streaming=True, fmt=fmt, max_files_per_trigger=1)
    query = rows.writeStream.format("memory").queryName(f"messages_{fmt}").option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True)
    query.start().awaitTermination()
    assert sorted(map(str, spark.table(f"messages_{fmt}").collect())) == sorted(map(str, read_messages(spark, source, fmt=fmt).collect()))
