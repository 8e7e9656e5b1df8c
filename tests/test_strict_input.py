"""Hand-made rows for strict decoding, padded history rows and the repeated hour in autumn."""

from __future__ import annotations

import base64
from datetime import datetime

from pyspark.sql import functions as F

from meterflow.functions.localtime import local_hour_start
from meterflow.operators import decode
from meterflow.sources.history import checked_history, parse_time


def test_only_a_whole_json_object_is_a_body(spark):
    # Made-up messages for the test.
    body = '{"t":1,"at":2,"seq":3,"per":4,"cur":5,"lst":4,"use":1}'
    packed = {k: base64.b64encode(v.encode()).decode() for k, v in enumerate([body, f" {body}\n", body + " junk", body + body, body + "," + body, "[1]", "",
                                                                                  body + ', "end of body"', body + ', "end of body", null', body[:-1] + ',"t":7}'])}
    packed[6] = packed[0] + "\n"
    rows = [(str(k), ("a" * 24, "water-data", None), v, datetime(2024, 3, 1)) for k, v in packed.items()]
    messages = spark.createDataFrame(rows, "message_id string, attributes struct<device_id string, event string, published_at string>, data string, received_at timestamp")
    reasons = {int(r.message_id): r.reason for r in decode._body_and_reason(messages).select("message_id", "reason").collect()}
    assert reasons == {0: None, 1: None, 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "bad_base64",
                       7: "bad_json", 8: "bad_json", 9: None}
    assert decode.decode_messages(messages.where("message_id = '9'")).first().t == 7


def test_pulse_times_are_all_integers_or_absent(spark):
    # Made-up messages for the test.
    lists = {"[1, -2]": [1, -2], "[]": [], "null": [], "[1, null]": [], "[1, 2.5]": [], '["3"]': [], "7": [], '{"a": 1}': []}
    rows = [(k, ("a" * 24, "water-data", None), base64.b64encode(
        f'{{"t":1,"at":2,"seq":3,"per":4,"cur":5,"lst":4,"use":1,"pts":{pts}}}'.encode()).decode(), datetime(2024, 3, 1)) for k, pts in enumerate(lists)]
    messages = spark.createDataFrame(rows, "message_id long, attributes struct<device_id string, event string, published_at string>, data string, received_at timestamp")
    assert [r.pts for r in decode.decode_messages(messages).orderBy("message_id").collect()] == list(lists.values())


def test_fields_are_taken_from_a_body_in_one_pass(spark):
    # Made-up message for the test.
    body = base64.b64encode(b'{"t":1,"at":2,"seq":3,"per":4,"cur":5,"lst":4,"use":1,"btv":3.5,"btp":80,"sig":"-60","try":2.9}').decode()
    messages = spark.createDataFrame([(1, ("a" * 24, "water-data", None), body, datetime(2024, 3, 1))],
                                     "message_id long, attributes struct<device_id string, event string, published_at string>, data string, received_at timestamp")
    found = decode.decode_with_reason(messages)
    assert "$.t" not in found._jdf.queryExecution().optimizedPlan().toString()
    row = found.first()
    assert (row.reason, row.t, row.use, row.btv, row.btp, row.sig, row["try"], row.v) == (None, 1, 1, 3.5, 80.0, None, 2, "unknown")


def test_history_times_end_where_they_should(spark):
    texts = ["2023-01-01T00:00:00.12345678901Z", "2023-01-01T00:00:00Z\n", "2023-01-01 00:00:00\n", "2023-01-01 00:00:00"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(parse_time(F.col("text"))).collect()
    assert [r[0] for r in found] == [datetime(2023, 1, 1, microsecond=123456), None, None, datetime(2023, 1, 1)]


def test_history_site_padded_with_tabs_is_known(spark):
    sites = spark.createDataFrame([("s1",)], "site_id string")
    row = ("\ts1 \n", "2023-01-01 00:00:00", "2023-01-02 00:00:00", "5", "\t7 ", None)
    history = spark.createDataFrame([row], "site_id string, time_start string, time_end string, usage_liters string, usage_meter_units string, meter_reading string")
    found = checked_history(history, sites).first()
    assert found.reason is None and found["__site"] == "s1" and found["__units"] == 7


def test_each_repeated_hour_has_its_own_start(spark):
    times = spark.sql("select explode(array(timestamp'2023-11-05 08:20:00', timestamp'2023-11-05 09:20:00')) as ts")
    starts = [r[0] for r in times.select(F.date_format(local_hour_start(F.col("ts"), "US/Pacific"), "HH:mm")).collect()]
    assert starts == ["08:00", "09:00"]
