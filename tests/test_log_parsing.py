"""Which log texts are valid, and odd values that must not stop a job."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplytics.functions.logs import EVENT_FIELDS, STARTUP_FIELDS, with_parsed_log
from shoplytics.operators.graph import page_rank
from shoplytics.operators.orders import feed_messages
from shoplytics.sources.tables import CHANGE_SCHEMA

# Built texts: the last ones are broken on purpose.
VALID = ['{"mid":"a","ts":1}', '\n\t {"mid":"a","ts":1} \r\n', '{"mid":"b","mid":"a","ts":1}', '{"mid":"a","ts":999999999999999999}']
BROKEN = ['{"mid":"a","ts":1} trailing', '{"mid":"a","ts":1}{"mid":"b","ts":2}', '{"mid":"a","ts":1},{"mid":"b","ts":2}',
          "{'mid':'a','ts':1}", '{"mid":"a","ts":1,"uid":NaN}', '[{"mid":"a","ts":1}]', '{"mid":"a"', "", "5", "null", None]


def test_valid_and_broken_texts(spark):
    rows = spark.createDataFrame([(v,) for v in VALID + BROKEN], "value string")
    for fields in (STARTUP_FIELDS, EVENT_FIELDS):
        got = with_parsed_log(rows, fields).collect()
        assert len(got) == len(VALID + BROKEN)
        assert {r.value for r in got if r.reason is None} == set(VALID)
        assert {r.mid for r in got if r.reason is None} == {"a"}
        assert all(r.reason == "bad_json" for r in got if r.value in BROKEN)
        assert next(r for r in got if r.ts == 999999999999999999).log_date is None


def test_repeated_column_name_keeps_the_last_value(spark):
    after = [("id", "1"), ("user_id", "2"), ("id", "3")]
    row = (1, "f", 1, None, "ROWDATA", "shopdb", "order_info", "INSERT", [([], after)])
    message = feed_messages(spark.createDataFrame([row], CHANGE_SCHEMA)).select(F.get_json_object("value", "$.id")).first()[0]
    assert message == "3"


def test_page_without_moves_is_ranked(spark):
    edges = spark.createDataFrame([("1", "2", 1), ("2", "1", 1)], "src string, dst string, w long")
    ranks = {r.page: r.rank for r in page_rank(edges, spark.createDataFrame([("9",)], "page string")).collect()}
    assert set(ranks) == {"1", "2", "9"} and abs(sum(ranks.values()) - 1) < 1e-9
