"""Numbers in replies keep their written form."""

from pyspark.sql import functions as F

from parley.functions.json import quote_numbers, unquote_numbers
from parley.operators.offers import fx_cost_value, echoed_id, offer_fields
from parley.operators.replies import classify_outcome, explode_records

# Made-up values; the last ones are strings that look like number fields.
WRITTEN = ["0.50", "12345678.9", "1e3", "2.00", "-0", "0.0001", "7", "[1.0,{\"a\":2.50}]", "true"]
STRINGS = [r'a \", \"b\": 1.50, ', r"5 \\", "1.20"]


def test_numbers_stay_as_written(spark):
    elements = [f'{{"x": "\\\\ 3.10", "fx_control_cost": {v}, "dialog_id": {v}}}' for v in WRITTEN]
    elements += [f'{{"fx_control_cost": "{s}", "dialog_id": 1.0}}' for s in STRINGS]
    reply = "```json\n[" + ", ".join(elements) + "]\n```"
    replies = spark.createDataFrame([(1, reply)], "dialog_id long, reply string")
    fields = offer_fields(explode_records(classify_outcome(replies)))
    rows = fields.orderBy("pos").select(fx_cost_value().alias("fx"), echoed_id().alias("echoed")).collect()
    assert [r.fx for r in rows] == WRITTEN + ['a ", "b": 1.50,', "5 \\", "1.20"]
    assert [r.echoed for r in rows] == WRITTEN + ["1.0"] * 3


def test_long_text_and_top_level_numbers(spark):
    text = '["' + "x 1.50 " * 50_000 + '", ' + "[1.0], " * 20_000 + "2.50]"
    df = spark.createDataFrame([(text,)], "t string")
    out = df.select(F.from_json(quote_numbers("t"), "array<string>").alias("a"))
    first, last, inner = out.select(F.col("a")[0], unquote_numbers(F.element_at("a", -1)), unquote_numbers(F.col("a")[1])).first()
    assert (first, last, inner) == ("x 1.50 " * 50_000, "2.50", "[1.0]")
