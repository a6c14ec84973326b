import pytest

from tradeloom.functions import parse_price, price_unit, response_class, slugify, strip_unicode, trim_spaces

PRICE_CASES = [
    ("₹ 1,250 / Piece", 1250.0),
    ("₹ 1,25,000/Unit", 125000.0),
    ("₹ 99.50", 99.5),
    ("0", 0.0),
    ("5.", 5.0),
    ("Rs 500", 500.0),
    ("Rs. 500", 0.5),
    ("Rs. 99.50", None),
    ("1.2.3", None),
    (".", None),
    ("₹ 1.5 Lakh / Unit", 1.5),
    ("₹ 100 - 200 / Kg", 100200.0),
    ("-40", 40.0),
    ("1e3", 13.0),
    ("Ask Price", None),
    ("/Kg 40", None),
    ("", None),
    (None, None),
    ("2.675", 2.67),
    ("2.665", 2.67),
    ("0.125", 0.12),
    ("₹ ५००", 500.0),
    ("₹ 50 m²", None),
    ("٣.١٤١٥", 3.14),
    ("5\uffff0 / Kg", 50.0),
    ("①0", None),
]


def test_price_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PRICE_CASES)], "i INT, t STRING")
    got = dict(df.select("i", parse_price("t").alias("p")).collect())
    for i, (text, expected) in enumerate(PRICE_CASES):
        assert got[i] == expected, (text, got[i], expected)


def test_price_matches_python_rounding(spark):
    values = [f"{a}.{b:03d}" for a in range(0, 40) for b in range(0, 1000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    got = {r.t: r.p for r in df.select("t", parse_price("t").alias("p")).collect()}
    for v in values:
        assert got[v] == round(float(v), 2), v


def test_price_unit(spark):
    df = spark.createDataFrame([("₹ 5 / Kg ",), ("₹ 5",), (None,), ("₹ 5/",), ("5/ UNIT/x",)], "t STRING")
    assert [r.u for r in df.select(price_unit("t").alias("u")).collect()] == ["kg", None, None, "", "unit/x"]


def test_slugs(spark):
    keys = ["A & B", "a-b", "Tools (Hand)", "दवा", "007", "", " \tPadded "]
    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    got = [r.s for r in df.select(slugify("k").alias("s")).collect()]
    assert got == ["a_b", "a_b", "tools_hand_", "_", "007", "", "padded"]


def test_two_trimming_rules(spark):
    df = spark.createDataFrame([("  a\t ",), (" b ",), ("\r\nc \u0085",)], "s STRING")
    rows = df.select(trim_spaces("s").alias("t"), strip_unicode("s").alias("u")).collect()
    assert [r.t for r in rows] == ["a\t", " b ", "\r\nc \u0085"]
    assert [r.u for r in rows] == ["a", "b", "c"]


@pytest.mark.parametrize(
    "status,html,expected",
    [
        (200, "<p>ok</p>", "ok"),
        (200, None, "ok"),
        (200, "<script src='recaptcha/api.js'></script>", "blocked"),
        (503, "Solve the reCAPTCHA", "blocked"),
        (403, "fine", "blocked"),
        (429, None, "blocked"),
        (500, "<p>ok</p>", "transient"),
        (None, None, "transient"),
        (504, None, "transient"),
        (404, "<p>gone</p>", "rejected"),
        (501, "x", "rejected"),
        (301, "x", "rejected"),
    ],
)
def test_response_class(spark, status, html, expected):
    df = spark.createDataFrame([(status, html)], "status INT, html STRING")
    assert df.select(response_class().alias("c")).first().c == expected
