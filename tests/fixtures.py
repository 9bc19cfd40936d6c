"""Small tables the tests build themselves."""

METER_SCHEMA = (
    "meter string, read_at int, kwh int, place struct<street: string, floor: int>, "
    "device struct<maker: struct<name: string>, model: string>, flags array<string>"
)

# Made-up readings: meter A has two at the same time and one without a time, two
# readings lack their meter, B has a single one; structs are missing in part or whole.
METER_ROWS = [
    ("A", 10, 5, ("Elm", 1), (("Volta",), "v1"), ["ok"]),
    ("A", 30, 7, None, (None, "v2"), []),
    ("A", 30, 9, ("Elm", None), None, None),
    ("A", None, 99, ("Elm", 1), (("Volta",), None), ["late", None]),
    (None, 20, 4, ("Oak", 2), (("Ohm",), "o1"), ["ok"]),
    (None, 15, 3, ("Oak", 2), (("Ohm",), "o1"), ["ok"]),
    ("B", 12, 1, ("Fir", 0), ((None,), "o1"), ["ok"]),
]


def meter_readings(spark):
    return spark.createDataFrame(METER_ROWS, METER_SCHEMA)
