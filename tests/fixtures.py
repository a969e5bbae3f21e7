"""A small sensor feed made up for the tests: three sensors, ties, steps back in time."""

BASE = 1_700_000_000

# (seq, id, t, temperature) with timestamp = BASE + t
READINGS = [
    (1, "boiler", 0, 41.5), (2, "boiler", 7, 38.0), (3, "attic", 9, 22.25), (4, "boiler", 8, 55.0),
    (5, "attic", 130, 22.25), (6, "cellar", 131, -3.5), (7, "boiler", 90, 55.0), (8, "cellar", 60, 40.0),
    (9, "attic", 200, 47.0), (10, "boiler", 205, 12.0), (11, "cellar", 15, -8.0), (12, "boiler", 300, 60.5),
    (13, "boiler", 301, 1.0), (14, "attic", 301, 19.0),
]


def reading_lines(spark):
    rows = [(seq, "feed.txt", seq, f"{i},{BASE + t},{temp}") for seq, i, t, temp in READINGS]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")


def readings(spark):
    rows = [(seq, i, BASE + t, float(temp)) for seq, i, t, temp in READINGS]
    return spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
