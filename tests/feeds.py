"""Small hand-built feeds for the tests. Every value here is made up for
the tests."""

from __future__ import annotations

from tillstar.schemas import FEED_COLUMNS

BASE = ["100", "North", "Avon", "Ada", "Reed", "Sam", "Cole", "ada@example.com", "+15550001", "Lamp", "Home",
        "10", "2", "2024-01-01", "09:00:00", "Cash"]


def row(**changes) -> list:
    values = dict(zip(FEED_COLUMNS, BASE))
    values.update(changes)
    return [values[c] for c in FEED_COLUMNS]


def feed_frame(spark, files: dict[str, list[list]]):
    """A feed table from {file name: [rows]}; row_idx is the position."""
    records = [(name, idx, *values) for name, rows in files.items() for idx, values in enumerate(rows)]
    schema = "source_file string, row_idx bigint, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
    return spark.createDataFrame(records, schema)


def listing_frame(spark, names_and_times: list[tuple[str, str]]):
    """A landing listing from (file name, 'yyyy-MM-dd HH:mm:ss') pairs."""
    import datetime as dt
    from tillstar.schemas import EXPECTED_HEADER
    header = ",".join(EXPECTED_HEADER)
    rows = [(f"/data/landing/{n}", n, 1000, dt.datetime.fromisoformat(t), header) for n, t in names_and_times]
    return spark.createDataFrame(rows, "path string, file_name string, size_bytes long, modified_at timestamp, header string")
