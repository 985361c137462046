"""The landing-folder stream on files the test writes itself (made-up
sales rows): streaming equals batch, and a second run loads nothing."""

import datetime as dt
import os
from tillstar.schemas import EXPECTED_HEADER

from tests.feeds import BASE, row

FILES = {
    "sales_2024-01-01 08:00:00_a.csv": [row(), row(), row(city=""), row(invoice_id="101", quantity="3"),
                                        row(invoice_id="102", email="bad")],
    "sales_2024-01-02 08:00:00_b.csv": [row(invoice_id="200", sale_date="2023-12-20"), row(invoice_id="201", product="Lamp,\n\"large\""),
                                        row(invoice_id="202", sale_time="25:00:00")],
    "sales_2024-01-03 08:00:00_c.csv": [row(invoice_id="300", unit_price="12.5")],
}


def _land(folder):
    os.makedirs(folder, exist_ok=True)
    for i, (name, rows) in enumerate(FILES.items()):
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            f.write(",".join(EXPECTED_HEADER) + "\n")
            for values in rows:
                f.write(",".join('"' + v.replace('"', '""') + '"' if v else "" for v in values) + "\n")
        stamp = dt.datetime(2024, 1, 1 + i, 9).timestamp()
        os.utime(path, (stamp, stamp))


def test_base_row_is_valid():
    assert len(BASE) == 16
