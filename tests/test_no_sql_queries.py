"""Queries without a SQL statement, checked against brute-force versions,
exact round trips or error bounds. Names, phones and emails are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.operators import history, identity
from tillstar.plans import reports, synth
from tillstar.sources.tables import read_feed, read_warehouse

from tests.feeds import feed_frame, listing_frame, row


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_identity_clusters_match_union_find(spark):
    clean = spark.createDataFrame([
        ("Ada", "Reed", "+1", "ada@x.org"), ("Ada", "Reed", "+2", "ada@x.org"), ("Bo", "Kent", "+2", "bo@x.org"),
        ("Cy", "Lund", "+3", "cy@x.org"), ("Di", "Marr", "+4", "cy@x.org"), ("Ed", "Nash", "+5", "ed@x.org"),
    ], "client_fname string, client_lname string, client_phone string, client_email string")
    clients = spark.createDataFrame([(1, "Fay", "Orr"), (2, "Gus", "Pell"), (3, "Hal", "Quin")],
                                    "client_id long, first_name string, last_name string")
    phones = spark.createDataFrame([(1, "+5"), (2, "+9")], "person_id long, phone_number string")
    emails = spark.createDataFrame([(1, "fay@x.org"), (2, "gus@x.org")], "person_id long, email string")
    got = {(r.first_name, r.last_name, r.cluster, r.size)
           for r in identity.client_identity_clusters(clean, clients, phones, emails).collect()}
    # brute force: union-find over phone / email / client nodes
    records = [(f, l, "0" + p, "1" + e) for f, l, p, e in
               [tuple(r) for r in clean.collect()]]
    edges = [(p, e) for _, _, p, e in records]
    edges += [("3" + str(pid), "0" + ph) for pid, ph in [tuple(r) for r in phones.collect()]]
    edges += [("3" + str(pid), "1" + em) for pid, em in [tuple(r) for r in emails.collect()]]
    nodes = {n for e in edges for n in e} | {"3" + str(r.client_id) for r in clients.collect()}
    find = _union_find(edges, nodes)
    named = {(f, l, find(p)) for f, l, p, _ in records}
    named |= {(r.first_name, r.last_name, find("3" + str(r.client_id))) for r in clients.collect()}
    sizes = {}
    for f, l, label in named:
        sizes.setdefault(label, set()).add((f, l))
    expected = {(f, l, label[1:] if label[0] in "01" else None, len(sizes[label])) for f, l, label in named}
    assert got == expected


def test_check_intervals_finds_each_problem(spark):
    products = spark.createDataFrame([
        (1, "Lamp", "Home", None, 10.0, dt.date(2024, 1, 1), dt.date(2024, 3, 1), False),
        (2, "Lamp", "Home", None, 12.0, dt.date(2024, 2, 1), dt.date(9999, 12, 31), True),
        (3, "Desk", "Home", None, 50.0, dt.date(2024, 1, 1), dt.date(2024, 1, 15), False),
        (4, "Desk", "Home", None, 55.0, dt.date(2024, 2, 1), dt.date(9999, 12, 31), False),
        (5, "Sofa", "Home", None, 99.0, dt.date(2024, 1, 1), dt.date(2024, 1, 1), True),
    ], "product_id long, product_name string, product_line string, product_description string, price float, "
       "date_from date, date_to date, is_current boolean")
    got = {(r.product_id, r.product_name, r.problem) for r in history.check_intervals(products).collect()}
    assert got == {(1, "Lamp", "overlap"), (3, "Desk", "gap"), (4, "Desk", "flag"), (5, "Sofa", "empty"),
                   (5, "Sofa", "flag"), (None, "Desk", "current_count")}


def test_replayed_files_are_exact_copies(spark):
    rows = [row(), row(invoice_id="7"), row(city=None)]
    feed = feed_frame(spark, {"a.csv": rows, "b.csv": rows, "c.csv": rows[:2], "d.csv": [row(), row(invoice_id="7"),
                                                                                            row(city="")]})
    listing = listing_frame(spark, [("a.csv", "2024-01-01 00:00:00"), ("b.csv", "2024-01-02 00:00:00"),
                                    ("c.csv", "2024-01-03 00:00:00"), ("d.csv", "2024-01-04 00:00:00")])
    got = {(r.file_name, r.original, r.rows) for r in reports.replayed_files(feed, listing).collect()}
    assert got == {("b.csv", "a.csv", 3)}


def test_approximations_within_bounds(spark, small_dir):
    clean = jobs._clean(spark, small_dir)
    approx = {(r.branch_name, r.city, r.month): r.clients
              for r in reports.approx_distinct_clients_by_branch(clean).collect()}
    exact = {(r.branch_name, r.city, r.month): r.n for r in
             clean.withColumn("month", F.trunc("order_date", "month")).groupBy("branch_name", "city", "month")
             .agg(F.countDistinct("client_email").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    ok = [abs(approx[k] - n) <= max(1, 0.05 * n) for k, n in exact.items()]
    assert sum(ok) >= 0.95 * len(ok)
    quantiles = reports.approx_quantity_quantiles(clean).collect()
    amounts = {}
    for r in clean.select("product_name", "amount").collect():
        amounts.setdefault(r.product_name, []).append(r.amount)
    for q in quantiles:
        values = amounts[q.product_name]
        assert q.lines == len(values)
        for v, p in ((q.p50, 0.5), (q.p95, 0.95)):
            below = sum(1 for x in values if x <= v) / len(values)
            below_strict = sum(1 for x in values if x < v) / len(values)
            assert below_strict - 0.01 <= p <= below + 0.01


def test_inject_nulls_rate_and_determinism(spark, small_dir):
    feed = read_feed(spark, small_dir)
    faulty = synth.inject_nulls(feed, 0.05, seed=7)
    n = feed.count()
    before = feed.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in feed.columns[2:]]).first()
    after = faulty.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in feed.columns[2:]]).first()
    for c in feed.columns[2:]:
        share = (after[c] - before[c]) / max(1, n - before[c])
        assert abs(share - 0.05) < 3 * (0.05 * 0.95 / n) ** 0.5 + 0.002
    again = synth.inject_nulls(feed, 0.05, seed=7)
    assert faulty.exceptAll(again).count() == 0


def test_synthetic_rows_are_consistent_and_repeatable(spark, tiny_dir):
    wh = read_warehouse(spark, tiny_dir)
    a = synth.synth_sales_feed(spark, wh, 500, seed=3)
    b = synth.synth_sales_feed(spark, wh, 500, seed=3)
    assert a.count() == 500 and a.exceptAll(b).count() == 0
    branches = {(r.branch_name, r.city) for r in wh["branches"].collect()}
    assert {(r.branch_name, r.city) for r in a.collect()} <= branches
    current = {(r.product_name, r.product_line, r.price) for r in wh["products"].filter("is_current").collect()}
    assert {(r.product_name, r.product_line, r.product_price) for r in a.collect()} <= current
    lo_amount, hi_amount, lo_inv, hi_inv = a.agg(F.min("amount"), F.max("amount"), F.min("invoice_id"), F.max("invoice_id")).first()
    assert 1 <= lo_amount <= hi_amount <= 10 and 100 <= lo_inv <= hi_inv <= 6000


def test_source_row_index_is_dense(spark, small_dir):
    idx = jobs.source_row_index(spark, small_dir)
    stats = idx.agg(F.count("*").alias("n"), F.countDistinct("global_idx").alias("d"),
                    F.min("global_idx").alias("lo"), F.max("global_idx").alias("hi")).first()
    assert stats.n == stats.d == stats.hi + 1 and stats.lo == 0


def test_cleaning_does_not_depend_on_partitioning(spark, tiny_dir):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.error_log_by_row(spark, tiny_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, jobs.error_log_by_row(spark, tiny_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a == b


def test_change_points_open_a_version_at_every_change(spark):
    clean = spark.createDataFrame([
        ("f", 0, "Lamp", "Home", 10.0, dt.date(2024, 1, 1)), ("f", 1, "Lamp", "Home", 12.0, dt.date(2024, 1, 2)),
        ("f", 2, "Lamp", "Home", 10.0, dt.date(2024, 1, 3)), ("f", 3, "Lamp", "Home", 11.0, dt.date(2024, 1, 3)),
        ("f", 4, "Lamp", "Home", 11.0, dt.date(2024, 1, 4)),
    ], "source_file string, row_idx long, product_name string, product_line string, product_price float, order_date date")
    clean = clean.withColumn("file_modified_at", F.current_timestamp()).withColumn("file_path", F.lit("f"))
    got = [(r.price, str(r.date_from), str(r.date_to)) for r in
           history.change_points(clean).orderBy("date_from").collect()]
    assert got == [(10.0, "2024-01-01", "2024-01-02"), (12.0, "2024-01-02", "2024-01-03"),
                   (11.0, "2024-01-03", "9999-12-31")]
