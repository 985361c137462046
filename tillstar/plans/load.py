"""One batch load: new dimension members, price versions, order headers and
order lines, in the warehouse's order, from a batch's clean rows.

:class:`BatchLoad` builds every step as a DataFrame over the warehouse as it
stood before the batch (``wh``) and the batch's clean rows, which carry
``file_modified_at`` and ``file_path`` for first-appearance order. Later
steps see earlier steps' new rows: contacts see the new clients, headers the
new branches, sellers and phones, lines the new headers and versions.
:func:`tillstar.plans.store.WarehouseStore.load` writes the steps one by one
and reads each back before the next uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillstar.operators import dimensions, facts, history
from tillstar.plans.cleaning import errors_json

LOAD_ORDER = ["branches", "clients", "client_emails", "client_phones", "salesmen", "products",
              "orders", "order_lines"]


class BatchLoad:
    """The new rows of every warehouse table for one batch.

    ``wh`` maps table names to the stored tables; ``clean`` is the batch's
    kept rows; ``batch_id`` stamps headers and the audit row. Attributes are
    built lazily, so a caller that materializes a step (writes it and reads
    it back) can substitute the stored result with :meth:`use`.
    """

    def __init__(self, wh: dict, clean: DataFrame, batch_id: int):
        self.wh = dict(wh)
        self.clean = clean
        self.batch_id = int(batch_id)
        self._cache: dict[str, DataFrame] = {}

    def use(self, step: str, df: DataFrame) -> None:
        """Replaces a step's rows, e.g. by the same rows read back from storage."""
        self._cache[step] = df

    def _get(self, step: str, build) -> DataFrame:
        if step not in self._cache:
            self._cache[step] = build()
        return self._cache[step]

    # dimensions
    def branches(self) -> DataFrame:
        return self._get("branches", lambda: dimensions.load_branches(self.clean, self.wh["branches"])
                         .select("branch_id", "branch_name", "city"))

    def clients(self) -> DataFrame:
        return self._get("clients", lambda: dimensions.load_clients(
            self.clean, self.wh["clients"], self.wh["client_phones"], self.wh["client_emails"]))

    def clients_all(self) -> DataFrame:
        return self.wh["clients"].select("client_id", "first_name", "last_name").unionByName(self.clients())

    def client_emails(self) -> DataFrame:
        return self._get("client_emails", lambda: dimensions.load_client_emails(
            self.clean, self.clients_all(), self.wh["client_emails"]))

    def client_phones(self) -> DataFrame:
        return self._get("client_phones", lambda: dimensions.load_client_phones(
            self.clean, self.clients_all(), self.wh["client_phones"]))

    def salesmen(self) -> DataFrame:
        return self._get("salesmen", lambda: dimensions.load_salesmen(self.clean, self.wh["salesmen"]))

    # price history
    def price_first_seen(self) -> DataFrame:
        return history.price_first_seen(self.clean)

    def new_versions(self) -> DataFrame:
        return history.scd2_new_versions(self.price_first_seen(), self.wh["products"])

    def products(self) -> DataFrame:
        """New versions with their product ids (intervals are derived on read)."""
        return self._get("products", lambda: history.number_versions(self.new_versions(), self.wh["products"])
                         .select("product_id", "product_name", "product_line", "product_description",
                                 F.col("price").cast("float").alias("price"), "date_from"))

    def products_all(self) -> DataFrame:
        """Every version after this batch, with recomputed intervals."""
        return history.close_intervals(history.append_versions(self.wh["products"], self.products()))

    # facts
    def resolved(self) -> DataFrame:
        phones = self.wh["client_phones"].select("person_id", "phone_number").unionByName(self.client_phones())
        sellers = self.wh["salesmen"].select("salesman_id", "first_name", "last_name").unionByName(self.salesmen())
        branches = self.wh["branches"].select("branch_id", "branch_name", "city").unionByName(self.branches())
        return facts.resolve_fact_keys(self.clean, phones, sellers, branches, self.batch_id)

    def headers(self) -> DataFrame:
        return facts.upsert_order_headers(self.resolved())

    def orders(self) -> DataFrame:
        return self._get("orders", lambda: facts.new_orders_only(self.headers(), self.wh["orders"])
                         .select(*facts.HEADER_COLUMNS))

    def resolved_lines(self) -> DataFrame:
        headers = self.wh["orders"].select("invoice_id").unionByName(self.orders().select("invoice_id"))
        versions = (self.wh["products"].select("product_id", "product_name")
                    .unionByName(self.products().select("product_id", "product_name")))
        return facts.resolve_order_lines(self.clean, headers, versions)

    def order_lines(self) -> DataFrame:
        return self._get("order_lines", lambda: facts.new_lines_only(self.resolved_lines(), self.wh["order_lines"]))

    def step(self, table: str) -> DataFrame:
        return getattr(self, table)()


def audit_row(batch_id: int, source_name: str, rejected: DataFrame, start, finish,
              rows_read: int | None = None) -> DataFrame:
    """The finished audit row of a batch: its error log as one JSON object
    ('{}' when nothing was rejected) and the rejected-row count.

    A global aggregate over the batch's rejects always yields one row, so
    the constants are attached without a join."""
    summary = errors_json(rejected.select("source_file", "row_idx", "errors"))
    totals = summary.agg(F.sum("rejected").alias("rejected"), F.first("errors_json").alias("etl_errors"))
    return totals.select(
        F.lit(int(batch_id)).cast("long").alias("batch_id"),
        F.lit(source_name).cast("string").alias("source_name"),
        F.lit(start).cast("timestamp_ntz").alias("start_time"),
        F.lit(finish).cast("timestamp_ntz").alias("finish_time"),
        F.coalesce(F.col("etl_errors"), F.lit("{}")).alias("etl_errors"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        F.lit(rows_read).cast("long").alias("rows_read"))
