"""Insert-if-absent dimension loads with surrogate keys.

Natural keys compare exactly (case, accents and spaces matter). New members
get ids above every existing id, dense and in order of first appearance:
the landing order of files, then row_idx. Inputs carry ``file_modified_at``
and ``file_path`` (see :func:`tillstar.operators.ordering.with_file_order`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillstar.operators.ordering import landing_key, running_position


def max_id(df: DataFrame, id_col: str) -> Column:
    """The largest id of a table, 0 when it is empty, as a scalar subquery,
    so it is computed inside the plan that uses it rather than by a
    separate job."""
    return df.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def first_appearance(clean: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct key with ``_first``: its earliest landing position."""
    return clean.groupBy(*keys).agg(F.min(landing_key()).alias("_first"))


def assign_ids(new: DataFrame, id_col: str, start_after, order_cols=("_first",)) -> DataFrame:
    """Adds ``id_col`` = start_after + 1, 2, ... in ``order_cols`` order;
    ``start_after`` is a number or a scalar Column."""
    ranked = running_position(new, list(order_cols), "_pos")
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return ranked.withColumn(id_col, (start + F.col("_pos") + 1).cast("long")).drop("_pos")


def surrogate_keys(clean: DataFrame, existing: DataFrame, clean_keys: list[str],
                   existing_keys: list[str], id_col: str) -> DataFrame:
    """New members of a dimension with their ids: keys of ``clean`` absent
    from ``existing``, numbered after the largest existing id by first
    appearance. Existing ids never change."""
    firsts = first_appearance(clean, clean_keys)
    known = existing.select(*[F.col(e).alias(c) for c, e in zip(clean_keys, existing_keys)])
    new = firsts.join(known, clean_keys, "left_anti")
    return assign_ids(new, id_col, max_id(existing, id_col)).select(id_col, *clean_keys)


def load_branches(clean: DataFrame, branches: DataFrame) -> DataFrame:
    """New (branch_name, city) pairs; a known name in another city is new."""
    return surrogate_keys(clean, branches, ["branch_name", "city"], ["branch_name", "city"], "branch_id")


def load_salesmen(clean: DataFrame, salesmen: DataFrame) -> DataFrame:
    """New seller names, regardless of branch."""
    new = surrogate_keys(clean, salesmen, ["salesman_fname", "salesman_lname"],
                         ["first_name", "last_name"], "salesman_id")
    return new.select("salesman_id", F.col("salesman_fname").alias("first_name"),
                      F.col("salesman_lname").alias("last_name"))


def load_clients(clean: DataFrame, clients: DataFrame, phones: DataFrame, emails: DataFrame) -> DataFrame:
    """New client names: some clean row has the name, a name, phone and
    email all unknown. Namesakes share one client; ids follow the name's
    first appearance."""
    names = ["client_fname", "client_lname"]
    known_names = clients.select(F.col("first_name").alias("client_fname"), F.col("last_name").alias("client_lname"))
    known_phones = phones.select(F.col("phone_number").alias("client_phone"))
    known_emails = emails.select(F.col("email").alias("client_email"))
    qualifying = (clean.select(*names, "client_phone", "client_email")
                  .join(known_names, names, "left_anti")
                  .join(known_phones, ["client_phone"], "left_anti")
                  .join(known_emails, ["client_email"], "left_anti")
                  .select(*names).distinct())
    new = first_appearance(clean, names).join(qualifying, names, "left_semi")
    numbered = assign_ids(new, "client_id", max_id(clients, "client_id"))
    return numbered.select("client_id", F.col("client_fname").alias("first_name"),
                           F.col("client_lname").alias("last_name"))


def _owners(clients_all: DataFrame) -> DataFrame:
    return clients_all.select("client_id", F.col("first_name").alias("client_fname"),
                              F.col("last_name").alias("client_lname"))


def load_client_emails(clean: DataFrame, clients_all: DataFrame, emails: DataFrame) -> DataFrame:
    """Unknown emails attached to every client of the row's name; an email
    whose name has no client is stored with a null owner."""
    fresh = (clean.filter(F.col("client_email").isNotNull())
             .select("client_fname", "client_lname", "client_email")
             .join(emails.select(F.col("email").alias("client_email")), ["client_email"], "left_anti"))
    owned = fresh.join(_owners(clients_all), ["client_fname", "client_lname"], "left")
    return owned.select(F.col("client_id").alias("person_id"), F.col("client_email").alias("email")).distinct()


def load_client_phones(clean: DataFrame, clients_all: DataFrame, phones: DataFrame) -> DataFrame:
    """Unknown phones attached to every client of the row's name; phones
    without a named client are dropped."""
    fresh = (clean.filter(F.col("client_phone").isNotNull())
             .select("client_fname", "client_lname", "client_phone")
             .join(phones.select(F.col("phone_number").alias("client_phone")), ["client_phone"], "left_anti"))
    owned = fresh.join(_owners(clients_all), ["client_fname", "client_lname"], "inner")
    return owned.select(F.col("client_id").alias("person_id"), F.col("client_phone").alias("phone_number")).distinct()
