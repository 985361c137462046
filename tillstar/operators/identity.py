"""Client identity: records that share a phone or an email, transitively,
are one real-world customer.

Labels are prefixed so that any phone sorts before any email, and any email
before a warehouse client id: a component's label is then its smallest
phone, else its smallest email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillstar.operators.components import connected_components

_PHONE, _EMAIL, _CLIENT = "0", "1", "3"


def client_identity_clusters(clean: DataFrame, clients: DataFrame, phones: DataFrame,
                             emails: DataFrame) -> DataFrame:
    """One row per distinct (first name, last name, cluster): the cluster is
    the smallest phone of the name's component (or smallest email when it
    has no phone) and size the distinct names in the component."""
    feed = (clean.select(F.col("client_fname").alias("first_name"), F.col("client_lname").alias("last_name"),
                         F.concat(F.lit(_PHONE), "client_phone").alias("p"),
                         F.concat(F.lit(_EMAIL), "client_email").alias("e"))
            .distinct())
    client_node = F.concat(F.lit(_CLIENT), F.col("client_id").cast("string"))
    wh_phone = phones.filter(F.col("person_id").isNotNull() & F.col("phone_number").isNotNull()).select(
        F.concat(F.lit(_CLIENT), F.col("person_id").cast("string")).alias("src"),
        F.concat(F.lit(_PHONE), "phone_number").alias("dst"))
    wh_email = emails.filter(F.col("person_id").isNotNull() & F.col("email").isNotNull()).select(
        F.concat(F.lit(_CLIENT), F.col("person_id").cast("string")).alias("src"),
        F.concat(F.lit(_EMAIL), "email").alias("dst"))
    self_loops = clients.select(client_node.alias("src"), client_node.alias("dst"))
    feed_edges = feed.select(F.col("p").alias("src"), F.col("e").alias("dst"))
    feed_self = feed.select(F.col("p").alias("src"), F.col("p").alias("dst"))
    edges = feed_edges.unionByName(feed_self).unionByName(wh_phone).unionByName(wh_email)
    labels = connected_components(edges.unionByName(self_loops).filter("src is not null and dst is not null"))
    records = (feed.select("first_name", "last_name", F.col("p").alias("node"))
               .unionByName(clients.select("first_name", "last_name", client_node.alias("node"))))
    named = records.join(labels, ["node"], "left").withColumn("label", F.coalesce("label", "node"))
    sizes = named.select("label", "first_name", "last_name").distinct().groupBy("label").agg(
        F.count(F.lit(1)).alias("size"))
    cluster = F.when(F.substring("label", 1, 1).isin(_PHONE, _EMAIL), F.expr("substring(label, 2)"))
    return (named.select("first_name", "last_name", "label").distinct().join(sizes, ["label"])
            .select("first_name", "last_name", cluster.alias("cluster"), "size"))
