"""The operators applied to the tables of a data folder, one query each.

Every query takes (spark, data_dir), reads whole tables and returns a row per
document or finding. Digests of texts, spans and token ids make results easy to
compare between runs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillstar.llm import byte_pairs, disclosure, importance, language_id, quality_rules
from tillstar.llm.chat import format_chats, read_turns, unescape
from tillstar.llm.decontamination import find_items
from tillstar.llm.ngram_join import ngram_join
from tillstar.llm.packing import cut_texts, pack_pieces
from tillstar.llm.periodic_runs import collapse_runs
from tillstar.llm.pivot_clusters import cluster_vectors
from tillstar.llm.token_counts import TokenizerFile, count_tokens
from tillstar.sources.tables import read_table

#: Tokens that a document may have in a training window.
TOKEN_LIMIT = 1024
#: Components of an embedding.
EMBEDDING_SIZE = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def importance_sample(spark: SparkSession, data_dir: str, target_size: int = 20_000) -> DataFrame:
    """Documents drawn for their likeness to labelled good ones (quality 1, not toxic).

    The target is learned from at most ``target_size`` good documents, chosen by a hash of doc_id, so that only their
    ids travel. As many documents are kept as the labels call good, and a twentieth more: good ones near the
    edge would else lose their places to others by chance. Without labels all are kept."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        ((F.min("quality") == 1) & (F.max("toxic") == 0)).alias("good"))
    good = labels.agg(F.avg(F.col("good").cast("int"))).first()[0]
    share = 1.0 if good is None else min(1.0, 1.05 * good)
    target = (labels.filter("good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_size)
              .select("doc_id", F.lit(True).alias("in_target")))
    return importance.resample(docs.select("doc_id", "text").join(F.broadcast(target), "doc_id", "left"), share)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 four-word shingles."""
    return ngram_join(read_table(spark, data_dir, "documents"), size=4, percent=85)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests:
    (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    entries = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    tokens = (byte_pairs.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), entries)
              .select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256")))
    return byte_pairs.decode(tokens, entries).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(docs, TokenizerFile(tokenizer_file("byte_bpe_50k.json"))).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score); a fifth of the documents, by a checksum of
    doc_id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return language_id.predict(docs.drop("lang"), language_id.train(docs.filter("not held_out"))).select(
        "doc_id", "held_out", "lang_pred", "score")


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    names = F.array(*map(F.lit, disclosure.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms of every document: (doc_id, n_email, n_ip, n_card,
    n_phone, base_sha256, spans); base_sha256 covers the four patterns' spans."""
    found = disclosure.find_disclosures(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < disclosure.KINDS.index("term"))
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(disclosure.KINDS[:-1])],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the learned rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.judge(docs, rules).select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words",
        "base_failed", "kept", "reason")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and reads them back: digests of
    the turns and of all text under the loss mask, with their sizes."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    said = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    return (format_chats(rows).withColumns({"turns": read_turns(F.col("formatted")), "said": said})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("said").cast("long").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "in_order"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the longest one, and digests of
    all runs and of the text without their repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the whole embeddings, in units of 1/1024, after ten rounds: (vec_id, cluster, distance,
    cluster_inertia, inertia, centroid_sha256).

    Vectors without 64 finite components are left out. The vectors to start with are chosen by a
    hash of vec_id, so every run gives the same clusters."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = (read_table(spark, data_dir, "embeddings").filter(F.size("embedding") == EMBEDDING_SIZE).filter(finite)
               .select("vec_id", whole.alias("vector")))
    by_hash = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found, centres = cluster_vectors(vectors, lambda rows: rows.orderBy(by_hash), clusters=8, rounds=10)
    found = found.checkpoint()
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = spark.createDataFrame([(i, ",".join(map(str, c.tolist()))) for i, c in enumerate(centres)], "cluster int, numbers string")
    return (found.join(F.broadcast(sums), "cluster").join(F.broadcast(digests), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", sums.select(F.sum("cluster_inertia")).scalar().alias("inertia"),
                    F.sha2("numbers", 256).alias("centroid_sha256")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens: (doc_id, piece, start, length, ids_crc32, sequence_id, offset)."""
    pieces = cut_texts(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
