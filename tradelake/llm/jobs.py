"""One function per corpus job: (spark, tables_dir) -> DataFrame.

``tables_dir`` holds documents, labels, benchmark, pages and embeddings as
Parquet. Each job covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import (contamination, language, mixing, near_duplicates, neighbours, personal_data, quality, store,
                           token_files, tokens, url_filter, warc)

#: Which sites a crawl takes, whatever the mined rules say.
SITE_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, fixed by its id."""
    return F.crc32(doc_id.cast("string")) % folds


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix of one and a half times the corpus."""
    return (mixing.mixed(_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back."""
    path = store.new_path(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    number = lambda name: F.regexp_extract(name, r"([0-9-]+)>$", 1).try_cast("long")
    records = warc.read_archives(spark, path)
    digest = F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(warc.base32_sha1(F.col("payload")))
    return records.select(number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
                          number("refers_to").alias("refers_to"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.filtered(_table(spark, tables_dir, "pages"), SITE_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out of training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(F.col("doc_id"), 5) == 0
    model = language.train(docs.where(~held_out))
    return language.predicted(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, edited copies included."""
    return contamination.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.Model:
    labels = _table(spark, tables_dir, "labels").where(_fold(F.col("doc_id"), 4) != 2)
    return quality.train(docs, labels, "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a quarter is held out of training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.scored(docs, _quality_model(spark, docs, tables_dir))
    return scored.select("doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, and whether it exceeds a context of 2,048."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokens.token_counts(_table(spark, tables_dir, "documents"), f"{folder}/word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.with_spans(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    certain = F.filter(spans, lambda s: s["kind"].isin(*personal_data.CERTAIN))
    return found.select("doc_id", *(count(kind) for kind in personal_data.CERTAIN),
                        F.sha2(personal_data.listed(certain), 256).alias("base_sha256"), personal_data.listed(spans).alias("spans"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product to every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).select("query_id", "rank", "vec_id", "score")


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents as binary files and list what they hold."""
    folder = store.new_path(spark, "token-ids")
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    token_files.write_token_files(_table(spark, tables_dir, "documents"), tokenizer, folder, end_id=2)
    return token_files.read_token_files(spark, folder)


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with numbers for names, but for the text, so that no column clashes
    with one that a stage adds."""
    return docs.toDF(*(c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    A null text is judged like an empty one. Repeated rows are judged alike, and all
    columns stay as they are, also those named like the classifier's.
    """
    plain = _plain(docs)
    scored = quality.scored(plain, _quality_model(spark, docs, tables_dir))
    return scored.where("predicted = 1").select(plain.columns).toDF(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key``: the id or, for documents without one, a hash of
    text and source, so that each of them is decided on its own."""
    own = F.sha2(F.to_json(F.struct("text", "source")), 256)
    return docs.withColumn("_key", F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), own))


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies: the first by id, compared as text.

    Rows equal in id and text are copies too, with or without an id. A text without
    words has no near copies. Other columns play no part and stay as they are. Only
    documents that may be dropped are shuffled.
    """
    plain = _plain(docs)
    doc_id = F.col(plain.columns[docs.columns.index("doc_id")]).cast("string")
    keyed = plain.withColumn("_key", F.concat_ws("=", F.coalesce(doc_id, F.lit("")), F.md5(F.coalesce("text", F.lit("")))))
    copies = near_duplicates.near_duplicates(keyed, "_key").groupBy("_key").agg(
        F.first(F.col("_key") != F.col("component_id")).alias("later"), F.count("*").alias("rows"))
    copies = store.written(copies.where("later or rows > 1").select("_key", "later"), "copies")
    rows = near_duplicates.marked(keyed, copies.select("_key"), "_key")
    moved = rows.where("maybe").join(copies.where("later"), "_key", "left_anti").dropDuplicates(["_key"])
    return rows.where("not maybe").select(plain.columns).unionAll(moved.select(plain.columns)).toDF(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Null and empty texts hold none. Rows that share an id go together; rows without an
    id are decided one by one. All columns stay as they are.
    """
    keyed = _keyed(docs)
    found = contamination.leaks(keyed, _table(spark, tables_dir, "benchmark"), "_key").select("_key").distinct()
    return keyed.join(store.written(found, "leaks"), "_key", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind.

    ``n_chars`` follows the new text. A null text stays null; repeated rows and all
    other columns stay as they are.
    """
    masked = personal_data.masked(F.col("text"), F.col("_spans"))
    return (personal_data.with_spans(docs, spans_col="_spans").withColumn("text", masked)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: every document as often as its source's target needs.

    Null and empty texts have no words to mix and are taken at most as often as others
    of their source. Equal rows are taken equally often. All columns stay,
    and ``copy`` counts the copies unless the documents have such a column.
    """
    plain = _plain(docs)
    named = dict(zip(docs.columns, plain.columns, strict=True))
    doc_id, source = F.col(named["doc_id"]).cast("string"), named["source"]
    keyed = plain.withColumn("_key", F.coalesce(doc_id, F.md5(F.coalesce("text", F.lit("")))))
    mix = mixing.mixture(keyed, id_col="_key", source_col=source).select(*plain.columns, "_copy").toDF(*docs.columns, "_copy")
    return mix.drop("_copy") if "copy" in docs.columns else mix.withColumnRenamed("_copy", "copy")
