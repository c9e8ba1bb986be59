"""Corpus jobs over whole tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm import (decontaminate, divergence, extract, grammar, language, licenses, nearest, packing, quality, ranking, repeats,
                            similar, surrogates)
from docketflow.session import new_output_dir
from docketflow.sources.tables import read_table

#: Score from which a document counts as good.
GOOD = 0.7


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 20-word passages that occur earlier, as counts and a digest."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of near duplicates that it belongs to."""
    return similar.similar_texts(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", F.coalesce(part == 2, F.lit(False)).alias("held_out"))
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model).select("row.doc_id", "row.held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product of components in 1/256ths, of every fiftieth vector."""
    wide = F.transform("embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(256 * x.cast("double"))))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", wide.alias("values"))
    return nearest.nearest(vectors, F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return extract.extract(pages, extract.fit(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, and read them back as counts and checksums."""
    path = new_output_dir(spark, "token_files")
    grammar.write(read_table(spark, data_dir, "documents"), path)
    return grammar.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, like next to like."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data and credentials replaced by surrogates."""
    found = surrogates.pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), surrogates.key_of(spark))
    return found.select("row.doc_id", "text", "n_replaced")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents: which licence, where, and how much of its wording."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, with place and similarity."""
    return decontaminate.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranking.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


RANKED_DOCUMENTS_SQL = r"""
WITH item AS (SELECT DISTINCT item_id, text FROM benchmark),
words AS (
  SELECT doc_id, translate(unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM documents),
asked AS (
  SELECT item_id, term, count(*) AS times FROM (
    SELECT item_id, translate(unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM item)
  GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM tf, corpus GROUP BY term, docs),
scores AS (
  SELECT item_id, doc_id, sum(times * w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total))))::BIGINT AS score
  FROM asked JOIN weights USING (term) JOIN tf USING (term) JOIN lengths USING (doc_id), corpus
  GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled documents that are not held out."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(part == 2, F.lit(False)).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs.where("not held_out").join(labels, "doc_id"))
    found = quality.score(docs, model).select("row.doc_id", "row.held_out", "score")
    return found.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, and by which terms."""
    return divergence.audit(read_table(spark, data_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (
  SELECT doc, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS lang_count FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
sizes AS (SELECT lang, count(*) AS v, sum(lang_count) AS lang_n FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, sum(n) AS n FROM counts GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
  SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n,
    1 + (1000000000 * (coalesce(c.n, 0) + 5)) // (coalesce(t.n, 0) + 5 * v) AS p,
    1 + (1000000000 * (lang_count + 5)) // (lang_n + 5 * v) AS q
  FROM sources s JOIN kept k USING (lang) JOIN sizes USING (lang)
  LEFT JOIN totals t ON t.lang = s.lang AND t.source = s.source
  LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term),
distances AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
