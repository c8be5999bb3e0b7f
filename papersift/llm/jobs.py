"""Training-data jobs over a folder of tables.

Each function takes ``(spark, root)``, applies one operator to its whole table
and returns one row per input row (or per pair of conversations).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.llm import (
    collocations,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    passage_dedup,
    token_files,
    toxicity,
    url_filter,
    word_bpe,
)
from papersift.session import new_location, write_parquet
from papersift.sources.tables import read_table


#: Verdicts for hosts, their subdomains, and paths below them.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn toxicity from the labels of documents that are not held out."""
    return toxicity.fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``, ``passages``."""
    documents = read_table(spark, root, "documents")
    model = fit_toxicity_model(documents, read_table(spark, root, "labels"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 0.9 Jaccard similarity of three-word shingles."""
    return jaccard_join.jaccard_groups(read_table(spark, root, "documents"), size=3, percent=90)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    leaks = decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), size=10)
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document in a mix weighing the sources 5, 2, 1 in turn, counted in the mixed rows."""
    documents = read_table(spark, root, "documents")
    mix = mixing.plan_mix(documents, weights=(5, 2, 1), share=1.5, most=2.0)
    mixed = write_parquet(mixing.mix_sources(documents, mix=mix), new_location(spark, "mix"), compression="zstd")
    return mixing.taken_words(mix, mixed)


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the written files."""
    return token_files.token_files(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the URL rules for every page."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for every document, where texts are equal but for white space."""
    found = exact_dedup.deduplicate(read_table(spark, root, "documents"), new_location(spark, "digest_index"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    documents = read_table(spark, root, "documents")
    model = language_id.fit_languages(documents.where(~held_out(F.col("doc_id"))))
    return language_id.identify_languages(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected"
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that several documents share, and in which document each one stays."""
    return passage_dedup.repeated_passages(read_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of every language, of two to five words that occur together 100 times or more."""
    return collocations.collocations(read_table(spark, root, "documents"), longest=5, least=100, top=2000)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    decoded = word_bpe.decode_tokens(word_bpe.encode_texts(read_table(spark, root, "documents")))
    # As text an array reads [1, 2, 3].
    ids = F.translate(F.col("tokens").cast("string"), "[,]", "")
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
