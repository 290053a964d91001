"""Jobs that run each corpus operator on the tables in ``source`` with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import coalesce_empty
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.jaccard_join import jaccard_groups
from shelfcast.llm.lm_scoring import load_vocabulary, score_documents
from shelfcast.llm.mixing import assign_cyclic_weights, mix_sources
from shelfcast.llm.patterns import PII_PATTERNS
from shelfcast.llm.personal_data import find_personal_data, fit_tagger
from shelfcast.llm.prefixes import SimilarityConfig
from shelfcast.llm.quality_classifier import fit_classifier, quality_score
from shelfcast.llm.quality_rules import evaluate_documents
from shelfcast.llm.repeated_units import deduplicate_units
from shelfcast.llm.sharding import assign_shards, rendezvous_shard
from shelfcast.llm.url_filter import apply_url_rules
from shelfcast.sources.inputs import Inputs, open_table

SOURCE_WEIGHTS = (3, 1, 2)
SHARD_WEIGHTS = (1,) * 8
# Each rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark`` from a directory or catalog."""
    return open_table(spark, Inputs(spark, source).location(name))


def lattice_scores(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Score every document with a subword model adapted on an 80% training split."""
    docs = table(spark, source, "documents")
    return score_documents(docs, load_vocabulary(vocabulary), _is_held_out(folds=5))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return apply_url_rules(
        table(spark, source, "pages").select("page_id", "url"), rules
    ).drop("url")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """List the benchmark items that each document contains, verbatim or with a few word edits."""
    return find_contamination(
        table(spark, source, "documents"), table(spark, source, "benchmark")
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII spans, with counts and a SHA-256 digest of the pattern matches."""
    docs = table(spark, source, "documents")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(docs, fit_tagger(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_PATTERNS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        "settled",
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to one of eight shards, and report its shard if a ninth is added."""
    doc_stats = table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(coalesce_empty("text")).cast("long") + 1).alias("size"),
        F.crc32(coalesce_empty("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scale_out_shard = rendezvous_shard(F.col("doc_id"), (*SHARD_WEIGHTS, 1))
    return assign_shards(doc_stats, SHARD_WEIGHTS).withColumn(
        "grown_shard", scale_out_shard
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    return jaccard_groups(
        table(spark, source, "documents"), SimilarityConfig(width=3, percent=90)
    )


def deduplicated_texts(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines and long passages that already appear in an earlier document."""
    return deduplicate_units(table(spark, source, "documents"))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Keep or reject each document using quality rules calibrated on its language's labels."""
    evaluated = evaluate_documents(
        table(spark, source, "documents"), table(spark, source, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rule", "certified"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs = table(spark, source, "documents")
    held_out = _is_held_out(folds=3)
    model = fit_classifier(docs, table(spark, source, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix the sources to 1.5 times the corpus size and count the words sampled from each row."""
    docs = table(spark, source, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).accounts()


def _is_held_out(folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(1)
