"""Predefined queries that run each corpus operator on a full table with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    raise_error,
    sha1,
    sha2,
    when,
)

from gaugewell.llm import bpe, quality_rules, warc
from gaugewell.llm.corpus import in_fold, read_table
from gaugewell.llm.embedding_dedup import find_near_duplicate_vectors
from gaugewell.llm.jaccard_join import cluster_similar_documents
from gaugewell.llm.language_id import identify_languages, train_filters
from gaugewell.llm.packing import pack_documents
from gaugewell.llm.token_counts import tokens_per_section
from gaugewell.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from gaugewell.llm.url_filters import (
    ALLOW,
    BLOCK,
    extract_declared_links,
    apply_url_rules,
    build_rule_table,
)
from gaugewell.llm.vocabulary import ID_TYPE, Vocabulary, tokenizer_file
from gaugewell.sources.storage import materialize, create_workspace

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# (held-out fold, number of folds) for each model.
_TOXICITY_TEST_FOLD = (1, 3)
_LANGUAGE_TEST_FOLD = (2, 4)


def fit_toxicity_model(documents: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``documents``, using the corpus labels outside the test fold."""
    labels = read_table(documents.sparkSession, sf_dir, "labels")
    return train_toxicity(documents, labels.filter(~in_fold(*_TOXICITY_TEST_FOLD)))


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` into 1024-token sequences and return each piece with the CRC-32 of its token ids."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    vocabulary = Vocabulary.from_tokenizer_json(documents.sparkSession, path)
    pieces = pack_documents(documents, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    crc = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc,
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
        "ids",
    )


def _load_ranked_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None
) -> Vocabulary:
    return Vocabulary.from_rank_file(
        spark, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def quality_verdicts(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's quality metrics and verdict, and write ``ledger`` and ``ablations`` to ``output``."""
    output_dir = output or create_workspace(spark, "quality")
    ledger = quality_rules.write_ledger(
        read_table(spark, sf_dir, "documents"), f"{output_dir}/ledger"
    )
    policies = (
        quality_rules.BASE_POLICY,
        quality_rules.PROSE_POLICY,
        quality_rules.STRICT_POLICY,
    )
    quality_rules.compute_rule_ablations(ledger, policies).write.parquet(
        f"{output_dir}/ablations"
    )
    base_failed = (~quality_rules.BASE_POLICY.keeps(col("failure_bits"))).alias(
        "base_failed"
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = quality_rules.apply_policy(ledger, quality_rules.PROSE_POLICY)
    return verdicts.select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy"
    )


def section_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per lead sentence and paragraph, assigning each token to the section it overlaps most."""
    return tokens_per_section(
        read_table(spark, sf_dir, "documents"),
        _load_ranked_vocabulary(spark, tokenizer_dir),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing related documents together."""
    return pack_for_training(
        read_table(spark, sf_dir, "documents"), tokenizer_dir
    ).drop("ids")


def near_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    return cluster_similar_documents(
        read_table(spark, sf_dir, "documents"), width=3, percent=90
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    documents = read_table(spark, sf_dir, "documents")
    scores = score_toxicity(documents, fit_toxicity_model(documents, sf_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*_TOXICITY_TEST_FOLD).alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag whether the document was held out of training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(*_LANGUAGE_TEST_FOLD)
    predictions = identify_languages(
        documents, train_filters(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in ``output``, then read them back and summarize each record."""
    planned = warc.plan_records(read_table(spark, sf_dir, "pages"))
    records = warc.read_archives(
        warc.write_archives(planned, output or create_workspace(spark, "archives"))
    )
    payload = when(isnull("error"), col("payload")).otherwise(
        raise_error(concat_ws(": ", "path", "error"))
    )
    size = length(payload).cast("bigint").alias("size")
    digest = sha1(payload).alias("digest")
    summaries = materialize(
        records.select("page_id", "record_type", "record_id", "refers_to", size, digest)
    )
    return warc.resolve_revisits(summaries, "page_id", "size", "digest").select(
        "page_id",
        coalesce("original.size", "size").alias("payload_bytes"),
        coalesce("original.digest", "digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.9 and pick one representative per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.9
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document and decode it again; return the token count and the digests of both results."""
    vocabulary = _load_ranked_vocabulary(spark, tokenizer_dir)
    return bpe.encode_documents(
        read_table(spark, sf_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the URL rules to each page, propagating verdicts through declared links and implied URL aliases."""
    pages = read_table(spark, sf_dir, "pages")
    return apply_url_rules(
        pages, build_rule_table(spark, URL_RULES), extract_declared_links(pages)
    )
