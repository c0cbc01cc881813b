"""Tests for the built-in corpus queries and the pipeline, using the sample corpus."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit, regexp_replace, sha2

import corpus_pipeline
from gaugewell.llm import queries
from gaugewell.llm.corpus import read_table
from gaugewell.llm.url_filters import apply_url_rules, build_rule_table
from gaugewell.plans.sql import expected_result_sql
from tests.compare import assert_same_rows
from tests.llm.texts import make_df, make_edge_case_documents, generate_text

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.near_duplicate_texts, queries.archived_pages],
)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        assert_same_rows(
            query(spark, sample),
            connection.sql(expected_result_sql(query)).to_arrow_table(),
        )


def test_identifies_language_of_held_out_documents(spark, sample):
    predictions_df = queries.document_languages(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg((col("lang") == col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_flags_toxic_held_out_documents_with_few_false_positives(spark, data_root):
    dataset_dir = f"{data_root}/sf0.1"
    predictions_df = queries.toxicity_scores(spark, dataset_dir).join(
        read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    flag_rate_by_label = dict(
        predictions_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.01


def test_blocks_pages_that_redirect_to_a_blocked_site(spark, sample):
    pages_df = read_table(spark, sample, "pages")
    # Synthetic redirect log: every .net page redirects to .com through a link shortener.
    short_url = concat(lit("http://short.example/"), "page_id")
    target_url = regexp_replace("url", r"\.net/", ".com/")
    redirected_pages_df = pages_df.filter(col("url") != target_url)
    redirects_df = (
        redirected_pages_df.select("url", short_url)
        .union(redirected_pages_df.select(short_url, target_url))
        .toDF("source", "target")
    )
    verdicts_df = apply_url_rules(
        pages_df, build_rule_table(spark, queries.URL_RULES), redirects_df
    )
    newly_blocked_df = (
        verdicts_df.subtract(queries.url_verdicts(spark, sample))
        .filter("verdict = 'block'")
        .select("page_id")
    )
    assert_same_rows(
        newly_blocked_df,
        pages_df.filter(col("url").contains(".net/de/")).select("page_id"),
    )
    assert not newly_blocked_df.isEmpty()


def test_tokenization_queries_agree_on_every_document(spark, sample):
    documents_df = read_table(spark, sample, "documents")
    round_trip = queries.bpe_round_trip(spark, sample).toArrow()
    digests_df = documents_df.select(
        "doc_id", sha2("text", 256).alias("decoded_sha256")
    )
    assert_same_rows(digests_df, round_trip.select(["doc_id", "decoded_sha256"]))
    section_totals_df = (
        queries.section_token_counts(spark, sample)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"))
    )
    piece_totals_df = (
        queries.packed_pieces(spark, sample).groupBy("doc_id").agg(F.sum("length") - 1)
    )
    for totals_df in (section_totals_df, piece_totals_df):
        assert_same_rows(
            totals_df.toDF("doc_id", "n_tokens"),
            round_trip.select(["doc_id", "n_tokens"]),
        )


def test_pipeline_drops_expected_documents_per_stage_and_packs_the_rest(
    spark, tmp_path
):
    clean_rows = [
        (doc_id, generate_text(doc_id, 120), "xx") for doc_id in range(10, 90)
    ]
    # The insults are synthetic test data.
    toxic_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 50)} stupid idiot {generate_text(-doc_id, 50)} scum",
            "xx",
        )
        for doc_id in range(100, 112)
    ]
    extra_rows = [
        (200, f"{clean_rows[0][1]} {generate_text(0, 2)}", "xx"),
        (201, clean_rows[1][1], None),
        (202, "qxwy zjqx", None),
    ]
    documents_df = make_df(
        spark,
        [*clean_rows, *toxic_rows, *extra_rows, *make_edge_case_documents()],
        DOCUMENT_SCHEMA,
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id >= 100))
        for doc_id, _, _ in clean_rows[::2] + toxic_rows[::2]
    ]
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        documents_df,
        *(
            spark.read.parquet(f"{tmp_path}/out/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
    ]
    assert all(stage_df.columns == documents_df.columns for stage_df in stage_dfs)
    input_ids, non_toxic_ids, known_language_ids, deduplicated_ids = (
        Counter(row.doc_id for row in stage_df.collect()) for stage_df in stage_dfs
    )
    assert input_ids - non_toxic_ids == Counter(range(100, 112))
    assert set(non_toxic_ids - known_language_ids) == {202, None, *range(9000, 9011)}
    assert known_language_ids - deduplicated_ids == Counter([200, 201, 8999])
    assert (
        Counter(row.doc_id for row in pieces_df.filter("start = 0").collect())
        == deduplicated_ids
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, sample, stage):
    assert stage(spark, make_df(spark, [], DOCUMENT_SCHEMA), sample).isEmpty()


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark, sample):
    documents_df = make_df(
        spark, [(1, "words", None), (2, "123", None), (3, None, None)], DOCUMENT_SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_unknown_languages(
            spark, documents_df, sample
        ).collect()
    ] == [1]
