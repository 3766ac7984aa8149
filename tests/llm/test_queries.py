"""Tests for the built-in queries and the pipeline on sample, synthetic edge-case and empty tables."""

import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

import corpus_pipeline
from tallywatch.llm import queries, sql
from tallywatch.llm.bpe.transducers import pack
from tallywatch.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tallywatch.session import run_concurrently
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import read_table
from tests.helpers import to_multiset, rows, run_sql, write_tables
from tests.llm.corpus import generate_text, tokenizer_path, with_conflicting_columns
from tests.llm.test_pii import find_seed_spans

SQL_BY_QUERY = {
    queries.archived_pages: sql.ARCHIVED_PAGES,
    queries.contaminated_documents: sql.CONTAMINATED_DOCUMENTS,
    queries.exact_copies: sql.EXACT_DUPLICATES,
    queries.near_copies: sql.NEAR_DUPLICATES,
}
QUERIES_WITHOUT_SQL = (
    queries.tokenized_documents,
    queries.sharded_documents,
    queries.main_texts,
    queries.toxicity_scores,
    queries.personal_data,
    corpus_pipeline.run,
)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write edge-case tables with one range of document IDs per category.

    IDs below 100 are clean, 1xx toxic, 2xx exact duplicates, 3xx near duplicates and
    4xx contaminated with benchmark text.
    """
    rng = random.Random(22)
    clean_texts = [generate_text(rng, 120) for _ in range(60)]
    benchmark_text = generate_text(rng, 30)
    texts = dict(enumerate([*clean_texts, None, generate_text(rng, 30_000)]))
    texts |= {
        100 + n: f"{generate_text(rng, 50)} stupid idiot, scum" for n in range(12)
    }
    texts |= {200: clean_texts[0], 201: clean_texts[1].replace(" ", "\n"), 202: ""}
    texts |= {300: f"{clean_texts[2]} more", 301: clean_texts[3].upper()}
    texts |= {400: f"{generate_text(rng, 80)} {benchmark_text}"}
    page = f"<article><p>{clean_texts[0]} {clean_texts[1]}</p></article>"
    tables = {
        DOCUMENTS: [(doc_id, text, None, None, None) for doc_id, text in texts.items()],
        LABELS: [(doc_id, None, int(doc_id // 100 == 1)) for doc_id in texts],
        BENCHMARK: [(9, benchmark_text), (10, benchmark_text), (11, None)],
        PAGES: [
            (1, None, page),
            (2, "u", page),
            (3, "u", None),
            (4, "u", "x"),
            (5, "u", "x"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(scope="module")
def texts(small_dir):
    return dict(rows(run_sql("SELECT doc_id, text FROM documents", small_dir)))


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_exact_queries_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    results = run_concurrently(
        spark, *[lambda query=query: query(spark, data_dir) for query in SQL_BY_QUERY]
    )
    for result_df, statement in zip(results, SQL_BY_QUERY.values()):
        expected = run_sql(statement, data_dir)
        assert (
            result_df.schema.simpleString()
            == from_arrow_schema(expected.schema).simpleString()
        )
        assert to_multiset(result_df) == to_multiset(expected)


def test_empty_tables_give_empty_results(spark, tmp_path):
    empty_dir = write_tables(
        tmp_path, {table: [] for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES)}
    )
    count_jobs = [
        lambda query=query: query(spark, empty_dir).count()
        for query in [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL]
    ]
    assert not any(run_concurrently(spark, *count_jobs))


def test_tokens_match_reference_tokenizer(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    tokens_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert to_multiset(queries.tokenized_documents(spark, small_dir)) == Counter(
        (
            doc_id,
            len(token_ids),
            sha256(pack(token_ids)),
            sha256(tokenizer.decode(token_ids, skip_special_tokens=False)),
        )
        for doc_id, token_ids in tokens_by_doc.items()
    )


def test_every_document_is_assigned_a_shard_and_slot(spark, small_dir, texts):
    sharded_df = queries.sharded_documents(spark, small_dir)
    assert to_multiset(sharded_df, "doc_id", "size", "text_crc32") == Counter(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    shard_counts = to_multiset(sharded_df, "shard")
    assert sorted(shard_counts) == [(shard,) for shard in range(queries.N_SHARDS)]
    expected_slots = [
        (shard, slot)
        for (shard,), n_rows in shard_counts.items()
        for slot in range(n_rows)
    ]
    assert to_multiset(sharded_df, "shard", "slot") == Counter(expected_slots)


def test_main_texts_match_article_content(spark, medium_dir):
    articles = run_sql(
        """SELECT page_id, regexp_replace(regexp_extract(html, '(?s)<article>.*</article>'),
            '<[^>]*>', ' ', 'g')
        FROM pages WHERE NOT regexp_matches(html, '&(amp|quot|lt|gt|#)')""",
        medium_dir,
    )
    text_by_page = dict(rows(queries.main_texts(spark, medium_dir), "page_id", "text"))
    assert len(articles) > 200
    for page_id, article in rows(articles):
        assert text_by_page[page_id].split() == article.split()


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir).where("held_out")
    confusion_matrix = to_multiset(
        scores_df.join(read_table(spark, medium_dir, LABELS), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_pii_spans_are_serialized_and_counted(spark, small_dir, texts):
    for doc_id, *counts, digest, spans in rows(queries.personal_data(spark, small_dir)):
        seed_spans = find_seed_spans(texts[doc_id])
        type_counts = Counter(pii_type for pii_type, _, _ in seed_spans)
        assert counts == [
            type_counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        ]
        serialized_spans = [":".join(map(str, span)) for span in seed_spans]
        assert digest == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(spans.split(","))


def test_each_stage_drops_only_its_target_documents(spark, odd_dir):
    source_df = read_table(spark, odd_dir, DOCUMENTS)
    docs_df = with_conflicting_columns(source_df.union(source_df.where("doc_id = 5")))
    columns, expected_ids = docs_df.columns, {
        doc_id for doc_id, in rows(docs_df, "doc_id")
    }
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES, start=1):
        docs_df = materialize(stage(spark, docs_df, odd_dir))
        expected_ids = {
            doc_id for doc_id in expected_ids if doc_id // 100 != stage_number
        }
        assert to_multiset(docs_df, "doc_id") == Counter(
            zip([*expected_ids, 5] if name == "toxicity" else expected_ids)
        )
        assert docs_df.columns == columns or name == "bpe"
