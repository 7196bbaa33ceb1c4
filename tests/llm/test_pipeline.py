"""Test each pipeline stage on known-bad documents, edge-case rows and empty input."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rosterline.llm.corpus import SCHEMAS
from rosterline.sources.scratch import materialize
from tests.llm import support
from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = SCHEMAS["documents"]


def make_document(doc_id, text, lang="xa", source="main"):
    return doc_id, text, lang, source, None if text is None else len(text)


def generate_clean_documents(rng):
    languages = enumerate(["xa", "xo"] * 20)
    return [
        make_document(doc_id, support.generate_text(rng, 200, lang), lang, lang)
        for doc_id, lang in languages
    ]


def test_each_stage_removes_only_its_target_documents(spark, encode):
    rng = Random(17)
    clean_rows = generate_clean_documents(rng)
    text = clean_rows[0][1]
    halves = [support.generate_text(rng, 90, lang) for lang in ("xa", "xo")]
    bad_texts = {
        "language_id": [None, "1 2 3", " ".join(halves)],
        "quality_rules": ["Kama nita.", "kama " * 200, halves[0].replace(" ", "$$$ ")],
        "near_duplicates": [text, f"{text} Kama nita."],
    }
    bad_ids = {
        name: range(100 * n, 100 * n + len(bad_texts[name]))
        for n, name in enumerate(bad_texts, 1)
    }
    bad_rows = [
        make_document(*pair, None)
        for name in bad_texts
        for pair in zip(bad_ids[name], bad_texts[name])
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, clean_rows + bad_rows)

    *filters, (_, mix), (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_rows, docs_df = set(docs_df.collect()), materialize(
            stage(spark, docs_df, "unused")
        )
        assert {row.doc_id for row in input_rows ^ set(docs_df.collect())} == set(
            bad_ids[name]
        )

    mixed_df = materialize(mix(spark, docs_df, "unused"))
    assert set(mixed_df.collect()) == set(clean_rows)
    assert Counter(row.source for row in mixed_df.collect()) == {"xa": 40, "xo": 20}
    token_counts = Counter()
    for segment in pack(spark, mixed_df, "unused").collect():
        token_counts[segment.doc_id] += segment.length
    copies = {"xa": 2, "xo": 1}
    assert token_counts == {
        doc_id: copies[lang] * (len(encode(text)) + 1)
        for doc_id, text, lang, *_ in clean_rows
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_extra_columns(spark, name, stage):
    clean_rows = generate_clean_documents(Random(18))[:12]
    edge_rows = [
        make_document(100 + n, text, None, None)
        for n, text in enumerate(support.EDGE_CASE_TEXTS)
    ]
    rows = [
        *clean_rows,
        *[clean_rows[0]] * 9,
        *edge_rows,
        (None,) * 5,
        make_document(None, clean_rows[1][1], "xo"),
    ]
    df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    result_df = stage(spark, support.with_conflicting_columns(df), "unused")
    actual = result_df.collect()
    assert actual
    if name != "packing":
        assert result_df.dtypes == df.dtypes and set(actual) <= set(rows)
    if name != "source_mixing":
        assert {row.doc_id for row in actual} >= set(range(12))


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "sequence_id" in result_df.columns
