"""Every stage of the corpus pipeline on nulls, repeated rows, shared ids, clashing columns and an empty table."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a ``labels`` table; the labelled insult is made up."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", 7) for i, t in rows], SCHEMA)


def texts(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


ODD = [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, ""), (None, "only here"), (None, "b"), (5, "a c"), (5, "another text of the same id")]


def test_exact_copies_leave_one_row(spark, tables):
    left = corpus_pipeline.drop_copies(spark, table(spark, ODD), tables)
    assert left.columns == table(spark, []).columns
    assert texts(left) == Counter([(1, "a"), (2, "b"), (4, ""), (None, "only here"), (5, "a c"), (5, "another text of the same id")])


def test_near_copies_keep_the_smallest_id(spark, tables):
    left = texts(corpus_pipeline.drop_near_copies(spark, table(spark, [(9, "a"), (8, "a"), (7, "entirely other words"), (None, "x"), (6, None), (5, "")]), tables))
    assert left == Counter([(8, "a"), (7, "entirely other words"), (None, "x"), (5, "")])


def test_toxic_texts_go_and_clean_ones_stay(spark, tables):
    rows = [(i, f"plain words number {i % 7} and {i % 5}" + (" grumblefoo" if i % 4 == 0 else "")) for i in range(200)]
    rows += [(300, None), (300, None), (None, "plain words"), (301, "oh grumblefoo")]
    left = texts(corpus_pipeline.drop_toxic(spark, table(spark, rows), tables))
    assert left == Counter((i, t) for i, t in rows if "grumblefoo" not in (t or ""))


def test_other_stages_take_odd_rows(spark, tables):
    redacted = corpus_pipeline.redact_personal_data(spark, table(spark, [*ODD, (9, "write to made-up@example.org")]), tables)
    assert texts(redacted) == Counter([*ODD, (9, "write to [EMAIL]")])
    packed = corpus_pipeline.pack_sequences(spark, table(spark, ODD), tables)
    assert packed.where("start = 0").count() == len(ODD)


def test_all_stages_take_an_empty_table(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), tables).count() == 0
