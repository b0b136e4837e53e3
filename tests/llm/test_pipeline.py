"""Every stage of the corpus pipeline on odd rows, made up for the tests: null and repeated ids, null, empty and long texts, extra columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, secrets string, key int, row int"


def rows_of(spark, rows: list[tuple[int | None, str | None]]):
    full = [(k, "s", None, None if t is None else len(t), t, "own", 1, 2) for k, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def words(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels = spark.createDataFrame([(k, k % 2) for k in range(4)], "doc_id long, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    rows_of(spark, [(1, words(1)), (1, words(1)), (None, words(2)), (None, None), (3, "")]).write.parquet(f"{path}/documents.parquet")
    return path


def texts(frame) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_toxicity_keeps_clean_odd_rows(spark, folder):
    rows = [(1, words(1)), (1, words(1)), (None, words(2)), (4, None), (5, ""), (6, words(3, 50_000))]
    kept = corpus_pipeline.drop_toxic(spark, rows_of(spark, rows), folder)
    assert texts(kept) == sorted(rows, key=str)


def test_one_row_stays_of_each_group_of_copies(spark, folder):
    rows = [(7, words(1)), (7, words(1)), (None, words(1)), (None, words(2)), (None, words(2)), (7, words(3)), (8, None), (9, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, rows_of(spark, rows), folder)
    assert texts(kept) == sorted([(7, words(1)), (None, words(2)), (7, words(3)), (8, None)], key=str)


def test_passages_are_not_cut_from_other_texts_without_an_id(spark, folder):
    shared = words(9, 30)
    rows = [(1, shared), (None, f"{shared} {words(4)}"), (None, words(5)), (None, None), (2, ""), (3, words(6, 50_000))]
    cut = corpus_pipeline.cut_repeated_passages(spark, rows_of(spark, rows), folder)
    assert texts(cut) == sorted([(1, shared), (None, words(4)), *rows[2:]], key=str)


def test_secrets_are_masked_beside_a_column_of_that_name(spark, folder):
    rows = [(1, "my password=hunter2hunter2 is old"), (1, None), (None, ""), (2, "plain words")]  # not a real credential
    masked = corpus_pipeline.mask_secrets(spark, rows_of(spark, rows), folder)
    assert texts(masked) == sorted([(1, "my [SECRET] is old"), *rows[1:]], key=str)
    assert {(r.secrets, r.key, r.row) for r in masked.collect()} == {("own", 1, 2)}
    assert {r.n_chars for r in masked.collect() if r.text and "SECRET" in r.text} == {len("my [SECRET] is old")}


def test_stages_keep_the_columns_and_accept_an_empty_table(spark, folder):
    none = rows_of(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        made = stage(spark, none, folder)
        assert made.count() == 0
        assert stage is corpus_pipeline.pack_sequences or made.columns == none.columns


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, 1, 3]  # the texts without words are one group, of which id 3 is the smallest
    assert len({r.sequence_id for r in packed}) == 1
