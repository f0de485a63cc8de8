from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_corpus,
    ids_of,
    generate_text,
    with_clashing_columns,
)

CLEAN_DOCS = [
    (n, generate_text(n, 400, lang), lang, lang)
    for n, lang in enumerate([*SYLLABLES] * 9, 1000)
]
NO_LETTERS_DOC = (2000, " ".join(map(str, range(90))), "aa", "aa")
TOO_SHORT_DOC = (2001, generate_text(1, 20), "aa", "aa")
REPETITIVE_DOC = (2002, f"{generate_text(2, 20)} " * 9, "aa", "aa")
DUPLICATE_DOC = (2003, CLEAN_DOCS[0][1], "aa", "bb")
NEAR_DUPLICATE_DOC = (2004, CLEAN_DOCS[0][1].upper().replace(" ", "\n"), "aa", "cc")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    input_folder = tmp_path_factory.mktemp("tables")
    output_folder = tmp_path_factory.mktemp("stages")
    rows = [
        *EDGE_CASE_ROWS,
        *CLEAN_DOCS,
        NO_LETTERS_DOC,
        TOO_SHORT_DOC,
        REPETITIVE_DOC,
        DUPLICATE_DOC,
        NEAR_DUPLICATE_DOC,
    ]
    with_clashing_columns(make_corpus(spark, rows)).write.parquet(
        str(input_folder / "documents.parquet")
    )
    corpus_pipeline.run(spark, str(input_folder), str(output_folder))
    return input_folder, output_folder


@pytest.fixture(scope="module")
def results(spark, folders):
    input_folder, output_folder = folders
    paths = [
        input_folder / "documents.parquet",
        *(output_folder / name for name, _ in corpus_pipeline.STAGES),
    ]
    return [spark.read.parquet(str(path)) for path in paths]


def test_each_filter_drops_only_expected_documents(results):
    ids = [
        {row.doc_id for row in stage_df.collect()} & set(range(1000, 3000))
        for stage_df in results[:4]
    ]
    dropped = [before - after for before, after in zip(ids, ids[1:], strict=False)]
    assert dropped == [
        {NO_LETTERS_DOC[0]},
        {TOO_SHORT_DOC[0], REPETITIVE_DOC[0]},
        {DUPLICATE_DOC[0], NEAR_DUPLICATE_DOC[0]},
    ]


def test_all_stages_except_last_preserve_schema(results):
    assert all(result.dtypes == results[0].dtypes for result in results[1:-1])


def test_packing_includes_all_tokens_from_mixing(results):
    *_, deduplicated, mixed, packed = (result.collect() for result in results)
    assert set(mixed) <= set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    expected_token_counts = Counter()
    actual_token_counts = Counter()
    for row in mixed:
        expected_token_counts[row.doc_id] += len(ids_of(row.text, 1))
    for chunk in packed:
        actual_token_counts[chunk.doc_id] += len(chunk.ids) // 4
    assert actual_token_counts == expected_token_counts


def test_rerun_reuses_completed_stages(spark, folders, results):
    rerun_df = corpus_pipeline.run(spark, *map(str, folders))
    assert sorted(rerun_df.inputFiles()) == sorted(results[-1].inputFiles())


def test_resume_skips_stages_before_last_completed_stage(
    spark, folders, results, tmp_path
):
    results[-2].write.parquet(str(tmp_path / "mixing"))
    assert_same_rows(
        corpus_pipeline.run(spark, str(folders[0]), str(tmp_path)), results[-1]
    )
    assert {folder.name for folder in tmp_path.glob("[a-z]*")} == {"mixing", "packing"}


def test_rejects_stage_outputs_from_different_corpus(spark, folders, sample_extracts):
    with pytest.raises(FileExistsError, match="other documents"):
        corpus_pipeline.run(spark, sample_extracts, str(folders[1]))


def test_empty_corpus_completes_all_stages_after_interrupted_run(
    spark, no_docs, tmp_path, new_scratch
):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "mixing" / "_temporary").mkdir(parents=True)
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)).collect() == []
    assert (tmp_path / "mixing-2" / "_SUCCESS").exists() and not new_scratch()
