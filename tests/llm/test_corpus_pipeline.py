"""End-to-end tests that run each pipeline stage on the previous stage's output."""

import pytest

import corpus_pipeline
from demandloom.literals import create_local_df
from tests.llm.corpus import TextGenerator

# The last three columns collide with column names that the operators use.
SCHEMA = "doc_id long, text string, lang string, n_chars long, kept string, row string, n_hit string"

TEXT_GENERATOR = TextGenerator(19)
BOILERPLATE = TEXT_GENERATOR.text(12)
QUESTION = TEXT_GENERATOR.text(55)
CLEAN_TEXTS = [TEXT_GENERATOR.text(120) for _ in range(6)]
TEXTS = {
    0: f"{CLEAN_TEXTS[0]}\n{BOILERPLATE}",
    1: f"{BOILERPLATE}.\n{CLEAN_TEXTS[1]}",
    2: f"{CLEAN_TEXTS[0]}\n{BOILERPLATE}",
    3: CLEAN_TEXTS[1].replace(" ", "\t"),
    4: f"{CLEAN_TEXTS[2]} {QUESTION}",
    5: f"{QUESTION.replace(' ', ', ')} end",
    6: CLEAN_TEXTS[3],
    7: None,
    8: "",
    9: "again and " * 60,
    10: TEXT_GENERATOR.text(9000, "south"),
    None: CLEAN_TEXTS[4],
}


def write_corpus(spark, data_dir, texts):
    rows = [
        (n, text, None, text and len(text) or None, "k", "r", "h") for n, text in texts
    ]
    tables = {
        "documents": create_local_df(spark, rows, SCHEMA),
        "labels": create_local_df(spark, [(0, 1), (9, 0)], "doc_id long, quality int"),
        "benchmark": create_local_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (6, TEXTS[6])]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs.append(docs.orderBy("doc_id").collect())
    return stage_outputs


def test_each_stage_drops_only_expected_documents(results):
    assert [[row.doc_id for row in rows] for rows in results[:4]] == [
        [None, 0, 1, 2, 3, 4, 5, 6, 6, 10],
        [None, 0, 1, 3, 4, 5, 6, 6, 10],
        [None, 0, 1, 4, 5, 6, 10],
        [None, 0, 1, 4, 6, 10],
    ]


def test_applies_text_edits_and_preserves_other_columns(results):
    expected = {**TEXTS, 1: CLEAN_TEXTS[1], 4: f"{CLEAN_TEXTS[2]} \n"}
    for row in results[3]:
        assert row[1:] == (expected[row.doc_id], None, len(row.text), "k", "r", "h")


def test_packs_all_remaining_documents(results):
    token_counts = {chunk.doc_id: chunk.doc_tokens for chunk in results[4]}
    assert list(token_counts) == [row.doc_id for row in results[3]]
    assert sum(len(chunk.ids) // 4 for chunk in results[4]) == sum(
        token_counts.values()
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("line_dedup", [1, 2, 2, 3, 3]),
        ("ngram_jaccard_join", [1, 2, 3]),
        ("benchmark_decontamination", [1, 2, 2, 3, 3]),
        ("packing", [1, 2, 2, 3, 3]),
    ],
)
def test_downstream_stages_handle_null_empty_and_duplicate_rows(
    spark, tmp_path, stage, kept
):
    texts = [(1, None), (2, ""), (2, ""), (3, CLEAN_TEXTS[5]), (3, CLEAN_TEXTS[5])]
    data_dir = write_corpus(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == kept
    if stage == "packing":
        assert {row.length for row in rows if row.doc_id < 3} == {1}
    else:
        assert {(row.doc_id, row.text) for row in rows} == set(texts)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
