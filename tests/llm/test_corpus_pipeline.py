import pytest

import corpus_pipeline
from macroledger.llm.frames import save
from macroledger.llm.jobs import read_table
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

JUNK = set(range(100, 130))
COPY = {130}
NEAR_COPY = {301}
LEAK = {302}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with documents for each stage to drop, and return its path."""
    folder = tmp_path_factory.mktemp("corpus")
    question = generate_text(999, 30)
    texts = {
        doc_id: generate_text(doc_id, 1500 if doc_id == 131 else 50 + doc_id)
        for doc_id in range(100, 190)
    }
    texts |= {doc_id: texts[doc_id].replace(" ", " | ") for doc_id in JUNK}
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in texts]
    texts |= {
        300: texts[130].capitalize(),
        301: f"{texts[131]} more",
        302: f"{generate_text(302, 150)} {question}",
    }
    tables = {
        "documents": with_clashing_columns(documents(spark, list(texts.items()))),
        "labels": documents(spark, labels, "doc_id long, quality int"),
        "benchmark": documents(spark, [(1, question)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


def test_each_stage_drops_expected_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    for (name, stage), expected_dropped in zip(
        corpus_pipeline.STAGES, [JUNK, COPY, NEAR_COPY, LEAK]
    ):
        filtered_docs = save(stage(spark, docs, data_dir))
        assert (name, ids(docs) - ids(filtered_docs), filtered_docs.dtypes) == (
            name,
            expected_dropped,
            docs.dtypes,
        )
        docs = filtered_docs


def test_pipeline_tokenizes_clean_documents(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == [*range(131, 190), 300]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )


@pytest.mark.parametrize(
    ("rows", "counts"),
    [([], [0] * 4), (make_edge_case_documents(), [8, 8, 12, 12])],
    ids=["empty", "odd"],
)
def test_each_stage_handles_empty_and_edge_case_input(spark, data_dir, rows, counts):
    docs = save(with_clashing_columns(documents(spark, rows)))
    quality_output, *other_outputs = (
        stage(spark, docs, data_dir).collect() for _, stage in corpus_pipeline.STAGES
    )
    assert all(row.text.strip() for row in quality_output)
    assert [len(output) for output in other_outputs] == counts
