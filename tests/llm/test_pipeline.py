"""Test the pipeline end to end on a synthetic corpus with records targeting each stage."""

import corpus_pipeline
from tests.llm.corpus import SCHEMAS, generate_text, write_corpus


def test_each_stage_removes_only_expected_documents(spark, tmp_path, out_dir):
    texts = {n: generate_text(n, 120) for n in range(100, 300)}
    toxic_ids = set(range(100, 300, 5))
    texts |= {
        n: f"{generate_text(n, 40)} grobnik {generate_text(-n - 1000, 80)}"
        for n in toxic_ids
    }
    question = generate_text(7, 25)
    texts |= {
        1: texts[101],
        2: None,
        3: "",
        400: f"{texts[101]} more",
        401: f"Quiz: {question}",
    }
    texts |= {402: generate_text(8, 30_000), 403: " ".join(question.split()[:9])}
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, None, "site", None) for n, text in texts.items()],
        labels=[(n, None, int(n in toxic_ids)) for n in range(100, 260)],
        benchmark=[(1, question)],
    )
    tokenized_rows = corpus_pipeline.run(spark, data_dir, out_dir).collect()

    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {1, 2}, {400}, {401}]
    ):
        texts = {n: text for n, text in texts.items() if n not in removed_ids}
        stage_df = spark.read.parquet(f"{out_dir}/{stage_name}")
        assert stage_df.columns == list(SCHEMAS["documents"])
        assert sorted(row[:2] for row in stage_df.collect()) == sorted(texts.items())
    assert sorted(row.doc_id for row in tokenized_rows) == sorted(texts)
    assert all(row.n_tokens == len(row.ids) for row in tokenized_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
