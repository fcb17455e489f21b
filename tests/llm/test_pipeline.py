import numpy as np

import corpus_pipeline
from orderlake.llm.tokenizer import RankFile, Tokenizer
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def corpus(spark, rows):
    return with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0L AS n_chars"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_text(n, 150) for n in range(40)}
    passage = generate_text("passage", 60)
    dirty_texts = {
        100: "buy now " * 50,
        101: clean_texts[1],
        102: make_near_duplicate(clean_texts[2], 0, 1),
        103: f"{generate_text(103, 150)}<{passage}",
        104: f"{passage}>{generate_text(104, 150)}",
    }
    docs_df = corpus(
        spark,
        [
            *((n, t, "web") for n, t in (clean_texts | dirty_texts).items()),
            *make_edge_case_rows(),
        ],
    )
    input_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
    *stage_rows, batches = results
    filtered, deduplicated, without_repeats, mixed = (
        {row.doc_id: row.text for row in rows if row.source == "web"}
        for rows in stage_rows
    )

    assert set(filtered) == {*clean_texts, 101, 102, 103, 104}
    assert set(deduplicated) == {*clean_texts, 103, 104}
    assert without_repeats == clean_texts | {
        103: f"{generate_text(103, 150)}<",
        104: f">{generate_text(104, 150)}",
    }
    assert all(row.n_chars == len(row.text) for row in stage_rows[2])
    assert mixed.items() < without_repeats.items()

    tokenizer = Tokenizer(RankFile.read())
    ids = np.frombuffer(
        b"".join(buffer for row in batches for buffer in row.tokens), tokenizer.id_type
    )
    assert np.count_nonzero(ids == tokenizer.end_of_text) == len(stage_rows[3])
    assert len(ids) == sum(
        len(tokenizer.encoding.encode_ordinary(row.text)) + 1 for row in stage_rows[3]
    )


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "batches")])
    assert spark.read.parquet(str(tmp_path / "batches")).collect() == []
