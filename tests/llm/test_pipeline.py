"""Each pipeline stage handles its injected defect and preserves clean and edge-case rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.frames import create_df
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from wardlake.scratch import materialize


def write_tables(spark, data_dir, labels, benchmark_items) -> str:
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 12, 300)
    shared_line = generate_text(rng, 60, 300)
    texts = {doc_id: generate_text(rng, 1000, 300) for doc_id in range(20)}
    texts[0] += f"\n{shared_line}"
    # Synthetic data: spam, a shared line, exact and near duplicates, benchmark leakage, edge cases.
    texts |= {
        20: "BUY!! " * 900,
        21: f"{shared_line}\nown",
        22: texts[1],
        23: f"{texts[2]} w1",
    }
    texts |= {
        24: f"w7 {benchmark_text} w8",
        25: None,
        26: "",
        27: generate_text(rng, 100_000, 300),
        None: "w9",
    }
    labels = [(doc_id, int(doc_id != 20)) for doc_id in texts]
    data_dir = write_tables(spark, tmp_path, labels, [(1, benchmark_text)])
    raw_df = documents(spark, [*texts.items(), (3, texts[3])])
    docs_df = add_conflicting_columns(
        raw_df.withColumn("n_chars", F.length("text").cast("long"))
    )

    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.select("doc_id").collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{20}, {22}, {23, 26}, {24}]
    assert tuple(docs_df.filter("doc_id = 21").select("text", "n_chars").first()) == (
        "own",
        3,
    )

    tokenized_rows = corpus_pipeline.tokenize(spark, docs_df, data_dir).collect()
    assert len(tokenized_rows) == len(remaining_ids)
    assert [row.doc_id for row in tokenized_rows if not row.token_ids] == [25]


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
