from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)


def test_each_stage_produces_expected_output(spark, tokenizer_folder):
    footer = generate_text(900, 6)
    article = generate_text(901, 600)
    rows = [
        *(
            (n, f"{generate_text(n, 60)}\n{footer}", f"site{n % 10}")
            for n in range(10, 50)
        ),
        *((100 + n, article + " again" * n, "site1") for n in range(3)),
        *((200 + n, generate_text(902, 70), f"site{n}") for n in range(10)),
        (300, "too short", "site2"),
        *make_edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            spark.createDataFrame(
                stage(
                    spark, stage_outputs[-1] if stage_outputs else docs_df, ""
                ).toArrow()
            ).coalesce(2)
        )
    filtered_df, line_deduped_df, deduped_df, mixed_df, packed_df = stage_outputs

    def collect_ids(df):
        return [row.doc_id for row in df.select("doc_id").collect()]

    assert all(output_df.dtypes == docs_df.dtypes for output_df in stage_outputs[:-1])
    assert set(collect_ids(docs_df)) - set(collect_ids(filtered_df)) == {
        300,
        9000,
        9001,
        9002,
        9003,
        9004,
        9006,
        -5,
    }
    assert collect_ids(line_deduped_df.filter(F.col("text").contains(footer))) == [10]
    assert (
        line_deduped_df.count() == filtered_df.count()
        and line_deduped_df.filter("n_chars != length(text)").isEmpty()
    )
    assert sorted(
        collect_ids(deduped_df.filter("doc_id BETWEEN 100 AND 9007 AND text != ''"))
    ) == [100, 200, 9005, 9007]
    assert set(range(10, 50)) <= set(collect_ids(deduped_df))
    assert len(set(collect_ids(mixed_df))) < len(collect_ids(mixed_df)) and set(
        collect_ids(mixed_df)
    ) <= set(collect_ids(deduped_df))
    assert to_sorted_tuples(
        packed_df.filter("piece = 0"), "doc_id"
    ) == to_sorted_tuples(mixed_df, "doc_id")


def test_run_on_an_empty_table(spark, tmp_path, tokenizer_folder):
    create_documents_df(spark, [], clashing=False).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
