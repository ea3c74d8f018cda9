import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import generate_words, table, add_conflicting_columns
from tests.support import collect_sorted_rows
from touchline.llm import corpus

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"
ITEMS_SCHEMA = "item_id bigint, text string"


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    # Disable the broadcast so filter decisions are joined to the documents as they are at scale.
    monkeypatch.setattr(corpus, "_BROADCAST_ROWS", -1)
    rng = random.Random(14)

    def generate_text(letters="thenis", n_words=120):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n_words))

    benchmark_text = generate_text(n_words=20)
    clean_rows = [(n, generate_text(), "en", "web") for n in range(20)]
    clean_rows += [(n, generate_text("lacóqu"), "es", None) for n in range(20, 40)]
    clean_rows += [(40, generate_text(n_words=30_000), None, "web")]
    invalid_rows = [(50, None, "en", "web"), (51, "12 34", None, None)]
    duplicate_rows = [clean_rows[0], (60, clean_rows[1][1].upper(), "en", "web")]
    duplicate_rows += [(61, f"{clean_rows[2][1]} x", "en", None)]
    contaminated_row = (70, f"{generate_text()} {benchmark_text}", "en", "web")
    table(spark, ITEMS_SCHEMA, [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        [*clean_rows, *invalid_rows, *duplicate_rows, contaminated_row],
    )
    docs_df = add_conflicting_columns(docs_df, "row score kept size")

    columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.columns == columns
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))]
        )
    assert ids_by_stage[:3] == [
        [0, *range(41), 60, 61, 70],
        [*range(41), 70],
        [*range(41)],
    ]
    assert (
        set(ids_by_stage[3]) <= set(ids_by_stage[2]) and ids_by_stage[3].count(20) == 3
    )


def test_mix_sources_resamples_whole_documents_to_target_proportions(spark, tmp_path):
    rng = random.Random(15)
    sources = ["a"] * 10 + ["b"] * 100 + ["c"] * 200 + [None] * 90
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randint(1, 40))), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, table(spark, DOCS_SCHEMA, rows), str(tmp_path)
    )
    row_counts = Counter(map(tuple, mixed_df.collect()))
    input_sizes = Counter()
    output_sizes = Counter()
    for row in rows:
        input_sizes[row[3]] += len(row[1].split())
        output_sizes[row[3]] += len(row[1].split()) * row_counts[row]

    # The source weights are 5, 2, 1 and 5. Source "a" is capped at three times its word count.
    remaining = input_sizes.total() - 3 * input_sizes["a"]
    targets = {
        "a": 3 * input_sizes["a"],
        "b": remaining * 2 / 8,
        "c": remaining / 8,
        None: remaining * 5 / 8,
    }
    assert set(row_counts) <= set(rows) and max(row_counts.values()) == 3
    for source, target in targets.items():
        assert abs(output_sizes[source] - target) <= 20
        full_epochs = int(target // input_sizes[source])
        assert {row_counts[row] for row in rows if row[3] == source} <= {
            full_epochs,
            full_epochs + 1,
        }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, DOCS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, ITEMS_SCHEMA, []).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
