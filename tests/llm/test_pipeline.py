import hashlib
from collections import Counter

import corpus_pipeline
from presstally.llm.queries import read_corpus_table
from presstally.operators.reshape import literal_rows
from presstally.storage import materialize
from tests.helpers import read_stored_rows, collect_tuples, values
from tests.llm.corpus import random_words, with_conflicting_columns, split_words


def test_each_stage_processes_previous_stage_output(spark, sample):
    corpus = read_corpus_table(spark, sample)
    clean_text = " ".join(random_words(0, 200)) + "."
    # Synthetic documents: one that passes every filter, and at least one for each filter to drop.
    synthetic_texts = {
        -9: clean_text,
        -8: " ".join(random_words(1, 150)) + " You stupid idiot, you moron.",
        -7: None,
        -6: " | ".join(random_words(2, 100)),
        -5: f"{clean_text} The end.",
    }
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in synthetic_texts.items()
    ]
    docs = corpus.union(literal_rows(spark, [*rows, rows[0]], corpus.schema))
    docs = with_conflicting_columns(docs, "score", "kept", "size", "ids")

    *filters, (_, mix), (_, tokenize) = corpus_pipeline.STAGES
    retained_ids_by_stage = []
    for _, stage in filters:
        stage_input, docs = docs, materialize(stage(spark, docs, sample))
        assert (
            docs.dtypes == stage_input.dtypes
            and docs.count() > 0.8 * stage_input.count()
        )
        retained_ids_by_stage.append(
            sorted(values(docs.filter("doc_id < 0"), "doc_id"))
        )
    assert retained_ids_by_stage == [[-9, -9, -7, -6, -5], [-9, -9, -5], [-9]]

    mixed = materialize(mix(spark, docs, sample))
    input_words, output_words = (
        sum(len(split_words(t)) for t in values(df, "text")) for df in (docs, mixed)
    )
    assert mixed.dtypes == docs.dtypes and 1.47 < output_words / input_words < 1.53
    assert Counter(
        collect_tuples(tokenize(spark, mixed, sample), "doc_id", "decoded_sha256")
    ) == Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in collect_tuples(mixed, "doc_id", "text")
    )


def test_pipeline_drops_low_quality_documents_and_emits_each_text_at_most_twice(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    result = corpus_pipeline.run(spark, data_dir)
    low_quality_ids = {
        row["doc_id"]
        for row in read_stored_rows(data_dir, "labels")
        if not row["quality"]
    }
    assert low_quality_ids and not low_quality_ids & set(values(result, "doc_id"))
    assert set(Counter(values(result, "decoded_sha256")).values()) == {1, 2}


def test_every_stage_handles_empty_input(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    empty_docs = materialize(read_corpus_table(spark, data_dir).limit(0))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_docs, data_dir).collect() == []
