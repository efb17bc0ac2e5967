"""End-to-end tests for the pipeline from documents to token shards. The toxic examples are synthetic."""

from collections import Counter

import corpus_pipeline
from loopledger.llm.corpus import read_corpus
from loopledger.workspace import materialize
from tests.llm.corpora import generate_text, write_corpus


def iter_stage_outputs(spark, data_dir):
    documents_df = read_corpus(spark, data_dir)
    yield documents_df.collect()
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        yield documents_df.collect()


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_stages_keep_rows_intact_and_final_stage_writes_all_rows(spark, corpus):
    raw, non_toxic, deduplicated, decontaminated, mixed, written = iter_stage_outputs(
        spark, corpus
    )
    assert (
        Counter(raw)
        >= Counter(non_toxic)
        >= Counter(deduplicated)
        >= Counter(decontaminated)
    )
    assert len(decontaminated) >= len(raw) / 2
    assert Counter(mixed) <= Counter(decontaminated * 3)
    assert ids(written) == ids(mixed)


def test_stages_remove_toxic_duplicate_and_contaminated_documents(spark, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, 60), f"source {doc_id % 3}")
        for doc_id in range(120)
    ]
    toxic = [
        (doc_id, f"{generate_text(doc_id, 30)} mouldy turnip")
        for doc_id in range(200, 240)
    ]
    duplicates = [(300, clean[0][1]), (301, f"{clean[1][1]} more")]
    contaminated = [(400, f"{generate_text(400, 40)} {generate_text(401, 20)}")]
    labels = [(row[0], int(row in toxic)) for row in clean[:100] + toxic[:30]]
    data_dir = write_corpus(
        tmp_path,
        clean + toxic + duplicates + contaminated,
        labels,
        [(1, generate_text(401, 30))],
    )

    _, *filter_outputs, mixed, written = iter_stage_outputs(spark, data_dir)
    expected_outputs = (clean + duplicates + contaminated, clean + contaminated, clean)
    assert [sorted(ids(rows)) for rows in filter_outputs] == [
        [row[0] for row in rows] for rows in expected_outputs
    ]
    assert Counter(row.source for row in mixed) == {
        "source 0": 75,
        "source 1": 30,
        "source 2": 15,
    }
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(written)
