"""Tests for the command-line interface."""

import json

import pytest

from loopledger.cli import discover_jobs, main
from loopledger.sources.document_store import DocumentStore
from tests.support import collect_sorted_tuples


@pytest.fixture
def data(tables):
    releases = [(id_, f"{year}-05-01") for id_ in (0, 1) for year in (2013, 2014, 2015)]
    return tables(
        detectors=[(0,), (1,)],
        detector_versions=releases,
        stored_docs=[("9", "1-a", "{}")],
    )


def read_stored_keys(spark, path):
    return {
        doc_id: list(json.loads(doc))
        for doc_id, _, doc in DocumentStore(spark, path).read().collect()
    }


def test_sync_one_detector_into_store_seeded_from_export(spark, data, out_dir, capsys):
    export_path = f"{data}/stored_docs.parquet"
    main(
        [
            "sync",
            "--source",
            data,
            "--store",
            out_dir,
            "--export",
            export_path,
            "--id",
            "0",
            "--since",
            "2014",
        ]
    )
    assert "inserted" in capsys.readouterr().out
    assert read_stored_keys(spark, out_dir) == {"0": ["_id", "2014", "2015"], "9": []}


def test_settings_file_must_be_private_and_arguments_override_it(
    spark, data, out_dir, tmp_path, capsys
):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps(
            {"source": data, "store": out_dir, "detector_id": 0, "years": [2013]}
        )
    )
    settings_path.chmod(0o644)
    with pytest.raises(SystemExit):
        main(["sync", "--settings", str(settings_path)])
    assert "chmod 600" in capsys.readouterr().err
    settings_path.chmod(0o600)
    main(["sync", "--settings", str(settings_path), "--id", "1"])
    assert read_stored_keys(spark, out_dir) == {"1": ["_id", "2013"]}


def test_compacted_store_does_not_read_export_or_superseded_folders(
    spark, data, out_dir, capsys
):
    main(
        [
            "sync",
            "--source",
            data,
            "--store",
            out_dir,
            "--export",
            f"{data}/stored_docs.parquet",
        ]
    )
    keys_before = read_stored_keys(spark, out_dir)
    main(["compact", out_dir])
    capsys.readouterr()
    main(["superseded", out_dir])
    superseded = capsys.readouterr().out.split()
    assert len(superseded) == 2
    assert read_stored_keys(spark, out_dir) == keys_before
    input_files = DocumentStore(spark, out_dir).read().inputFiles()
    assert not any(
        folder in file for file in input_files for folder in (*superseded, data)
    )


def test_run_writes_job_result(spark, data, out_dir):
    main(
        [
            "run",
            "yearly_history",
            data,
            "--id",
            "1",
            "--years",
            "2015",
            "2013",
            "--result",
            out_dir,
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(out_dir), "id", "year") == [
        (1, 2013),
        (1, 2015),
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["sync", "--source", "tables"], "name both the source and the store"),
        (
            ["sync", "--source", "tables", "--store", "store", "--id", "seven"],
            "whole number",
        ),
        (
            ["run", "detector_sites", "tables", "--since", "2014"],
            "detector_sites takes no years",
        ),
    ],
)
def test_invalid_arguments_fail_fast(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    assert (
        "detector_sites: Detectors grouped into physical sites"
        in capsys.readouterr().out
    )
    assert not {"seeded_store", "with_outline", "read_table"} & discover_jobs().keys()
