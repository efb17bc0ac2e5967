"""Tests for syncing to a database with concurrent writers. The URL and credentials are fake."""

import base64
import copy
import json

import pytest

from loopledger.sources.database import Document, WriteFailed
from loopledger.sources.live_store import LiveStore
from loopledger.sources.schemas import SCHEMAS
from loopledger.sync import open_store, sync
from tests.fake_http import FakeDatabase, SingleDocumentDatabase
from tests.support import collect_sorted_tuples


@pytest.fixture
def database(tmp_path):
    fake_db = FakeDatabase(
        "http://store.invalid/detectors",
        "someone",
        "made-up",
        file=str(tmp_path / "state"),
    )
    with fake_db.state() as state:
        state["docs"] = {
            "1": {"_id": "1", "_rev": "1-x", "2014": {"rawdata": "1"}, "notes": "kept"},
            "2": {"_id": "2", "_rev": "1-x", "2014": "withdrawn"},
        }
    return fake_db


@pytest.fixture
def source(tables):
    ids = range(1, 1202)
    return tables(
        detectors=[(id_,) for id_ in ids],
        detector_versions=[(id_, "2014-05-01") for id_ in ids],
    )


def test_retries_conflicts_without_losing_concurrent_writes(spark, source, database):
    with database.state() as state:
        state["rivals"] = {"1": 2, "3": 1}
    result_df = sync(spark, source, LiveStore(database, connections=2))
    assert result_df.count() == 1201
    assert collect_sorted_tuples(
        result_df.filter("doc_id IN ('1', '2', '3', '4')"),
        "doc_id",
        "status",
        "attempt",
        "rev",
    ) == [
        ("1", "merged", 3, "4-x"),
        ("2", "rejected", 1, "1-x"),
        ("3", "merged", 2, "2-x"),
        ("4", "inserted", 1, "1-x"),
    ]
    with database.state() as state:
        docs, requests = state["docs"], state["requests"]
    assert len(docs["1"]["2014"].pop("properties")) == 1
    assert docs["1"] == {
        "_id": "1",
        "_rev": "4-x",
        "2014": {"rawdata": "1", "rival_writes": 2},
        "notes": "kept",
    }
    assert docs["2"]["2014"] == "withdrawn"
    assert docs["4"]["_rev"] == "1-x"
    assert max(request["size"] for request in requests) == 500
    assert {request["authorization"] for request in requests} == {
        f"Basic {base64.b64encode(b'someone:made-up').decode()}"
    }


def test_repeated_sync_writes_only_changed_documents(spark, source, database):
    store = LiveStore(database, connections=2)
    sync(spark, source, store)
    with database.state() as state:
        expected = copy.deepcopy(state["docs"])
        state["docs"]["5"]["2014"]["properties"] = []
        state["docs"]["6"]["2014"]["properties"] = json.dumps(
            expected["6"]["2014"]["properties"], separators=",:"
        )
    assert sync(spark, source, store).filter("status = 'merged'").count() == 1200
    expected["5"]["_rev"] = expected["6"]["_rev"] = "2-x"
    with database.state() as state:
        assert state["docs"] == expected


def test_sync_preserves_numeric_precision(spark, source, tmp_path):
    numeric_fields = '"exact":0.12345678901234567891,"vast":1e400'
    database = SingleDocumentDatabase(
        "http://store.invalid/detectors",
        members=numeric_fields,
        file=str(tmp_path / "sent"),
    )
    sync(spark, source, LiveStore(database, connections=1), detector_id=1)
    assert numeric_fields in (tmp_path / "sent").read_text()
    database.put([Document("1", "1-x", f"{{{numeric_fields}}}")])
    assert (
        tmp_path / "sent"
    ).read_text() == f'{{"docs":[{{"_id":"1","_rev":"1-x",{numeric_fields}}}]}}'


def test_sync_fails_when_conflict_retries_are_exhausted(spark, source, database):
    with database.state() as state:
        state["rivals"] = {"1": 100}
    with pytest.raises(WriteFailed, match="'1', still conflict after 3 attempts"):
        sync(
            spark, source, LiveStore(database, connections=1, attempts=3), detector_id=1
        )
    with database.state() as state:
        assert state["rivals"] == {"1": 97}


def test_sync_fails_on_forbidden_write(spark, source, database):
    with database.state() as state:
        state["forbidden"] = ["7"]
    with pytest.raises(Exception, match="7: forbidden: read only"):
        sync(spark, source, LiveStore(database, connections=1))


def test_empty_selection_sends_no_requests(spark, source, database):
    assert sync(spark, source, LiveStore(database, connections=2), years=[]).isEmpty()
    with database.state() as state:
        assert state["requests"] == []


def test_full_document_write_requires_current_revision(spark, database):
    documents = [
        ("1", "1-x", '{"only": 1}'),
        ("2", "0-old", "{}"),
        ("3", None, '{"_rev": "5-stray"}'),
    ]
    result_df = LiveStore(database, connections=2).write(
        spark.createDataFrame(documents, SCHEMAS["stored_docs"])
    )
    assert collect_sorted_tuples(result_df) == [
        ("1", "2-x", "written"),
        ("2", "0-old", "conflict"),
        ("3", "1-x", "written"),
    ]
    with database.state() as state:
        assert state["docs"]["1"] == {"_id": "1", "_rev": "2-x", "only": 1}


def test_read_range_returns_each_document_once_across_pages_and_partitions(
    spark, database
):
    keys = [*map(str, range(30)), "Z", "a", "ab", "-1"]
    with database.state() as state:
        state["docs"] = {key: {"_id": key, "_rev": "1-x"} for key in keys}
    result_df = LiveStore(database, batch_size=4).read_range(
        spark, "0", "a", cuts=["2", "55", "zz"]
    )
    assert collect_sorted_tuples(result_df, "doc_id") == sorted(
        (key,) for key in keys if "0" <= key <= "a"
    )


def test_url_opens_live_store_and_repr_hides_password(spark, database):
    assert isinstance(open_store(spark, "https://store.invalid/detectors"), LiveStore)
    assert "made-up" not in repr(LiveStore(database))
