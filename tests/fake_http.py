"""File-backed fakes of the HTTP document database, so tests can run without a server."""

from __future__ import annotations

import fcntl
import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import parse_qsl, urlparse
from urllib.request import Request

from loopledger.sources.database import HttpDatabase


@dataclass(frozen=True)
class FakeDatabase(HttpDatabase):
    """Fake database whose state holds ``docs``, a log of ``requests``, read-only (``forbidden``) IDs and
    ``rivals``: the number of concurrent writes left to simulate per ID, one before each incoming write.
    """

    file: str = ""

    @contextmanager
    def state(self) -> Iterator[dict]:
        with open(self.file, "a+", encoding="utf-8") as file:
            fcntl.flock(file, fcntl.LOCK_EX)
            file.seek(0)
            state = json.loads(
                file.read()
                or '{"docs": {}, "requests": [], "rivals": {}, "forbidden": []}'
            )
            yield state
            file.truncate(0)
            json.dump(state, file)

    def send(self, request: Request) -> bytes:
        url = urlparse(request.full_url)
        body = json.loads(request.data or "{}")
        with self.state() as state:
            docs = state["docs"]
            if url.path.endswith("/_bulk_docs"):
                response = rows = [_write(state, doc) for doc in body["docs"]]
            else:
                query = {
                    name: json.loads(value) for name, value in parse_qsl(url.query)
                }
                keys_in_range = (
                    key
                    for key in sorted(docs)
                    if query["startkey"] <= key <= query["endkey"]
                )
                keys = body.get("keys") or list(keys_in_range)[: query["limit"]]
                rows = [
                    {"doc": docs[key]} if key in docs else {"error": "not_found"}
                    for key in keys
                ]
                response = {"rows": rows}
            state["requests"].append(
                {
                    "size": len(rows),
                    "authorization": request.get_header("Authorization"),
                }
            )
        return json.dumps(response).encode()


@dataclass(frozen=True)
class SingleDocumentDatabase(HttpDatabase):
    """Stub that serves document 1 with the JSON ``members`` verbatim and saves the last write's body to ``file``."""

    members: str = ""
    file: str = ""

    def send(self, request: Request) -> bytes:
        if request.full_url.endswith("/_bulk_docs"):
            Path(self.file).write_bytes(request.data)
            return b'[{"id": "1", "rev": "2-x"}]'
        return f'{{"rows": [{{"doc": {{"_id": "1", "_rev": "1-x", {self.members}}}}}]}}'.encode()


def _write(state: dict, doc: dict) -> dict:
    doc_id, docs = doc["_id"], state["docs"]
    if doc_id in state["forbidden"]:
        return {"id": doc_id, "error": "forbidden", "reason": "read only"}
    if state["rivals"].get(doc_id):
        state["rivals"][doc_id] -= 1
        concurrent_doc = docs.get(doc_id, {"_id": doc_id})
        year_entry = concurrent_doc.setdefault("2014", {})
        year_entry["rival_writes"] = year_entry.get("rival_writes", 0) + 1
        docs[doc_id] = _bump_revision(concurrent_doc)
    if doc.get("_rev") != docs.get(doc_id, {}).get("_rev"):
        return {
            "id": doc_id,
            "error": "conflict",
            "reason": "Document update conflict.",
        }
    docs[doc_id] = _bump_revision(doc)
    return {"id": doc_id, "ok": True, "rev": docs[doc_id]["_rev"]}


def _bump_revision(doc: dict) -> dict:
    generation = int(doc.get("_rev", "0").partition("-")[0])
    return doc | {"_rev": f"{generation + 1}-x"}
