"""Clients for a live document database. They are serialized and called on the executors."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol
from urllib.parse import urlencode
from urllib.request import Request, urlopen


class Document(NamedTuple):
    """A document's JSON text and the revision it was read at (None for a new document)."""

    doc_id: str
    rev: str | None
    doc: str


class WriteFailed(RuntimeError):
    """Raised when a document cannot be written to the database."""


class DocumentDatabase(Protocol):
    """Database interface required by a live store, with revision-based optimistic concurrency control."""

    def get(self, doc_ids: Sequence[str]) -> list[Document]:
        """Fetch documents by id, omitting any that do not exist."""

    def put(self, documents: Sequence[Document]) -> list[str | None]:
        """Write documents and return the new revision of each, or None on a revision conflict."""

    def scan(self, start: str, end: str, page_size: int) -> Iterator[list[Document]]:
        """Yield pages of documents with keys from ``start`` to ``end``, inclusive."""


@dataclass(frozen=True)
class HttpDatabase:
    """Client for a CouchDB-compatible bulk HTTP API. ``url`` includes the database name."""

    url: str
    user: str | None = None
    password: str = field(default="", repr=False)
    timeout_seconds: float = 120

    def get(self, doc_ids: Sequence[str]) -> list[Document]:
        return _parse_documents(
            self._call(
                "_all_docs?include_docs=true", json.dumps({"keys": list(doc_ids)})
            )
        )

    def put(self, documents: Sequence[Document]) -> list[str | None]:
        docs_json = ",".join(map(_with_id_and_revision, documents))
        results_by_id = {
            result["id"]: result
            for result in self._call("_bulk_docs", f'{{"docs":[{docs_json}]}}')
        }
        for result in results_by_id.values():
            if result.get("error") not in (None, "conflict"):
                raise WriteFailed(
                    f"{result['id']}: {result['error']}: {result.get('reason')}"
                )
        ordered_results = [results_by_id[document.doc_id] for document in documents]
        return [
            None if "error" in result else result["rev"] for result in ordered_results
        ]

    def scan(self, start: str, end: str, page_size: int) -> Iterator[list[Document]]:
        while True:
            params = {
                "startkey": json.dumps(start),
                "endkey": json.dumps(end),
                "limit": page_size + 1,
            }
            page = _parse_documents(
                self._call(f"_all_docs?include_docs=true&{urlencode(params)}")
            )
            yield page[:page_size]
            if len(page) <= page_size:
                return
            start = page[-1].doc_id

    def send(self, request: Request) -> bytes:
        """Send a request and return the response body. Raises on an HTTP error status."""
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read()

    def _call(self, endpoint: str, body: str | None = None) -> dict | list:
        headers = {"Accept": "application/json", "Content-Type": "application/json"}
        request = Request(
            f"{self.url.rstrip('/')}/{endpoint}",
            body.encode() if body else None,
            headers,
        )
        if self.user is not None:
            token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        return _parse_json(self.send(request))


def _parse_documents(response: dict) -> list[Document]:
    """Extract documents from an ``_all_docs`` response, skipping missing or deleted keys, which have no body."""
    bodies = [row["doc"] for row in response["rows"] if row.get("doc")]
    return [
        Document(body["_id"], body["_rev"], _serialize_json(body)) for body in bodies
    ]


def _with_id_and_revision(document: Document) -> str:
    """Return the document's JSON with its id and revision, reserializing only if they do not already match."""
    body = _parse_json(document.doc)
    if (body.pop("_id", None), body.pop("_rev", None)) == (
        document.doc_id,
        document.rev,
    ):
        return document.doc
    revision = {} if document.rev is None else {"_rev": document.rev}
    return _serialize_json({"_id": document.doc_id, **revision, **body})


@dataclass(frozen=True)
class _RawNumber:
    """A JSON number stored as its original text to avoid floating-point rounding."""

    text: str


def _parse_json(text: str | bytes) -> dict | list:
    return json.loads(text, parse_int=_RawNumber, parse_float=_RawNumber)


def _serialize_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(name)}:{_serialize_json(member)}"
                for name, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(_serialize_json, value))}]"
    return value.text if isinstance(value, _RawNumber) else json.dumps(value)
