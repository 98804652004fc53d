"""Durable table metadata, such as completed loads, stored as one small JSON file per entry."""

import json
from urllib.parse import quote, unquote

from varve.sources.files import Folder


class FileJournal:
    """A file-backed journal. Entries are always written in full and never renamed, so it works on object stores."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def get(self, key: str) -> dict | None:
        """Return the value for ``key``, or None if the entry is missing or only partially written."""
        text = self._folder.read(self._file_name(key))
        try:
            return json.loads(text) if text else None
        except json.JSONDecodeError:
            return None

    def put(self, key: str, value: dict | None) -> None:
        """Set the value for ``key``; None clears it."""
        self._folder.write(self._file_name(key), json.dumps(value, default=str))

    def entries(self) -> list[str]:
        """Return the keys of all entries ever written, including cleared ones."""
        return [
            unquote(name.removesuffix(".json"))
            for name in self._folder.names()
            if name.endswith(".json")
        ]

    @staticmethod
    def _file_name(key: str) -> str:
        return f"{quote(key, safe='')}.json"
