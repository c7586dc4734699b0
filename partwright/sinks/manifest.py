"""A small state file that names what a table folder currently consists of."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from partwright.session import HadoopFS

MANIFESTS = "_manifests"


class Manifest:
    """The newest ``_manifests/m-<number>`` of a folder.

    A new state is written under another name and renamed into place, so readers
    see a change whole or not at all, and of two writers at once one fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = f"{folder.rstrip('/')}/{MANIFESTS}"
        self.fs = HadoopFS(spark, folder)

    def read(self) -> dict:
        """The current state; ``{"number": 0}`` before the first commit."""
        names = sorted(n for n in self.fs.list_names(self.folder) if n.startswith("m-"))
        return json.loads(self.fs.read_text(f"{self.folder}/{names[-1]}")) if names else {"number": 0}

    def commit(self, state: dict) -> None:
        """Replace the state that ``state`` was made from."""
        number = state["number"] + 1
        draft = f"{self.folder}/.{uuid.uuid4().hex}"
        self.fs.write_text(draft, json.dumps(state | {"number": number}))
        target = f"{self.folder}/m-{number:012d}"
        if self.fs.exists(target) or not self.fs.rename(draft, target):
            raise RuntimeError(f"another writer changed {self.folder} meanwhile; run this step again")
