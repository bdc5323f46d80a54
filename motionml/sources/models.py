"""Named, versioned model storage.

A model ``name`` under ``root`` is a set of immutable model folders plus a log
of commit records (the same scheme as :mod:`motionml.sources.store`)::

    <root>/<name>/model-<uuid>/        written by the model's MLWriter
    <root>/<name>/_log/<version>.json  {"path", "class", "features", "types", ...}

Saving writes a fresh folder and then commits it, so saving again replaces the
model whole for every later load while a failed save leaves the earlier model
in place. The record keeps the feature names in order and their declared
types: scoring binds input columns by these names, never by position.
"""

from __future__ import annotations

import importlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from motionml.sources.store import _Files


class MissingModelError(RuntimeError):
    """No model is stored under the requested name."""


@dataclass
class StoredModel:
    name: str
    version: int
    model: object
    features: list[str]
    types: list[str]
    meta: dict


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _Files(spark)

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def _latest_record(self, name: str) -> dict | None:
        versions = [int(n[:-5]) for n in self._files.list_names(self._log(name))
                    if n.endswith(".json") and n[:-5].isdigit()]
        if not versions:
            return None
        return json.loads(self._files.read_text(f"{self._log(name)}/{max(versions):020d}.json"))

    def exists(self, name: str) -> bool:
        return self._latest_record(name) is not None

    def save(self, name: str, model, features: list[str], types: list[str],
             meta: dict | None = None) -> int:
        """Store ``model`` as the new current version of ``name``."""
        previous = self._latest_record(name)
        version = 0 if previous is None else previous["version"] + 1
        path = f"{self.root}/{name}/model-{uuid.uuid4().hex}"
        model.write().save(path)
        cls = type(model)
        record = {"version": version, "path": path, "class": f"{cls.__module__}.{cls.__qualname__}",
                  "features": list(features), "types": list(types), "meta": meta or {}}
        self._files.create_text(f"{self._log(name)}/{version:020d}.json", json.dumps(record))
        return version

    def load(self, name: str) -> StoredModel:
        record = self._latest_record(name)
        if record is None:
            raise MissingModelError(f"no model named {name!r} under {self.root}")
        module, _, cls_name = record["class"].rpartition(".")
        cls = getattr(importlib.import_module(module), cls_name)
        return StoredModel(name, record["version"], cls.load(record["path"]),
                           record["features"], record["types"], record.get("meta", {}))
