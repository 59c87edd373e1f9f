"""A lazily built, optionally stored stack of catalogue layers.

Each layer is a DataFrame built from raw tables or from other layers. By default layers stay lazy, so a
report reading three layers becomes one Catalyst plan. With ``materialize=True`` every layer is written
to its table as soon as it is first needed and later layers read the stored table, which cuts lineage
and lets a refresh resume from whole tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from filmlake.store import TableStore, new_run_id, stored


@dataclass(frozen=True)
class Layer:
    table: str
    job: str
    schema: T.StructType | None = None
    dump_input: str | None = None


class LayerStack:
    namespace: str = ""
    layers: dict[str, Layer] = {}

    def __init__(
        self,
        raw,
        store: TableStore | None = None,
        materialize: bool = False,
        run_id: str | None = None,
        shared: frozenset[str] = frozenset(),
    ):
        self.raw = raw
        self.store = store
        self.materialize = materialize and store is not None
        # Layers that one job reads several times are stored once for it. Optimised plans over one layer differ
        # (filters are pushed into each), so Spark would build it again for every use.
        self.shared = shared
        self.run_id = run_id or new_run_id()
        self._cache: dict[str, DataFrame] = {}
        self.written: dict[str, DataFrame] = {}

    def __getattr__(self, key: str) -> DataFrame:
        if key.startswith("_") or key not in type(self).layers:
            raise AttributeError(key)
        return self.get(key)

    def get(self, key: str) -> DataFrame:
        if key not in self._cache:
            df = getattr(self, "build_" + key)()
            if self.materialize:
                df = self._write(key, df)
            elif key in self.shared:
                df = stored(df)
            self._cache[key] = df
        return self._cache[key]

    def put(self, key: str, df: DataFrame) -> None:
        """Use ``df``, which holds the rows of a layer, for all layers built on it from now on."""
        self._cache[key] = df

    def publish(self, key: str) -> DataFrame:
        """Store one layer as its table (with dumps for transforms) and return the stored table."""
        if self.store is None:
            raise ValueError("publishing needs a TableStore")
        if key in self.written:
            return self.written[key]
        source = type(self).layers[key].dump_input
        if source is not None and source not in self.written and source not in self.shared:
            # The table and the dump of its input read the same rows.
            self.put(source, stored(self.get(source)))
        return self._write(key, self.get(key))

    def _write(self, key: str, df: DataFrame) -> DataFrame:
        spec = type(self).layers[key]
        saved = self.store.save(self.namespace, spec.table, df, spec.schema)
        if spec.dump_input is not None:
            self.store.dump(self.run_id, spec.table, "input", self.get(spec.dump_input))
            self.store.dump(self.run_id, spec.table, "output", saved)
        self.written[key] = saved
        return saved
