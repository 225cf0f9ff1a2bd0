"""Jobs without a SQL statement, checked against brute-force Python versions,
round trips and their written outputs; and plan shapes."""

from __future__ import annotations

import glob
import os
import struct

import pyarrow.parquet as pq
import pytest
from cairn.plans import search, store
from cairn.sources.tables import read_table


def _store_model(data_dir: str, kinds=None) -> list:
    """Applies the mutations one by one to the current store, in seq order."""
    cur = {}
    for c in pq.read_table(f"{data_dir}/store_cells.parquet").to_pylist():
        k = (c["table_name"], c["row_key"], c["family"], c["qualifier"])
        if k not in cur or c["version_ts"] > cur[k][1]:
            cur[k] = (c["value"], c["version_ts"])
    st = {k: v for k, (v, _) in cur.items()}
    for m in sorted(pq.read_table(f"{data_dir}/cell_mutations.parquet").to_pylist(), key=lambda m: m["seq"]):
        if kinds and m["op"] not in kinds:
            continue
        k = (m["table_name"], m["row_key"], m["family"], m["qualifier"])
        if m["op"] != "delete" and (k[2] is None or k[3] is None):
            continue
        if m["op"] == "put":
            st[k] = m["value"] or b""
        elif m["op"] == "delete":
            for kk in [kk for kk in st if kk[:2] == k[:2] and (k[2] is None or k[2] == kk[2] and k[3] in (None, kk[3]))]:
                del st[kk]
        elif m["op"] == "append":
            st[k] = (st.get(k) or b"") + (m["value"] or b"")
        else:
            base = st.get(k)
            n = struct.unpack(">q", base)[0] if base is not None else 0
            st[k] = struct.pack(">q", n + (m["delta"] or 0))
    return sorted((k + (v,) for k, v in st.items()), key=repr)


MUTATION_JOBS = [
    (store.put_cells, ("put",)), (store.delete_cells, ("delete",)), (store.append_cells, ("append",)),
    (store.increment_cells, ("increment",)), (store.apply_mutations, None),
]


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,kinds", MUTATION_JOBS, ids=[j.__name__ for j, _ in MUTATION_JOBS])
def test_mutations_equal_one_by_one(spark, data_root, which, job, kinds):
    d = os.path.join(data_root, which)
    got = sorted(((r.table_name, bytes(r.row_key), r.family, r.qualifier, bytes(r.value))
                  for r in job(spark, d).collect()), key=repr)
    assert got == _store_model(d, kinds)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_migrated_clients_decode_like_python(spark, data_root, which):
    d = os.path.join(data_root, which)
    cur = {}
    for c in pq.read_table(f"{d}/store_cells.parquet").to_pylist():
        if c["table_name"] == "client" and c["family"] == "defaultcf":
            k = (c["row_key"], c["qualifier"])
            if k not in cur or c["version_ts"] > cur[k][1]:
                cur[k] = (c["value"], c["version_ts"])
    rows = {}
    for (rk, q), (v, _) in cur.items():
        rows.setdefault(rk, {})[q] = v.decode("utf-8", "replace")
    expected = sorted((rk.decode("utf-8", "replace"), r.get("nom"), r.get("prenom")) for rk, r in rows.items())
    got = sorted(tuple(r) for r in store.migrate_clients(spark, d).collect())
    assert got == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
