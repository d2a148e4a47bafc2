"""Plain pandas / NumPy versions of the jobs, written straight from their definitions.

They run on one machine over small inputs and serve only as the expected
answers of the tests: curation by sorting, Lloyd's algorithm with explicit
loops, and the silhouette from the full pairwise distance matrix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

DIM = 784


def load_delivered(tables_dir: str) -> pd.DataFrame:
    parts = []
    for split, name in (("train", "train_digits"), ("test", "test_digits")):
        df = pd.read_parquet(f"{tables_dir}/{name}.parquet")
        df["split"] = split
        parts.append(df)
    return pd.concat(parts, ignore_index=True)


def reason(features) -> str | None:
    if features is None:
        return "null_features"
    size = features.get("size")
    if size is None or (isinstance(size, float) and math.isnan(size)) or size != DIM:
        return "bad_size"
    idx, val = features.get("indices"), features.get("values")
    if idx is None or val is None or len(idx) != len(val):
        return "bad_index"
    if any(i is None or (isinstance(i, float) and math.isnan(i)) or i < 0 or i >= DIM for i in idx):
        return "bad_index"
    if len(set(int(i) for i in idx)) != len(idx):
        return "repeated_index"
    for v in val:
        if v is None or not math.isfinite(v) or v < 0 or v > 255:
            return "bad_value"
    return None


def kept_rows(delivered: pd.DataFrame) -> pd.DataFrame:
    d = delivered.copy()
    d["_null"] = d["label"].isna()
    d["_neg_label"] = -d["label"]
    d = d.sort_values(["split", "image_id", "loaded_at", "_null", "_neg_label", "source_uri"],
                      ascending=[True, True, False, True, True, True], kind="mergesort")
    return d.drop_duplicates(["split", "image_id"], keep="first").drop(columns=["_null", "_neg_label"])


def clean_label(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return int(v) if float(v) in {float(d) for d in range(10)} else None


def curate(tables_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    kept = kept_rows(load_delivered(tables_dir))
    kept["reason"] = [reason(f) for f in kept["features"]]
    valid = kept[kept["reason"].isna()].copy()
    dense = []
    for f in valid["features"]:
        v = np.zeros(DIM)
        v[np.asarray(f["indices"], dtype=int)] = f["values"]
        dense.append(v)
    valid["features"] = dense
    valid["label"] = [clean_label(v) for v in valid["label"]]
    return valid.reset_index(drop=True), kept[kept["reason"].notna()].reset_index(drop=True)


def lloyd_first_k(x: np.ndarray, ids: np.ndarray, k: int, rounds: int = 20, stop_early: bool = True):
    order = np.argsort(ids, kind="stable")
    x = x[order]
    centres = x[:k].copy()
    prev = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        assign = d.argmin(1)
        if stop_early and prev is not None and np.array_equal(assign, prev):
            break
        for j in range(k):
            if (assign == j).any():
                centres[j] = x[assign == j].mean(0)
        prev = assign
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assign = d.argmin(1)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return centres, assign[back], d[np.arange(len(x)), assign][back]


def silhouette(x: np.ndarray, labels: np.ndarray):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    groups = np.unique(labels)
    if len(groups) < 2:
        return None, None
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        n_own = own.sum()
        if n_own == 1:
            continue
        a = d[i, own].sum() / (n_own - 1)
        b = min(d[i, labels == g].mean() for g in groups if g != labels[i])
        s[i] = 0.0 if a == b else (b - a) / max(a, b)
    return s.mean(), s
