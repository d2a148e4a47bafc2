"""Streaming jobs: deliveries arriving in several files and runs equal the batch results."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from inkmeans.plans import fits


def staged_tables(src, dst, parts):
    """Copy src's tables into dst, splitting both image tables into arrival-ordered chunks."""
    os.makedirs(dst, exist_ok=True)
    chunks = {}
    for name in ("train_digits", "test_digits"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by("loaded_at")
        bounds = [round(i * table.num_rows / parts) for i in range(parts + 1)]
        chunks[name] = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
        os.makedirs(os.path.join(dst, f"{name}.parquet"), exist_ok=True)
    for name in ("writers", "label_sets", "digit_lines", "embeddings"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    return chunks


def deliver(dst, chunks, upto, start=0):
    for name, parts in chunks.items():
        for i in range(start, upto):
            pq.write_table(parts[i], os.path.join(dst, f"{name}.parquet", f"part-{i:03d}.parquet"))


def test_resume_sweep_refits_only_missing_k(spark, sf001, tmp_path):
    out = str(tmp_path / "resume")
    first = fits.resume_k_sweep(spark, sf001, out_dir=out, ks=[2, 3, 4])
    assert sorted(r["k"] for r in first.collect()) == [2, 3, 4]
    assert fits.recorded_ks(spark, fits.sweep_scores_dir(spark, sf001, out)) == {2, 3, 4}
    full = {r["k"]: r for r in fits.resume_k_sweep(spark, sf001, out_dir=out).collect()}
    direct = {r["k"]: r for r in fits.sweep_k(spark, sf001).collect()}
    assert sorted(full) == sorted(direct) == list(range(2, 11))
    for k in direct:
        assert full[k]["cost"] == pytest.approx(direct[k]["cost"], rel=1e-12)
        assert full[k]["silhouette"] == pytest.approx(direct[k]["silhouette"], rel=1e-9)
        assert full[k]["n_clusters"] == direct[k]["n_clusters"]
