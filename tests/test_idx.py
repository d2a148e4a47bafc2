"""IDX file pairs: every image comes back from its place, and broken pairs are reported."""

import struct

import numpy as np

from inkmeans.sources.idx import load_idx


def write_pair(folder, name, images, labels, image_head=None, label_head=None):
    n, height, width = images.shape
    (folder / f"{name}-images-idx3-ubyte").write_bytes(
        struct.pack(">4I", *(image_head or (2051, n, height, width))) + images.tobytes())
    (folder / f"{name}-labels-idx1-ubyte").write_bytes(
        struct.pack(">2I", *(label_head or (2049, len(labels)))) + labels.tobytes())


def test_images_come_back_and_broken_pairs_are_reported(spark, tmp_path):
    # Made-up images; all pairs but the first three are broken on purpose.
    rng = np.random.default_rng(5)
    folder = tmp_path / "my files"
    folder.mkdir()
    images = rng.integers(0, 256, (2500, 3, 4), dtype=np.uint8)
    labels = rng.integers(0, 256, 2500, dtype=np.uint8)
    write_pair(folder, "many", images, labels)
    write_pair(folder, "one-image", images[:1, :2], labels[:1])
    write_pair(folder, "none", images[:0], labels[:0])
    write_pair(folder, "format", images, labels, image_head=(2052, 2500, 3, 4))
    write_pair(folder, "label_format", images, labels, label_head=(2051, 2500))
    write_pair(folder, "short", images[:-1], labels, image_head=(2051, 2500, 3, 4))
    write_pair(folder, "huge", images, labels, image_head=(2051, 2**32 - 1, 2**32 - 1, 2**32 - 1))
    write_pair(folder, "labels", images, labels[:-1], label_head=(2049, 2500))
    write_pair(folder, "counts", images, labels[:-1])
    (folder / "alone-images-idx3-ubyte").write_bytes(b"1234")
    (folder / "lone-labels-idx1-ubyte").write_bytes(b"1234")
    write_pair(folder, "empty", images, labels)
    (folder / "empty-labels-idx1-ubyte").write_bytes(b"")
    write_pair(folder, "cut", images, labels)
    (folder / "cut-labels-idx1-ubyte").write_bytes(b"1234")
    (folder / "README").write_text("not an image file")

    loaded = load_idx(spark, str(folder), str(tmp_path / "broken"), images_per_task=1100)
    assert loaded.rdd.getNumPartitions() == 4
    rows = {(r["pair"], r["position"]): r for r in loaded.collect()}
    assert len(rows) == loaded.count() == 2501
    for i in range(2500):
        assert rows["many", i]["label"] == labels[i]
        assert rows["many", i]["features"] == images[i].ravel().tolist()
    assert rows["one-image", 0]["features"] == images[0, :2].ravel().tolist()
    assert {r["pair"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "broken")).collect()} == {
        "format": "image_format", "label_format": "label_format", "short": "image_length", "huge": "image_length",
        "labels": "label_length", "counts": "counts_differ", "alone": "no_label_file", "lone": "no_image_file",
        "empty": "no_label_file", "cut": "short_header"}


def test_folder_without_pairs_is_empty(spark, tmp_path):
    (tmp_path / "files").mkdir()
    assert load_idx(spark, str(tmp_path / "files"), str(tmp_path / "broken")).count() == 0
