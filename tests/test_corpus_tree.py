"""Corpus folders and count files: awkward names, empty files, encodings and round trips."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from lexitally.sources import corpus_tree


def build_tree(root):
    """A small corpus tree with the odd cases a real one has."""
    def put(rel, data):
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    put("a/1.txt", b"x\ny\n")
    put("a/empty.txt", b"")
    put("a/_h.txt", b"hidden")
    put("a/.d", b"hidden")
    put("a/sub/n.txt", b"n")
    put("a/bom.txt", b"\xef\xbb\xbfx\n")
    put("a/z.txt.gz", gzip.compress(b"zip\n"))
    put("b c/2+%.txt", b"p\r\nq\r\n\r\n")
    put("k=v/3.txt", b"\xff\xfez")
    put("root.txt", b"no class")


def test_scan_and_read_tree(spark, tmp_root):
    build_tree(tmp_root)
    files = corpus_tree.scan_tree(spark, tmp_root)
    docs = {r.doc_id: (r.label, r.text) for r in corpus_tree.document_rows(files).collect()}
    assert docs == {
        "a/1.txt": ("a", "x\ny\n"),
        "a/empty.txt": ("a", ""),
        "a/sub/n.txt": ("a", "n"),
        "a/bom.txt": ("a", "x\n"),
        "a/z.txt.gz": ("a", "zip\n"),
        "b c/2+%.txt": ("b c", "p\r\nq\r\n\r\n"),
        "k=v/3.txt": ("k=v", "��z"),
    }
    listing = {r.doc_id: r.label for r in corpus_tree.listing_rows(
        corpus_tree.scan_tree(spark, tmp_root, with_content=False)).collect()}
    assert listing["a/sub/n.txt"] == "sub"
    assert listing["a/empty.txt"] == "a"
    assert "root.txt" not in listing and "a/_h.txt" not in listing and "a/.d" not in listing
    assert len(listing) == 7


@pytest.mark.parametrize("root, path", [
    ("hdfs://nn:8020/corpus", "hdfs://nn:8020/corpus/b c/1.txt"),
    ("s3a://bucket/data/corpus/", "s3a://bucket/data/corpus/b c/1.txt"),
    ("s3a://bucket", "s3a://bucket/b c/1.txt"),
    ("file:/corpus", "file:///corpus/b c/1.txt"),
    ("/corpus", "/corpus/b c/1.txt"),
])
def test_paths_below_a_root_in_any_store(spark, root, path):
    row = spark.createDataFrame([(path,)], "path string").select(corpus_tree.relative_path("path", root)).first()
    assert row[0] == "b c/1.txt"
