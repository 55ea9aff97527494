"""Command-line entry points on a real corpus folder: outputs, overwrite rules and exit status."""

import os

from lexitally import cli

from test_corpus_tree import build_tree


def build_two_class_tree(root):
    """Forty short documents in two classes, enough for the hash split to hold some out."""
    words = {"sport": "goal match team score", "music": "song band guitar chord"}
    for label, text in words.items():
        for i in range(20):
            path = os.path.join(root, label, f"{i}.txt")
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8") as f:
                f.write(f"{text}\n{text.split()[i % 4]}\n")


def read_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


def test_count_writes_sorted_label_counts(spark, tmp_root):
    build_tree(f"{tmp_root}/tree")
    out = f"{tmp_root}/counts"
    assert cli.main(["count", f"{tmp_root}/tree", out]) == 0
    assert read_lines(out) == ["a\t4", "b c\t1", "k=v\t1", "sub\t1"]
    # Existing output is kept unless overwriting is asked for.
    assert cli.main(["count", f"{tmp_root}/tree", out]) == 1
    assert cli.main(["count", f"{tmp_root}/tree", out, "--overwrite"]) == 0
    assert read_lines(out) == ["a\t4", "b c\t1", "k=v\t1", "sub\t1"]


def test_train_then_evaluate(spark, tmp_root, capsys):
    build_two_class_tree(f"{tmp_root}/tree")
    out = f"{tmp_root}/run"
    assert cli.main(["train", f"{tmp_root}/tree", out]) == 0
    for part in ("split", "counts/filecount", "counts/terms", "model/classes", "model/term_counts", "model/meta"):
        assert os.path.isdir(f"{out}/{part}"), part
    assert sorted(read_lines(f"{out}/counts/filecount")) == ["music\t20", "sport\t20"]
    assert cli.main(["train", f"{tmp_root}/tree", out]) == 1
    report = f"{tmp_root}/report"
    assert cli.main(["evaluate", f"{tmp_root}/tree", out, "--report", report]) == 0
    averages = {r.average: r for r in spark.read.parquet(f"{report}/averages").collect()}
    assert averages["micro"].f1 == 1.0
    table = {r.label: r for r in spark.read.parquet(f"{report}/contingency").collect()}
    assert set(table) == {"music", "sport"}
    assert all(r.fp == 0 and r.fn == 0 for r in table.values())
    assert "micro" in capsys.readouterr().out


def test_train_failure_writes_nothing(spark, tmp_root, capsys):
    missing = f"{tmp_root}/no-such-tree"
    out = f"{tmp_root}/run"
    assert cli.main(["train", missing, out]) == 1
    assert not os.path.exists(out)
    assert "train failed" in capsys.readouterr().err


def test_train_refuses_a_tree_without_tokens(spark, tmp_root):
    os.makedirs(f"{tmp_root}/tree/a")
    for i in range(5):
        open(f"{tmp_root}/tree/a/{i}.txt", "w").close()
    out = f"{tmp_root}/run"
    assert cli.main(["train", f"{tmp_root}/tree", out]) == 1
    assert not os.path.exists(out)


def test_classify_files_outside_class_folders(spark, tmp_root, capsys):
    build_two_class_tree(f"{tmp_root}/tree")
    assert cli.main(["train", f"{tmp_root}/tree", f"{tmp_root}/run", "--vocabulary", "global"]) == 0
    os.makedirs(f"{tmp_root}/inbox/later")
    for name, text in (("new one.txt", "a song for the band"), ("later/x.txt", "goal after goal"), ("_draft", "goal")):
        with open(f"{tmp_root}/inbox/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    arguments = ["classify", f"{tmp_root}/inbox", f"{tmp_root}/run", f"{tmp_root}/proposed"]
    assert cli.main(arguments) == 0
    proposed = {r.doc_id: r.predicted for r in spark.read.parquet(f"{tmp_root}/proposed").collect()}
    assert proposed == {"new one.txt": "music", "later/x.txt": "sport"}
    assert cli.main(arguments) == 1
