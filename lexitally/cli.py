"""Command-line entry points over folder-per-class corpus trees.

Four commands, each a Spark job over a real folder:

* ``count INPUT OUTPUT``  files per parent folder, written as ``label<TAB>count`` lines;
* ``train DATA OUTPUT``   hold out documents, count documents and terms, save the model;
* ``evaluate DATA MODEL`` reload a saved model, classify the held-out documents of its
  manifest, and write and print the contingency table and the macro and micro averages;
* ``classify DATA MODEL OUTPUT``  propose a class for every file of a tree, filed or not.

Existing output is replaced only with ``--overwrite``.  Any failure is printed
to standard error and the command exits with status 1.

Run as ``python -m lexitally.cli <command> ...`` (or through ``spark-submit``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.model import CLASS_COLUMNS, Model
from lexitally.operators import metrics
from lexitally.plans import tree_jobs
from lexitally.session import build_session
from lexitally.sources import corpus_tree


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m lexitally.cli", description=__doc__.split("\n")[0])
    parser.add_argument("--master", help="Spark master URL (default: taken from spark-submit or local)")
    sub = parser.add_subparsers(dest="command", required=True)

    count = sub.add_parser("count", help="count the files of a corpus tree per parent folder")
    count.add_argument("input", help="root folder of the corpus tree")
    count.add_argument("output", help="folder for the label<TAB>count text output")
    count.add_argument("--overwrite", action="store_true", help="replace existing output")

    train = sub.add_parser("train", help="split, count and save a model of a corpus tree")
    train.add_argument("data", help="root folder of the corpus tree (<root>/<class>/<document>)")
    train.add_argument("output", help="folder for the split manifest, count files and model")
    train.add_argument("--overwrite", action="store_true", help="replace existing output")
    train.add_argument("--count-scope", choices=("train", "all"), default="train",
                       help="count terms of training documents only (default) or of all documents")
    train.add_argument("--vocabulary", choices=("class", "global"), default="class",
                       help="smooth with each class's vocabulary size (default) or the global one")
    train.add_argument("--test-fraction", type=float, default=0.1, help="share of documents held out")
    train.add_argument("--seed", type=int, default=42, help="seed of the hash split")

    evaluate = sub.add_parser("evaluate", help="evaluate a saved model on its held-out documents")
    evaluate.add_argument("data", help="root folder of the corpus tree")
    evaluate.add_argument("model", help="output folder of a training run")
    evaluate.add_argument("--tokenizer", choices=("whitespace", "line"), default="whitespace",
                          help="split scored text on white space (default) or treat each line as a token")
    evaluate.add_argument("--zero-division", type=float,
                          help="value of a class's undefined precision or recall in the macro average (default: none, the average is null)")
    evaluate.add_argument("--report", help="folder to write the contingency table and averages to")
    evaluate.add_argument("--overwrite", action="store_true", help="replace an existing report")

    classify = sub.add_parser("classify", help="propose a class for every file of a folder tree")
    classify.add_argument("data", help="root folder of the files; they need not be in class folders")
    classify.add_argument("model", help="output folder of a training run")
    classify.add_argument("output", help="folder for the table of files and their proposed classes")
    classify.add_argument("--overwrite", action="store_true", help="replace existing output")
    return parser


def print_rows(table: DataFrame, order: str) -> None:
    """Print every row, tab-separated under a header."""
    print("\t".join(table.columns))
    for row in table.orderBy(order).toLocalIterator():
        print("\t".join("" if value is None else str(value) for value in row))


def run_count(spark: SparkSession, args) -> None:
    files = corpus_tree.scan_tree(spark, args.input, with_content=False)
    counts = tree_jobs.count_documents(files)
    tree_jobs.write_document_counts(counts, args.output, "overwrite" if args.overwrite else "errorifexists")
    print_rows(counts, "label")


def run_train(spark: SparkSession, args) -> None:
    docs = corpus_tree.document_rows(corpus_tree.scan_tree(spark, args.data))
    model = tree_jobs.train_corpus(docs, args.output, count_scope=args.count_scope, vocabulary=args.vocabulary,
                                   mode="overwrite" if args.overwrite else "errorifexists",
                                   seed=args.seed, test_fraction=args.test_fraction)
    print_rows(model.classes.select(*CLASS_COLUMNS), "label")


def run_evaluate(spark: SparkSession, args) -> None:
    model = Model.load(spark, f"{args.model.rstrip('/')}/model")
    docs = corpus_tree.document_rows(corpus_tree.scan_tree(spark, args.data))
    _, table = tree_jobs.evaluate_corpus(model, docs, args.tokenizer)
    report = metrics.averages_from_table(table, zero_division=args.zero_division)
    if args.report:
        mode = "overwrite" if args.overwrite else "errorifexists"
        table.write.mode(mode).parquet(f"{args.report.rstrip('/')}/contingency")
        report.write.mode(mode).parquet(f"{args.report.rstrip('/')}/averages")
    print_rows(table, "label")
    print_rows(report, "average")


def run_classify(spark: SparkSession, args) -> None:
    model = Model.load(spark, f"{args.model.rstrip('/')}/model")
    proposed = tree_jobs.classify_files(model, corpus_tree.scan_tree(spark, args.data))
    mode = "overwrite" if args.overwrite else "errorifexists"
    proposed.select("doc_id", "predicted").write.mode(mode).parquet(args.output)
    print_rows(spark.read.parquet(args.output).groupBy("predicted").count(), "predicted")


COMMANDS = {"count": run_count, "train": run_train, "evaluate": run_evaluate, "classify": run_classify}


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        spark = build_session(master=args.master, app_name=f"lexitally-{args.command}")
        COMMANDS[args.command](spark, args)
    except Exception as exc:
        print(f"{args.command} failed: {type(exc).__name__}: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
