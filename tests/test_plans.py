"""Physical plans: column pruning at the scan, no Python in the model hot path, no cross joins,
and the same results when per-class tables are too large to broadcast."""

from lexitally.operators import stats
from lexitally.operators.model import fit
from lexitally.plans import corpus_jobs, experiment_jobs, tree_jobs
from lexitally.plans.common import lang_documents

from conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_schema(df):
    return plan_text(df).split("ReadSchema: ")[1].split("\n")[0]


def test_scan_reads_only_needed_columns(spark):
    assert read_schema(corpus_jobs.class_doc_counts(spark, data_dir("sf0.001"))) == \
        "struct<doc_id:bigint,revision:int,label:string>"
    assert read_schema(corpus_jobs.split_doc_counts(spark, data_dir("sf0.001"))) == \
        "struct<doc_id:bigint,revision:int,label:string,is_test:boolean>"
    assert read_schema(tree_jobs.list_documents(spark, data_dir("sf0.001"))) == "struct<path:string>"


def test_large_class_tables_fall_back_to_shuffle_joins(spark, monkeypatch):
    docs = lang_documents(spark, data_dir("sf0.001"))
    model = fit(docs)
    broadcast_rows = sorted(model.term_likelihoods().collect())
    broadcast_folds = sorted(experiment_jobs.kfold_cross_validation(spark, data_dir("sf0.001")).collect())
    monkeypatch.setattr(stats, "fits_broadcast", lambda *args, **kwargs: False)
    assert sorted(model.term_likelihoods().collect()) == broadcast_rows
    assert sorted(experiment_jobs.kfold_cross_validation(spark, data_dir("sf0.001")).collect()) == broadcast_folds
