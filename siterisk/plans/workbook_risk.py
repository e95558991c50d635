"""The site-risk job on the study folders' own workbooks, with a new model or a stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siterisk.operators import model as mdl
from siterisk.operators import rules, sites
from siterisk.operators.feeds import FEEDS
from siterisk.plans import site_model
from siterisk.plans.intake import features_from_feeds, load_typed_feeds
from siterisk.session import output_root, source_tag
from siterisk.sources.tables import read_table


def labelled_from_workbooks(workbooks: DataFrame, root: str) -> DataFrame:
    """Deduplicated sites with features, rule score and label. The typed feeds and the damaged workbooks are kept below `root`."""
    feeds = load_typed_feeds(workbooks, root)
    features = features_from_feeds({spec.table: feeds[spec.short] for spec in FEEDS})
    return rules.add_rule_labels(sites.site_dedup(features))


def run_from_workbooks(spark: SparkSession, workbooks: DataFrame, root: str) -> DataFrame:
    """Load, build features, train, score, explain and export every site of the workbooks."""
    labelled = labelled_from_workbooks(workbooks, f"{root}/feeds")
    return site_model.publish_site_risk(spark, mdl.add_split(labelled), root)


def workbook_site_risk_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole site-risk job from the table of study workbooks."""
    root = f"{output_root(spark)}/workbook_site_risk/{source_tag(base_dir)}"
    return run_from_workbooks(spark, read_table(spark, base_dir, "study_workbooks"), root)


def score_new_sites(spark: SparkSession, labelled: DataFrame, model_root: str) -> DataFrame:
    """Risk of each site by the newest model published at `model_root`; nothing is trained."""
    scored = mdl.score(labelled, site_model.stored_model(spark, model_root))
    return scored.select(*sites.STUDY_SITE_KEY, "risk_label", "risk_margin", "risk_probability")


def new_study_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn from the studies in the feed tables, store the model, and score the studies that came as workbooks with it."""
    site_model.export_metrics(spark, base_dir)
    workbooks = read_table(spark, base_dir, "study_workbooks")
    labelled = labelled_from_workbooks(workbooks, f"{output_root(spark)}/new_studies/{source_tag(base_dir)}")
    return score_new_sites(spark, labelled, site_model.artifact_root(spark))
