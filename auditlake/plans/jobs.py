"""Runnable audit jobs: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds the raw inputs as Parquet tables named ``access_log``,
``user_profiles``, ``analyst_labels``, ``model_replies`` and ``adhoc_requests``.
Jobs that persist results write them under a fresh folder below the shared
``spark.checkpoint.dir`` and return the written table read back. Other reports
start from the raw tables too and write only what they read more than once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import baselines as B
from auditlake.operators import dashboard as V
from auditlake.operators import evaluation as E
from auditlake.operators import exploration as P
from auditlake.operators import investigation as I
from auditlake.operators import narratives as N
from auditlake.operators.backtest import history_by_month, rolling_backtest as backtest
from auditlake.operators.adhoc import ADHOC_COLUMNS, adhoc_score
from auditlake.operators.compare import diff_runs as diff_tables
from auditlake.operators.enrich import enrich_events
from auditlake.operators.event_ids import assign_event_ids as dense_event_ids, dense_positions
from auditlake.operators.exfiltration import quiet_exports, slow_exfiltration as slow_exports
from auditlake.operators.first_access import first_time_access as first_accesses
from auditlake.operators.replies import parse_replies as parse_reply_table
from auditlake.operators.review_ranking import rank_for_review as review_probabilities, review_features
from auditlake.operators.scoring import SCORE_COLUMNS, score_events as score_enriched
from auditlake.operators.suppression import SUPPRESSION_COLUMNS
from auditlake.operators import suppression as R
from auditlake.operators.surroundings import incident_surroundings as surroundings
from auditlake.operators.upkeep import apply_arrivals
from auditlake.operators import what_if as W
from auditlake.operators.labels import LABEL_COLUMNS, label_distribution as label_summary
from auditlake.plans.audit import AuditChain
from auditlake.plans.report import incident_records, markdown_report
from auditlake.session import new_run_folder
from auditlake.sources.csv_exports import read_access_log_csv, read_profiles_csv
from auditlake.sources.profiles import PROFILE_OUTPUT_COLUMNS
from auditlake.sources.sinks import write_csv, write_json, write_parquet, write_partitioned, write_text_lines
from auditlake.sources.tables import read_if_present, read_table, table_path
from auditlake.streaming.audit_stream import BATCH_COLUMN, INCIDENT_COLUMNS, INCIDENT_SCHEMA, StreamContext, StreamTables

SCORED_OUTPUT = ("event_id",) + SCORE_COLUMNS + SUPPRESSION_COLUMNS


def fresh_chain(spark: SparkSession, data_dir: str) -> AuditChain:
    """An audit chain computed from the raw tables."""
    return AuditChain(read_table(spark, data_dir, "access_log"), read_table(spark, data_dir, "user_profiles"))


def chain(spark: SparkSession, data_dir: str) -> AuditChain:
    """The audit of a data folder as it is now, for reports that read its events once.

    Only the small tables of users and of repeated ids are written beforehand. The audit runs while the report reads it, and works out no
    more than the columns that the report needs.
    """
    a, folder = fresh_chain(spark, data_dir), new_run_folder(spark, "users")
    return a.write_repeated_ids(folder).write_users(folder)


def clean_chain(spark: SparkSession, data_dir: str) -> AuditChain:
    """The same for reports that read the events several times: the clean events are written too."""
    a = fresh_chain(spark, data_dir)
    return a.materialize(new_run_folder(spark, "inputs"))


def _flagged(spark: SparkSession, a: AuditChain) -> DataFrame:
    """The flagged events of an audit, written, as narration reads them several times."""
    flagged = B.known_ip(a.flagged).drop("received_at", "email", "last_login", "hire_date")  # no narrative mentions these
    return _written(spark, flagged, new_run_folder(spark, "flagged"), "flagged")


def _replies(spark, data_dir):
    return read_table(spark, data_dir, "model_replies")


def _written(spark, df: DataFrame, folder: str, name: str) -> DataFrame:
    path = write_parquet(df, os.path.join(folder, name))
    return spark.read.parquet(path)


# ------------------------------------------------------------------ ingest and enrichment

def ingest_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and de-duplicate the raw log; write clean events and the quarantine."""
    a = fresh_chain(spark, data_dir)
    folder = new_run_folder(spark, "ingest_access_logs")
    write_parquet(a.ingested_log.quarantine, os.path.join(folder, "quarantine"))
    return _written(spark, a.ingested_log.events, folder, "events")


def ingest_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the profile export as of the day after the last event; write profiles and quarantine."""
    a = fresh_chain(spark, data_dir)
    folder = new_run_folder(spark, "ingest_user_profiles")
    write_parquet(a.ingested_profiles.quarantine, os.path.join(folder, "quarantine"))
    return _written(spark, a.ingested_profiles.profiles, folder, "profiles").select(*PROFILE_OUTPUT_COLUMNS)


def build_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean events to profiles and fill missing text; write the enriched table."""
    a = fresh_chain(spark, data_dir)
    folder = new_run_folder(spark, "build_enriched_events")
    a.materialize(os.path.join(folder, "inputs"))
    return _written(spark, a.enriched, folder, "enriched")


def enrich_csv_exports(spark: SparkSession, access_log: str, user_profiles: str, line_breaks: bool = True) -> DataFrame:
    """Build and write the enriched table, and both quarantines, from CSV exports at the two paths.

    With ``line_breaks=False``, no field may hold a line break; a large file is then read by many tasks.
    """
    folder = new_run_folder(spark, "enrich_csv_exports")
    # Ingest reads its inputs several times, and CSV is slow to read.
    a = AuditChain(_written(spark, read_access_log_csv(spark, access_log, line_breaks), folder, "raw_log"),
                   _written(spark, read_profiles_csv(spark, user_profiles, line_breaks), folder, "raw_profiles"))
    a.materialize(os.path.join(folder, "inputs"))
    return _written(spark, a.enriched, folder, "enriched")


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_event_ids(fresh_chain(spark, data_dir).events)


# ------------------------------------------------------------------ baselines

def behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    a = chain(spark, data_dir)
    folder = new_run_folder(spark, "behavior_counts")
    return _written(spark, B.behavior_counts(a.enriched), folder, "user_counts")


def cohort_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    a = chain(spark, data_dir)
    folder = new_run_folder(spark, "cohort_baselines")
    return _written(spark, B.cohort_baselines(a.enriched), folder, "cohort_counts")


def _user_baselines(a: AuditChain) -> DataFrame:
    return B.user_baselines(a.profiles, B.behavior_counts(a.enriched), a.policy)


def user_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    a = chain(spark, data_dir)
    folder = new_run_folder(spark, "user_baselines")
    return _written(spark, _user_baselines(a), folder, "user_baselines")


def habitual_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain(spark, data_dir).enriched_with_habits.select("event_id", "tc_count", "habitual")


def known_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.known_ip(chain(spark, data_dir).enriched).select("event_id", "ip_known")


def user_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user works: the share of events in each time class, which explains time discounts."""
    a = chain(spark, data_dir)
    return B.user_time_profile(B.behavior_counts(a.enriched), a.policy)


def known_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many addresses and resources count as known for each profile, its cohort's included where it inherits them."""
    a = chain(spark, data_dir)  # both kinds of counts start from one shuffle of the events
    return B.known_set_sizes(_user_baselines(a), B.cohort_baselines(a.enriched))


def baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.baseline_coverage(_user_baselines(chain(spark, data_dir)))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.most_active_users(_user_baselines(chain(spark, data_dir)))


def approx_distinct_ips_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.approx_distinct_ips_per_user(chain(spark, data_dir).enriched)


# ------------------------------------------------------------------ scoring

def _dimension(data_dir, spark, name):
    return chain(spark, data_dir).scored.select("event_id", name)


def score_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(data_dir, spark, "dim1_time")


def score_action_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(data_dir, spark, "dim2_action_sensitivity")


def score_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(data_dir, spark, "dim3_resource")


def score_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(data_dir, spark, "dim4_stale")


def score_privilege(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(data_dir, spark, "dim5_privilege")


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain(spark, data_dir).scored.select("event_id", *SCORE_COLUMNS)


def run_score_and_suppress(spark: SparkSession, data_dir: str, folder: str | None = None) -> AuditChain:
    """The batch audit run: ingest and write both inputs, score, suppress, write both scored tables.

    The chain is computed once into the written audit table; the CSV export of
    scores before suppression is a projection of that table.
    """
    a = fresh_chain(spark, data_dir)
    folder = folder or new_run_folder(spark, "score_and_suppress")
    audit = a.write_all(folder)
    scored_cols = [c for c in audit.columns if c not in SUPPRESSION_COLUMNS + LABEL_COLUMNS + ("tc_count", "habitual")]
    write_csv(audit.select(*scored_cols), os.path.join(folder, "scored_csv"), compression="gzip")
    a.suppressed_written = audit
    a.folder = folder
    return a


def score_and_suppress(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_score_and_suppress(spark, data_dir).suppressed_written.select(*SCORED_OUTPUT)


def history_cut(events: DataFrame):
    """Default cut for history scoring: UTC midnight at the middle of the event time span."""
    mid = F.timestamp_seconds(F.floor((F.unix_seconds(F.min("timestamp")) + F.unix_seconds(F.max("timestamp"))) / 2
                                      / 86_400) * 86_400)
    return events.agg(mid).scalar()


def score_against_history(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """Score events at or after ``cut`` against baselines from earlier events only."""
    a = clean_chain(spark, data_dir)
    cut_col = history_cut(a.events) if cut is None else F.lit(cut).cast("timestamp")
    history = a.events.where(F.col("timestamp") < cut_col)
    enriched = a.enriched_against(history).where(F.col("timestamp") >= cut_col)
    history_enriched = a.enriched.where(F.col("timestamp") < cut_col)
    scored = R.apply_suppression(score_enriched(enriched, a.policy), a.policy)
    with_ip = B.known_ip(scored, history_enriched)
    return with_ip.select(*SCORED_OUTPUT, "ip_known")


def update_scored_events(spark: SparkSession, data_dir: str, cut=None, store: str | None = None) -> DataFrame:
    """Store the scores of the log as received before ``cut``, then bring them up to date with the later rows.

    Returns the events added or restated by the update, and the alerts that it raised or withdrew. By default the cut
    lies 30 days before the latest arrival, and the store in a fresh folder.
    """
    raw = read_table(spark, data_dir, "access_log")
    latest = raw.agg((F.max("received_at") - F.expr("INTERVAL '30' DAY"))).scalar()
    early = F.col("received_at") < (latest if cut is None else F.lit(cut).cast("timestamp"))
    profiles = chain(spark, data_dir).profiles
    store = store or os.path.join(new_run_folder(spark, "update_scored_events"), "store")
    apply_arrivals(store, raw.where(early), profiles, 0)
    return apply_arrivals(store, raw.where(~early), profiles, 1)


def adhoc_scoring_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Score ad-hoc requests; 'now' defaults to UTC midnight after the latest submission."""
    requests = read_table(spark, data_dir, "adhoc_requests")
    if as_of is None:
        from auditlake.functions.timeparse import next_utc_midnight
        as_of_col = requests.agg(next_utc_midnight(F.max("submitted_at"))).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    result = adhoc_score(requests, as_of_col)
    folder = new_run_folder(spark, "adhoc_scoring_run")
    write_parquet(result.rejected, os.path.join(folder, "rejected"))
    return result.scored.select(*ADHOC_COLUMNS)


# ------------------------------------------------------------------ suppression

def apply_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain(spark, data_dir).suppressed.select("event_id", *SUPPRESSION_COLUMNS)


def suppression_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.suppression_all_rules(chain(spark, data_dir).suppressed)


def suppression_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.suppression_by_rule(chain(spark, data_dir).suppressed)


def suppression_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.suppression_impact(chain(spark, data_dir).suppressed)


# ------------------------------------------------------------------ labels and evaluation

def label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain(spark, data_dir).labelled.select("event_id", *LABEL_COLUMNS)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_summary(chain(spark, data_dir).labelled)


def anomaly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.anomaly_preview(chain(spark, data_dir).labelled)


def flag_events(spark: SparkSession, data_dir: str, threshold: int | None = None) -> DataFrame:
    return E.flag_events(chain(spark, data_dir).suppressed, threshold).select(
        "event_id", "adjusted_risk_score", "adjusted_severity")


def eval_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.eval_derived(chain(spark, data_dir).labelled)


def eval_critical_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.eval_critical_recall(chain(spark, data_dir).labelled)


def eval_per_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.eval_per_severity(chain(spark, data_dir).labelled)


def eval_external(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.eval_external(chain(spark, data_dir).suppressed, read_table(spark, data_dir, "analyst_labels"))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely an event with a given score is an anomaly, learned from analyst verdicts."""
    scores = chain(spark, data_dir).suppressed.select("event_id", "adjusted_risk_score")
    scores = _written(spark, scores, new_run_folder(spark, "calibrate_scores"), "scores")
    return E.calibrate_scores(scores, read_table(spark, data_dir, "analyst_labels"))


def score_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each part of the scoring adds to detection quality, found by leaving it out."""
    return W.score_ablation(chain(spark, data_dir).scored, read_table(spark, data_dir, "analyst_labels"))


def spelling_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events scored wrongly because a source spells a category or grant in another case or with stray spaces."""
    a = chain(spark, data_dir)
    return W.spelling_impact(enrich_events(a.events, a.users), a.policy)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well flagging would have worked month by month with only the history known at each month's start."""
    a = clean_chain(spark, data_dir)
    users = a.profiles.join(history_by_month(a.events), "user_id", "left")
    users = _written(spark, users, new_run_folder(spark, "rolling_backtest"), "users")
    return backtest(a.events, users, read_table(spark, data_dir, "analyst_labels"), a.policy)


def run_evaluation(a: AuditChain, analyst_labels: DataFrame | None, folder: str,
                   labelled: DataFrame | None = None) -> DataFrame:
    """Write the label table and per-severity recall; return the one-row evaluation."""
    spark = a.raw_log.sparkSession
    labelled = a.labelled if labelled is None else labelled
    columns = ("timestamp", "user_id", "username", "action", "resource", "resource_sensitivity", *LABEL_COLUMNS)
    numbered = dense_positions(labelled.select("event_id", *columns), [F.col("timestamp").asc(), F.col("event_id").asc()], "event_idx")
    write_csv(numbered.select("event_idx", *columns), os.path.join(folder, "labels"), compression="gzip")
    write_parquet(E.eval_per_severity(labelled, a.policy), os.path.join(folder, "per_severity"))
    summary = E.evaluation_summary(labelled, analyst_labels, a.policy)
    return _written(spark, summary, folder, "metrics")


def evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    a = fresh_chain(spark, data_dir)
    folder = new_run_folder(spark, "evaluation_run")
    labelled = a.write_all(folder)
    return run_evaluation(a, read_table(spark, data_dir, "analyst_labels"), folder, labelled)


def diff_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with full-history baselines against scores with an empty history."""
    a = clean_chain(spark, data_dir)
    with_baselines = a.scored.select("event_id", *SCORE_COLUMNS)
    empty_history = a.events.where(F.lit(False))
    without = score_enriched(a.enriched_against(empty_history), a.policy).select("event_id", *SCORE_COLUMNS)
    return diff_tables(with_baselines, without)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.threshold_sweep(chain(spark, data_dir).labelled)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.score_summary(chain(spark, data_dir).scored)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_score_quantiles(chain(spark, data_dir).suppressed)


def score_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.score_by_label(chain(spark, data_dir).labelled)


# ------------------------------------------------------------------ dashboard

def top_incidents(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    return V.top_incidents(chain(spark, data_dir).suppressed, _replies(spark, data_dir), limit)


def incident_detail(spark: SparkSession, data_dir: str, incident_id=None) -> DataFrame:
    """Detail of one incident; by default the highest-ranked flagged one."""
    scored = _flagged(spark, chain(spark, data_dir))
    target = V.top_incident_id(scored) if incident_id is None else F.lit(incident_id)
    return V.incident_detail(scored, _replies(spark, data_dir), target)


def user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    a = chain(spark, data_dir)
    return V.user_risk(a.profiles, a.suppressed)


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.severity_distribution(chain(spark, data_dir).suppressed)


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.risk_histogram(chain(spark, data_dir).suppressed)


def flagged_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.flagged_breakdowns(chain(spark, data_dir).suppressed)


def search_incidents(spark: SparkSession, data_dir: str, severity: str | None = None,
                     q: str | None = None) -> DataFrame:
    return V.search_incidents(chain(spark, data_dir).flagged, _replies(spark, data_dir), severity, q)


def search_users(spark: SparkSession, data_dir: str, q: str | None = None, sort_by: str = "max_risk_score",
                 direction: str = "desc") -> DataFrame:
    a = chain(spark, data_dir)
    return V.search_users(V.user_risk(a.profiles, a.suppressed), q, sort_by, direction)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write everything the dashboard serves; return the headline summary row."""
    folder = new_run_folder(spark, "dashboard_refresh")
    a = run_score_and_suppress(spark, data_dir, os.path.join(folder, "audit"))
    evaluation = run_evaluation(a, read_table(spark, data_dir, "analyst_labels"), os.path.join(folder, "evaluation"),
                                a.suppressed_written)
    narrated = N.narrate_flagged(a.suppressed_written, _replies(spark, data_dir), limit=50)
    narrated = _written(spark, narrated, folder, "incidents")
    _written(spark, V.user_risk(a.profiles, a.suppressed_written), folder, "user_risk")
    n_narrated = narrated.agg(F.count(F.lit(1))).scalar()
    targets = evaluation.select("targets_met").scalar()
    return V.pipeline_summary(a.suppressed_written, n_narrated, targets)


# ------------------------------------------------------------------ investigation

def incident_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged incidents of one user that lie close in time, as cases to work through."""
    return I.incident_cases(chain(spark, data_dir).suppressed_as_logged)


def incident_surroundings(spark: SparkSession, data_dir: str, hours: int = 72) -> DataFrame:
    """What else the user of each flagged incident did in the hours around it: failures, exports, other incidents."""
    scored = chain(spark, data_dir).suppressed_as_logged.select(
        "event_id", "user_id", "resource", "timestamp", "status", "action", "adjusted_risk_score")
    return surroundings(_written(spark, scored, new_run_folder(spark, "incident_surroundings"), "scored"), hours)


def first_time_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events on a resource or from an address that neither the user nor, where it counts, the user's cohort had used before."""
    folder = new_run_folder(spark, "first_time_access")
    a = fresh_chain(spark, data_dir).write_repeated_ids(folder)
    return first_accesses(a.events, a.profiles, folder, a.policy)


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each account's behaviour departs from that of the others with its privilege level."""
    a = chain(spark, data_dir)
    cohorts = a.profiles.select("user_id", F.col("privilege_level").alias("cohort"))
    counts = B.behavior_counts(a.enriched).where(F.col("feature").isin(*I.PEER_FEATURES)).join(cohorts, "user_id")
    return I.peer_deviation(_written(spark, counts, new_run_folder(spark, "peer_deviation"), "counts"))


def slow_exfiltration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the 30 days in which it took out sensitive data most often without an alert."""
    exports = quiet_exports(chain(spark, data_dir).suppressed_as_logged)
    return slow_exports(_written(spark, exports, new_run_folder(spark, "slow_exfiltration"), "exports"))


def rank_for_review(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """How likely each event since ``cut`` is a real anomaly, learned from earlier verdicts; by default of the last 90 days."""
    features = review_features(chain(spark, data_dir).suppressed)
    features = _written(spark, features, new_run_folder(spark, "rank_for_review"), "features")
    latest = features.agg(F.max("timestamp") - F.expr("INTERVAL '90' DAY")).scalar()
    return review_probabilities(features, read_table(spark, data_dir, "analyst_labels"), latest if cut is None else F.lit(cut).cast("timestamp"))


def review_access_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants that nobody uses, and access without a grant."""
    a = fresh_chain(spark, data_dir)
    return I.review_access_grants(a.profiles, a.events)


# ------------------------------------------------------------------ narratives and report

NARRATE_FLAGGED_COLUMNS = ("rank", "event_id", "adjusted_risk_score", "adjusted_severity", "llm_severity",
                           "llm_confidence", "llm_narrative", "llm_recommended_actions", "narrative_source")


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_prompts(B.known_ip(chain(spark, data_dir).flagged))


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reply_table(_replies(spark, data_dir))


def narrate_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = chain(spark, data_dir).flagged
    return N.narrate_with_replies(flagged, _replies(spark, data_dir)).select("event_id", *N.NARRATIVE_COLUMNS)


def narrate_by_calls(spark: SparkSession, data_dir: str, call=None, record: str | None = None) -> DataFrame:
    """Call a model once per flagged incident, and keep each failed call's error.

    ``call`` is given a dictionary with ``event_id``, ``prompt`` and ``recorded``, the latest recorded reply. By default
    that reply is replayed. ``record`` names a shared folder that keeps the answers: a run that is repeated after a
    failure then asks only for those that are missing.
    """
    def replay(incident: dict) -> str:
        if incident["recorded"] is None:
            raise LookupError("no reply is recorded for this event")
        return incident["recorded"]

    flagged = _flagged(spark, chain(spark, data_dir))
    recorded = _replies(spark, data_dir).groupBy("event_id").agg(F.max_by("reply", "requested_at").alias("recorded"))
    asked = flagged.join(recorded, "event_id", "left").withColumn("prompt", N.prompt())
    narrated = N.narrate_by_calls(asked, call or replay, ("event_id", "prompt", "recorded"), record)
    folder = new_run_folder(spark, "narrate_by_calls")
    return _written(spark, narrated.select("event_id", "call_status", "error", *N.NARRATIVE_COLUMNS), folder, "narratives")


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.with_recommended_actions(chain(spark, data_dir).suppressed).select("event_id", "recommended_actions")


def rule_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = chain(spark, data_dir).flagged
    return N.rule_narratives(flagged).select("event_id", *N.NARRATIVE_COLUMNS)


def narrate_flagged(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Narrate flagged events highest score first and write the incident file."""
    a = chain(spark, data_dir)
    flagged = a.flagged if limit is not None else _flagged(spark, a)
    out = N.narrate_flagged(flagged, _replies(spark, data_dir), limit).select(*NARRATE_FLAGGED_COLUMNS)
    folder = new_run_folder(spark, "narrate_flagged")
    written = _written(spark, out, folder, "incidents")
    # The incident file for people: CSV, highest score first.
    write_csv(written.orderBy("rank"), os.path.join(folder, "incidents_csv"))
    return written


def incident_report_run(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The 25 riskiest narrated incidents as records, written as JSON and a Markdown report."""
    a = chain(spark, data_dir)
    narrated = N.narrate_flagged(a.suppressed, _replies(spark, data_dir), limit=n)
    records = incident_records(narrated)
    folder = new_run_folder(spark, "incident_report_run")
    written = _written(spark, records, folder, "records")
    write_json(written, os.path.join(folder, "report_json"))
    write_text_lines(markdown_report(written), "ord", "line", os.path.join(folder, "report_md"))
    return written


def report_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.report_tallies(N.narrate_with_replies(chain(spark, data_dir).flagged, _replies(spark, data_dir)))


def write_partitioned_results(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store scored events partitioned by UTC event date; a rerun replaces the dates it covers."""
    from auditlake.functions.timeparse import utc_date
    a = chain(spark, data_dir)
    rows = a.suppressed.select(*SCORED_OUTPUT, "timestamp").withColumn("event_date", utc_date(F.col("timestamp")))
    target = path or os.path.join(new_run_folder(spark, "write_partitioned_results"), "scored_by_date")
    write_partitioned(rows.drop("timestamp"), target, "event_date")
    written = spark.read.schema(rows.drop("timestamp").schema).parquet(target)
    if path is None:  # a fresh table has no other dates
        return written.groupBy("event_date").agg(F.count(F.lit(1)).alias("n_events"))
    dates = a.events.select(utc_date(F.col("timestamp")).alias("event_date")).distinct()
    return written.join(dates, "event_date", "left_semi").groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_events"))


# ------------------------------------------------------------------ exploration

def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    a = clean_chain(spark, data_dir)
    return P.dataset_overview(a.events, a.profiles, a.enriched)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_counts({"access_log": read_table(spark, data_dir, "access_log"),
                          "user_profiles": read_table(spark, data_dir, "user_profiles")})


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_dataset_overview(fresh_chain(spark, data_dir).events)


def access_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    a = chain(spark, data_dir)
    return P.access_distributions(a.events, a.profiles)


def action_sensitivity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.action_sensitivity_crosstab(chain(spark, data_dir).enriched)




# ------------------------------------------------------------------ streaming

def _stream(spark: SparkSession, data_dir: str, name: str, ctx_for) -> StreamTables:
    """Run the streaming audit over the data folder's access log until all present files are done."""
    from auditlake.streaming.audit_stream import start_audit_stream
    folder = new_run_folder(spark, name)
    tables = StreamTables(os.path.join(folder, "stream"))
    raw = read_table(spark, data_dir, "access_log")
    ctx = ctx_for(spark, data_dir, folder)
    path = table_path(data_dir, "access_log")
    name = os.path.basename(path)
    if [os.path.basename(f) for f in raw.inputFiles()] == [name]:  # a stream reads folders, not a single file
        query = start_audit_stream(spark, data_dir, raw.schema, tables, ctx, file_glob=name)
    else:
        query = start_audit_stream(spark, path, raw.schema, tables, ctx)
    query.awaitTermination()
    return tables


def _stored_scoring_inputs(spark: SparkSession, data_dir: str, folder: str, **flags) -> StreamContext:
    """Profiles and time-class counts built beforehand over the whole log, written and read back."""
    return StreamContext(profiles=chain(spark, data_dir).users, **flags)


def stream_ingest_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the access log as a stream; each record once, re-sends dropped however late."""
    tables = _stream(spark, data_dir, "stream_ingest_access_logs", lambda s, d, f: StreamContext())
    return spark.read.parquet(tables.events).drop(BATCH_COLUMN)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and suppress the streamed log against stored profiles and baselines."""
    tables = _stream(spark, data_dir, "stream_scoring",
                     lambda s, d, f: _stored_scoring_inputs(s, d, f, score=True))
    return spark.read.parquet(tables.scored).select(*SCORED_OUTPUT)


def score_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the streamed log against the habits that each user has shown by the time an event arrives."""
    tables = _stream(spark, data_dir, "score_on_arrival",
                     lambda s, d, f: _stored_scoring_inputs(s, d, f, score=True, as_arrived=True))
    return spark.read.parquet(tables.scored).select(*SCORED_OUTPUT)


def stream_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per-user risk roll-up current from the scored stream."""
    from auditlake.streaming.audit_stream import latest_user_risk
    holder = {}

    def ctx_for(s, d, f):
        ctx = _stored_scoring_inputs(s, d, f, roll_up=True)
        holder["profiles"] = ctx.profiles
        return ctx

    tables = _stream(spark, data_dir, "stream_user_risk", ctx_for)
    state = latest_user_risk(spark, tables.user_risk)
    return V.user_risk_from_state(holder["profiles"], state)


def stream_flagged_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, flag and narrate the streamed log into a date-partitioned incident table."""
    def ctx_for(s, d, f):
        return _stored_scoring_inputs(s, d, f, narrate=True, replies=_replies(s, d))

    tables = _stream(spark, data_dir, "stream_flagged_narratives", ctx_for)
    incidents = read_if_present(spark, tables.incidents)  # none are written if no event is flagged
    return spark.createDataFrame([], INCIDENT_SCHEMA) if incidents is None else incidents.select(*INCIDENT_COLUMNS)


def refresh_baselines(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """Counts stored for events before the cut, then refreshed with the later events as batch 0."""
    from auditlake.streaming.baselines import apply_count_batch, current_counts, store_base_counts
    a = clean_chain(spark, data_dir)
    cut_col = history_cut(a.events) if cut is None else F.lit(cut).cast("timestamp")
    store = os.path.join(new_run_folder(spark, "refresh_baselines"), "counts")
    store_base_counts(B.behavior_counts(a.enriched.where(F.col("timestamp") < cut_col)), store)
    apply_count_batch(spark, store, a.enriched.where(F.col("timestamp") >= cut_col), 0)
    return current_counts(spark, store)


# ------------------------------------------------------------------ monitoring

def model_reply_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    from auditlake.operators.monitoring import model_reply_quality as quality
    return quality(_replies(spark, data_dir)).select(
        "model", "n_calls", "n_events", "n_usable", "usable_rate", "n_without_reply", "mean_latency_ms")


def analyst_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    from auditlake.operators.monitoring import analyst_agreement as agreement
    return agreement(chain(spark, data_dir).labelled, read_table(spark, data_dir, "analyst_labels"))


def daily_flag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from auditlake.operators.monitoring import daily_flag_trend as trend
    return trend(chain(spark, data_dir).suppressed)


def model_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from auditlake.operators.monitoring import model_latency_quantiles as latency
    return latency(_replies(spark, data_dir))
