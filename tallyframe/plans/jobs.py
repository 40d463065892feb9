"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

The folder holds one Parquet file per table (``survey_responses.parquet``,
``response_events.parquet``, ``question_catalog.parquet``,
``answer_options.parquet``).  Each job returns a DataFrame; jobs that must
store or export something write it under the session's shared checkpoint
folder first and return what they read back.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import (
    associations,
    audits,
    build,
    compensation,
    copies,
    crosstabs,
    events,
    learning,
    long,
    marts,
    profiles,
    ranks,
    respondents,
    technology,
    weighting,
)
from tallyframe.plans import model_checks as checks
from tallyframe.plans.schema import STAGED_TO_RAW
from tallyframe.plans.staging import stage_responses
from tallyframe.sources.sinks import publish_named_table, publish_view
from tallyframe.sources.storage import job_folder
from tallyframe.sources.tables import read_table, stored_files
from tallyframe.streaming import events as stream_events
from tallyframe.streaming import marts as stream_marts
from tallyframe.streaming.tables import progress_folder


def staged(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The staged answers of the folder's ``survey_responses`` table (only ``columns`` when given)."""
    return stage_responses(read_table(spark, folder, "survey_responses"), columns)


ID = "response_id"
TASK_COLUMNS = [
    "ai_tasks_currently_mostly_ai", "ai_tasks_currently_partially_ai", "ai_tasks_plan_to_mostly_use",
    "ai_tasks_plan_to_partially_use", "ai_tasks_do_not_plan_to_use",
]
FRUSTRATION_INPUT = [ID, "ai_frustrations"]
TASK_INPUT = [ID, *TASK_COLUMNS]
ROLE_INPUT = [ID, "developer_role", "ai_trust_level"]
FRUSTRATION_MART_INPUT = [ID, "ai_trust_level", "ai_frustrations"]
TASK_MART_INPUT = [ID, "ai_trust_level", *TASK_COLUMNS]
AGENT_IMPACT_INPUT = [
    ID, "ai_agent_impact_strongly_agree", "ai_agent_impact_somewhat_agree", "ai_agent_impact_neutral",
    "ai_agent_impact_somewhat_disagree", "ai_agent_impact_strongly_disagree",
]
AGENT_CHALLENGES_INPUT = [
    ID, "ai_agent_challenges_strongly_agree", "ai_agent_challenges_somewhat_agree", "ai_agent_challenges_neutral",
    "ai_agent_challenges_somewhat_disagree", "ai_agent_challenges_strongly_disagree",
]
MODEL_INPUT = [
    ID, "developer_role", "ai_trust_level", "ai_frustrations", "purchase_influence",
    "technology_selection_context", *TASK_COLUMNS,
]
TECHNOLOGY_INPUT = [ID] + [c for c, _, _ in long.technology_columns()]


def stage_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    """All 172 staged columns; the splits follow the answer table's files and row groups."""
    return stage_responses(read_table(spark, folder, "survey_responses"))


def frustrations_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per respondent and normalised AI-frustration option, with first position and repeat count.

    Published as the view ``frustrations_long``.
    """
    return publish_view(long.frustrations_long(staged(spark, folder, FRUSTRATION_INPUT)), "frustrations_long")


def tasks_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per respondent, development task and AI-use status, with the task's first position in that status list.

    Published as the view ``tasks_long``.
    """
    return publish_view(long.tasks_long(staged(spark, folder, TASK_INPUT)), "tasks_long")


def role_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The role mart as a plan; ``trust_by_role`` stores it."""
    return marts.trust_by_role(staged(spark, folder, ROLE_INPUT))


def frustration_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The frustration mart as a plan; ``trust_by_frustration`` stores it."""
    s = staged(spark, folder, FRUSTRATION_MART_INPUT)
    return marts.trust_by_frustration(s, long.frustrations_long(s))


def task_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The task mart as a plan; ``trust_by_task`` stores it."""
    s = staged(spark, folder, TASK_MART_INPUT)
    return marts.trust_by_task(s, long.tasks_long(s))


def _published(mart: DataFrame, name: str) -> DataFrame:
    # A folder of its own for every run: earlier results stay readable after the table is replaced.
    return publish_named_table(mart, name, job_folder(mart.sparkSession, "tables", name, uuid.uuid4().hex))


def trust_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """AI-trust distribution within each developer role: five zero-filled rows per role with the share of the role's respondents.

    Stored as the table ``trust_by_role``, replaced on each run.
    """
    return _published(role_mart(spark, folder), "trust_by_role")


def trust_by_frustration(spark: SparkSession, folder: str) -> DataFrame:
    """Prevalence of each AI-frustration option per trust level, flagged as a real frustration or not and dense-ranked.

    Stored as the table ``trust_by_frustration``, replaced on each run.
    """
    return _published(frustration_mart(spark, folder), "trust_by_frustration")


def trust_by_task(spark: SparkSession, folder: str) -> DataFrame:
    """AI adoption status counts per trust level and task, with shares of the trust group and of the task's respondents.

    Stored as the table ``trust_by_task``, replaced on each run.
    """
    return _published(task_mart(spark, folder), "trust_by_task")


# --- checks ------------------------------------------------------------------



def _models(spark: SparkSession, folder: str) -> checks.Models:
    return checks.build_models(staged(spark, folder, MODEL_INPUT))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the 33 columns that must always be filled in the staged, long and mart models."""
    return checks.not_null_violations(_models(spark, folder))


def accepted_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every value found outside its allowed list by the 16 accepted-value checks, with its row count."""
    return checks.accepted_value_violations(_models(spark, folder))


def orphan_long_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Long-table rows whose respondent id does not occur in the staged view."""
    return checks.orphan_long_rows(_models(spark, folder))


def duplicate_response_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Respondent ids on more than one staged row (repeated exports and resubmissions)."""
    return checks.duplicate_response_ids(staged(spark, folder, [ID]))


def check_frustrations_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (respondent, option) pairs in the long frustration table."""
    return checks.check_frustrations_grain(frustrations_long(spark, folder))


def check_tasks_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (respondent, task, status) triples in the long task table."""
    return checks.check_tasks_grain(tasks_long(spark, folder))


def check_role_mart_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (role, trust level) cells in the role mart."""
    return checks.check_role_mart_grain(role_mart(spark, folder))


def check_frustration_mart_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (trust level, option) cells in the frustration mart."""
    return checks.check_frustration_mart_grain(frustration_mart(spark, folder))


def check_task_mart_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (trust level, task, status) cells in the task mart."""
    return checks.check_task_mart_grain(task_mart(spark, folder))


def check_single_status(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents who gave one task more than one AI-use status."""
    return checks.check_single_status(tasks_long(spark, folder))


def check_frustrations_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Long frustration rows missing, extra or different from an independent rebuild."""
    s = staged(spark, folder, FRUSTRATION_INPUT)
    return checks.check_frustrations_reconcile(spark, s, long.frustrations_long(s))


def check_complete_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Roles whose five trust rows do not add up to the role base or whose shares miss 1."""
    return checks.check_complete_distribution(role_mart(spark, folder))


def check_flag_and_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Frustration-mart rows whose flag or dense rank differs from an independent recomputation."""
    return checks.check_flag_and_rank(frustration_mart(spark, folder))


def check_status_shares(spark: SparkSession, folder: str) -> DataFrame:
    """(trust level, task) groups whose status counts or shares do not add up to the task base."""
    return checks.check_status_shares(task_mart(spark, folder))


def check_frustration_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Frustration-mart rows breaking a count, base or share rule."""
    return checks.check_frustration_shares(frustration_mart(spark, folder))


def check_task_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Task-mart rows breaking the nesting of count and bases or a share formula."""
    return checks.check_task_metrics(task_mart(spark, folder))


def check_task_share_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Task-mart rows with a share outside [0, 1] (a null share passes)."""
    return checks.check_task_share_bounds(task_mart(spark, folder))


def check_role_share_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Role-mart rows whose share is null or outside [0, 1]."""
    return checks.check_role_share_bounds(role_mart(spark, folder))


def check_task_mart_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Task-mart rows missing from or unexpected in it, against an independent rebuild."""
    s = staged(spark, folder, TASK_MART_INPUT)
    return checks.check_task_mart_reconcile(spark, s, marts.trust_by_task(s, long.tasks_long(s)))


# --- audits ------------------------------------------------------------------



def audit_frustrations_long(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the long frustration table says what the answers say: selections that agree, are lost, invented, doubled or altered."""
    s = staged(spark, folder, FRUSTRATION_INPUT)
    return audits.audit_frustrations_long(spark, s, long.frustrations_long(s))


def audit_tasks_long(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the long task table says what the answer matrix says, and how many statuses conflict."""
    s = staged(spark, folder, TASK_INPUT)
    return audits.audit_tasks_long(spark, s, long.tasks_long(s))


def response_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many staged rows answered trust, frustrations, the task matrix and role, and their overlap with trust."""
    cols = [ID, "ai_trust_level", "ai_frustrations", "developer_role", *TASK_COLUMNS]
    return audits.response_coverage(staged(spark, folder, cols))


def audit_write_in_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Staged columns related to AI frustrations, classified as primary or possible write-in, with filled-row counts."""
    return audits.audit_write_in_columns(staged(spark, folder))


# --- profiles, cross-tabulations, technology, ranks, compensation, events ----



def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_responses")


def unexpected_labels_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Answers of closed single-choice questions that are not an offered label, with counts and a case/space-insensitive match flag."""
    return profiles.unexpected_labels_profile(
        _raw(spark, folder), read_table(spark, folder, "question_catalog"), read_table(spark, folder, "answer_options")
    )


def question_response_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: answered rows, rows answered together with trust, and the answer share."""
    return profiles.question_response_rates(_raw(spark, folder))


def write_in_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every free-text answer and every text typed after 'Other (write in):' in the frustration list, for coding."""
    return profiles.write_in_texts(_raw(spark, folder), read_table(spark, folder, "question_catalog"))


def multiselect_option_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per multi-select question and observed option: respondents, answering respondents, share and whether it is offered."""
    return profiles.multiselect_option_counts(
        _raw(spark, folder), read_table(spark, folder, "question_catalog"), read_table(spark, folder, "answer_options")
    )


def agent_impact_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per respondent, AI-agent impact statement and agreement level."""
    return long.agent_impact_long(staged(spark, folder, AGENT_IMPACT_INPUT))


def agent_challenges_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per respondent, AI-agent challenge statement and agreement level."""
    return long.agent_challenges_long(staged(spark, folder, AGENT_CHALLENGES_INPUT))


def agent_impact_by_trust(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement with each AI-agent impact statement per trust level, with shares of the trust group and of the statement."""
    s = staged(spark, folder, [*AGENT_IMPACT_INPUT, "ai_trust_level"])
    return crosstabs.agent_impact_by_trust(s, long.agent_impact_long(s))


def agent_challenges_by_trust(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement with each AI-agent challenge statement per trust level, with shares of the trust group and of the statement."""
    s = staged(spark, folder, [*AGENT_CHALLENGES_INPUT, "ai_trust_level"])
    return crosstabs.agent_challenges_by_trust(s, long.agent_challenges_long(s))


def technology_usage_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per respondent, technology category, relation (have / want / admired) and technology."""
    return long.technology_usage_long(staged(spark, folder, TECHNOLOGY_INPUT))


def technology_admiration(spark: SparkSession, folder: str) -> DataFrame:
    """Per technology: users, wanters, admirers among users, admired share and desired share."""
    return technology.technology_admiration(long.technology_tokens(staged(spark, folder, TECHNOLOGY_INPUT)))


def _language_tokens(spark: SparkSession, folder: str) -> DataFrame:
    columns = [ID] + [c for c, _, _ in long.technology_columns(["LANGUAGE"])]
    return long.technology_tokens(staged(spark, folder, columns), ["LANGUAGE"])


def language_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents who have worked with both languages of each pair, with the share of the first one's users."""
    return technology.language_pair_counts(_language_tokens(spark, folder))


def language_have_want_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents who used one language and want another (or the same), with the share of its users."""
    return technology.language_have_want_transitions(_language_tokens(spark, folder))


def frequent_language_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of one to three languages used together by at least 1% of language users, with support."""
    return technology.frequent_language_sets(_language_tokens(spark, folder))


def technology_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of technologies commonly used together: connected components of the co-use graph."""
    return technology.technology_components(long.technology_tokens(staged(spark, folder, TECHNOLOGY_INPUT)))


def trust_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """AI-trust distribution within each country, zero-filled to five levels."""
    return crosstabs.trust_by_country(staged(spark, folder, [ID, "country", "ai_trust_level"]))


def trust_by_ai_usage_status(spark: SparkSession, folder: str) -> DataFrame:
    """AI-trust distribution within each AI usage status, zero-filled to five levels."""
    return crosstabs.trust_by_ai_usage_status(staged(spark, folder, [ID, "ai_usage_status", "ai_trust_level"]))


def trust_by_experience_band(spark: SparkSession, folder: str) -> DataFrame:
    """AI-trust distribution within each years-of-coding band, zero-filled to five levels."""
    cols = [ID, "years_coding_total", "ai_trust_level"]
    return crosstabs.trust_by_experience_band(staged(spark, folder, cols))


def ai_sentiment_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Overall AI sentiment by developer role, observed cells with the share of the role."""
    return crosstabs.ai_sentiment_by_role(staged(spark, folder, [ID, "developer_role", "ai_sentiment"]))


def frustration_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Prevalence and dense rank of each AI frustration within each developer role."""
    s = staged(spark, folder, [ID, "developer_role", "ai_frustrations"])
    return crosstabs.frustration_by_role(s, long.frustrations_long(s))


def frustration_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents choosing both options of each frustration pair, per trust level."""
    s = staged(spark, folder, FRUSTRATION_MART_INPUT)
    return crosstabs.frustration_pair_counts(s, long.frustrations_long(s))


def task_adoption_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per task: respondents using AI for it now, planning to, or not planning to."""
    return crosstabs.task_adoption_summary(tasks_long(spark, folder))


def rank_top_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Per rank-order option: respondents ranking it first, respondents ranking it, and the first-choice share."""
    return ranks.rank_top_choice(_raw(spark, folder))


def rank_position_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per rank-order option and position given."""
    return ranks.rank_position_distribution(_raw(spark, folder))


def job_satisfaction_by_remote_work(spark: SparkSession, folder: str) -> DataFrame:
    """Job-satisfaction score summary (rows, scored rows, mean, min, max) per remote-work arrangement."""
    cols = [ID, "remote_work", "job_satisfaction_score"]
    return compensation.job_satisfaction_by_remote_work(staged(spark, folder, cols))


def compensation_summary_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly USD compensation per role: respondents, values, exact lower median, minimum and maximum."""
    cols = [ID, "developer_role", "compensation_yearly_usd"]
    return compensation.compensation_summary_by_role(staged(spark, folder, cols))


def approx_compensation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of yearly USD compensation per role, from mergeable sketches."""
    cols = [ID, "developer_role", "compensation_yearly_usd"]
    return compensation.approx_compensation_quantiles(staged(spark, folder, cols))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "response_events")


def session_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per respondent: first start, first completion after it, whole-second duration and page saves in between."""
    return events.session_durations(_events(spark, folder))


def abandoned_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Questionnaires started but never completed, with last page, last arrival, events and first channel."""
    return events.abandoned_sessions(_events(spark, folder))


def completion_funnel_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Started, completed and abandoned questionnaires per first channel, with the completion rate."""
    return events.completion_funnel_by_channel(_events(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival day: delivered rows, distinct, late, clock-skewed and untimed events."""
    return events.late_event_report(_events(spark, folder))


def export_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Respondent ids with answer rows but no completion event, or a completion but no answer row."""
    return events.export_log_reconciliation(_raw(spark, folder), _events(spark, folder))


# --- respondents: merged answers, weights, associations, copies --------------


def _people(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return respondents.consolidated_responses(_raw(spark, folder), columns)


def consolidated_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per respondent with all 171 answers, repeated questionnaires merged question by question."""
    return _people(spark, folder, [raw for raw in STAGED_TO_RAW.values() if raw != "RESPONSEID"])


def response_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Careless respondents: those who rushed, gave every statement one answer, or put tasks under several statuses."""
    return respondents.response_quality_flags(
        staged(spark, folder, [ID]), session_durations(spark, folder), agent_impact_long(spark, folder),
        agent_challenges_long(spark, folder), long.tasks_long(staged(spark, folder, TASK_INPUT)),
    )


WEIGHT_INPUT = [*weighting.MARGINS, weighting.TRUST]


def nonresponse_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of those who answered the trust question, so that they stand for all respondents by age, role and country."""
    return weighting.nonresponse_weights(_people(spark, folder, WEIGHT_INPUT).checkpoint()).select(ID, "ai_trust_level", "weight")


def _careful_people(spark: SparkSession, folder: str) -> DataFrame:
    """Merged respondents without the careless ones, who are stored as the table ``careless_respondents``."""
    flags = response_quality_flags(spark, folder)
    careless = _published(flags.where("is_speeder or is_straightliner"), "careless_respondents")
    people = _people(spark, folder, WEIGHT_INPUT)
    return people.join(careless.select(F.col(ID).alias("RESPONSEID")), "RESPONSEID", "left_anti").checkpoint()


def survey_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted trust estimates per role, without careless respondents.

    Stored as the table ``survey_estimates``; those left out are in ``careless_respondents``. Both are replaced on each run.
    """
    weighted = weighting.nonresponse_weights(_careful_people(spark, folder))
    return _published(weighting.survey_estimates(weighted), "survey_estimates")


def survey_estimate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Standard errors of the weighted trust estimates per role."""
    return weighting.survey_estimate_errors(_careful_people(spark, folder))


def trust_association_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per option of every choice question: how trust in AI differs between those who chose it and the others."""
    catalog, options = read_table(spark, folder, "question_catalog"), read_table(spark, folder, "answer_options")
    single = profiles.catalog_columns(catalog, "single_choice", [associations.TRUST])
    multiple = profiles.catalog_columns(catalog, "multi_select")
    people = _people(spark, folder, [associations.TRUST, *single, *multiple])
    return associations.trust_association_scan(people, single, multiple, options)


def adjusted_trust_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How each single-choice answer changes the odds of trusting AI when all other answers stay the same."""
    single = profiles.catalog_columns(read_table(spark, folder, "question_catalog"), "single_choice", [associations.TRUST])
    return associations.adjusted_trust_effects(_people(spark, folder, [associations.TRUST, *single]), single)


def _choice_questions(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    """All single-choice questions but that on trust, and all questions answered by lists."""
    catalog = read_table(spark, folder, "question_catalog")
    lists = [*profiles.catalog_columns(catalog, "multi_select"), *profiles.catalog_columns(catalog, "matrix")]
    return profiles.catalog_columns(catalog, "single_choice", [learning.TRUST]), lists


def trust_level_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted trust level of everyone who skipped the question, and of held-out respondents to measure it by."""
    single, multiple = _choice_questions(spark, folder)
    return learning.trust_level_classifier(_people(spark, folder, [learning.TRUST, *single, *multiple]), single, multiple)


def _segment_questions(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    """The questions on technologies in use and on the use of AI."""
    _, lists = _choice_questions(spark, folder)
    return ["AISELECT", "AISENT", "AIAGENTS"], [c for c in lists if c.endswith("HAVEWORKEDWITH") or c.startswith("AITOOL")]


def respondent_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents grouped by the technologies they use and the way they use AI."""
    single, multiple = _segment_questions(spark, folder)
    return learning.respondent_segments(_people(spark, folder, [*single, *multiple]), single, multiple)


def respondent_segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """What the members of each segment of respondents chose, next to everyone's choices."""
    single, multiple = _segment_questions(spark, folder)
    people = _people(spark, folder, [*single, *multiple]).checkpoint()
    segments = learning.respondent_segments(people, single, multiple)
    return learning.segment_profiles(people, segments, single, multiple)


def write_in_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every write-in with its topic and the words that mark the topic."""
    return learning.write_in_topic_clusters(write_in_texts(spark, folder))


def copied_answer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of respondents whose whole questionnaires are at least 0.8 alike."""
    return copies.copied_answer_pairs(_raw(spark, folder), [raw for raw in STAGED_TO_RAW.values() if raw != "RESPONSEID"])


def page_dropoff_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Abandoned questionnaires by last page reached and first channel, with the share of the channel's abandoned ones."""
    return events.page_dropoff_by_channel(_events(spark, folder), read_table(spark, folder, "questionnaire_pages"))


# --- stored outputs: build, exports, streaming -------------------------------




def run_folder(spark: SparkSession, folder: str, name: str) -> str:
    """The output folder of job ``name`` on input ``folder``.

    It is the same on every call: batch jobs replace what is there, streaming jobs resume from it.
    """
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return job_folder(spark, "runs", key, name)


def survey_build(spark: SparkSession, folder: str) -> DataFrame:
    """The whole build: views, stored marts, CSV exports and the 67 checks; returns the quality report."""
    return build.survey_build(spark, _raw(spark, folder), run_folder(spark, folder, "survey_build"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report over models computed once and stored for the checks."""
    # A folder of its own for every run: reports on one folder can be made at the same time.
    models = build.stored_models(_raw(spark, folder), job_folder(spark, "models", uuid.uuid4().hex))
    try:
        return build.checked_report(spark, models)
    finally:
        models.stage_responses.unpersist()


def export_role_mart_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The role mart written as one dashboard CSV file and read back as text."""
    path = run_folder(spark, folder, "exports") + "/trust_by_role"
    build.export_role_mart(role_mart(spark, folder), path)
    return build.read_export(spark, path)


def export_frustration_mart_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The frustration mart written as one dashboard CSV file and read back as text."""
    path = run_folder(spark, folder, "exports") + "/trust_by_frustration"
    build.export_frustration_mart(frustration_mart(spark, folder), path)
    return build.read_export(spark, path)


def numeric_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of unconvertible numeric cells, stored and read back."""
    path = run_folder(spark, folder, "quarantine") + "/numeric_cast_failures"
    from tallyframe.sources.sinks import publish_table

    return publish_table(profiles.numeric_cast_failures(_raw(spark, folder)), path)


def stream_folder(spark: SparkSession, folder: str, name: str) -> str:
    """Where the streaming job ``name`` keeps its progress on the submission log of ``folder``.

    It stays the same while the log only gains files. Once a file was replaced or removed, what was
    counted no longer holds: the job gets a new folder there and starts over.
    """
    base = run_folder(spark, folder, name)
    files = stored_files(spark, f"{folder.rstrip('/')}/response_events.parquet")
    return progress_folder(spark, files, base)


def deduplicated_events(spark: SparkSession, folder: str) -> DataFrame:
    """The submission log streamed into an exactly-once event table without redelivered copies."""
    return stream_events.deduplicated_events(
        spark, stream_events.event_stream(spark, folder), stream_folder(spark, folder, "deduplicated_events")
    )


def response_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current status per respondent session, merged by respondent after every micro-batch of events."""
    return stream_events.response_status_upsert(
        spark, stream_events.event_stream(spark, folder), stream_folder(spark, folder, "response_status_upsert")
    )


def completed_responses_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One row per respondent who completed: completions, first and last arrival, first event time."""
    return stream_events.completed_responses_stream(
        spark, stream_events.event_stream(spark, folder), stream_folder(spark, folder, "completed_responses_stream")
    )


def daily_completions_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Completions per UTC day and channel from the event stream, with events over 48 hours late tallied apart."""
    return stream_events.daily_completions_windowed(
        spark, stream_events.event_stream(spark, folder), stream_folder(spark, folder, "daily_completions_windowed")
    )


def streaming_trust_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """The role mart over respondents the log shows as completed, kept current as completion events stream in."""
    return stream_marts.streaming_trust_by_role(
        spark, stream_events.event_stream(spark, folder), _raw(spark, folder),
        stream_folder(spark, folder, "streaming_trust_by_role"),
    )


def approx_respondents_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate respondents per trust level and frustration option, from HyperLogLog sketches."""
    return crosstabs.approx_respondents_by_cell(staged(spark, folder, FRUSTRATION_MART_INPUT))
