"""The questionnaire's column list and the label domains the models rely on.

Every raw column of the answer export is listed once, in staging order, with
its staged name and how staging converts it:

* ``id``    -- passed through unchanged (the respondent id),
* ``text``  -- trimmed, blank and ``NA`` become null,
* ``whole`` -- cleaned as ``text``, then converted to ``decimal(38,0)``,
* ``money`` -- cleaned as ``text``, then converted to ``decimal(38,2)``.
"""

from __future__ import annotations

ID, TEXT, WHOLE, MONEY = "id", "text", "whole", "money"

# Raw column, staged name, conversion -- in the order of the staged view.
STAGED_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("RESPONSEID", "response_id", ID),
    ("MAINBRANCH", "main_branch", TEXT),
    ("AGE", "age_group", TEXT),
    ("EDLEVEL", "education_level", TEXT),
    ("COUNTRY", "country", TEXT),
    ("EMPLOYMENT", "employment", TEXT),
    ("EMPLOYMENTADDL", "additional_employment", TEXT),
    ("WORKEXP", "years_professional", WHOLE),
    ("YEARSCODE", "years_coding_total", WHOLE),
    ("DEVTYPE", "developer_role", TEXT),
    ("ORGSIZE", "organization_size", TEXT),
    ("ICORPM", "ic_or_manager", TEXT),
    ("REMOTEWORK", "remote_work", TEXT),
    ("INDUSTRY", "industry", TEXT),
    ("CURRENCY", "currency", TEXT),
    ("COMPTOTAL", "compensation_total_local", MONEY),
    ("CONVERTEDCOMPYEARLY", "compensation_yearly_usd", MONEY),
    ("LEARNCODECHOOSE", "coding_learning_status_past_year", TEXT),
    ("LEARNCODE", "learning_resources_used_past_year", TEXT),
    ("LEARNCODEAI", "ai_learning_status_past_year", TEXT),
    ("AILEARNHOW", "ai_learning_methods_used_past_year", TEXT),
    ("PURCHASEINFLUENCE", "purchase_influence", TEXT),
    ("TECHENDORSEINTRO", "technology_selection_context", TEXT),
    ("TECHENDORSE_1", "tech_endorse_ai_capabilities_rank", WHOLE),
    ("TECHENDORSE_2", "tech_endorse_easy_api_rank", WHOLE),
    ("TECHENDORSE_3", "tech_endorse_robust_api_rank", WHOLE),
    ("TECHENDORSE_4", "tech_endorse_customizable_codebase_rank", WHOLE),
    ("TECHENDORSE_5", "tech_endorse_quality_reputation_rank", WHOLE),
    ("TECHENDORSE_6", "tech_endorse_open_source_rank", WHOLE),
    ("TECHENDORSE_7", "tech_endorse_brand_image_rank", WHOLE),
    ("TECHENDORSE_8", "tech_endorse_reliability_low_latency_rank", WHOLE),
    ("TECHENDORSE_9", "tech_endorse_manageable_cost_rank", WHOLE),
    ("TECHENDORSE_13", "tech_endorse_other_rank", WHOLE),
    ("TECHENDORSE_13_TEXT", "tech_endorse_other_text", TEXT),
    ("TECHOPPOSE_1", "tech_reject_lack_of_ai_rank", WHOLE),
    ("TECHOPPOSE_2", "tech_reject_poor_usability_rank", WHOLE),
    ("TECHOPPOSE_3", "tech_reject_poor_api_rank", WHOLE),
    ("TECHOPPOSE_5", "tech_reject_inefficient_or_time_costly_rank", WHOLE),
    ("TECHOPPOSE_7", "tech_reject_prohibitive_pricing_rank", WHOLE),
    ("TECHOPPOSE_9", "tech_reject_security_or_privacy_rank", WHOLE),
    ("TECHOPPOSE_11", "tech_reject_better_alternatives_rank", WHOLE),
    ("TECHOPPOSE_13", "tech_reject_outdated_technology_rank", WHOLE),
    ("TECHOPPOSE_16", "tech_reject_ethical_concerns_rank", WHOLE),
    ("TECHOPPOSE_15", "tech_reject_other_rank", WHOLE),
    ("TECHOPPOSE_15_TEXT", "tech_reject_other_text", TEXT),
    ("JOBSAT", "job_satisfaction_score", WHOLE),
    ("AITHREAT", "ai_threat_perception", TEXT),
    ("NEWROLE", "career_change_status", TEXT),
    ("TOOLCOUNTWORK", "workplace_tool_count", WHOLE),
    ("TOOLCOUNTPERSONAL", "personal_tool_count", WHOLE),
    ("JOBSATPOINTS_1", "job_satisfaction_quality_control_rank", WHOLE),
    ("JOBSATPOINTS_2", "job_satisfaction_autonomy_rank", WHOLE),
    ("JOBSATPOINTS_3", "job_satisfaction_team_collaboration_rank", WHOLE),
    ("JOBSATPOINTS_4", "job_satisfaction_expert_mentors_rank", WHOLE),
    ("JOBSATPOINTS_5", "job_satisfaction_mentoring_others_rank", WHOLE),
    ("JOBSATPOINTS_6", "job_satisfaction_specialized_expertise_rank", WHOLE),
    ("JOBSATPOINTS_7", "job_satisfaction_real_world_problems_rank", WHOLE),
    ("JOBSATPOINTS_8", "job_satisfaction_job_stability_rank", WHOLE),
    ("JOBSATPOINTS_9", "job_satisfaction_innovation_rank", WHOLE),
    ("JOBSATPOINTS_10", "job_satisfaction_new_technologies_rank", WHOLE),
    ("JOBSATPOINTS_11", "job_satisfaction_pay_benefits_rank", WHOLE),
    ("JOBSATPOINTS_13", "job_satisfaction_peer_recognition_rank", WHOLE),
    ("JOBSATPOINTS_14", "job_satisfaction_leadership_recognition_rank", WHOLE),
    ("JOBSATPOINTS_16", "job_satisfaction_like_manager_rank", WHOLE),
    ("JOBSATPOINTS_15", "job_satisfaction_other_rank", WHOLE),
    ("JOBSATPOINTS_15_TEXT", "job_satisfaction_other_text", TEXT),
    ("LANGUAGECHOICE", "language_choice", TEXT),
    ("LANGUAGEHAVEWORKEDWITH", "languages_have_worked_with", TEXT),
    ("LANGUAGEWANTTOWORKWITH", "languages_want_to_work_with", TEXT),
    ("LANGUAGEADMIRED", "languages_admired", TEXT),
    ("LANGUAGESHAVEENTRY", "languages_have_worked_with_other", TEXT),
    ("LANGUAGESWANTENTRY", "languages_want_to_work_with_other", TEXT),
    ("DATABASECHOICE", "database_choice", TEXT),
    ("DATABASEHAVEWORKEDWITH", "databases_have_worked_with", TEXT),
    ("DATABASEWANTTOWORKWITH", "databases_want_to_work_with", TEXT),
    ("DATABASEADMIRED", "databases_admired", TEXT),
    ("DATABASEHAVEENTRY", "databases_have_worked_with_other", TEXT),
    ("DATABASEWANTENTRY", "databases_want_to_work_with_other", TEXT),
    ("PLATFORMCHOICE", "platform_choice", TEXT),
    ("PLATFORMHAVEWORKEDWITH", "platforms_have_worked_with", TEXT),
    ("PLATFORMWANTTOWORKWITH", "platforms_want_to_work_with", TEXT),
    ("PLATFORMADMIRED", "platforms_admired", TEXT),
    ("PLATFORMHAVEENTRY", "platforms_have_worked_with_other", TEXT),
    ("PLATFORMWANTENTRY", "platforms_want_to_work_with_other", TEXT),
    ("WEBFRAMECHOICE", "web_framework_choice", TEXT),
    ("WEBFRAMEHAVEWORKEDWITH", "web_frameworks_have_worked_with", TEXT),
    ("WEBFRAMEWANTTOWORKWITH", "web_frameworks_want_to_work_with", TEXT),
    ("WEBFRAMEADMIRED", "web_frameworks_admired", TEXT),
    ("WEBFRAMEHAVEENTRY", "web_frameworks_have_worked_with_other", TEXT),
    ("WEBFRAMEWANTENTRY", "web_frameworks_want_to_work_with_other", TEXT),
    ("DEVENVSCHOICE", "development_environment_choice", TEXT),
    ("DEVENVSHAVEWORKEDWITH", "development_environments_have_worked_with", TEXT),
    ("DEVENVSWANTTOWORKWITH", "development_environments_want_to_work_with", TEXT),
    ("DEVENVSADMIRED", "development_environments_admired", TEXT),
    ("DEVENVHAVEENTRY", "development_environments_have_worked_with_other", TEXT),
    ("DEVENVWANTENTRY", "development_environments_want_to_work_with_other", TEXT),
    ("SOTAGSHAVEWORKEDWITH", "so_tags_have_worked_with", TEXT),
    ("SOTAGSWANTTOWORKWITH", "so_tags_want_to_work_with", TEXT),
    ("SOTAGSADMIRED", "so_tags_admired", TEXT),
    ("SOTAGSHAVEENTRY", "so_tags_have_worked_with_other", TEXT),
    ("SOTAGSWANTENTRY", "so_tags_want_to_work_with_other", TEXT),
    ("OPSYSPERSONALUSE", "operating_systems_personal_use", TEXT),
    ("OPSYSPROFESSIONALUSE", "operating_systems_professional_use", TEXT),
    ("OFFICESTACKASYNCHAVEWORKEDWITH", "collaboration_tools_have_worked_with", TEXT),
    ("OFFICESTACKASYNCWANTTOWORKWITH", "collaboration_tools_want_to_work_with", TEXT),
    ("OFFICESTACKASYNCADMIRED", "collaboration_tools_admired", TEXT),
    ("OFFICESTACKHAVEENTRY", "collaboration_tools_have_worked_with_other", TEXT),
    ("OFFICESTACKWANTENTRY", "collaboration_tools_want_to_work_with_other", TEXT),
    ("COMMPLATFORMHAVEWORKEDWITH", "community_platforms_have_worked_with", TEXT),
    ("COMMPLATFORMWANTTOWORKWITH", "community_platforms_want_to_work_with", TEXT),
    ("COMMPLATFORMADMIRED", "community_platforms_admired", TEXT),
    ("COMMPLATFORMHAVEENTR", "community_platforms_have_worked_with_other", TEXT),
    ("COMMPLATFORMWANTENTR", "community_platforms_want_to_work_with_other", TEXT),
    ("AIMODELSCHOICE", "ai_model_choice", TEXT),
    ("AIMODELSHAVEWORKEDWITH", "ai_models_have_worked_with", TEXT),
    ("AIMODELSWANTTOWORKWITH", "ai_models_want_to_work_with", TEXT),
    ("AIMODELSADMIRED", "ai_models_admired", TEXT),
    ("AIMODELSHAVEENTRY", "ai_models_have_worked_with_other", TEXT),
    ("AIMODELSWANTENTRY", "ai_models_want_to_work_with_other", TEXT),
    ("SOACCOUNT", "so_account_status", TEXT),
    ("SOVISITFREQ", "so_visit_frequency", TEXT),
    ("SODURATION", "so_usage_duration", TEXT),
    ("SOPARTFREQ", "so_participation_frequency", TEXT),
    ("SO_DEV_CONTENT", "so_developer_content_preferences", TEXT),
    ("SO_ACTIONS_1", "so_action_browse_recent_related_content_rank", TEXT),
    ("SO_ACTIONS_16", "so_action_read_vote_comments_rank", TEXT),
    ("SO_ACTIONS_3", "so_action_bookmark_posts_rank", TEXT),
    ("SO_ACTIONS_4", "so_action_direct_open_post_rank", TEXT),
    ("SO_ACTIONS_5", "so_action_ask_question_rank", TEXT),
    ("SO_ACTIONS_6", "so_action_answer_question_rank", TEXT),
    ("SO_ACTIONS_9", "so_action_comment_on_posts_rank", TEXT),
    ("SO_ACTIONS_7", "so_action_upvote_downvote_posts_rank", TEXT),
    ("SO_ACTIONS_10", "so_action_use_chat_feature_rank", TEXT),
    ("SO_ACTIONS_15", "so_action_other_rank", TEXT),
    ("SO_ACTIONS_15_TEXT", "so_action_other_text", TEXT),
    ("SOCOMM", "so_community_belonging", TEXT),
    ("SOFRICTION", "so_friction", TEXT),
    ("AISELECT", "ai_usage_status", TEXT),
    ("AISENT", "ai_sentiment", TEXT),
    ("AIACC", "ai_trust_level", TEXT),
    ("AICOMPLEX", "ai_complex_task_rating", TEXT),
    ("AIFRUSTRATION", "ai_frustrations", TEXT),
    ("AIEXPLAIN", "vibe_coding_explanation", TEXT),
    ("AIHUMAN", "ai_human_help_situations", TEXT),
    ("AIOPEN", "future_developer_skills", TEXT),
    ("AITOOLCURRENTLYPARTIALLYAI", "ai_tasks_currently_partially_ai", TEXT),
    ("AITOOLDONTPLANTOUSEAIFORTHISTASK", "ai_tasks_do_not_plan_to_use", TEXT),
    ("AITOOLPLANTOPARTIALLYUSEAI", "ai_tasks_plan_to_partially_use", TEXT),
    ("AITOOLPLANTOMOSTLYUSEAI", "ai_tasks_plan_to_mostly_use", TEXT),
    ("AITOOLCURRENTLYMOSTLYAI", "ai_tasks_currently_mostly_ai", TEXT),
    ("AIAGENTS", "ai_agent_usage", TEXT),
    ("AIAGENTCHANGE", "ai_agent_workflow_change", TEXT),
    ("AIAGENT_USES", "ai_agent_uses", TEXT),
    ("AGENTUSESGENERAL", "ai_agent_general_uses", TEXT),
    ("AIAGENTIMPACTSOMEWHATAGREE", "ai_agent_impact_somewhat_agree", TEXT),
    ("AIAGENTIMPACTNEUTRAL", "ai_agent_impact_neutral", TEXT),
    ("AIAGENTIMPACTSOMEWHATDISAGREE", "ai_agent_impact_somewhat_disagree", TEXT),
    ("AIAGENTIMPACTSTRONGLYAGREE", "ai_agent_impact_strongly_agree", TEXT),
    ("AIAGENTIMPACTSTRONGLYDISAGREE", "ai_agent_impact_strongly_disagree", TEXT),
    ("AIAGENTCHALLENGESNEUTRAL", "ai_agent_challenges_neutral", TEXT),
    ("AIAGENTCHALLENGESSOMEWHATDISAGREE", "ai_agent_challenges_somewhat_disagree", TEXT),
    ("AIAGENTCHALLENGESSTRONGLYAGREE", "ai_agent_challenges_strongly_agree", TEXT),
    ("AIAGENTCHALLENGESSOMEWHATAGREE", "ai_agent_challenges_somewhat_agree", TEXT),
    ("AIAGENTCHALLENGESSTRONGLYDISAGREE", "ai_agent_challenges_strongly_disagree", TEXT),
    ("AIAGENTKNOWLEDGE", "ai_agent_memory_tools", TEXT),
    ("AIAGENTKNOWWRITE", "ai_agent_memory_tools_other", TEXT),
    ("AIAGENTORCHESTRATION", "ai_agent_orchestration_tools", TEXT),
    ("AIAGENTORCHWRITE", "ai_agent_orchestration_tools_other", TEXT),
    ("AIAGENTOBSERVESECURE", "ai_agent_observability_security_tools", TEXT),
    ("AIAGENTOBSWRITE", "ai_agent_observability_security_tools_other", TEXT),
    ("AIAGENTEXTERNAL", "ai_agent_external_tools", TEXT),
    ("AIAGENTEXTWRITE", "ai_agent_external_tools_other", TEXT),
)

RAW_TO_STAGED = {raw: staged for raw, staged, _ in STAGED_COLUMNS}
STAGED_TO_RAW = {staged: raw for raw, staged, _ in STAGED_COLUMNS}
NUMERIC_COLUMNS = tuple(raw for raw, _, kind in STAGED_COLUMNS if kind in (WHOLE, MONEY))

# AI trust answer (AIACC): the five offered labels with their sort key.
TRUST_LEVELS: tuple[tuple[str, int], ...] = (
    ("Highly trust", 1),
    ("Somewhat trust", 2),
    ("Neither trust nor distrust", 3),
    ("Somewhat distrust", 4),
    ("Highly distrust", 5),
)

# AI task matrix: status column, status label, status sort key.
TASK_STATUS_COLUMNS: tuple[tuple[str, str, int], ...] = (
    ("AITOOLCURRENTLYMOSTLYAI", "Currently mostly AI", 1),
    ("AITOOLCURRENTLYPARTIALLYAI", "Currently partially AI", 2),
    ("AITOOLPLANTOMOSTLYUSEAI", "Plan to mostly use AI", 3),
    ("AITOOLPLANTOPARTIALLYUSEAI", "Plan to partially use AI", 4),
    ("AITOOLDONTPLANTOUSEAIFORTHISTASK", "Do not plan to use AI", 5),
)

# Agreement levels of the two AI-agent matrices: column suffix, label, sort key.
AGREEMENT_LEVELS: tuple[tuple[str, str, int], ...] = (
    ("STRONGLYAGREE", "Strongly agree", 1),
    ("SOMEWHATAGREE", "Somewhat agree", 2),
    ("NEUTRAL", "Neutral", 3),
    ("SOMEWHATDISAGREE", "Somewhat disagree", 4),
    ("STRONGLYDISAGREE", "Strongly disagree", 5),
)
AGENT_IMPACT_PREFIX = "AIAGENTIMPACT"
AGENT_CHALLENGES_PREFIX = "AIAGENTCHALLENGES"

# AI frustration options as offered (note the U+2019 apostrophes).
FRUSTRATION_OPTIONS: tuple[str, ...] = (
    "AI solutions that are almost right, but not quite",
    "Debugging AI-generated code is more time-consuming",
    "I’ve become less confident in my own problem-solving",
    "It’s hard to understand how or why the code works",
    "I don’t use AI tools regularly",
    "I haven’t encountered any problems",
    "Other (write in):",
)
OTHER_WRITE_IN = "Other (write in):"
OTHER = "Other"
# Options that describe no frustration; every other option text is one.
NON_FRUSTRATIONS: tuple[str, ...] = (
    "I don’t use AI tools regularly",
    "I haven’t encountered any problems",
)
# Labels a normalised long frustration row may carry.
FRUSTRATION_LABELS: tuple[str, ...] = tuple(
    OTHER if o == OTHER_WRITE_IN else o for o in FRUSTRATION_OPTIONS
)

# Allowed values of two staged single-choice columns.
PURCHASE_INFLUENCE_LABELS: tuple[str, ...] = (
    "No",
    "Yes, I influenced the purchase of a substantial addition to the tech stack",
    "Yes, I influenced the purchase of a tool that more than five colleagues use but it is not a substantial addition to the tech stack",
    "Yes, I endorsed a tool that was open-source and is currently used by more than just myself but no purchase was made",
    "Yes, I endorsed a tool that was ultimately not purchased or used at my organization",
)
TECHNOLOGY_SELECTION_CONTEXTS: tuple[str, ...] = ("Work", "School", "Personal Project")

# Technology families: each has <prefix>HAVEWORKEDWITH, <prefix>WANTTOWORKWITH, <prefix>ADMIRED.
TECHNOLOGY_CATEGORIES: tuple[str, ...] = (
    "LANGUAGE", "DATABASE", "PLATFORM", "WEBFRAME", "DEVENVS",
    "SOTAGS", "OFFICESTACKASYNC", "COMMPLATFORM", "AIMODELS",
)
TECHNOLOGY_RELATIONS: tuple[tuple[str, str], ...] = (
    ("HAVEWORKEDWITH", "have"),
    ("WANTTOWORKWITH", "want"),
    ("ADMIRED", "admired"),
)

# Rank-order questions and their option columns (the *_TEXT write-ins are not options).
RANK_GROUPS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("TECHENDORSE", tuple(f"TECHENDORSE_{n}" for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 13))),
    ("TECHOPPOSE", tuple(f"TECHOPPOSE_{n}" for n in (1, 2, 3, 5, 7, 9, 11, 13, 16, 15))),
    ("JOBSATPOINTS", tuple(f"JOBSATPOINTS_{n}" for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13, 14, 16, 15))),
    ("SO_ACTIONS", tuple(f"SO_ACTIONS_{n}" for n in (1, 16, 3, 4, 5, 6, 9, 7, 10, 15))),
)

# Years-of-coding bands: label and inclusive lower bound, ascending.
EXPERIENCE_BANDS: tuple[tuple[str, int], ...] = (
    ("0-4", 0), ("5-9", 5), ("10-19", 10), ("20-29", 20), ("30+", 30),
)
