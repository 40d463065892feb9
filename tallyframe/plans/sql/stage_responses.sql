-- The staged answers: trimmed, blank and NA as null, numbers converted, columns renamed.
SELECT
    RESPONSEID AS response_id,
    NULLIF(NULLIF(trim(MAINBRANCH, ' '), ''), 'NA') AS main_branch,
    NULLIF(NULLIF(trim(AGE, ' '), ''), 'NA') AS age_group,
    NULLIF(NULLIF(trim(EDLEVEL, ' '), ''), 'NA') AS education_level,
    NULLIF(NULLIF(trim(COUNTRY, ' '), ''), 'NA') AS country,
    NULLIF(NULLIF(trim(EMPLOYMENT, ' '), ''), 'NA') AS employment,
    NULLIF(NULLIF(trim(EMPLOYMENTADDL, ' '), ''), 'NA') AS additional_employment,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(WORKEXP, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(WORKEXP, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS years_professional,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(YEARSCODE, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(YEARSCODE, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS years_coding_total,
    NULLIF(NULLIF(trim(DEVTYPE, ' '), ''), 'NA') AS developer_role,
    NULLIF(NULLIF(trim(ORGSIZE, ' '), ''), 'NA') AS organization_size,
    NULLIF(NULLIF(trim(ICORPM, ' '), ''), 'NA') AS ic_or_manager,
    NULLIF(NULLIF(trim(REMOTEWORK, ' '), ''), 'NA') AS remote_work,
    NULLIF(NULLIF(trim(INDUSTRY, ' '), ''), 'NA') AS industry,
    NULLIF(NULLIF(trim(CURRENCY, ' '), ''), 'NA') AS currency,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(COMPTOTAL, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(COMPTOTAL, ' '), ''), 'NA') AS DECIMAL(38, 2)) END AS compensation_total_local,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(CONVERTEDCOMPYEARLY, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(CONVERTEDCOMPYEARLY, ' '), ''), 'NA') AS DECIMAL(38, 2)) END AS compensation_yearly_usd,
    NULLIF(NULLIF(trim(LEARNCODECHOOSE, ' '), ''), 'NA') AS coding_learning_status_past_year,
    NULLIF(NULLIF(trim(LEARNCODE, ' '), ''), 'NA') AS learning_resources_used_past_year,
    NULLIF(NULLIF(trim(LEARNCODEAI, ' '), ''), 'NA') AS ai_learning_status_past_year,
    NULLIF(NULLIF(trim(AILEARNHOW, ' '), ''), 'NA') AS ai_learning_methods_used_past_year,
    NULLIF(NULLIF(trim(PURCHASEINFLUENCE, ' '), ''), 'NA') AS purchase_influence,
    NULLIF(NULLIF(trim(TECHENDORSEINTRO, ' '), ''), 'NA') AS technology_selection_context,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHENDORSE_1, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHENDORSE_1, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_endorse_ai_capabilities_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHENDORSE_2, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHENDORSE_2, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_endorse_easy_api_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHENDORSE_3, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHENDORSE_3, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_endorse_robust_api_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHENDORSE_4, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHENDORSE_4, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_endorse_customizable_codebase_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHENDORSE_5, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHENDORSE_5, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_endorse_quality_reputation_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHENDORSE_6, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHENDORSE_6, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_endorse_open_source_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHENDORSE_7, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHENDORSE_7, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_endorse_brand_image_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHENDORSE_8, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHENDORSE_8, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_endorse_reliability_low_latency_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHENDORSE_9, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHENDORSE_9, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_endorse_manageable_cost_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHENDORSE_13, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHENDORSE_13, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_endorse_other_rank,
    NULLIF(NULLIF(trim(TECHENDORSE_13_TEXT, ' '), ''), 'NA') AS tech_endorse_other_text,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHOPPOSE_1, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHOPPOSE_1, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_reject_lack_of_ai_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHOPPOSE_2, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHOPPOSE_2, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_reject_poor_usability_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHOPPOSE_3, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHOPPOSE_3, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_reject_poor_api_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHOPPOSE_5, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHOPPOSE_5, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_reject_inefficient_or_time_costly_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHOPPOSE_7, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHOPPOSE_7, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_reject_prohibitive_pricing_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHOPPOSE_9, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHOPPOSE_9, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_reject_security_or_privacy_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHOPPOSE_11, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHOPPOSE_11, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_reject_better_alternatives_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHOPPOSE_13, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHOPPOSE_13, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_reject_outdated_technology_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHOPPOSE_16, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHOPPOSE_16, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_reject_ethical_concerns_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TECHOPPOSE_15, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TECHOPPOSE_15, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS tech_reject_other_rank,
    NULLIF(NULLIF(trim(TECHOPPOSE_15_TEXT, ' '), ''), 'NA') AS tech_reject_other_text,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSAT, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSAT, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_score,
    NULLIF(NULLIF(trim(AITHREAT, ' '), ''), 'NA') AS ai_threat_perception,
    NULLIF(NULLIF(trim(NEWROLE, ' '), ''), 'NA') AS career_change_status,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TOOLCOUNTWORK, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TOOLCOUNTWORK, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS workplace_tool_count,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(TOOLCOUNTPERSONAL, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(TOOLCOUNTPERSONAL, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS personal_tool_count,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_1, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_1, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_quality_control_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_2, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_2, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_autonomy_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_3, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_3, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_team_collaboration_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_4, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_4, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_expert_mentors_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_5, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_5, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_mentoring_others_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_6, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_6, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_specialized_expertise_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_7, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_7, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_real_world_problems_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_8, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_8, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_job_stability_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_9, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_9, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_innovation_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_10, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_10, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_new_technologies_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_11, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_11, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_pay_benefits_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_13, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_13, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_peer_recognition_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_14, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_14, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_leadership_recognition_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_16, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_16, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_like_manager_rank,
    CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSATPOINTS_15, ' '), ''), 'NA'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSATPOINTS_15, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS job_satisfaction_other_rank,
    NULLIF(NULLIF(trim(JOBSATPOINTS_15_TEXT, ' '), ''), 'NA') AS job_satisfaction_other_text,
    NULLIF(NULLIF(trim(LANGUAGECHOICE, ' '), ''), 'NA') AS language_choice,
    NULLIF(NULLIF(trim(LANGUAGEHAVEWORKEDWITH, ' '), ''), 'NA') AS languages_have_worked_with,
    NULLIF(NULLIF(trim(LANGUAGEWANTTOWORKWITH, ' '), ''), 'NA') AS languages_want_to_work_with,
    NULLIF(NULLIF(trim(LANGUAGEADMIRED, ' '), ''), 'NA') AS languages_admired,
    NULLIF(NULLIF(trim(LANGUAGESHAVEENTRY, ' '), ''), 'NA') AS languages_have_worked_with_other,
    NULLIF(NULLIF(trim(LANGUAGESWANTENTRY, ' '), ''), 'NA') AS languages_want_to_work_with_other,
    NULLIF(NULLIF(trim(DATABASECHOICE, ' '), ''), 'NA') AS database_choice,
    NULLIF(NULLIF(trim(DATABASEHAVEWORKEDWITH, ' '), ''), 'NA') AS databases_have_worked_with,
    NULLIF(NULLIF(trim(DATABASEWANTTOWORKWITH, ' '), ''), 'NA') AS databases_want_to_work_with,
    NULLIF(NULLIF(trim(DATABASEADMIRED, ' '), ''), 'NA') AS databases_admired,
    NULLIF(NULLIF(trim(DATABASEHAVEENTRY, ' '), ''), 'NA') AS databases_have_worked_with_other,
    NULLIF(NULLIF(trim(DATABASEWANTENTRY, ' '), ''), 'NA') AS databases_want_to_work_with_other,
    NULLIF(NULLIF(trim(PLATFORMCHOICE, ' '), ''), 'NA') AS platform_choice,
    NULLIF(NULLIF(trim(PLATFORMHAVEWORKEDWITH, ' '), ''), 'NA') AS platforms_have_worked_with,
    NULLIF(NULLIF(trim(PLATFORMWANTTOWORKWITH, ' '), ''), 'NA') AS platforms_want_to_work_with,
    NULLIF(NULLIF(trim(PLATFORMADMIRED, ' '), ''), 'NA') AS platforms_admired,
    NULLIF(NULLIF(trim(PLATFORMHAVEENTRY, ' '), ''), 'NA') AS platforms_have_worked_with_other,
    NULLIF(NULLIF(trim(PLATFORMWANTENTRY, ' '), ''), 'NA') AS platforms_want_to_work_with_other,
    NULLIF(NULLIF(trim(WEBFRAMECHOICE, ' '), ''), 'NA') AS web_framework_choice,
    NULLIF(NULLIF(trim(WEBFRAMEHAVEWORKEDWITH, ' '), ''), 'NA') AS web_frameworks_have_worked_with,
    NULLIF(NULLIF(trim(WEBFRAMEWANTTOWORKWITH, ' '), ''), 'NA') AS web_frameworks_want_to_work_with,
    NULLIF(NULLIF(trim(WEBFRAMEADMIRED, ' '), ''), 'NA') AS web_frameworks_admired,
    NULLIF(NULLIF(trim(WEBFRAMEHAVEENTRY, ' '), ''), 'NA') AS web_frameworks_have_worked_with_other,
    NULLIF(NULLIF(trim(WEBFRAMEWANTENTRY, ' '), ''), 'NA') AS web_frameworks_want_to_work_with_other,
    NULLIF(NULLIF(trim(DEVENVSCHOICE, ' '), ''), 'NA') AS development_environment_choice,
    NULLIF(NULLIF(trim(DEVENVSHAVEWORKEDWITH, ' '), ''), 'NA') AS development_environments_have_worked_with,
    NULLIF(NULLIF(trim(DEVENVSWANTTOWORKWITH, ' '), ''), 'NA') AS development_environments_want_to_work_with,
    NULLIF(NULLIF(trim(DEVENVSADMIRED, ' '), ''), 'NA') AS development_environments_admired,
    NULLIF(NULLIF(trim(DEVENVHAVEENTRY, ' '), ''), 'NA') AS development_environments_have_worked_with_other,
    NULLIF(NULLIF(trim(DEVENVWANTENTRY, ' '), ''), 'NA') AS development_environments_want_to_work_with_other,
    NULLIF(NULLIF(trim(SOTAGSHAVEWORKEDWITH, ' '), ''), 'NA') AS so_tags_have_worked_with,
    NULLIF(NULLIF(trim(SOTAGSWANTTOWORKWITH, ' '), ''), 'NA') AS so_tags_want_to_work_with,
    NULLIF(NULLIF(trim(SOTAGSADMIRED, ' '), ''), 'NA') AS so_tags_admired,
    NULLIF(NULLIF(trim(SOTAGSHAVEENTRY, ' '), ''), 'NA') AS so_tags_have_worked_with_other,
    NULLIF(NULLIF(trim(SOTAGSWANTENTRY, ' '), ''), 'NA') AS so_tags_want_to_work_with_other,
    NULLIF(NULLIF(trim(OPSYSPERSONALUSE, ' '), ''), 'NA') AS operating_systems_personal_use,
    NULLIF(NULLIF(trim(OPSYSPROFESSIONALUSE, ' '), ''), 'NA') AS operating_systems_professional_use,
    NULLIF(NULLIF(trim(OFFICESTACKASYNCHAVEWORKEDWITH, ' '), ''), 'NA') AS collaboration_tools_have_worked_with,
    NULLIF(NULLIF(trim(OFFICESTACKASYNCWANTTOWORKWITH, ' '), ''), 'NA') AS collaboration_tools_want_to_work_with,
    NULLIF(NULLIF(trim(OFFICESTACKASYNCADMIRED, ' '), ''), 'NA') AS collaboration_tools_admired,
    NULLIF(NULLIF(trim(OFFICESTACKHAVEENTRY, ' '), ''), 'NA') AS collaboration_tools_have_worked_with_other,
    NULLIF(NULLIF(trim(OFFICESTACKWANTENTRY, ' '), ''), 'NA') AS collaboration_tools_want_to_work_with_other,
    NULLIF(NULLIF(trim(COMMPLATFORMHAVEWORKEDWITH, ' '), ''), 'NA') AS community_platforms_have_worked_with,
    NULLIF(NULLIF(trim(COMMPLATFORMWANTTOWORKWITH, ' '), ''), 'NA') AS community_platforms_want_to_work_with,
    NULLIF(NULLIF(trim(COMMPLATFORMADMIRED, ' '), ''), 'NA') AS community_platforms_admired,
    NULLIF(NULLIF(trim(COMMPLATFORMHAVEENTR, ' '), ''), 'NA') AS community_platforms_have_worked_with_other,
    NULLIF(NULLIF(trim(COMMPLATFORMWANTENTR, ' '), ''), 'NA') AS community_platforms_want_to_work_with_other,
    NULLIF(NULLIF(trim(AIMODELSCHOICE, ' '), ''), 'NA') AS ai_model_choice,
    NULLIF(NULLIF(trim(AIMODELSHAVEWORKEDWITH, ' '), ''), 'NA') AS ai_models_have_worked_with,
    NULLIF(NULLIF(trim(AIMODELSWANTTOWORKWITH, ' '), ''), 'NA') AS ai_models_want_to_work_with,
    NULLIF(NULLIF(trim(AIMODELSADMIRED, ' '), ''), 'NA') AS ai_models_admired,
    NULLIF(NULLIF(trim(AIMODELSHAVEENTRY, ' '), ''), 'NA') AS ai_models_have_worked_with_other,
    NULLIF(NULLIF(trim(AIMODELSWANTENTRY, ' '), ''), 'NA') AS ai_models_want_to_work_with_other,
    NULLIF(NULLIF(trim(SOACCOUNT, ' '), ''), 'NA') AS so_account_status,
    NULLIF(NULLIF(trim(SOVISITFREQ, ' '), ''), 'NA') AS so_visit_frequency,
    NULLIF(NULLIF(trim(SODURATION, ' '), ''), 'NA') AS so_usage_duration,
    NULLIF(NULLIF(trim(SOPARTFREQ, ' '), ''), 'NA') AS so_participation_frequency,
    NULLIF(NULLIF(trim(SO_DEV_CONTENT, ' '), ''), 'NA') AS so_developer_content_preferences,
    NULLIF(NULLIF(trim(SO_ACTIONS_1, ' '), ''), 'NA') AS so_action_browse_recent_related_content_rank,
    NULLIF(NULLIF(trim(SO_ACTIONS_16, ' '), ''), 'NA') AS so_action_read_vote_comments_rank,
    NULLIF(NULLIF(trim(SO_ACTIONS_3, ' '), ''), 'NA') AS so_action_bookmark_posts_rank,
    NULLIF(NULLIF(trim(SO_ACTIONS_4, ' '), ''), 'NA') AS so_action_direct_open_post_rank,
    NULLIF(NULLIF(trim(SO_ACTIONS_5, ' '), ''), 'NA') AS so_action_ask_question_rank,
    NULLIF(NULLIF(trim(SO_ACTIONS_6, ' '), ''), 'NA') AS so_action_answer_question_rank,
    NULLIF(NULLIF(trim(SO_ACTIONS_9, ' '), ''), 'NA') AS so_action_comment_on_posts_rank,
    NULLIF(NULLIF(trim(SO_ACTIONS_7, ' '), ''), 'NA') AS so_action_upvote_downvote_posts_rank,
    NULLIF(NULLIF(trim(SO_ACTIONS_10, ' '), ''), 'NA') AS so_action_use_chat_feature_rank,
    NULLIF(NULLIF(trim(SO_ACTIONS_15, ' '), ''), 'NA') AS so_action_other_rank,
    NULLIF(NULLIF(trim(SO_ACTIONS_15_TEXT, ' '), ''), 'NA') AS so_action_other_text,
    NULLIF(NULLIF(trim(SOCOMM, ' '), ''), 'NA') AS so_community_belonging,
    NULLIF(NULLIF(trim(SOFRICTION, ' '), ''), 'NA') AS so_friction,
    NULLIF(NULLIF(trim(AISELECT, ' '), ''), 'NA') AS ai_usage_status,
    NULLIF(NULLIF(trim(AISENT, ' '), ''), 'NA') AS ai_sentiment,
    NULLIF(NULLIF(trim(AIACC, ' '), ''), 'NA') AS ai_trust_level,
    NULLIF(NULLIF(trim(AICOMPLEX, ' '), ''), 'NA') AS ai_complex_task_rating,
    NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA') AS ai_frustrations,
    NULLIF(NULLIF(trim(AIEXPLAIN, ' '), ''), 'NA') AS vibe_coding_explanation,
    NULLIF(NULLIF(trim(AIHUMAN, ' '), ''), 'NA') AS ai_human_help_situations,
    NULLIF(NULLIF(trim(AIOPEN, ' '), ''), 'NA') AS future_developer_skills,
    NULLIF(NULLIF(trim(AITOOLCURRENTLYPARTIALLYAI, ' '), ''), 'NA') AS ai_tasks_currently_partially_ai,
    NULLIF(NULLIF(trim(AITOOLDONTPLANTOUSEAIFORTHISTASK, ' '), ''), 'NA') AS ai_tasks_do_not_plan_to_use,
    NULLIF(NULLIF(trim(AITOOLPLANTOPARTIALLYUSEAI, ' '), ''), 'NA') AS ai_tasks_plan_to_partially_use,
    NULLIF(NULLIF(trim(AITOOLPLANTOMOSTLYUSEAI, ' '), ''), 'NA') AS ai_tasks_plan_to_mostly_use,
    NULLIF(NULLIF(trim(AITOOLCURRENTLYMOSTLYAI, ' '), ''), 'NA') AS ai_tasks_currently_mostly_ai,
    NULLIF(NULLIF(trim(AIAGENTS, ' '), ''), 'NA') AS ai_agent_usage,
    NULLIF(NULLIF(trim(AIAGENTCHANGE, ' '), ''), 'NA') AS ai_agent_workflow_change,
    NULLIF(NULLIF(trim(AIAGENT_USES, ' '), ''), 'NA') AS ai_agent_uses,
    NULLIF(NULLIF(trim(AGENTUSESGENERAL, ' '), ''), 'NA') AS ai_agent_general_uses,
    NULLIF(NULLIF(trim(AIAGENTIMPACTSOMEWHATAGREE, ' '), ''), 'NA') AS ai_agent_impact_somewhat_agree,
    NULLIF(NULLIF(trim(AIAGENTIMPACTNEUTRAL, ' '), ''), 'NA') AS ai_agent_impact_neutral,
    NULLIF(NULLIF(trim(AIAGENTIMPACTSOMEWHATDISAGREE, ' '), ''), 'NA') AS ai_agent_impact_somewhat_disagree,
    NULLIF(NULLIF(trim(AIAGENTIMPACTSTRONGLYAGREE, ' '), ''), 'NA') AS ai_agent_impact_strongly_agree,
    NULLIF(NULLIF(trim(AIAGENTIMPACTSTRONGLYDISAGREE, ' '), ''), 'NA') AS ai_agent_impact_strongly_disagree,
    NULLIF(NULLIF(trim(AIAGENTCHALLENGESNEUTRAL, ' '), ''), 'NA') AS ai_agent_challenges_neutral,
    NULLIF(NULLIF(trim(AIAGENTCHALLENGESSOMEWHATDISAGREE, ' '), ''), 'NA') AS ai_agent_challenges_somewhat_disagree,
    NULLIF(NULLIF(trim(AIAGENTCHALLENGESSTRONGLYAGREE, ' '), ''), 'NA') AS ai_agent_challenges_strongly_agree,
    NULLIF(NULLIF(trim(AIAGENTCHALLENGESSOMEWHATAGREE, ' '), ''), 'NA') AS ai_agent_challenges_somewhat_agree,
    NULLIF(NULLIF(trim(AIAGENTCHALLENGESSTRONGLYDISAGREE, ' '), ''), 'NA') AS ai_agent_challenges_strongly_disagree,
    NULLIF(NULLIF(trim(AIAGENTKNOWLEDGE, ' '), ''), 'NA') AS ai_agent_memory_tools,
    NULLIF(NULLIF(trim(AIAGENTKNOWWRITE, ' '), ''), 'NA') AS ai_agent_memory_tools_other,
    NULLIF(NULLIF(trim(AIAGENTORCHESTRATION, ' '), ''), 'NA') AS ai_agent_orchestration_tools,
    NULLIF(NULLIF(trim(AIAGENTORCHWRITE, ' '), ''), 'NA') AS ai_agent_orchestration_tools_other,
    NULLIF(NULLIF(trim(AIAGENTOBSERVESECURE, ' '), ''), 'NA') AS ai_agent_observability_security_tools,
    NULLIF(NULLIF(trim(AIAGENTOBSWRITE, ' '), ''), 'NA') AS ai_agent_observability_security_tools_other,
    NULLIF(NULLIF(trim(AIAGENTEXTERNAL, ' '), ''), 'NA') AS ai_agent_external_tools,
    NULLIF(NULLIF(trim(AIAGENTEXTWRITE, ' '), ''), 'NA') AS ai_agent_external_tools_other
FROM survey_responses
