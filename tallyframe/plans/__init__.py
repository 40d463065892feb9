"""The questionnaire's models, checks, audits and reports, built from the generic operators."""
