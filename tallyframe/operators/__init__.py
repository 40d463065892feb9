"""Generic DataFrame operators for questionnaire tables.

They take column names and labels as arguments and know nothing about one
particular survey; :mod:`tallyframe.plans` binds them to the questionnaire.
"""
