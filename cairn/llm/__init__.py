"""Operators for preparing language-model training data: decontamination, similarity
search, language identification, source mixing, licence, toxicity, secret and personal
data scans, web-archive derivatives and near-duplicate joins.

Nothing else in the library imports this package.
"""
