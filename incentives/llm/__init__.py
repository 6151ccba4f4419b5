"""Preparing text for language-model training: filters, duplicate removal,
mixing, packing and token storage over a table of documents.

Every module offers DataFrame operators with their own parameters, and one
job over a tables folder.  Operators take the columns they need by name and
ignore all others.
"""
