"""Operators that prepare text corpora for training language models.

Each module is one operator with its own DataFrame interface; `queries` applies them to a
folder of corpus tables (`documents`, `benchmark`, `pages`, `labels`).
"""
